"""Near-duplicate document clustering using an inverted index join on MinHash signature coordinates.

1. Identical texts are deduplicated. Each text is indexed under every (coordinate, value) of its signature.
2. A text remains a candidate only if enough of its posting lists contain another text. Its keys are sorted by
   ascending frequency, so two texts that reach the collision threshold share a key in their prefixes.
3. Texts whose prefixes point to the same anchor text are grouped into blocks of bounded size. Within a block,
   collisions are counted by prefix filtering and skip merging, and matches are verified on the full shingle
   sets. This connects almost every cluster, even a very large one, with linear work.
4. Prefix posting lists that still span several components and blocks are searched in tiles, skipping
   pairs within their largest component. The resulting candidates are verified in the same way.

Every pair above the collision threshold is therefore either compared or already connected, while tasks return
only spanning edges. Work is quadratic only among texts that are very similar but not connected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeray.functions.arrays import find_run_starts, count_unique
from galeray.llm.batches import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    rebatch_by_text_size,
)
from galeray.llm.components import EDGE_SCHEMA, connected_components
from galeray.llm.corpus import with_small_arrow_batches, text_or_empty
from galeray.llm.minhash import (
    InvertedIndex,
    MinHashConfig,
    ShingleSets,
    compute_shingle_sets,
    compute_signatures,
)
from galeray.operators.joins import balanced_join
from galeray.sources.workspace import releasing_shuffles, stage_as_parquet

# Target number of texts per block, reduced for long texts. A posting list strip holds only their compact `marks`.
BLOCK_TEXTS = 400
SHINGLES_PER_TEXT = 1000
BLOCKS_PER_STRIP = 3

DEFAULT_CONFIG = MinHashConfig()


def _document_identity() -> Column:
    digest = F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    ).alias("identity")


def _compute_sketches(
    resemblance: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingle_sets = list(
            compute_shingle_sets(batch["text"], resemblance.shingle_words)
        )
        keys = compute_signatures(shingle_sets, resemblance.coordinates).ravel()
        yield pa.record_batch(
            {
                "identity": batch["identity"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "signature": to_list_array(
                    keys, np.full(len(shingle_sets), resemblance.coordinates)
                ),
                # One byte per MinHash value is enough for an upper bound on a pair's collision count.
                "marks": to_binary_array(
                    keys.astype(np.uint8),
                    np.arange(len(shingle_sets) + 1) * resemblance.coordinates,
                ),
            }
        )


def _assign_blocks(
    members: DataFrame, blocking_key: str, block_texts: int
) -> DataFrame:
    """Hash-partition each `blocking_key` group in two ways. `block` is a text's first block, and `cells` holds both."""
    keyed = members.withColumn("crowd", F.expr(blocking_key))
    weight = f"sum(greatest(n_shingles / {SHINGLES_PER_TEXT}, 1))"
    block_counts = keyed.groupBy("crowd").agg(
        F.expr(f"ceil({weight} / {block_texts}) AS blocks")
    )
    first_block, second_block = (
        f"xxhash64(crowd, pmod(xxhash64(node, {salt}), blocks))" for salt in (1, 2)
    )
    joined = balanced_join(keyed, block_counts, ["crowd"])
    cells = f"array_distinct(array({first_block}, {second_block}))"
    return joined.selectExpr(
        *members.columns, f"{first_block} AS block", f"{cells} AS cells"
    )


def _build_candidates(
    sketches: DataFrame, unique_texts: DataFrame, threshold: int, block_texts: int
) -> DataFrame:
    """Return the texts that can reach the collision threshold, with their shared keys, prefix length and blocks."""
    postings = sketches.join(unique_texts, "node", "semi").selectExpr(
        "node", "explode(signature) AS key"
    )
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("length"), F.min("node").alias("leader")
    )
    # Rebalance so this side no longer shares the join's partitioning, which allows a skewed key to be split.
    shared_keys = (
        postings.join(key_stats.filter("length > 1").hint("rebalance"), "key")
        .groupBy("node")
        .agg(F.expr("sort_array(collect_list(struct(length, key, leader))) AS lists"))
        .selectExpr("node", "lists", f"size(lists) - {threshold} + 1 AS prefix_length")
        .filter("prefix_length > 0")
        .selectExpr(
            "*",
            "lists.key AS keys",
            "array_min(slice(lists.leader, 1, prefix_length)) AS anchor",
        )
    )
    members = stage_as_parquet(
        shared_keys.drop("lists").join(unique_texts.drop("least_id"), "node"), "members"
    )
    # Each text is assigned to two blocks, so edges within an anchor's blocks also connect those blocks.
    return _assign_blocks(members, "anchor", block_texts)


def _find_cell_edges(
    resemblance: MinHashConfig, threshold: int, cell: pa.Table
) -> pa.Table:
    """Return a minimal set of verified edges that merge the components of a cell's texts."""
    index = InvertedIndex(cell["keys"].combine_chunks())
    shingle_sets = ShingleSets(cell["text"].combine_chunks(), resemblance)
    initial_components = cell["component"].to_numpy()
    components = initial_components.copy()
    for probe in range(1, len(components)):
        matches = index.matches(probe, components != components[probe], threshold)
        # Verify the best match first. The rest are usually in its component and can then be skipped.
        for candidates in (matches[:1], matches[1:]):
            if len(
                candidates := candidates[components[candidates] != components[probe]]
            ):
                to_merge = components[
                    [probe, *shingle_sets.resembling(probe, candidates)]
                ]
                components[np.isin(components, to_merge)] = to_merge.min()
    nodes, roots = np.unique([initial_components, components], axis=1)
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _find_edges(cells: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    find_edges = partial(_find_cell_edges, resemblance, resemblance.min_collisions)
    exploded = cells.selectExpr("explode(cells) AS cell", "component", "keys", "text")
    return exploded.groupBy("cell").applyInArrow(
        lambda cell: find_edges(cell), EDGE_SCHEMA
    )


def _search_tile(
    resemblance: MinHashConfig, threshold: int, tile: pa.Table
) -> pa.Table:
    """For each text in a tile, return the blocks containing a candidate match not yet connected to or compared with it."""
    tile = tile.sort_by("block")
    columns = ("node", "block", "first_block", "component", "n_shingles")
    nodes, blocks, first_blocks, components, sizes = (
        tile[name].to_numpy() for name in columns
    )
    collisions = np.zeros((len(nodes), len(nodes)), np.uint8)
    for hash_bytes in (
        get_bytes_and_offsets(tile["marks"].combine_chunks())[0]
        .reshape(len(nodes), -1)
        .T.copy()
    ):
        collisions += hash_bytes[:, None] == hash_bytes
    size_filter = 100 * sizes[:, None] >= resemblance.percent * sizes
    unresolved = (first_blocks[:, None] != first_blocks) & (
        components[:, None] != components
    )
    matches = (collisions >= threshold) & size_filter & size_filter.T & unresolved
    block_starts = find_run_starts(blocks)
    text_indices, block_indices = np.nonzero(
        np.logical_or.reduceat(matches, block_starts, axis=1)
    )
    text_indices, counts = count_unique(text_indices)
    matched_blocks = to_list_array(blocks[block_starts[block_indices]], counts)
    return pa.table(
        {
            "node": nodes[text_indices],
            "own": blocks[text_indices],
            "others": matched_blocks,
        }
    )


def _remaining_cells(
    members: DataFrame, resemblance: MinHashConfig, block_texts: int
) -> DataFrame:
    """Return the block pairs in which each text still needs to be compared."""
    # Give each large component dedicated blocks. If outside texts were mixed in, all its blocks would be cross-compared.
    large_components = (
        members.groupBy("component").count().filter(F.col("count") > block_texts)
    )
    with_sizes = balanced_join(
        members.withColumnRenamed("block", "first_block"),
        large_components,
        ["component"],
        "left",
    )
    reblocked = _assign_blocks(
        with_sizes, "if(count IS NULL, anchor, ~component)", block_texts
    ).selectExpr(
        "slice(keys, 1, prefix_length) AS prefix",
        "node",
        "block",
        "first_block",
        "component",
        "n_shingles",
        "marks",
    )
    postings = stage_as_parquet(reblocked, "blocks").selectExpr(
        "explode(prefix) AS key", "* EXCEPT (prefix)"
    )
    unresolved_keys = (
        postings.groupBy("key", "component")
        .agg(
            F.count("*").alias("n"),
            F.min("first_block").alias("low"),
            F.max("first_block").alias("high"),
        )
        .groupBy("key")
        .agg(
            *map(
                F.expr,
                [
                    "sum(n) AS n",
                    "max(struct(n, component)) AS main",
                    "min(low) < max(high) AS spread",
                ],
            )
        )
        .filter("spread AND n > main.n")
        .selectExpr(
            "key",
            "main.component AS main_component",
            f"ceil(main.n / {BLOCKS_PER_STRIP * block_texts}) AS main_strips",
            f"ceil((n - main.n) / {BLOCKS_PER_STRIP * block_texts}) AS other_strips",
        )
    )
    # Each posting list is partitioned into strips. A tile is a pair of strips, at most one from the largest component.
    # Every strip appears in some tile, which also covers the pairs within that strip.
    in_main_component = "component = main_component"
    tiles = balanced_join(postings, unresolved_keys, ["key"]).selectExpr(
        *postings.columns,
        f"if({in_main_component}, other_strips + pmod(xxhash64(node), main_strips), pmod(xxhash64(node), other_strips)) AS strip",
        f"explode(sequence(0, other_strips - 1 + if({in_main_component}, 0, main_strips))) AS partner",
    )
    search = partial(_search_tile, resemblance, resemblance.min_collisions)
    return (
        tiles.filter("strip != partner")
        .selectExpr(
            *postings.columns,
            "xxhash64(key, least(strip, partner), greatest(strip, partner)) AS tile",
        )
        .groupBy("tile")
        .applyInArrow(
            lambda tile: search(tile), "node long, own long, others array<long>"
        )
        .groupBy("node", "own")
        .agg(F.expr("array_distinct(flatten(collect_set(others))) AS others"))
        .selectExpr(
            "node",
            "transform(others, other -> xxhash64(least(own, other), greatest(own, other))) AS cells",
        )
    )


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _with_representatives(
    docs: DataFrame, resemblance: MinHashConfig, block_texts: int
) -> DataFrame:
    """Return each row's `identity` and `n_shingles`, with the identity of its cluster's representative as `keeper`."""
    texts = with_small_arrow_batches(docs).select(
        _document_identity(), text_or_empty().alias("text")
    )
    schema = "identity struct<doc_id: long, digest: binary>, n_shingles long, signature array<long>, marks binary"
    sketches = texts.mapInArrow(partial(_compute_sketches, resemblance), schema)
    # Materialize to make the node IDs stable. They act as surrogate keys even when `doc_id` is null or duplicated.
    sketches = stage_as_parquet(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )
    first_row = F.min(F.struct("node", "identity", "n_shingles", "marks")).alias("one")
    by_digest = sketches.filter("n_shingles > 0").groupBy("identity.digest")
    unique_texts = stage_as_parquet(
        by_digest.agg(first_row, F.min("identity.doc_id").alias("least_id")).select(
            "one.*", "least_id"
        ),
        "texts",
    )
    candidates = _build_candidates(
        sketches, unique_texts, resemblance.min_collisions, block_texts
    )
    members = stage_as_parquet(
        candidates.join(texts.dropDuplicates(["identity"]), "identity"), "member-texts"
    )

    roots = connected_components(
        _find_edges(members.withColumn("component", F.col("node")), resemblance)
    )
    labeled_members = _with_component(members.drop("text", "cells"), roots)
    cells = _with_component(
        _remaining_cells(labeled_members, resemblance, block_texts), roots
    )
    roots = connected_components(
        roots.union(_find_edges(members.drop("cells").join(cells, "node"), resemblance))
    )

    clusters = _with_component(unique_texts, roots).selectExpr(
        "component", "least_id AS doc_id", "identity.digest"
    )
    min_identity = F.expr(
        "min_by(struct(doc_id, digest), struct(doc_id IS NULL, doc_id, digest)) AS keeper"
    )
    representatives = balanced_join(
        clusters, clusters.groupBy("component").agg(min_identity), ["component"]
    ).select("digest", "keeper")
    assignments = balanced_join(
        sketches.select("identity", "identity.digest", "n_shingles"),
        representatives,
        ["digest"],
        "left",
    )
    return assignments.selectExpr(
        "identity", "n_shingles", "coalesce(keeper, identity) AS keeper"
    )


def near_duplicate_groups(
    docs: DataFrame,
    resemblance: MinHashConfig = DEFAULT_CONFIG,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest ID in the cluster) and `kept` for every row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words have no
    shingles and match nothing. Null IDs sort last, so `component_id` is null only if every ID in the
    cluster is null. `kept` is true when `doc_id` equals `component_id`, including for every duplicate of
    such a row. `block_texts` controls the amount of work per task and does not affect the result.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    with releasing_shuffles(docs.sparkSession):
        assignments = _with_representatives(docs, resemblance, block_texts)
    return assignments.selectExpr(
        "identity.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "identity.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep exactly one unchanged row per `near_duplicate_groups` cluster, choosing the smallest ID.

    Ties are broken by a hash of the text and then of the row. Texts without words are not clustered, so each is
    kept once per ID. Input column names cannot collide with internal ones, and empty input returns no rows.
    """
    with releasing_shuffles(docs.sparkSession):
        representatives = _with_representatives(docs, resemblance, BLOCK_TEXTS).filter(
            "identity = keeper"
        )
    retained = docs.select(F.struct("*").alias("document"), _document_identity()).join(
        representatives, "identity", "semi"
    )
    tiebreaker = F.xxhash64(F.col("document").cast("string"))
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(tiebreaker))
    return (
        retained.withColumn("repetition", row_number)
        .filter("repetition = 1")
        .select("document.*")
    )
