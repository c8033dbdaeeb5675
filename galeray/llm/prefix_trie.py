"""Build a trie of conversation prefixes and compute the tokens that sharing each prefix would save.

A turn's id is a 128-bit digest of its role and text, and a conversation's key is its concatenated big-endian turn ids.
Keys are range-partitioned evenly, so a common prefix or a heavily duplicated conversation is spread over many tasks.
Each block of keys is inserted into an adaptive radix tree, whose turn-aligned prefixes are the trie's nodes. A block
uses the preceding key to identify nodes that first appeared in an earlier block, which makes its aggregates additive.
Only nodes on a block's first and last path can also appear in other blocks, so only these boundary nodes are merged.

Very long conversations are split into *tiers* with a fixed number of turns. A tier's key starts with a hash of all
preceding turns, so each tier has its own root (`is_top`). The aggregates below that root are propagated to the
previous tier in the `tail_*` columns. Text is never shuffled.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from galeray.llm.corpus import with_small_arrow_batches, text_or_empty
from galeray.llm.radix_tree import Node, common_prefix_length
from galeray.operators.joins import balanced_join
from galeray.operators.numbering import with_group_position
from galeray.sources.workspace import checkpointed, stage_as_parquet

ID_BYTES, TIER_TURNS = 16, 1024

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_TAIL_COLUMNS = ("tail_children", "tail_leaves", "tail_saved")

# One block's partial aggregates for a node. `seam` is the merge key of a node that may also appear in other blocks.
# `ends` lists the conversations that end at the node.
_PARTIAL_NODE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("block", "tier", "depth", "conv_id", "parent_conv_id", *_SUM_COLUMNS),
        pa.int64(),
    )
    | dict.fromkeys(("is_top", "is_opened_here"), pa.bool_())
    | dict.fromkeys(("seam", "parent_seam"), pa.binary())
    | {"ends": pa.list_(pa.int64())}
)


class PrefixTrie(NamedTuple):
    """A conversation prefix trie. Each node is keyed by `conv_id` (its smallest member id) and `depth`.

    `nodes` also has `parent_conv_id`, `n_convs` (member count), `n_children`, `n_leaves` (leaves in its subtree) and
    `saved_tokens`: the sum over its subtree of the word count of each node's last turn times (`n_convs` - 1).
    `endings` lists the `members` that end at each node, in sorted, non-overlapping chunks of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame


def _split_into_tiers(
    turns: DataFrame, empty_convs: DataFrame | None, tier_turns: int
) -> DataFrame:
    """Return the `key` and per-turn `words` for each `tier` of each conversation. All tiers but the last are full."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turn_id = F.substring(
        F.unhex(
            F.sha2(F.concat_ws(":", F.octet_length(role), role, text_or_empty()), 256)
        ),
        1,
        ID_BYTES,
    )
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
    hashed = turns.select(
        conv_id, "turn", turn_id.alias("id"), word_count.alias("words")
    ).where("conv_id IS NOT NULL")
    # Range partitioning scans its input twice, so materialize the hashed turns first.
    numbered = with_group_position(
        stage_as_parquet(hashed, "trie-turns"), ["conv_id"], ["turn", "id"]
    )
    # The turn that fills a tier also creates the next tier, even if that one stays empty.
    tier_expr = f"explode(sequence(position DIV {tier_turns}, (position + 1) DIV {tier_turns})) AS tier"
    rows = numbered.selectExpr("*", tier_expr).selectExpr(
        "conv_id",
        "tier",
        f"if(position DIV {tier_turns} = tier, struct(position, id, words), NULL) AS turn",
    )
    if empty_convs is not None:
        rows = rows.unionByName(
            empty_convs.select(conv_id, F.lit(0).alias("tier")).dropna(),
            allowMissingColumns=True,
        )

    preceding_window = "OVER (PARTITION BY conv_id ORDER BY tier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prefix_hashes = ", ".join(
        f"bit_xor(xxhash64({seed}, tier, turns.id)) {preceding_window}"
        for seed in (1, 2)
    )
    key_expr = f"unhex(md5(concat_ws(':', {prefix_hashes})) || array_join(transform(turns, turn -> hex(turn.id)), '')) AS key"
    grouped = rows.groupBy("conv_id", "tier").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return grouped.selectExpr("conv_id", "tier", key_expr, "turns.words")


def _build_block_nodes(
    block_id: int, previous_key: bytes, tier_turns: int, rows: Mapping[str, list]
) -> pa.RecordBatch:
    """Build the partial nodes for a block of tiers, sorted by key and conversation, that follows `previous_key`."""
    keys, tree = rows["key"], Node()
    for row, key in enumerate(keys):
        tree.insert(key, row)
    _, *prefixes = tree.aligned_prefixes(ID_BYTES)
    levels = np.array([n_ids - 1 for n_ids, _ in prefixes])
    terminal_rows = [node_rows for _, node_rows in prefixes]

    # In key order, each subtree is a contiguous range of nodes, and its members are a contiguous range of rows.
    parents = np.full(len(levels), -1)
    stops = np.full(len(levels), len(levels))
    path = []
    for node, level in enumerate(levels.tolist()):
        while len(path) > level:
            stops[path.pop()] = node
        parents[node] = path[-1] if path else -1
        path.append(node)
    starts = np.arange(len(levels))
    row_bounds = np.cumsum([0, *map(len, terminal_rows)])
    row_starts = row_bounds[starts]
    row_stops = row_bounds[stops]

    def sum_ranges(
        values: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values, dtype=np.int64))
        return prefix_sums[stop] - prefix_sums[start]

    n_shared_nodes = common_prefix_length(previous_key, keys[0]) // ID_BYTES
    is_new_node = starts >= n_shared_nodes
    member_counts = row_stops - row_starts
    is_leaf = (stops == starts + 1).astype(np.int64)
    if previous_key and keys[0].startswith(previous_key):
        # The previous block already counted this node as a leaf.
        is_leaf[n_shared_nodes - 1] -= 1
    word_counts = [
        rows["words"][row][level - 1] if level else 0
        for row, level in zip(row_starts, levels, strict=True)
    ]
    min_conv_ids = np.minimum.reduceat(
        [*rows["conv_id"], 0], np.column_stack([row_starts, row_stops]).ravel()
    )[::2]
    merge_keys = np.full(len(levels) + 1, None)
    tiers = np.take(rows["tier"], row_starts)
    for node in (*range(n_shared_nodes), *path):
        merge_keys[node] = sha256(
            keys[row_starts[node]][: (levels[node] + 1) * ID_BYTES]
        ).digest()[:ID_BYTES]
    child_counts = np.bincount(
        parents[is_new_node & (levels > 0)], minlength=len(levels)
    )
    columns = {
        "block": np.full(len(levels), block_id),
        "tier": tiers,
        "depth": tiers * tier_turns + levels,
        "conv_id": min_conv_ids,
        "parent_conv_id": pa.array(min_conv_ids[parents], mask=levels == 0),
        "n_convs": member_counts,
        "n_children": child_counts
        + sum_ranges(rows["tail_children"], row_starts, row_bounds[1:]),
        "n_leaves": sum_ranges(is_leaf, starts, stops)
        + sum_ranges(rows["tail_leaves"], row_starts, row_stops),
        "saved_tokens": sum_ranges(
            (member_counts - is_new_node) * word_counts, starts, stops
        )
        + sum_ranges(rows["tail_saved"], row_starts, row_stops),
        "is_top": levels == 0,
        "is_opened_here": is_new_node,
        "seam": merge_keys[:-1],
        "parent_seam": merge_keys[parents],
        "ends": [
            (
                [rows["conv_id"][row] for row in node_rows]
                if node_rows and level < tier_turns
                else None
            )
            for node_rows, level in zip(terminal_rows, levels, strict=True)
        ],
    }
    return pa.record_batch(columns, _PARTIAL_NODE_SCHEMA)


def _build_partition_nodes(
    previous_keys: Mapping[int, bytes], tier_turns: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    previous_key = None
    for batch_index, rows in enumerate(
        batch.to_pydict() for batch in batches if len(batch)
    ):
        partition_id = rows["part"][0]
        yield _build_block_nodes(
            partition_id << 32 | batch_index,
            previous_key or previous_keys[partition_id],
            tier_turns,
            rows,
        )
        previous_key = rows["key"][-1]


def _merge_partial_nodes(tiers: DataFrame, tier_turns: int) -> DataFrame:
    """Return the partial nodes of `tiers`, with aggregates and smallest member ids merged across blocks."""
    partitioned = tiers.repartitionByRange("key", "conv_id").sortWithinPartitions(
        "key", "conv_id"
    )
    partitioned = checkpointed(
        with_small_arrow_batches(partitioned).withColumn("part", F.spark_partition_id())
    )
    # Collects only one bounded-length key per partition, comparable to the range partitioner's own bounds.
    last_keys = dict(sorted(partitioned.groupBy("part").agg(F.max("key")).collect()))
    previous_keys = dict(
        zip(last_keys, [b"", *map(bytes, last_keys.values())], strict=False)
    )
    block_nodes = partitioned.mapInArrow(
        partial(_build_partition_nodes, previous_keys, tier_turns),
        from_arrow_schema(_PARTIAL_NODE_SCHEMA),
    )
    partial_nodes = stage_as_parquet(block_nodes, "trie-parts")

    boundary_nodes = partial_nodes.where("seam IS NOT NULL")
    aggregates = F.struct(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    totals = boundary_nodes.groupBy("seam").agg(aggregates.alias("whole"))
    # Replicate the totals per block so that a node with many children does not become a hot join key.
    replicated_totals = stage_as_parquet(
        balanced_join(boundary_nodes.select("block", "seam"), totals, ["seam"]),
        "trie-seams",
    )
    parents = replicated_totals.selectExpr(
        "block", "seam AS parent_seam", "whole.conv_id AS whole_parent"
    )
    is_block_local = F.col("seam").isNull() & F.col("parent_seam").isNull()
    merged_nodes = (
        partial_nodes.where(~is_block_local)
        .join(replicated_totals, ["block", "seam"], "left")
        .join(parents, ["block", "parent_seam"], "left")
        .withColumns(
            {
                name: F.coalesce(f"whole.{name}", name)
                for name in ("conv_id", *_SUM_COLUMNS)
            }
        )
        .withColumn("parent_conv_id", F.coalesce("whole_parent", "parent_conv_id"))
    )
    return partial_nodes.where(is_block_local).union(
        merged_nodes.select(*partial_nodes.columns)
    )


def _with_tail_totals(tiers: DataFrame, tier_turns: int) -> DataFrame:
    """Add the totals from deeper tiers. Each tier root's aggregates are propagated via its smallest member id."""
    with_zero_tails = tiers.withColumns(dict.fromkeys(_TAIL_COLUMNS, F.lit(0)))
    if (deeper_tiers := with_zero_tails.where("tier > 0")).isEmpty():
        return with_zero_tails
    tier_roots = _merge_partial_nodes(deeper_tiers, tier_turns).where(
        "is_top AND is_opened_here"
    )
    next_tier_totals = tier_roots.selectExpr(
        "conv_id", "tier - 1 AS tier", *_SUM_COLUMNS
    )
    suffix_window = "OVER (PARTITION BY conv_id ORDER BY tier DESC)"
    return tiers.join(next_tier_totals, ["conv_id", "tier"], "left").selectExpr(
        *tiers.columns,
        "coalesce(n_children, 0) AS tail_children",
        f"coalesce(sum(n_leaves - 1) {suffix_window}, 0) AS tail_leaves",
        f"coalesce(sum(saved_tokens) {suffix_window}, 0) AS tail_saved",
    )


def build_prefix_trie(
    turns: DataFrame, empty_convs: DataFrame | None = None, tier_turns: int = TIER_TURNS
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix from `conv_id`, `turn`, `role` and `text` columns.

    The root has depth 0 and no text. `empty_convs` may list additional `conv_id` values; those with no rows in `turns`
    end at the root. Turns are ordered by `turn`, nulls first, with ties broken by turn id. A duplicate row counts as
    another turn. A null role or text is treated as empty, and rows with a null `conv_id` are ignored. Texts and
    conversations may have any length, and `tier_turns` does not affect the result. Other columns are ignored. If there
    are no conversations, the trie has no nodes, not even the root.
    """
    tiers = stage_as_parquet(
        _split_into_tiers(turns, empty_convs, tier_turns), "trie-tiers"
    )
    partial_nodes = _merge_partial_nodes(
        _with_tail_totals(tiers, tier_turns), tier_turns
    )
    nodes = partial_nodes.where("is_opened_here AND (tier = 0 OR NOT is_top)")
    return PrefixTrie(
        nodes.select("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS),
        partial_nodes.where("ends IS NOT NULL").selectExpr(
            "conv_id", "depth", "ends AS members"
        ),
    )
