"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root holds the add-half smoothed distribution of all training tokens. Each pass over the corpus adds
one level: a context is a candidate if it reaches a minimum count, and is retained if its smoothed
next-token distribution diverges enough from that of its suffix. A token is scored using the longest
retained suffix of the preceding tokens. Each state stores the next tokens that reach a minimum count,
and backs off to its suffix to distribute the remaining probability mass over all other tokens.

Every level grows with the corpus, so it stays a DataFrame. Only the most frequent n-grams and Bloom
filters are broadcast; both reduce shuffle volume without affecting results. A text's other n-grams are
shuffled as serialized payloads (`galeray.llm.parcels`) to the tree partition that holds them, and only
their summed weights are passed downstream.

Texts are split on ASCII whitespace, with A-Z lower-cased, and terminated by an end token, which is also
the context of a text's first word. Tokens and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from math import ceil, log10
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeray.functions.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    configure_malloc,
    find_run_starts,
    count_unique,
)
from galeray.functions.memory import with_memory_release, returning_memory
from galeray.llm.batches import to_list_array, rebatch_by_text_size, hash_words
from galeray.llm.corpus import (
    document_key,
    select_id_and_text,
    with_small_arrow_batches,
    text_or_empty,
)
from galeray.llm.parcels import (
    FAN_OUT,
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    deserialize_payloads,
)
from galeray.sources.workspace import (
    StagingFunction,
    releasing_shuffles,
    scratch_tables,
    stage_as_parquet,
)

_END_TOKEN = 0

# A task flushes its counts to the shuffle once its buffer exceeds this many entries.
_MAX_BUFFERED_COUNTS = 1 << 19

# Bytes of text per batch. This bounds memory use, since each token has a key for every level.
_SLICE_BYTES = 1 << 19

# Training tokens per shuffle bucket when aggregating a level's counts.
BUCKET_TOKENS = 1 << 20

# N-grams are bucketed by context so they compress well, except for hot contexts that could fill this share of a bucket.
_HOT_SHARE = 0.25

# Approximate number of n-grams per tree partition during scoring.
PART_GRAMS = 1 << 19

# Maximum number of n-grams to broadcast (scored without a shuffle), and maximum Bloom filter size in 64-bit words.
HEAD_GRAMS, FILTER_WORDS = 500_000, 2 << 20

# At each of these offsets, six bits of the key select one bit to set in its Bloom filter word.
_BLOOM_SHIFTS = (46, 52, 58)

# Columns summed per text. `copies` counts duplicate rows with the same id and text.
_SUM_COLUMN_TYPES = {
    "copies": "long",
    "n_tokens": "long",
    "n_known": "long",
    "root": "double",
    "gain": "double",
}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for fitting a suffix tree.

    A context must occur at least `min_context_count` times; a next token is stored if it follows the context
    at least `min_count` times. Counts are smoothed by a `discount` and by `prior_weight` pseudo-counts from the
    suffix's distribution. A context is retained if its Kullback-Leibler divergence from its suffix is at least
    `min_divergence` and it improves training log-likelihood by at least `min_gain` nats per stored token.
    """

    max_depth: int = 4
    min_context_count: int = 20
    min_count: int = 4
    discount: float = 0.75
    prior_weight: float = 20.0
    min_divergence: float = 0.01
    min_gain: float = 2.0


DEFAULT_CONFIG = SuffixTreeConfig()


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree with contexts of up to `depth` tokens.

    `grams` holds each n-gram's `key`, its count `n`, and the weights each occurrence adds to a text's log10
    probability: `root` for a known token relative to an unknown one, and `gain` for its contributions as a
    transition and as a context. `root_mass` normalises the root distribution: (count + 0.5) / root_mass.
    """

    grams: DataFrame
    depth: int
    train_tokens: int
    root_mass: float


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes, prefixed with one end token, and the token count of each text."""
    configure_malloc()
    hashes, counts = hash_words(pc.ascii_lower(texts))
    return (
        np.insert(hashes.view(np.int64), lengths_to_offsets(counts), _END_TOKEN),
        counts + 1,
    )


def _combine_ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from their context keys (all but the last token) and suffix keys (all but the first)."""
    return splitmix64(
        contexts.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        + suffixes.view(np.uint64)
        + 1
    ).view(np.int64)


def _iter_ngram_keys(tokens: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """For each level up to `depth`, yield the key of the n-gram ending at each position, even if it spans texts."""
    yield (keys := tokens)
    for _ in range(depth):
        yield (keys := np.append(_END_TOKEN, _combine_ngram_keys(keys[:-1], keys[1:])))


def _build_bloom_filter(keys_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the `key` column. False positives are rare unless the filter is saturated."""
    bloom_filter = np.zeros(min(keys_df.count() // 3 + 1, FILTER_WORDS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    word_masks = (
        keys_df.groupBy(F.pmod("key", len(bloom_filter)).alias("word"))
        .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom_filter.take(keys - keys // len(bloom_filter) * len(bloom_filter))
    return (
        reduce(
            np.bitwise_and,
            (words >> (keys >> shift & 63) for shift in _BLOOM_SHIFTS),
            1,
        )
        > 0
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index and the total count for each distinct key, sorted by key."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return order[starts], np.add.reduceat(counts[order], starts)


def _buffer_columns(
    build_columns: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Apply `build_columns` to each tokenized batch and yield the resulting columns in buffered chunks."""
    buffer = []
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        buffer.append(np.stack(build_columns(*_tokenize(batch["text"]))))
        if sum(columns.shape[1] for columns in buffer) > _MAX_BUFFERED_COUNTS:
            columns, buffer = np.hstack(buffer), []
            yield columns
    if buffer:
        yield np.hstack(buffer)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, counts in _buffer_columns(
        lambda tokens, _: count_unique(tokens[1:]), batches
    ):
        unique_indices, sums = _sum_by_key(keys, counts)
        yield pa.record_batch({"key": keys[unique_indices], "n": sums})


def _candidate_ngrams(
    above: Broadcast, depth: int, tokens: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the context and suffix keys of each n-gram within a text, if both pass the previous level's Bloom filter."""
    *_, keys = _iter_ngram_keys(tokens, depth - 1)
    ends = (
        np.flatnonzero(
            (concat_ranges(1, lengths) >= depth)
            & _might_contain(above.value, ~keys[:-1])
        )
        + 1
    )
    ends = ends[_might_contain(above.value, keys[ends])]
    return keys[ends - 1], keys[ends]


def _hot_context_keys(contexts: np.ndarray) -> np.ndarray:
    """Return the Bloom filter keys that mark contexts as hot, i.e. too frequent for a single bucket."""
    return contexts ^ 1


def _count_pairs(above: Broadcast, route: ShuffleRouter, pairs: np.ndarray) -> pa.Table:
    """Count (context, suffix) pairs, ordered by context."""
    keys = _combine_ngram_keys(*pairs)
    order = np.argsort(pairs[0] & -(2**32) | keys & 2**32 - 1)
    starts = find_run_starts(keys[order])
    contexts, suffixes = pairs.take(unique_indices := order[starts], axis=1)
    bucket_ids = route.stops_of(
        np.where(
            _might_contain(above.value, _hot_context_keys(contexts)),
            keys[unique_indices],
            contexts,
        )
    )
    counts = np.diff(starts, append=len(keys)).astype(np.int32)
    return pa.table(
        {"stop": bucket_ids, "context": contexts, "suffix": suffixes, "n": counts}
    )


def _emit_pair_counts(
    above: Broadcast, depth: int, route: ShuffleRouter, batches: Batches
) -> Batches:
    candidates = _buffer_columns(partial(_candidate_ngrams, above, depth), batches)
    return route.post(map(partial(_count_pairs, above, route), candidates))


def _filter_frequent_ngrams(min_count: int, bucket: pa.Table) -> pa.Table:
    configure_malloc()
    records = deserialize_payloads(bucket["parcel"])
    contexts, suffixes, counts = (
        records[name].to_numpy() for name in ("context", "suffix", "n")
    )
    unique_indices, sums = _sum_by_key(
        keys := _combine_ngram_keys(contexts, suffixes), counts.astype(np.int64)
    )
    frequent = unique_indices[sums >= min_count]
    sums = sums[sums >= min_count]
    return pa.table(
        {
            "key": keys[frequent],
            "context": contexts[frequent],
            "suffix": suffixes[frequent],
            "n": sums,
        }
    )


def _build_next_level(
    texts: DataFrame,
    above: DataFrame,
    depth: int,
    route: ShuffleRouter,
    config: SuffixTreeConfig,
    stage: StagingFunction,
) -> DataFrame:
    """Return the frequent n-grams with `depth`-token contexts, with their `probability` and their suffix's (`inherited`)."""
    contexts_df = above.where(F.col("n") >= config.min_context_count)
    hot_contexts_df = contexts_df.where(F.col("n") >= _HOT_SHARE * BUCKET_TOKENS)
    # One Bloom filter holds three sets: all n-grams (key), contexts (~key) and hot contexts (key ^ 1).
    keys_df = (
        above.select("key")
        .union(contexts_df.selectExpr("~key"))
        .union(hot_contexts_df.selectExpr("key ^ 1"))
    )
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(keys_df)
    )
    payloads_df = texts.mapInArrow(
        with_memory_release(partial(_emit_pair_counts, bloom_broadcast, depth, route)),
        PAYLOAD_SCHEMA,
    )
    buckets = route.delivered(payloads_df).groupBy("stop")

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        with returning_memory():
            return _filter_frequent_ngrams(config.min_count, bucket)

    counts_df = buckets.applyInArrow(
        aggregate_bucket, "key long, context long, suffix long, n long"
    )
    # Materialise the small filtered result so the shuffle of all candidates is released before the joins.
    counts_df = stage(counts_df, "tree-counts")
    bloom_broadcast.destroy()
    smoothed_count = (
        F.col("n") - config.discount + config.prior_weight * F.col("inherited")
    )
    level_df = (
        counts_df.join(
            contexts_df.selectExpr(
                "key AS context", "n AS context_n", "suffix AS parent"
            ),
            "context",
        )
        .join(above.selectExpr("key AS suffix", "probability AS inherited"), "suffix")
        .withColumn(
            "probability", smoothed_count / (F.col("context_n") + config.prior_weight)
        )
    )
    return stage(level_df, "tree-level")


def _prune_contexts(
    level_df: DataFrame, children_df: DataFrame | None, config: SuffixTreeConfig
) -> DataFrame:
    """Keep the contexts that meet the divergence threshold or are the suffix of a retained context in `children_df`.

    `backoff` is the log10 ratio of the probability of a context's unstored tokens to their probability under its suffix.
    """
    states_df = level_df.groupBy("context", "parent", "context_n").agg(
        F.expr("count(*) AS listed"),
        F.expr("1 - sum(probability) AS rest"),
        F.expr("1 - sum(inherited) AS inherited_rest"),
        F.expr("sum(probability * ln(probability / inherited)) AS listed_divergence"),
    )
    threshold = F.greatest(
        F.lit(config.min_divergence),
        config.min_gain * F.col("listed") / F.col("context_n"),
    )
    is_retained = (
        F.expr("listed_divergence + rest * ln(rest / inherited_rest)") >= threshold
    )
    if children_df is not None:
        states_df = states_df.join(
            children_df.selectExpr("parent AS context", "true AS is_suffix").distinct(),
            "context",
            "left",
        )
        is_retained |= F.col("is_suffix")
    columns = (
        "context",
        "parent",
        "context_n",
        "log10(rest / inherited_rest) AS backoff",
    )
    return states_df.where(is_retained).selectExpr(*columns)


def _compute_ngram_weights(
    vocabulary_df: DataFrame,
    levels: list[DataFrame],
    config: SuffixTreeConfig,
    stage: StagingFunction,
) -> DataFrame:
    """Build `SuffixTree.grams`. The probability ratios of successive contexts telescope to the longest retained one.

    Every occurrence of a context adds its backoff weight, and its stored next tokens subtract it again.
    """
    weight_dfs = [
        vocabulary_df.selectExpr("key", "n", "log10(2 * n + 1) AS root", "0D AS gain")
    ]
    retained_df = None
    for level_df in reversed(levels):
        retained_df = stage(
            _prune_contexts(level_df, retained_df, config), "tree-contexts"
        )
        transitions_df = level_df.join(
            retained_df.select("context", "backoff"), "context"
        )
        weight_dfs.append(
            transitions_df.selectExpr(
                "key", "n", "0D", "log10(probability / inherited) - backoff"
            )
        )
        weight_dfs.append(
            retained_df.selectExpr("context", "context_n", "0D", "backoff")
        )
    sums = (F.sum(name).alias(name) for name in ("root", "gain"))
    return (
        reduce(DataFrame.union, weight_dfs)
        .groupBy("key")
        .agg(F.max("n").alias("n"), *sums)
    )


def fit_suffix_tree(
    docs: DataFrame, config: SuffixTreeConfig = DEFAULT_CONFIG
) -> SuffixTree:
    """Fit a tree on every row's full text. Null or empty texts count as one end token; rows are not deduplicated."""
    texts_df = select_id_and_text(with_small_arrow_batches(docs)).select("text")
    with releasing_shuffles(docs.sparkSession), scratch_tables(
        docs.sparkSession
    ) as stage:
        counts_df = texts_df.mapInArrow(
            with_memory_release(_count_tokens), "key long, n long"
        )
        vocabulary_df = stage(
            counts_df.groupBy("key").agg(F.sum("n").alias("n")), "vocabulary"
        )
        total_tokens, vocabulary_size = vocabulary_df.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        root_mass = total_tokens + 0.5 * (vocabulary_size + 1)

        level_df = vocabulary_df.withColumns(
            {"suffix": F.lit(_END_TOKEN), "probability": (F.col("n") + 0.5) / root_mass}
        )
        levels = []
        router = ShuffleRouter(ceil(total_tokens / BUCKET_TOKENS), FAN_OUT)
        while (
            len(levels) < config.max_depth
            and not level_df.where(F.col("n") >= config.min_context_count).isEmpty()
        ):
            level_df = _build_next_level(
                texts_df, level_df, len(levels) + 1, router, config, stage
            )
            levels.append(level_df)
        ngrams_df = stage_as_parquet(
            _compute_ngram_weights(vocabulary_df, levels, config, stage), "tree-grams"
        )
    return SuffixTree(ngrams_df, len(levels), total_tokens, root_mass)


def _index_ngrams(ngrams: pa.Table) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    return (
        pd.Index(ngrams["key"].to_numpy()),
        ngrams["root"].to_numpy(),
        ngrams["gain"].to_numpy(),
    )


def _collect_top_ngrams(
    ngrams_df: DataFrame,
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Collect `key`, `root` and `gain` for up to `HEAD_GRAMS` n-grams that are strictly more frequent than the rest."""
    histogram = ngrams_df.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    excluded_counts = histogram["n"].to_numpy()[
        histogram["count"].to_numpy().cumsum() > HEAD_GRAMS
    ]
    return _index_ngrams(
        ngrams_df.where(F.col("n") > int(excluded_counts.max(initial=0)))
        .drop("n")
        .toArrow()
    )


def _sum_weights_by_text(
    text_indices: np.ndarray, roots: np.ndarray, gains: np.ndarray, size: int
) -> dict[str, np.ndarray]:
    """Count the known tokens and sum the n-gram weights for each of `size` texts."""
    n_known, root, gain = (
        np.bincount(text_indices, values, size) for values in (roots > 0, roots, gains)
    )
    return {
        "n_known": n_known.astype(np.int64),
        "root": root.astype(np.float64),
        "gain": gain.astype(np.float64),
    }


def _build_lookup_requests(
    lookup_broadcast: Broadcast, depth: int, route: ShuffleRouter, batches: Batches
) -> Iterator[pa.Table]:
    """Yield a lookup request per text and tree partition, listing the `rare` n-grams the partition may contain.

    Each text also gets one request with no keys, which carries its partial sums from the broadcast n-grams.
    """
    bloom_filter, top_index, roots, gains = lookup_broadcast.value
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        tokens, lengths = _tokenize(batch["text"])
        max_depths, levels = concat_ranges(1, lengths), [
            keys[1:] for keys in _iter_ngram_keys(tokens, depth)
        ]
        is_candidate = np.column_stack(
            [
                (max_depths >= level) & _might_contain(bloom_filter, keys)
                for level, keys in enumerate(levels)
            ]
        )
        keys = np.column_stack(levels)[is_candidate]
        text_indices = np.arange(len(lengths)).repeat(lengths)[
            np.flatnonzero(is_candidate) // len(levels)
        ]
        positions = top_index.get_indexer(keys)
        is_rare = positions < 0
        matches = positions[positions >= 0]
        sums = {"copies": np.ones_like(lengths), "n_tokens": lengths}
        sums |= _sum_weights_by_text(
            text_indices[~is_rare], roots[matches], gains[matches], len(lengths)
        )
        partition_ids = route.stops_of(batch["document"].field("text_hash").to_numpy())
        empty_lists = to_list_array(keys[:0], np.zeros_like(lengths))
        yield pa.table(
            {
                "stop": partition_ids,
                "document": batch["document"],
                "rare": empty_lists,
                **sums,
            }
        )

        keys = keys[is_rare]
        request_ids = text_indices[is_rare] * route.stops + route.stops_of(keys)
        unique_request_ids, sizes = count_unique(request_ids)
        rare_keys = to_list_array(keys[np.argsort(request_ids, kind="stable")], sizes)
        document_indices, partition_ids = np.divmod(unique_request_ids, route.stops)
        zeros = {
            name: np.zeros(len(unique_request_ids), values.dtype)
            for name, values in sums.items()
        }
        documents = batch["document"].take(document_indices)
        yield pa.table(
            {
                "stop": partition_ids.astype(np.int32),
                "document": documents,
                "rare": rare_keys,
                **zeros,
            }
        )


def _partition_ngrams(route: ShuffleRouter, batches: Batches) -> Iterator[pa.Table]:
    for ngrams in batches:
        yield pa.table(ngrams).append_column(
            "stop", [route.stops_of(ngrams["key"].to_numpy())]
        )


def _handle_lookup_requests(batches: Batches) -> Batches:
    """Yield the sums for each request. Within a `stop`, the n-grams must come first; requests are streamed against them."""
    columns = (
        (batch["stop"].to_pylist(), batch["is_question"].to_pylist(), batch["parcel"])
        for batch in batches
    )
    rows = (
        row for batch_columns in columns for row in zip(*batch_columns, strict=True)
    )
    for _, partition_rows in groupby(rows, itemgetter(0)):
        index, roots, gains = pd.Index([], np.int64), np.zeros(0), np.zeros(0)
        for is_request, group in groupby(partition_rows, itemgetter(1)):
            payloads = map(itemgetter(2), group)
            if is_request:
                yield from (
                    _build_lookup_response(
                        deserialize_payloads([payload]), index, roots, gains
                    )
                    for payload in payloads
                )
            else:
                index, roots, gains = _index_ngrams(deserialize_payloads(payloads))


def _build_lookup_response(
    requests: pa.Table, index: pd.Index, roots: np.ndarray, gains: np.ndarray
) -> pa.RecordBatch:
    rare_keys = requests["rare"].combine_chunks()
    positions = index.get_indexer(rare_keys.flatten().to_numpy())
    request_indices = rare_keys.value_parent_indices().to_numpy()[positions >= 0]
    matches = positions[positions >= 0]
    matched_sums = _sum_weights_by_text(
        request_indices, roots[matches], gains[matches], len(rare_keys)
    )
    sums = {
        name: requests[name].to_numpy() + matched_sums.get(name, 0)
        for name in _SUM_COLUMN_TYPES
    }
    documents = requests["document"].combine_chunks()
    return pa.record_batch(
        {name: documents.field(name) for name in ("doc_id", "text_hash")} | sums
    )


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for every row.

    `score` is the log10 probability of the full text under the tree, and `base_score` under the root alone.
    A null or empty text counts as one end token. Rows are scored independently, even if they share an id.
    A tree fitted on an empty corpus scores every text as 0. Other columns are ignored, and an empty
    input returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    depth = tree.depth
    lookup_broadcast = sc.broadcast(
        (_build_bloom_filter(tree.grams), *_collect_top_ngrams(tree.grams))
    )
    router = ShuffleRouter(
        max(ceil(tree.grams.count() / PART_GRAMS), 2 * sc.defaultParallelism), FAN_OUT
    )
    texts_df = with_small_arrow_batches(docs).select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    requests_df = texts_df.mapInArrow(
        with_memory_release(
            lambda batches: router.post(
                _build_lookup_requests(lookup_broadcast, depth, router, batches)
            )
        ),
        PAYLOAD_SCHEMA,
    )
    ngram_payloads_df = tree.grams.drop("n").mapInArrow(
        with_memory_release(
            lambda batches: router.post(_partition_ngrams(router, batches))
        ),
        PAYLOAD_SCHEMA,
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (
            {"doc_id": "long", "text_hash": "long"} | _SUM_COLUMN_TYPES
        ).items()
    )
    totals_df = (
        router.delivered(ngram_payloads_df)
        .withColumn("is_question", F.lit(False))
        .union(router.delivered(requests_df).withColumn("is_question", F.lit(True)))
        .repartition("stop")
        .sortWithinPartitions("stop", "is_question")
        .mapInArrow(with_memory_release(_handle_lookup_requests), schema)
        .groupBy("doc_id", "text_hash")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES))
        .withColumn("document", F.struct("doc_id", "text_hash"))
    )
    base_score = (
        F.col("root") + F.col("n_tokens") * log10(0.5 / tree.root_mass)
    ) / F.col("copies")
    count_columns = (
        F.expr(f"{name} DIV copies AS {name}") for name in ("n_tokens", "n_known")
    )
    score_columns = base_score.alias("base_score"), (
        base_score + F.col("gain") / F.col("copies")
    ).alias("score")
    return (
        texts_df.select("document")
        .join(totals_df, "document")
        .select("doc_id", *count_columns, *score_columns)
    )
