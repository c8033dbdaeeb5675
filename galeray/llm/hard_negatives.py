"""Mine hard negatives for training embedding models: rows with a different label that score close to a positive.

Each positive of an anchor defines a score range for its negatives, and these ranges overlap. Their upper bounds split
the scores into disjoint buckets (*slots*), so each score is processed once regardless of the number of ranges. Each task
keeps the top k rows per slot, and Spark merges the partial results. The top rows under a positive's upper bound come
from its own slot followed by all lower-scoring ones, so one cumulative merge from the lowest slot up covers every range.

Anchors are scored against rows in tiles of bounded size, hash-partitioned by id. No label or vector becomes a hot key,
nothing is broadcast, and tasks emit only their top-k pairs. All scores are exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeray.functions.arrays import configure_malloc, chunk_slices
from galeray.operators.joins import first_per_key
from galeray.session import choose_partition_count
from galeray.sources.workspace import stage_as_parquet

# Approximate tile size limits: vector components per side, and number of anchors.
TILE_COMPONENTS, TILE_ANCHORS = 4 << 20, 8_192

_SCORES_PER_BATCH = 1 << 20
_INT64_INFO = np.iinfo(np.int64)
_CANDIDATE_COLUMNS = ("anchor_id", "slot", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each anchor gets up to `positives` positives. Each positive gets up to `negatives` negatives that score between
    `lowest_percent` and `highest_percent` of its score. Vectors are quantised by multiplying by `scale` and rounding
    down, and a score is the inner product of two quantised vectors.
    """

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    scale: int = 256


DEFAULT_CONFIG = MiningConfig()


class _TileRows(NamedTuple):
    """The ids and labels of a tile's rows, sorted by id."""

    ids: np.ndarray
    labels: np.ndarray


def _to_vector_matrix(rows: pa.Table, dim: int) -> np.ndarray:
    vectors = np.zeros((len(rows), dim))
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    vectors[np.arange(dim) < lengths[:, None]] = pc.list_flatten(rows["vector"])
    return vectors


def _scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each anchor's exact inner products with all rows."""
    norms = np.linalg.norm(rows, axis=1)
    for batch in chunk_slices(len(anchors), _SCORES_PER_BATCH // len(rows)):
        for anchor, products in zip(
            anchors[batch], anchors[batch] @ rows.T, strict=True
        ):
            # Doubles represent integers exactly only up to 2 ** 53, so recompute large products with Python ints.
            inexact_indices = np.flatnonzero(
                norms >= 2.0**52 / max(np.linalg.norm(anchor), 1)
            )
            products[inexact_indices] = 0
            scores = products.astype(np.int64)
            for i in inexact_indices:
                exact_score = sum(
                    int(a) * int(b) for a, b in zip(anchor, rows[i], strict=True)
                )
                scores[i] = min(max(exact_score, _INT64_INFO.min), _INT64_INFO.max)
            yield scores


def _top_k(scores: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` highest-scoring candidates, breaking ties by position."""
    if len(candidates) <= k:
        return candidates
    candidate_scores = scores.take(candidates)
    cutoff = np.partition(candidate_scores, -k)[-k]
    return candidates.take(
        np.concatenate(
            [
                np.flatnonzero(candidate_scores > cutoff),
                np.flatnonzero(candidate_scores == cutoff)[:k],
            ]
        )[:k]
    )


def _pick_positives(
    mining: MiningConfig, anchor: dict, rows: _TileRows, scores: np.ndarray
) -> list[np.ndarray]:
    same_label_indices = np.flatnonzero(
        (rows.labels == anchor["label"]) & (rows.ids != anchor["vec_id"])
    )
    return [_top_k(scores, same_label_indices, mining.positives)]


def _pick_negatives(
    mining: MiningConfig, anchor: dict, rows: _TileRows, scores: np.ndarray
) -> list[np.ndarray]:
    """Return the top negatives per slot. Slot i spans from the i-th positive's upper bound down to the next one's."""
    positive_scores = [positive["score"] for positive in anchor["positives"]]
    lower_bound = min(
        -(-mining.lowest_percent * score // 100) for score in positive_scores
    )
    upper_bounds = [mining.highest_percent * score // 100 for score in positive_scores]
    eligible = np.flatnonzero(
        (scores >= lower_bound)
        & (scores <= upper_bounds[0])
        & (rows.labels != anchor["label"])
    )
    slots = (
        np.sum([scores.take(eligible) <= bound for bound in upper_bounds], axis=0) - 1
    )
    return [
        _top_k(scores, eligible[slots == slot], mining.negatives)
        for slot in range(len(upper_bounds))
    ]


def _select_tile_candidates(
    select_fn: Callable, anchors: pa.Table, rows: pa.Table
) -> pa.Table:
    """Score one tile and return the candidates that `select_fn` chooses for each anchor and slot."""
    configure_malloc()
    results = [np.zeros((len(_CANDIDATE_COLUMNS), 0), np.int64)]
    if len(anchors) and len(rows):
        rows = rows.sort_by("vec_id")
        tile_rows = _TileRows(rows["vec_id"].to_numpy(), rows["label"].to_numpy())
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (anchors, rows)
        )
        anchor_scores = _scores(
            _to_vector_matrix(anchors, dim), _to_vector_matrix(rows, dim)
        )
        for anchor, scores in zip(
            anchors.drop_columns("vector").to_pylist(), anchor_scores, strict=True
        ):
            by_slot = select_fn(anchor, tile_rows, scores)
            indices = np.concatenate(by_slot)
            slots = np.repeat(range(len(by_slot)), list(map(len, by_slot)))
            results.append(
                [
                    np.full(len(indices), anchor["vec_id"]),
                    slots,
                    tile_rows.ids[indices],
                    scores[indices],
                ]
            )
    return pa.table(list(np.concatenate(results, axis=1)), _CANDIDATE_COLUMNS)


@dataclass(frozen=True)
class _Tiling:
    """Hash-partitions rows into `blocks` and anchors into `strips`. A tile is one (block, strip) pair."""

    rows: DataFrame
    blocks: int
    strips: int

    def best_per_slot(
        self, anchors: DataFrame, select_fn: Callable, k: int
    ) -> DataFrame:
        """Return the top `k` rows across all tiles for each `anchor_id` and `slot`, as the sorted array `best`."""

        def assign_tiles(
            df: DataFrame,
            hash_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ) -> DataFrame:
            tile_exprs = (
                f"pmod(xxhash64(vec_id), {num_partitions}) AS {hash_col}",
                f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}",
            )
            return df.selectExpr("*", *tile_exprs)

        anchors_by_tile = assign_tiles(
            anchors, "strip", self.strips, "block", self.blocks
        ).groupBy("block", "strip")
        rows_by_tile = assign_tiles(
            self.rows, "block", self.blocks, "strip", self.strips
        ).groupBy("block", "strip")
        schema = ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
        candidates = anchors_by_tile.cogroup(rows_by_tile).applyInArrow(
            lambda anchors, rows: _select_tile_candidates(select_fn, anchors, rows),
            schema,
        )
        # Filtering on row_number lets Spark also apply the top-k limit before the shuffle.
        rank_expr = "row_number() OVER (PARTITION BY anchor_id, slot ORDER BY score DESC, vec_id) AS place"
        top_by_slot = (
            candidates.selectExpr("*", rank_expr)
            .filter(f"place <= {k}")
            .groupBy("anchor_id", "slot")
        )
        return top_by_slot.agg(
            F.expr("sort_array(collect_list(struct(place, vec_id, score))) AS best")
        )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows, quantise each embedding into an integer-valued `vector` and deduplicate by id."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    # Clamp components: anything larger either gives a score outside the long range or is multiplied by zero.
    limit = F.lit(2.0**64)
    scaled = F.transform(
        "embedding",
        lambda x: F.greatest(F.least(x.cast("double") * scale, limit), -limit),
    )
    vector = F.transform(scaled, lambda x: F.rint(x) - (F.rint(x) > x).cast("double"))
    columns = *(
        F.col(name).cast("long").alias(name) for name in ("vec_id", "label")
    ), vector.alias("vector")
    valid_rows = (
        embeddings.filter(is_finite)
        .select(*columns, is_anchor.eqNullSafe(True).alias("is_anchor"))
        .dropna()
    )
    return first_per_key(valid_rows, ["vec_id"], ["label", "vector", "is_anchor"])


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return triplets with `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score` and `negative_score`.

    `embeddings` must have integer `vec_id` and `label` columns and an `embedding` array. An anchor's positives are the
    top-scoring other rows with the same label. A positive's negatives are the top-scoring rows with a different label
    within its score range, bounds inclusive; a positive with a score below 0 has none. Rows are ranked by descending
    score, with ties broken by smallest id.

    Rows with a null id, label or vector, or with a null, infinite or NaN component, are dropped. Rows that share an id
    are deduplicated, keeping the first by label and vector. Vectors of different lengths are zero-padded, and scores
    are clamped to the long range. Other columns are ignored, and empty input returns no rows.
    """
    vectors = stage_as_parquet(
        _prepare_embeddings(embeddings, is_anchor, mining.scale), "embeddings"
    )
    num_rows, num_anchors, dim = vectors.selectExpr(
        "count(*)", "count_if(is_anchor)", "nvl(max(size(vector)), 0)"
    ).first()
    num_blocks = max(
        ceil(num_rows * dim / TILE_COMPONENTS),
        choose_partition_count(embeddings.sparkSession, num_rows),
    )
    num_strips = max(
        ceil(num_anchors * dim / TILE_COMPONENTS), ceil(num_anchors / TILE_ANCHORS), 1
    )
    tiling = _Tiling(vectors.drop("is_anchor"), num_blocks, num_strips)
    anchors = vectors.filter("is_anchor").drop("is_anchor")
    anchors = stage_as_parquet(anchors, "anchors")

    positives = tiling.best_per_slot(
        anchors, partial(_pick_positives, mining), mining.positives
    )
    anchors = stage_as_parquet(
        anchors.join(
            positives.selectExpr("anchor_id AS vec_id", "best AS positives"), "vec_id"
        ),
        "positives",
    )
    negatives_by_slot = (
        tiling.best_per_slot(
            anchors, partial(_pick_negatives, mining), mining.negatives
        )
        .groupBy("anchor_id")
        .agg(F.expr("map_from_entries(collect_list(struct(slot, best))) AS slots"))
    )

    # Prepend each slot's rows to the merged lower-scoring slots, producing one candidate list per positive.
    merged_slots = f"slice(coalesce(slots[slot], array()) || coalesce(get(lower, 0), array()), 1, {mining.negatives})"
    merge_lambda = f"(lower, slot) -> array_prepend(lower, {merged_slots})"
    candidate_lists = f"aggregate(sequence(size(positives) - 1L, 0), slice(map_values(slots), 1, 0), {merge_lambda})"
    meets_lower_bound = (
        f"100BD * negative.score >= {mining.lowest_percent}BD * positive.score"
    )
    return (
        anchors.selectExpr("vec_id AS anchor_id", "positives")
        .join(negatives_by_slot, "anchor_id")
        .selectExpr(
            "anchor_id",
            f"inline(arrays_zip(positives, {candidate_lists})) AS (positive, negatives)",
        )
        .selectExpr(
            "*",
            f"posexplode(filter(negatives, negative -> {meets_lower_bound})) AS (at, negative)",
        )
        .selectExpr(
            "anchor_id",
            "positive.vec_id AS positive_id",
            "at + 1 AS rank",
            "negative.vec_id AS negative_id",
            "positive.score AS positive_score",
            "negative.score AS negative_score",
        )
    )
