import random
from math import floor, inf, isfinite, nan

import pytest
from pyspark.sql import functions as F

from galeray.llm import hard_negatives
from galeray.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.corpora import make_corpus
from tests.support import get_final_plan, to_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force_negatives(rows, config):
    """Yield hard negatives for anchors whose id is divisible by 10, scanning all scores for each score window."""
    valid_rows = sorted(
        (vec_id, label, [floor(config.scale * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and isfinite(x) for x in vector)
    )
    by_id = {vec_id: (label, vector) for vec_id, label, vector in reversed(valid_rows)}
    for anchor_id, (label, anchor) in by_id.items():
        dot_products = {
            other_id: sum(map(int.__mul__, anchor, vector))
            for other_id, (_, vector) in by_id.items()
        }
        scores = {
            other_id: min(max(product, -(2**63)), 2**63 - 1)
            for other_id, product in dot_products.items()
        }
        ranked_ids = sorted(
            by_id.keys() - {anchor_id},
            key=lambda other_id, scores=scores: (-scores[other_id], other_id),
        )
        positives = [
            other_id
            for other_id in ranked_ids
            if by_id[other_id][0] == label and anchor_id % 10 == 0
        ]
        for positive in positives[: config.positives]:
            low, high = (
                config.lowest_percent * scores[positive],
                config.highest_percent * scores[positive],
            )
            negatives = [
                other_id
                for other_id in ranked_ids
                if by_id[other_id][0] != label and low <= 100 * scores[other_id] <= high
            ]
            for rank, negative in enumerate(negatives[: config.negatives], start=1):
                yield anchor_id, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def make_edge_case_embeddings():
    """Return coarsely quantized vectors with many ties (a third are identical), plus invalid and edge-case rows."""
    rng = random.Random(4)
    vectors = (
        [rng.randint(-4, 4) / 4 for _ in range(3)] if i % 3 else [0.5, 0.25, 0.0]
        for i in range(300)
    )
    rows = [
        (vec_id, rng.randrange(3), vector)
        for vec_id, vector in enumerate(vectors, start=-50)
    ]
    invalid_rows = [
        (None, 1, [1.0]),
        (300, None, [1.0]),
        (310, 1, None),
        *((320, 1, [1.0, x]) for x in (None, nan, -inf)),
    ]
    edge_case_rows = [
        (330, 0, []),
        (340, 1, [0.3, 0.1, -0.7, 0.9]),
        (350, 7, [1.0]),
        (360, 8, [1.0]),
        (361, 8, [-1.0]),
    ]
    large_value_rows = [
        (370, 5, [0, 0, 0, 3e6 + 0.5, 1e30]),
        (371, 5, [0, 0, 0, 0, 1e30]),
        (372, 6, [0, 0, 0, 3e7 + 1 / 256]),
    ]
    return [
        *rows,
        *rows[:20],
        (0, 2, [9.0]),
        *invalid_rows,
        *edge_case_rows,
        *large_value_rows,
    ]


@pytest.mark.parametrize(
    ("mining", "tile_components"),
    [
        (MiningConfig(), 1 << 20),
        (MiningConfig(60, 3, lowest_percent=50, highest_percent=100, scale=4), 60),
    ],
)
def test_negatives_match_brute_force_for_every_score_window(
    spark, monkeypatch, mining, tile_components
):
    monkeypatch.setattr(hard_negatives, "TILE_COMPONENTS", tile_components)
    result_df = mine_hard_negatives(
        make_corpus(spark, make_edge_case_embeddings(), EMBEDDING_SCHEMA),
        F.col("vec_id") % 10 == 0,
        mining,
    )
    expected = sorted(brute_force_negatives(make_edge_case_embeddings(), mining))
    assert to_sorted_tuples(result_df) == expected and len(expected) > 1000
    assert (
        "Partial" in (plan := get_final_plan(result_df))
        and "Cartesian" not in plan
        and "NestedLoop" not in plan
    )


@pytest.mark.parametrize("rows", [[], [(10, 1, [1.0]), (11, 1, [1.0])]])
def test_empty_or_single_label_input_returns_no_negatives(spark, rows):
    assert mine_hard_negatives(
        make_corpus(spark, rows, EMBEDDING_SCHEMA), F.lit(True)
    ).isEmpty()
