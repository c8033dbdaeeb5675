import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from galeray.llm import queries, sql
from galeray.llm.components import connected_components
from galeray.llm.minhash import (
    InvertedIndex,
    MinHashConfig,
    compute_shingle_sets,
    compute_signatures,
)
from galeray.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_random_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    make_df,
    run_sql,
    to_sorted_tuples,
)


def get_shingles(text):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_duplicates(rows):
    shingle_sets, groups = [get_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        member_ids = (
            other_id
            for (other_id, _), other_group in zip(rows, groups, strict=True)
            if other_group == group and other_id is not None
        )
        min_id = min(member_ids, default=None)
        yield doc_id, len(shingles), min_id, doc_id == min_id


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows():
    rng = random.Random(4)
    words = make_random_text(10, 400).split()
    texts = [
        # A transitive chain in which only adjacent texts are near-duplicates.
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
        # A large cluster of variants, some just below the similarity threshold to all the others.
        *(
            apply_random_edits(make_random_text(11, 100), rng, rng.choice([1, 2, 3]))
            for _ in range(150)
        ),
        # Texts that share a long prefix but stay below the threshold.
        *(
            f"{make_random_text(12, 60)} {make_random_text(100 + i, 14)}"
            for i in range(40)
        ),
        # One pair exactly at the Jaccard threshold and one just below it.
        *(make_random_text(13, 4 + count) for count in (30, 40)),
        *(make_random_text(14, 4 + count) for count in (29, 39)),
        *("Short TEXT", "short\ttext\n", "short text too", "É", "é"),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("block_texts", [400, 6])
def test_groups_match_brute_force_for_any_block_size(spark, block_texts):
    rows = make_near_duplicate_rows()
    result_df = near_duplicate_groups(make_corpus(spark, rows), block_texts=block_texts)
    assert to_sorted_tuples(result_df) == sort_rows(brute_force_duplicates(rows))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    docs_df = make_corpus(
        spark,
        [*EDGE_CASE_ROWS, (7, make_random_text(7, 90)), (7, make_random_text(7, 91))],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.simpleString() == docs_df.schema.simpleString()
    rows = to_sorted_tuples(deduplicated_df)
    assert set(rows) <= set(to_sorted_tuples(docs_df))
    assert [row[0] for row in rows] == [
        None,
        None,
        -5,
        7,
        1001,
        1002,
        1003,
        1004,
        1005,
        1006,
        1007,
        1009,
        1009,
    ]


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    assert_same_rows(
        queries.near_duplicate_components(spark, folder),
        run_sql(folder, sql.NEAR_DUPLICATE_COMPONENTS_SQL),
    )


def test_minhash_collisions_at_threshold_follow_binomial_distribution():
    texts = pa.array(
        [make_random_text(seed, 4 + count) for seed in range(2000) for count in (9, 12)]
    )
    signatures = compute_signatures(list(compute_shingle_sets(texts, 5)), 64)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(48, abs=0.3)
    assert collisions.var() == pytest.approx(12, rel=0.15)
    assert collisions.min() >= MinHashConfig().min_collisions


def test_prefix_filter_and_skip_merge_match_set_intersection():
    rng = random.Random(1)
    keys = [sorted(rng.sample(range(20), rng.randint(6, 14))) for _ in range(40)]
    index = InvertedIndex(pa.array(keys))
    for probe, probe_keys in enumerate(keys):
        expected = [
            candidate
            for candidate in range(probe)
            if candidate % 7 and len(set(probe_keys) & set(keys[candidate])) >= 6
        ]
        assert sorted(index.matches(probe, np.arange(40) % 7 > 0, 6)) == expected


def test_finds_connected_components_across_partitions(spark):
    nodes = random.Random(2).sample(range(1000), 60)
    chains = nodes[:45], nodes[45:]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    result_df = connected_components(
        make_df(
            spark, "a long, b long", [*edges, *edges, (1, None), (3, 3)]
        ).repartition(4),
        20,
    )
    assert to_sorted_tuples(result_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
