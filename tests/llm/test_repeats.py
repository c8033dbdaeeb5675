import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galeray.llm import queries
from galeray.llm.repeats import remove_repeated_passages
from galeray.llm.suffix_sort import PrefixHashes, sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_random_text,
    read_sample_rows,
)
from tests.support import get_final_plan, to_sorted_tuples


def brute_force_deduplicate(rows, min_length):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - min_length + 1):
            first_seen_rank.setdefault(data[start : start + min_length], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs, strict=True):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_seen_rank[data[start : start + min_length]] < rank:
                duplicate_mask[start : start + min_length] = b"x" * min_length
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def make_rows_with_repeats():
    rng = random.Random(3)
    passage = make_random_text(20, 60)
    digits = "".join(rng.choices("0123456789", k=100))
    texts = [
        *(
            f"{make_random_text(100 + n, n % 5)} {passage[rng.randrange(90) : rng.randrange(99, 400)]} {n}"
            for n in range(60)
        ),
        *(
            f"<{digits[:49]}>",
            f"[{digits[:49]}]",
            f"({digits[50:]})",
            f"#{digits[50:]}#",
            digits[50:75],
            digits[75:],
        ),
        *(
            "".join(rng.choices("ab", weights=[30, 1], k=rng.randrange(300)))
            for _ in range(30)
        ),
        *("xyz" * count for count in (16, 17, 40, 40)),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (2000, make_random_text(1005, 30_000)[60_000:140_000]),
    ]


@pytest.mark.parametrize(("length", "hot_count"), [(50, 16_384), (50, 5), (9, 40)])
def test_removes_exactly_the_substrings_seen_in_earlier_documents(
    spark, length, hot_count
):
    rows = make_rows_with_repeats()
    result_df = remove_repeated_passages(
        make_corpus(spark, rows), length, hot_count=hot_count
    )
    assert to_sorted_tuples(result_df) == sort_rows(
        brute_force_deduplicate(rows, length)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, make_random_text(1, 40)), (2, make_random_text(2, 40))]],
)
def test_corpus_without_repeats_is_unchanged(spark, rows):
    assert to_sorted_tuples(remove_repeated_passages(make_corpus(spark, rows))) == list(
        brute_force_deduplicate(rows, 50)
    )


@pytest.mark.parametrize(
    "rows",
    [make_rows_with_repeats(), [(1, None), (2, make_random_text(2, 40))]],
    ids=["planted", "without repeats"],
)
def test_multi_stage_shuffle_matches_brute_force(spark, rows):
    result_df = remove_repeated_passages(
        make_corpus(spark, rows), hot_count=40, fan_out=3
    )
    assert to_sorted_tuples(result_df) == sort_rows(brute_force_deduplicate(rows, 50))
    assert "hashpartitioning(stop" in get_final_plan(result_df)


def test_query_matches_brute_force_and_scans_sample_once(spark, sample):
    rows = read_sample_rows(sample)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (_, text), (doc_id, spans, deduplicated) in zip(
            rows, brute_force_deduplicate(rows, 50), strict=True
        )
    ]
    result_df = queries.repeated_passages(spark, sample)
    assert to_sorted_tuples(result_df) == sorted(expected)
    assert get_final_plan(result_df).count("FileScan") == 1


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 200]), min_size=12, max_size=200),
    st.sampled_from([None, 1]),
)
def test_suffix_sort_is_exact_despite_hash_collisions(values, hash_base):
    data = np.array(values, np.uint8)
    suffixes = np.arange(len(values) - 11)
    order, lcp = sort_suffixes(data, suffixes, suffixes % 2, 12, hash_base)
    sort_keys = [(start % 2, values[start : start + 12]) for start in order]
    assert sorted(order) == list(suffixes)
    assert sort_keys == sorted(sort_keys)
    assert list(lcp[1:] == 12) == [
        a == b for a, b in zip(sort_keys, sort_keys[1:], strict=False)
    ]


def test_binary_search_finds_longest_common_extensions():
    hashes = PrefixHashes(np.frombuffer(b"abcabcabxabcabcabc", np.uint8), 1_000_003)
    assert list(
        hashes.common_extensions(np.array([0, 0, 0, 1]), np.array([3, 9, 1, 7]), 7)
    ) == [5, 7, 0, 1]
