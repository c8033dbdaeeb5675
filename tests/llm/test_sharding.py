import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from galeray.llm import queries, sql
from galeray.llm.sharding import shard_by_bytes, shard_by_size, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def test_edge_case_rows_round_trip_in_contiguous_gapless_shards(spark, tmp_path):
    docs_df = make_corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            *(
                (doc_id, make_random_text(doc_id, 40 * (doc_id % 30)))
                for doc_id in range(200)
            ),
        ],
    )
    write_shards(shard_by_bytes(docs_df, 3), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(stored_df.select("document.*")) == to_sorted_tuples(docs_df)

    rows = stored_df.orderBy("shard", "slot").collect()
    next_slot = Counter()
    shard_sizes = Counter()
    for row in rows:
        assert (row.slot, row.size) == (
            next_slot[row.shard],
            len((row.document.text or "").encode()) + 1,
        )
        next_slot[row.shard] += 1
        shard_sizes[row.shard] += row.size
    doc_ids = [row.document.doc_id for row in rows]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 3)
        <= max(row.size for row in rows)
        for shard in range(3)
    )


def reference_shard_assignments(sizes, num_shards):
    total_size = sum(sizes)
    offset = 0
    next_slot = Counter()
    for doc_id, size in enumerate(sizes):
        shard = int((offset + Fraction(size, 2)) / Fraction(total_size, num_shards))
        yield doc_id, size, shard, next_slot[shard]
        next_slot[shard] += 1
        offset += size


@pytest.mark.parametrize("longest", [10, 3_000_000])
def test_shard_boundaries_match_global_cumulative_sum(spark, longest):
    texts = [
        None,
        "",
        *(make_random_text(n, n * n % 97) for n in range(150)),
        "é" * longest,
        "last",
    ]
    actual_df = shard_by_bytes(make_corpus(spark, list(enumerate(texts))), 8).select(
        "document.doc_id", "size", "shard", "slot"
    )
    assert to_sorted_tuples(actual_df) == list(
        reference_shard_assignments(
            [len((text or "").encode()) + 1 for text in texts], 8
        )
    )


def test_shard_by_size_is_exact_beyond_a_petabyte(spark):
    sizes = [None, *(10**14 + n**3 for n in range(40)), -7, 0]
    actual_df = shard_by_size(
        make_corpus(spark, list(enumerate(sizes)), "doc_id long, n long"),
        9000,
        F.col("n"),
        ["doc_id"],
    )
    expected = reference_shard_assignments([max(size or 1, 1) for size in sizes], 9000)
    assert to_sorted_tuples(
        actual_df.select("document.doc_id", "size", "shard", "slot")
    ) == list(expected)


def test_skewed_key_is_split_evenly(spark):
    docs_df = make_corpus(spark, [(1, f"{i % 40:03}") for i in range(80)]).withColumn(
        "source", F.lit("hot")
    )
    assert to_sorted_tuples(
        shard_by_bytes(docs_df, 8, ["source"]).groupBy("shard").count()
    ) == [(shard, 10) for shard in range(8)]


def test_empty_input_produces_no_shards(spark):
    assert shard_by_bytes(make_corpus(spark, []), 8).isEmpty()


def test_query_matches_reference_sql_and_checksums(spark, sample):
    actual_df = queries.byte_balanced_shards(spark, sample)
    expected = run_sql(sample, sql.BYTE_BALANCED_SHARDS_SQL)
    assert_same_rows(actual_df.select(*expected.column_names), expected)
    checksums = [
        (doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in read_sample_rows(sample)
    ]
    assert to_sorted_tuples(
        actual_df, "doc_id", "text_crc32", "law", "grown_shard"
    ) == sorted(checksums)
