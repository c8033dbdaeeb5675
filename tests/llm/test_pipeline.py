from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from galeray.sources.workspace import stage_as_parquet
from tests.llm.corpora import (
    NESTED_ESCAPES,
    EDGE_CASE_ROWS,
    make_corpus,
    make_random_text,
)
from tests.llm.test_packing import encode_with_eos
from tests.support import make_df, to_sorted_tuples

BENCHMARK_ITEM = make_random_text(99, 30)

# Dummy password for testing; not a real credential.
TEXT_WITH_SECRET = f"{make_random_text(15, 80)} password=made-up-Value-123"
ROWS = [
    (10, make_random_text(10, 200)),
    (11, "1234 5678"),
    (12, make_random_text(10, 200)),
    (13, make_random_text(10, 190)),
    (14, f"{make_random_text(14, 80)} {BENCHMARK_ITEM}"),
    (15, TEXT_WITH_SECRET),
]


def write_data_folder(spark, folder, rows):
    make_corpus(spark, rows).withColumn("lang", F.lit("xx")).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    folder = write_data_folder(spark, tmp_path, [*ROWS, *EDGE_CASE_ROWS])
    docs_df = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    doc_ids_by_stage = {}
    for name, stage in filter_stages:
        docs_df = stage_as_parquet(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == source_df.dtypes
        doc_ids_by_stage[name] = [
            doc_id
            for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")
            if doc_id not in (-5, 1004, 1006)
        ]
    assert doc_ids_by_stage == {
        "language_id": [
            None,
            None,
            10,
            12,
            13,
            14,
            15,
            1005,
            1007,
            1007,
            1008,
            1009,
            1009,
        ],
        "near_dedup": [None, 10, 14, 15, 1005, 1007, 1009, 1009],
        "decontamination": [None, 10, 15, 1005, 1007, 1009, 1009],
        "secret_scan": [None, 10, 15, 1005, 1007, 1009, 1009],
    }
    assert (
        pack_stage(spark, docs_df, folder).filter("start = 0").count()
        == docs_df.count()
    )


def test_masking_preserves_long_line_with_benign_escapes(spark):
    rows = [(1, f"see {NESTED_ESCAPES}{' plain words' * 200_000}")]
    assert (
        to_sorted_tuples(
            corpus_pipeline.mask_secrets(spark, make_corpus(spark, rows), ""),
            "doc_id",
            "text",
        )
        == rows
    )


@pytest.mark.parametrize("rows", [ROWS, []])
def test_pipeline_packs_exactly_the_cleaned_documents(spark, tmp_path, rows):
    tokens_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows))
        .orderBy("start")
        .collect()
    ):
        tokens_by_doc[piece.doc_id] += memoryview(piece.token_ids).cast("I")
    cleaned_texts = (
        {
            10: make_random_text(10, 200),
            15: TEXT_WITH_SECRET.replace("made-up-Value-123", "[REDACTED]"),
        }
        if rows
        else {}
    )
    assert tokens_by_doc == {
        doc_id: encode_with_eos(text) for doc_id, text in cleaned_texts.items()
    }
