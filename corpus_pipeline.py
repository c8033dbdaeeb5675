"""Pipeline that turns a raw documents table into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns, regardless of name. Every stage processes full texts of any
length, treats null text as empty, and returns no rows for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from galeray.llm import decontamination, language, near_duplicates, secrets
from galeray.llm.corpus import read_corpus_table
from galeray.llm.queries import pack_for_training
from galeray.sources.workspace import stage_as_parquet


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages labelled in the corpus.

    This includes null and empty texts. Rows with a null `lang` are excluded from fitting but are
    still classified. Duplicate rows get the same result.
    """
    return language.filter_known_languages(docs, language.fit_language_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Identical rows collapse to one. Texts with no words are never clustered.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in the data directory.

    Each row is checked on its own text, even if its id is null or duplicated. Empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each plaintext or encoded secret with a redaction marker, keeping every document.

    Overlapping secrets share one marker. Rows without secrets are unchanged, including null and duplicate rows.
    """
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids.

    An empty text yields only the end token. Every row is packed, even if its id is null or duplicated.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
