"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeray.operators.joins import balanced_join
from galeray.sources import files
from galeray.sources.workspace import new_scratch_path

# Materialized tables of up to this many uncompressed bytes are broadcast instead of shuffled.
BROADCAST_BYTES = 8 << 20

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size to `BATCH_BYTES` unless already configured, and return `docs` unchanged.

    With Spark's 64 MB default, each task and its Python worker hold several times that amount off-heap.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return docs


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, avoiding name collisions with other columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Return a null-safe join key for joining results back to documents. It distinguishes texts that share an id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table, broadcasting it when it is small enough to avoid shuffling `rows`.

    The lookup is materialized first to measure its size. Above `BROADCAST_BYTES`, this falls back
    to a skew-safe shuffle join that lets hot keys be split. Both strategies give the same result.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "lookup")
    lookup.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="none"
    )
    staged_lookup = spark.read.schema(lookup.schema).parquet(path)
    if files.size_in_bytes(spark, path) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(staged_lookup), list(keys), how)
    return balanced_join(rows, staged_lookup, keys, how)
