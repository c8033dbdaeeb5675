"""A streaming sink that upserts rows by key into a plain Parquet table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galeray.operators.joins import balanced_join
from galeray.sources import files
from galeray.sources.tables import create_small_table
from galeray.sources.workspace import cached


@dataclass(frozen=True)
class UpsertTable:
    """A table partitioned by a low-cardinality column. A key must never move between partitions.

    A micro-batch rewrites only the affected partitions. Their new contents are first committed to
    `staging`, which should be inside the stream's checkpoint folder. If the stream stops during the
    partition overwrite, the replayed batch reuses the staged data and completes the overwrite.

    A batch's rows for a key replace all existing rows with that key.
    """

    spark: SparkSession
    path: str
    staging: str
    schema: StructType
    keys: Sequence[str]
    partition: str

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch."""
        if not files.exists(self.spark, self.path):
            return create_small_table(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. This operation is idempotent."""
        staged_path = f"{self.staging}/batch={batch_id}"
        with cached(updates_df):
            affected_partitions = [
                value
                for (value,) in updates_df.select(self.partition).distinct().collect()
            ]
            if not affected_partitions:
                return
            if not (
                files.is_committed(self.spark, self.staging)
                and files.exists(self.spark, staged_path)
            ):
                merged_df = self._merged(
                    self.read().filter(F.col(self.partition).isin(affected_partitions)),
                    updates_df,
                )
                writer = (
                    merged_df.hint("rebalance", self.partition)
                    .withColumn("batch", F.lit(batch_id))
                    .write
                )
                writer.option("partitionOverwriteMode", "static").parquet(
                    self.staging, "overwrite", "batch"
                )
        writer = self.spark.read.schema(self.schema).parquet(staged_path).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", self.partition
        )

    def _merged(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = balanced_join(
            existing_df,
            updates_df.select(*self.keys).distinct(),
            self.keys,
            "left_anti",
        )
        return unchanged_df.unionByName(updates_df)
