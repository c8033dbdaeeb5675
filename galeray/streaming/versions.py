"""An append-only, merge-on-read streaming sink that resolves each key to its highest version."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from galeray.operators.joins import balanced_join
from galeray.sources import files
from galeray.sources.tables import create_small_table

BATCHES_PER_SNAPSHOT = 100


@dataclass(frozen=True)
class VersionedTable:
    """A table with one subfolder per batch. For each key, the rows with the highest `version` supersede the rest.

    A batch writes only its own rows. The current rows are periodically compacted into a snapshot, and
    readers start from the latest one, so older subfolders can be expired. If several batches contain the
    same version of a key, the earliest batch takes precedence.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    version: str
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT

    def _folders(self, prefix: str) -> dict[int, str]:
        paths_by_name = {
            path.rpartition("/")[2]: path
            for path in files.list_committed_tables(self.spark, self.path)
        }
        return {
            int(name.removeprefix(f"{prefix}-")): path
            for name, path in paths_by_name.items()
            if name.startswith(prefix)
        }

    def _current(self) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("batch", LongType())])
        snapshots = self._folders("snapshot")
        last_snapshot_id = max(snapshots, default=-1)
        paths = [
            path
            for batch_id, path in self._folders("batch").items()
            if batch_id > last_snapshot_id
        ]
        paths += [snapshots[last_snapshot_id]] if snapshots else []
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_table(self.spark, [], schema)
        )
        latest_df = df.groupBy(*self.keys).agg(
            F.expr(f"-max(struct({self.version}, -batch AS rank)).rank AS batch")
        )
        return balanced_join(df, latest_df, [*self.keys, "batch"], "left_semi")

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch."""
        return self._current().select(*self.schema.names)

    def append(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, which must contain only one version per key. This operation is idempotent."""
        if not files.is_committed(
            self.spark, batch_path := f"{self.path}/batch-{batch_id}"
        ):
            updates_df.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(
                batch_path, mode="overwrite"
            )
        snapshot_path = f"{self.path}/snapshot-{batch_id}"
        if (batch_id + 1) % self.batches_per_snapshot == 0 and not files.is_committed(
            self.spark, snapshot_path
        ):
            self._current().write.parquet(snapshot_path, mode="overwrite")
