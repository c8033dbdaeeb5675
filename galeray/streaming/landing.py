"""Landing zone for streaming input, with backfill from historical data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galeray.sources import files
from galeray.streaming.loads import StreamingLoad

MAX_BYTES_PER_BATCH = 64 * 1024**3


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, batch_bytes: int
) -> DataFrame:
    """Stream Parquet files in micro-batches of about `batch_bytes`, capped at `MAX_BYTES_PER_BATCH`."""
    bytes_per_trigger = min(max(batch_bytes, 1), MAX_BYTES_PER_BATCH)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(path)
    )


@dataclass(frozen=True)
class LandingZone:
    """A folder of Parquet files with a declared schema and one subfolder per delivery."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def stream(self, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH) -> DataFrame:
        """Read the deliveries as a stream of size-limited micro-batches."""
        return read_file_stream(
            self.spark, f"{self.folder}/*", self.schema, max_bytes_per_batch
        )

    def deliver(self, name: str, df: DataFrame) -> bool:
        """Write `df` as the named delivery unless it is already committed. Return whether it was written."""
        path = f"{self.folder}/{name}"
        if files.is_committed(self.spark, path):
            return False
        df.write.parquet(path, mode="overwrite")
        return True

    def backfill(
        self,
        history_df: DataFrame,
        arrival_col: str,
        load: StreamingLoad,
        num_deliveries: int,
    ) -> None:
        """Backfill a stream with historical data, so that live deliveries can resume from the same checkpoint.

        The history is split into equal time ranges of `arrival_col`, and the stream catches up after
        each one, so its micro-batches and any watermark approximate those of a live run.
        """
        arrival_day = F.unix_date(F.to_date(arrival_col))
        min_day, max_day = (
            bound or 0
            for bound in history_df.select(
                F.min(arrival_day), F.max(arrival_day)
            ).first()
        )
        bucket = F.floor(
            (F.coalesce(arrival_day, F.lit(min_day)) - min_day)
            * num_deliveries
            / (max_day - min_day + 1)
        )
        for index in range(num_deliveries):
            is_new = self.deliver(
                f"history-{index + 1}-of-{num_deliveries}",
                history_df.filter(bucket == index),
            )
            if is_new or index == num_deliveries - 1:
                load.catch_up()
