"""Streaming loads that incrementally update a stored table as input arrives.

Each load accepts a streaming DataFrame from any source and checkpoints to the output folder.
Every sink is idempotent, so a restart neither duplicates nor loses rows.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from galeray.domain import ASSET_MONTH, STUDY_WINDOW, WEATHER, Period
from galeray.operators import climate, generation, prices
from galeray.operators.evaluation import MODEL_STAGE_KEY, compute_error_metrics
from galeray.session import run_concurrently
from galeray.sources.grids import Grids, canonical_grid
from galeray.sources.output import OutputFolder
from galeray.sources.tables import nan_as_null, create_small_table
from galeray.sources.workspace import cached
from galeray.streaming.upsert import UpsertTable
from galeray.streaming.versions import BATCHES_PER_SNAPSHOT, VersionedTable

log = logging.getLogger(__name__)

# The running error table is hash-partitioned, and each micro-batch rewrites the shards it touches.
# Choose a count that keeps each shard below about 1 GB, and never change it for an existing table.
SHARDS = 8

# Keep state on executor disks instead of the heap, and upload only the changelog for each micro-batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingLoad:
    """A configured stream writer and a function that reads its target table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> StreamingQuery:
        """Process all input available since the last checkpoint, then stop."""
        query = self.writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        state_operators = (
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        if num_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ):
            log.warning(
                "dropped %d rows that arrived behind the watermark", num_dropped
            )
        return query

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that triggers every `interval` until it is stopped."""
        return self.writer.trigger(processingTime=interval).start()


def _checkpoint_path(output: OutputFolder, name: str) -> str:
    return f"{output.root}/checkpoints/{name}"


def _build_stream_writer(
    df: DataFrame,
    output_mode: str,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )


def _upsert_table(
    output: OutputFolder, name: str, template_df: DataFrame, **table_options: object
) -> UpsertTable:
    staging_path = f"{_checkpoint_path(output, name)}/staging"
    return UpsertTable(
        output.spark,
        output.path(name),
        staging_path,
        template_df.schema.toNullable(),
        **table_options,
    )


def _default_to_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless configured otherwise. Existing checkpoints keep their original provider."""
    for setting, value in ROCKSDB_STATE_SETTINGS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def generation_load(
    payloads: DataFrame,
    assets: DataFrame,
    output: OutputFolder,
    period: Period = STUDY_WINDOW,
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
) -> StreamingLoad:
    """Build the monthly generation load. A valid fetch with a higher id replaces its asset's entire requested year.

    The stream is stateless: the stored fetch ids determine the latest version. Each fetch therefore
    writes a marker row with a null `time_key`, which records its id even if it has no data in `period`.
    Invalid payloads are written to `rejected_deliveries` with the rejection reason.
    """

    def build_generation_rows(inspected_df: DataFrame) -> DataFrame:
        fetches_df = generation.latest_fetches(inspected_df)
        markers_df = fetches_df.filter("asset_id IS NOT NULL").select(
            "fetch_id", *generation.REQUEST
        )
        return generation.monthly_generation(fetches_df, assets, period).unionByName(
            markers_df, allowMissingColumns=True
        )

    name = "generation_current"
    inspected_df = generation.inspect_payloads(payloads)
    schema = build_generation_rows(inspected_df).schema.toNullable()
    table = VersionedTable(
        output.spark,
        f"{output.root}/{name}",
        schema,
        generation.REQUEST,
        "fetch_id",
        batches_per_snapshot,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_rejected() -> None:
            path = f"{output.path('rejected_deliveries')}/batch={batch_id}"
            generation.rejected(batch_df).write.parquet(path, mode="overwrite")

        with cached(batch_df):
            run_concurrently(
                output.spark,
                [
                    write_rejected,
                    lambda: table.append(build_generation_rows(batch_df), batch_id),
                ],
            )

    writer = _build_stream_writer(
        inspected_df, "append", _checkpoint_path(output, name), write_batch
    )
    return StreamingLoad(
        writer, lambda: table.read().filter("time_key IS NOT NULL").drop("year")
    )


def price_load(
    pages: DataFrame,
    output: OutputFolder,
    period: Period = STUDY_WINDOW,
    max_delay: str | None = None,
) -> StreamingLoad:
    """Build the monthly price load, deduplicating records that are delivered more than once.

    By default, every record's digest stays in the on-disk state store, so arbitrarily late ticks are
    counted. Setting `max_delay`, such as `"35 days"`, adds a watermark that bounds the state: ticks
    that far behind the newest one are evicted, and late arrivals that old are dropped.
    """
    _default_to_rocksdb_state(pages.sparkSession)
    ticks_df = prices.in_period(prices.readable_ticks(pages), period)
    if max_delay:
        ticks_df = ticks_df.withWatermark("instant", max_delay)
    name = "prices_current"
    monthly_df = prices.monthly_prices(
        ticks_df.dropDuplicates(["record_key", "instant"])
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # The table has only one row per month, so each micro-batch overwrites it in full.
        output.write(name, batch_df)

    def read_prices() -> DataFrame:
        return (
            output.read(name)
            if output.has(name)
            else create_small_table(output.spark, [], monthly_df.schema)
        )

    return StreamingLoad(
        _build_stream_writer(
            monthly_df, "complete", _checkpoint_path(output, name), write_batch
        ),
        read_prices,
    )


def weather_load(
    land_rows: DataFrame,
    selection: DataFrame,
    output: OutputFolder,
    period: Period = STUDY_WINDOW,
) -> StreamingLoad:
    """Build the monthly weather load for land assets, using the grid cells assigned in `selection`.

    State is keyed by selected cell and month rather than by asset. Only the cell-months updated in a
    micro-batch are expanded to assets.
    """
    _default_to_rocksdb_state(land_rows.sparkSession)
    selected_df = climate.filter_to_selected_cells(
        Grids(canonical_grid(land_rows)).stacked(), selection, period
    )
    cell_months_df = climate.aggregate_cell_months(
        climate.convert_to_model_units(selected_df), WEATHER
    )

    def expand_to_assets(df: DataFrame) -> DataFrame:
        return climate.expand_cells_to_assets(df, selection).select(
            *ASSET_MONTH, *WEATHER, "source_rows"
        )

    name = "climate_current"
    table = _upsert_table(
        output,
        name,
        expand_to_assets(cell_months_df),
        keys=ASSET_MONTH,
        partition="date",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.merge(expand_to_assets(batch_df), batch_id)

    return StreamingLoad(
        _build_stream_writer(
            cell_months_df, "update", _checkpoint_path(output, name), write_batch
        ),
        table.read,
    )


def forecast_error_load(
    forecasts: DataFrame, output: OutputFolder, shards: int = SHARDS
) -> StreamingLoad:
    """Build the load of running error metrics per scenario, model and stage. State is a few sums per group."""
    metrics_df = compute_error_metrics(
        nan_as_null(forecasts), measures=["mae", "rmse", "mean_bias"]
    )
    metrics_df = metrics_df.withColumn("shard", F.pmod(F.hash("scenario"), shards))
    name = "forecast_errors_current"
    table = _upsert_table(
        output, name, metrics_df, keys=MODEL_STAGE_KEY, partition="shard"
    )
    return StreamingLoad(
        _build_stream_writer(
            metrics_df, "update", _checkpoint_path(output, name), table.merge
        ),
        lambda: table.read().drop("shard"),
    )
