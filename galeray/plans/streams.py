"""Streaming jobs that backfill from their input's history and return the output table once caught up.

A directory of Parquet files is streamed in place. A single file cannot be split into micro-batches,
so it is copied to the landing zone in several deliveries. New input goes in
`<output_dir>/landing/<table>/<delivery>`. Rerunning a job with the same output folder does not replay
history and picks up any input added since the last run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeray.domain import OPEN_ENDED_PERIOD, STUDY_WINDOW, Period
from galeray.plans.ingest import load_generation_assets, register_assets
from galeray.plans.weather import Siting
from galeray.sources import files
from galeray.sources.grids import LAND, Grids, canonical_grid
from galeray.sources.output import OutputFolder
from galeray.sources.schemas import (
    FORECASTS,
    GENERATION_PAYLOADS,
    LAND_GRID,
    PRICE_PAYLOADS,
    Table,
)
from galeray.sources.tables import (
    resolve_table_path,
    nan_as_null,
    read_payloads,
    read_table,
)
from galeray.sources.workspace import checkpointed
from galeray.streaming import loads
from galeray.streaming.landing import LandingZone, read_file_stream

DELIVERIES = 3

# Long enough for a correction to arrive after its month has closed.
MAX_TICK_DELAY = "35 days"


def _run_stream_to_completion(
    output: OutputFolder,
    data_dir: str,
    table: Table,
    arrival_col: str,
    load_factory: Callable[..., loads.StreamingLoad],
    preprocess: Callable[[DataFrame], DataFrame] = nan_as_null,
) -> DataFrame:
    spark = output.spark
    path = resolve_table_path(output.spark, data_dir, table)
    landing = LandingZone(spark, f"{output.root}/landing/{table.name}", table.schema)
    if path.endswith(".parquet") and not files.is_file(spark, path):
        batch_bytes = files.size_in_bytes(spark, path) // DELIVERIES
        history_stream = read_file_stream(
            spark, path, spark.read.parquet(path).schema, batch_bytes
        )
        load = load_factory(
            table.conform(preprocess(history_stream)).union(landing.stream()),
            output=output,
        )
        load.catch_up()
    else:
        history_df = (read_payloads if "payload" in table.columns else read_table)(
            spark, data_dir, table
        )
        load = load_factory(landing.stream(), output=output)
        landing.backfill(
            table.conform(preprocess(history_df)), arrival_col, load, DELIVERIES
        )
    return load.read()


def stream_generation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load generation payloads as they arrive; a newer valid fetch replaces an older one."""
    load_factory = partial(
        loads.generation_load,
        assets=checkpointed(load_generation_assets(spark, data_dir)),
    )
    return _run_stream_to_completion(
        OutputFolder(spark, output_dir),
        data_dir,
        GENERATION_PAYLOADS,
        "fetched_at",
        load_factory,
    )


def stream_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = STUDY_WINDOW,
    max_delay: str | None = None,
) -> DataFrame:
    """Update monthly prices as payloads arrive, deduplicating ticks. By default there is no limit on lateness."""
    load_factory = partial(loads.price_load, period=period, max_delay=max_delay)
    return _run_stream_to_completion(
        OutputFolder(spark, output_dir),
        data_dir,
        PRICE_PAYLOADS,
        "fetched_at",
        load_factory,
    )


def stream_prices_bounded_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = OPEN_ENDED_PERIOD,
    max_delay: str = MAX_TICK_DELAY,
) -> DataFrame:
    """Stream prices with bounded state for long-running jobs: old ticks are evicted and very late ones dropped."""
    return stream_monthly_prices(
        spark, data_dir, output_dir, period=period, max_delay=max_delay
    )


def stream_asset_climate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each land asset's monthly weather as new grid time steps arrive.

    Cells are selected once from the stored grid and persisted in `asset_cells` for reuse on restart.
    """
    output = OutputFolder(spark, output_dir)
    grid_df = canonical_grid(read_table(spark, data_dir, LAND_GRID))
    if not output.has("asset_cells"):
        selection_df = Siting(
            register_assets(spark, data_dir), Grids(grid_df).stacked()
        ).selection
        output.write(
            "asset_cells", selection_df.filter(F.col("source_dataset") == LAND)
        )
    load_factory = partial(loads.weather_load, selection=output.read("asset_cells"))
    return _run_stream_to_completion(
        output, data_dir, LAND_GRID, "valid_time", load_factory, canonical_grid
    )


def stream_forecast_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model run's forecast error as its predictions arrive."""
    return _run_stream_to_completion(
        OutputFolder(spark, output_dir),
        data_dir,
        FORECASTS,
        "date",
        loads.forecast_error_load,
    )


QUERIES = (
    stream_generation,
    stream_monthly_prices,
    stream_prices_bounded_state,
    stream_asset_climate,
    stream_forecast_error,
)
