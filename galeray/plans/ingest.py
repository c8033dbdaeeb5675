"""Queries and jobs that ingest the asset register and the raw generation and price payloads."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeray.domain import STUDY_WINDOW, Period
from galeray.errors import InputError
from galeray.functions.calendar import to_utc_ntz
from galeray.functions.parsing import trim_whitespace
from galeray.operators import assets, generation, prices
from galeray.operators.joins import balanced_join
from galeray.operators.panel import sanitized
from galeray.session import run_concurrently
from galeray.sources import files
from galeray.sources.output import OutputFolder
from galeray.sources.schemas import (
    ASSET_REGISTER,
    GENERATION_MONTHLY,
    GENERATION_PAYLOADS,
    GENERATION_PROGRESS,
    PRICE_PAYLOADS,
    PRICES_MONTHLY,
)
from galeray.sources.tables import read_optional, read_payloads, read_table
from galeray.sources.workspace import checkpointed

REJECTED_TABLE = "rejected_payloads"
COMPLETED_ASSETS_TABLE = "generation_done_assets"
CHECKPOINT_FOLDER = "generation_checkpoint"


def register_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the asset register from Parquet or a spreadsheet CSV export and return one typed row per asset."""
    return assets.deduplicate_assets(read_table(spark, data_dir, ASSET_REGISTER))


def load_generation_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets eligible for generation estimates, with ownership as a fraction."""
    return assets.filter_generating_assets(register_assets(spark, data_dir))


def convert_percent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every percentage in the register to a fraction and flag unparseable values."""
    return assets.parse_percent_cells(read_table(spark, data_dir, ASSET_REGISTER))


def pending_assets(
    spark: SparkSession, data_dir: str, *, built_in: str | None = None
) -> DataFrame:
    """Return the assets that a restarted generation load still has to process.

    An asset is complete if it is in the checkpoint or `build_generation` recorded it in `built_in`.
    """
    completed_df = read_optional(spark, data_dir, GENERATION_PROGRESS).select(
        "asset_id"
    )
    if built_in and (output := OutputFolder(spark, built_in)).has(
        COMPLETED_ASSETS_TABLE
    ):
        completed_df = completed_df.union(
            output.read(COMPLETED_ASSETS_TABLE).select("asset_id")
        )
    pending_df = assets.get_pending_assets(
        load_generation_assets(spark, data_dir), completed_df
    )
    return pending_df.select(
        "asset_id", "technology", "latitude", "longitude", "capacity_mw"
    )


def load_validated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the raw generation payloads and assign each a validation status."""
    return generation.inspect_payloads(
        read_payloads(spark, data_dir, GENERATION_PAYLOADS)
    )


def check_generation_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status, output field and entry count of each fetch."""
    return (
        load_validated_payloads(spark, data_dir)
        .select("fetch_id", "status", "output_field", "entries")
        .distinct()
    )


def parse_generation_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per entry of every valid fetch, including superseded fetches."""
    fetches_df = generation.usable(
        load_validated_payloads(spark, data_dir)
    ).dropDuplicates(["fetch_id"])
    return generation.payload_entries(fetches_df).select(
        "fetch_id", "time_key", "asset_id", "year", "date", "mean_power"
    )


def load_generation_rows(
    spark: SparkSession, data_dir: str, period: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the same rows as `build_generation` without writing them."""
    fetches_df = generation.latest_fetches(load_validated_payloads(spark, data_dir))
    return generation.monthly_generation(
        fetches_df, load_generation_assets(spark, data_dir), period
    ).drop("year")


def build_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    period: Period = STUDY_WINDOW,
) -> DataFrame:
    """Write monthly generation per asset, using the latest valid fetch for each asset and year.

    Invalid payloads are written with a rejection reason; with `strict`, any rejection then fails the job.
    The completed assets are written last, so an asset is never marked complete before its rows exist.
    """
    output = OutputFolder(spark, output_dir)
    eligible_df = load_generation_assets(spark, data_dir)
    validated_df = checkpointed(load_validated_payloads(spark, data_dir))

    def write_rejected_payloads() -> None:
        rejected_df = output.write(REJECTED_TABLE, generation.rejected(validated_df))
        if strict and (
            first := rejected_df.select("fetch_id", "reason")
            .orderBy("fetch_id")
            .first()
        ):
            raise InputError(
                f"fetch {first.fetch_id} is unusable ({first.reason}); see {output.path(REJECTED_TABLE)}"
            )

    def write_generation() -> DataFrame:
        monthly_df = generation.monthly_generation(
            generation.latest_fetches(validated_df), eligible_df, period
        )
        written_df = output.write(GENERATION_MONTHLY.name, monthly_df.drop("year"))
        output.write(
            COMPLETED_ASSETS_TABLE,
            written_df.groupBy("asset_id").agg(F.expr("count(*) AS row_count")),
        )
        return written_df

    if strict:
        write_rejected_payloads()
        return write_generation()
    return run_concurrently(spark, [write_generation, write_rejected_payloads])[0]


def resume_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = STUDY_WINDOW,
    built_in: str | None = None,
) -> DataFrame:
    """Resume an interrupted generation load and write the merged table with each row's `origin`.

    Checkpointed assets are not reloaded. The updated checkpoint is kept in the output folder and
    consists of a copy of the input checkpoint plus one segment per run. Only committed segments are
    read, so each asset is loaded atomically and the next run can resume after an interruption.
    Assets that `build_generation` marked complete in `built_in` (default: the output folder) are
    imported with their rows, unless they are already in the checkpoint.
    """
    output = OutputFolder(spark, output_dir)
    checkpoint_dir = f"{output.root}/{CHECKPOINT_FOLDER}"
    columns = list(GENERATION_PROGRESS.columns)

    def read_segments(*paths: str) -> DataFrame:
        return spark.read.schema(GENERATION_PROGRESS.schema).parquet(*paths)

    def restore_checkpoint() -> DataFrame:
        if not files.is_committed(spark, f"{checkpoint_dir}/initial"):
            progress_df = read_optional(spark, data_dir, GENERATION_PROGRESS)
            progress_df.select(*columns).write.parquet(
                f"{checkpoint_dir}/initial", mode="overwrite"
            )
        if (build_output := OutputFolder(spark, built_in or output.root)).has(
            COMPLETED_ASSETS_TABLE
        ):
            missing_df = assets.get_pending_assets(
                build_output.read(COMPLETED_ASSETS_TABLE),
                read_segments(*files.list_committed_tables(spark, checkpoint_dir)),
            )
            imported_df = balanced_join(
                build_output.read(GENERATION_MONTHLY.name),
                missing_df,
                ["asset_id"],
                "left_semi",
            )
            imported_df.select(*columns).write.parquet(
                f"{checkpoint_dir}/built-{uuid.uuid4().hex}"
            )
        return read_segments(*files.list_committed_tables(spark, checkpoint_dir))

    completed_df, eligible_df, payloads_df = run_concurrently(
        spark,
        [
            restore_checkpoint,
            partial(load_generation_assets, spark, data_dir),
            partial(read_payloads, spark, data_dir, GENERATION_PAYLOADS),
        ],
    )
    # Parsing is the expensive step, so filter out the payloads of completed assets first.
    payloads_df = payloads_df.withColumn("asset_id", trim_whitespace("asset_id"))
    pending_df = balanced_join(
        payloads_df,
        assets.get_completed_assets(completed_df),
        ["asset_id"],
        "left_anti",
    )
    fetches_df = generation.latest_fetches(generation.inspect_payloads(pending_df))
    loaded_df = generation.monthly_generation(fetches_df, eligible_df, period)
    segment_path = f"{checkpoint_dir}/run-{uuid.uuid4().hex}"
    loaded_df.select(*columns).write.parquet(segment_path)

    restored_df = sanitized(completed_df, period).withColumn(
        "origin", F.lit("checkpoint")
    )
    return output.write(
        "generation_resumed",
        restored_df.union(
            read_segments(segment_path).withColumn("origin", F.lit("loaded"))
        ),
    )


def parse_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, parseable price ticks with their UTC time and first fetch ID."""
    ticks_df = prices.distinct_ticks(read_payloads(spark, data_dir, PRICE_PAYLOADS))
    return ticks_df.select(
        to_utc_ntz("instant").alias("tick_time"), "price", "first_fetch_id"
    )


def load_price_rows(
    spark: SparkSession, data_dir: str, period: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the same rows as `build_monthly_prices` without writing them."""
    payloads_df = read_payloads(spark, data_dir, PRICE_PAYLOADS)
    monthly_df = checkpointed(
        prices.monthly_prices(
            prices.in_period(prices.distinct_ticks(payloads_df), period)
        )
    )
    # Any parsed price implies the field names were recognized, so validate them only if the result is empty.
    if monthly_df.isEmpty():
        prices.require_known_fields(payloads_df)
    return monthly_df


def build_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = STUDY_WINDOW,
) -> DataFrame:
    """Write the mean power price per month. Fails if none of the feed's field names are recognized."""
    return OutputFolder(spark, output_dir).write(
        PRICES_MONTHLY.name, load_price_rows(spark, data_dir, period)
    )


QUERIES = (
    register_assets,
    load_generation_assets,
    convert_percent_columns,
    pending_assets,
    check_generation_payloads,
    parse_generation_payloads,
    build_generation,
    resume_generation,
    parse_price_ticks,
    build_monthly_prices,
)
