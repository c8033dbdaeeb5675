"""Extract per-asset weather from gridded data."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeray.domain import ASSET_MONTH, STUDY_WINDOW, Period
from galeray.functions.calendar import month_start
from galeray.operators.cells import CELL_KEY, UNRESOLVED_NOTES
from galeray.operators.joins import balanced_join
from galeray.sources.grids import COORDINATES, GENERAL, VARIABLES

# Maps each weather column of the panel to a SQL expression over the grid variables.
MEASUREMENTS = {
    "temp_2m_k": "t2m",
    "temp_2m_c": "t2m - 273.15D",
    "precip_m": "tp",
    "precip_mm": "tp * 1000",
    "solar_radiation_j_m2": "ssrd",
    "wind_u10": "u10",
    "wind_v10": "v10",
    "wind_speed_10m": "sqrt(u10 * u10 + v10 * v10)",
}
SELECTED_CELL_KEY = ("source_dataset", "selected_grid_lat", "selected_grid_lon")
PROVENANCE_COLUMNS = (*SELECTED_CELL_KEY, "extraction_note")

ASSETS_PER_SALT = 500


def _merge_parts(unioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return unioned_df.groupBy(*keys).agg(
        *(F.expr(f"max({name}) AS {name}") for name in VARIABLES)
    )


def combine_grids(parts: Sequence[DataFrame]) -> DataFrame:
    """Merge canonical grid parts, split by variable, time or area, into a single grid."""
    return _merge_parts(reduce(DataFrame.unionByName, parts), list(COORDINATES))


def convert_to_model_units(grid_df: DataFrame) -> DataFrame:
    """Replace the grid variables with the panel's weather columns, and add the month start as `date`."""
    return grid_df.select(
        *(name for name in grid_df.columns if name not in VARIABLES),
        month_start("valid_time").alias("date"),
        *(F.expr(f"{expr} AS {name}") for name, expr in MEASUREMENTS.items()),
    )


def count_assets_per_cell(selection: DataFrame) -> DataFrame:
    """Return each selected cell with its asset count in `assets`."""
    return selection.groupBy(*SELECTED_CELL_KEY).agg(F.expr("count(*) AS assets"))


def _tile_hash(source: str, latitude: str, longitude: str) -> Column:
    return F.xxhash64(source, F.floor(latitude) % 360, F.floor(longitude) % 360).alias(
        "tile"
    )


def filter_to_selected_cells(
    grid_df: DataFrame, selection: DataFrame, period: Period = STUDY_WINDOW
) -> DataFrame:
    """Filter a batch or streaming grid to the selected cells and period, and add each cell's `assets` count."""
    end_exclusive = period.last_day + timedelta(days=1)
    in_period_df = grid_df.filter(
        f"valid_time >= TIMESTAMP_NTZ'{period.first_day}' AND valid_time < TIMESTAMP_NTZ'{end_exclusive}'"
    )
    # The number of one-degree tiles is bounded, so broadcast them to prune tiles without assets before the shuffle.
    tiles = F.broadcast(selection.select(_tile_hash(*SELECTED_CELL_KEY)).distinct())
    pruned_df = (
        in_period_df.select("*", _tile_hash(*CELL_KEY))
        .join(tiles, "tile", "left_semi")
        .drop("tile")
    )
    renamed_df = pruned_df.withColumnsRenamed(
        dict(zip(CELL_KEY, SELECTED_CELL_KEY, strict=True))
    )
    return balanced_join(
        renamed_df, count_assets_per_cell(selection), SELECTED_CELL_KEY
    )


def cell_weather(
    grid_df: DataFrame, selection: DataFrame, period: Period = STUDY_WINDOW
) -> DataFrame:
    """Return the weather for each selected cell and timestamp.

    Only the general grid is split into parts. Its unused cells are dropped before the parts are merged.
    """
    selected_df = filter_to_selected_cells(grid_df, selection, period)
    is_general = F.col("source_dataset") == GENERAL
    general_df = _merge_parts(
        selected_df.filter(is_general), [*SELECTED_CELL_KEY, "assets", "valid_time"]
    )
    return convert_to_model_units(
        selected_df.filter(~is_general).unionByName(general_df)
    )


def _mean_aggregates(columns: Sequence[str]) -> list[Column]:
    return [
        *(F.expr(f"avg({name}) AS {name}") for name in columns),
        F.expr("count(*) AS source_rows"),
    ]


def aggregate_cell_months(
    weather: DataFrame, columns: Sequence[str] = tuple(MEASUREMENTS)
) -> DataFrame:
    """Compute monthly means of `cell_weather` output once per cell, regardless of how many assets share it."""
    return weather.groupBy(*SELECTED_CELL_KEY, "date").agg(
        F.expr("max(assets) AS assets"), *_mean_aggregates(columns)
    )


def aggregate_asset_months(weather: DataFrame) -> DataFrame:
    """Compute monthly means of weather already stored per asset, keeping the provenance columns."""
    provenance_aggs = (F.expr(f"min({name}) AS {name}") for name in PROVENANCE_COLUMNS)
    return weather.groupBy(*ASSET_MONTH).agg(
        *_mean_aggregates(MEASUREMENTS), *provenance_aggs
    )


def expand_cells_to_assets(
    cell_df: DataFrame, selection: DataFrame, assets_per_salt: int = ASSETS_PER_SALT
) -> DataFrame:
    """Fan out each selected cell's rows to every asset in that cell.

    A cell with many assets turns few input rows into many output rows, and adaptive query execution
    cannot detect that skew in advance. The join key is therefore salted in proportion to the asset count.
    """
    num_salts = f"int(ceil(assets / {assets_per_salt}))"
    assets = balanced_join(
        selection, count_assets_per_cell(selection), SELECTED_CELL_KEY
    )
    assets = assets.withColumn(
        "salt", F.expr(f"pmod(hash(asset_id), {num_salts})")
    ).drop("assets")
    replicated_df = cell_df.withColumn(
        "salt", F.expr(f"explode(sequence(0, {num_salts} - 1))")
    ).drop("assets")
    return replicated_df.join(assets, [*SELECTED_CELL_KEY, "salt"]).drop("salt")


def summarize_extraction(selection: DataFrame, weather: DataFrame) -> DataFrame:
    """Count assets and weather rows per extraction note.

    `weather` holds the time steps of the selected cells and may contain duplicates.
    """
    cell_key = list(SELECTED_CELL_KEY)
    step_counts_df = weather.groupBy(*cell_key).agg(
        F.expr("count(DISTINCT valid_time) AS steps")
    )
    return (
        selection.groupBy(*PROVENANCE_COLUMNS)
        .agg(F.expr("count(*) AS assets"))
        .join(step_counts_df, cell_key, "left")
        .groupBy("extraction_note")
        .agg(
            F.expr("sum(assets) AS assets"),
            F.expr("sum(assets * nvl(steps, 0)) AS row_count"),
        )
        .withColumn("unresolved", F.col("extraction_note").isin(*UNRESOLVED_NOTES))
    )
