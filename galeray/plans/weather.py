"""Queries and jobs that match assets to the weather grids."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from galeray.domain import STUDY_WINDOW, Period
from galeray.operators import cells, climate
from galeray.operators.climate import MEASUREMENTS, PROVENANCE_COLUMNS
from galeray.plans.ingest import register_assets
from galeray.session import run_concurrently
from galeray.sources.grids import Grids, canonical_grid, read_grids
from galeray.sources.output import OutputFolder
from galeray.sources.schemas import CLIMATE_MONTHLY, GENERAL_GRID_PARTS, LAND_GRID
from galeray.sources.tables import read_table, read_tables
from galeray.sources.workspace import checkpointed, stage_as_parquet

NOTES_TABLE = "extraction_notes"
UNRESOLVED_TABLE = "unresolved_assets"


@dataclass
class Siting:
    """Shared inputs of the weather steps: assets, the unioned grids and the asset-to-cell mapping."""

    assets: DataFrame
    grid_rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Siting":
        assets_df, grids = run_concurrently(
            spark,
            (
                partial(reader, spark, data_dir)
                for reader in (register_assets, read_grids)
            ),
        )
        return cls(assets_df, grids.stacked())

    @cached_property
    def selection(self) -> DataFrame:
        """The grid cell selected for each asset, computed in a single scan of the grids."""
        return stage_as_parquet(
            cells.select_cells(
                self.assets, checkpointed(cells.get_grid_cells(self.grid_rows))
            ),
            "cells",
        )

    def cell_weather(self, period: Period = STUDY_WINDOW) -> DataFrame:
        return climate.cell_weather(self.grid_rows, self.selection, period)

    @property
    def unresolved(self) -> DataFrame:
        return cells.find_unresolved_assets(self.selection, self.assets)


def standardize_land_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the land grid with canonical column names and in modelling units."""
    grid_df = climate.convert_to_model_units(
        canonical_grid(read_table(spark, data_dir, LAND_GRID))
    )
    return OutputFolder(spark, output_dir).write("land_grid_standardized", grid_df)


def combine_general_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the general grid's instantaneous and accumulated variable files on their coordinates."""
    return climate.combine_grids(
        [
            canonical_grid(part_df)
            for part_df in read_tables(spark, data_dir, *GENERAL_GRID_PARTS)
        ]
    )


def grid_cell_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cells of each grid have data, and for how many time steps."""
    grids = read_grids(spark, data_dir)
    return cells.compute_cell_coverage(
        Grids(grids.land, [climate.combine_grids(grids.general_parts)]).stacked()
    )


def nearest_grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's grid and the nearest cell in it, whether or not that cell has data."""
    siting = Siting.read(spark, data_dir)
    return cells.find_nearest_cells(
        siting.assets, checkpointed(siting.grid_rows.select(*cells.CELL_KEY).distinct())
    )


def nearest_valid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell selected for each asset after the coastal fallback, with its extraction note."""
    return Siting.read(spark, data_dir).selection


def build_asset_climate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = STUDY_WINDOW
) -> DataFrame:
    """Write each asset's weather time series, the row counts per extraction note and the unresolved assets."""
    output = OutputFolder(spark, output_dir)
    siting = Siting.read(spark, data_dir)
    cell_weather_df = stage_as_parquet(siting.cell_weather(period), "weather")
    asset_weather_df = climate.expand_cells_to_assets(cell_weather_df, siting.selection)
    tables = {
        CLIMATE_MONTHLY.name: asset_weather_df.selectExpr(*CLIMATE_MONTHLY.columns),
        NOTES_TABLE: climate.summarize_extraction(siting.selection, cell_weather_df),
        UNRESOLVED_TABLE: siting.unresolved,
    }
    return output.write_all(tables)[CLIMATE_MONTHLY.name]


def monthly_asset_climate(
    spark: SparkSession, data_dir: str, *, period: Period = STUDY_WINDOW
) -> DataFrame:
    """Return each asset's weather averaged to one row per month."""
    siting = Siting.read(spark, data_dir)
    asset_weather_df = climate.expand_cells_to_assets(
        climate.aggregate_cell_months(siting.cell_weather(period)), siting.selection
    )
    return asset_weather_df.selectExpr(
        "asset_id", "date", *MEASUREMENTS, *PROVENANCE_COLUMNS, "source_rows"
    )


def extraction_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count assets and weather rows per extraction note, and write the assets that have no weather data."""
    siting = Siting.read(spark, data_dir)
    OutputFolder(spark, output_dir).write(UNRESOLVED_TABLE, siting.unresolved)
    return climate.summarize_extraction(
        siting.selection,
        climate.filter_to_selected_cells(siting.grid_rows, siting.selection),
    )


QUERIES = (
    standardize_land_grid,
    combine_general_grid,
    grid_cell_validity,
    nearest_grid_cell,
    nearest_valid_cell,
    build_asset_climate,
    monthly_asset_climate,
    extraction_audit,
)
