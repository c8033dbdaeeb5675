"""Match each asset to a weather grid cell.

Assets are only compared with nearby grid points: each axis is split into one-degree buckets,
so both the nearest-neighbour lookup and the coastal fallback use equi-joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeray.operators.assets import filter_with_coordinates
from galeray.operators.joins import balanced_join
from galeray.sources.grids import GENERAL, LAND, VARIABLES

CELL_KEY = ("source_dataset", "latitude", "longitude")
HAS_VALUE = f"coalesce({', '.join(VARIABLES)}) IS NOT NULL"

MAX_FALLBACK_STEPS = 4

# Notes recording how an asset's cell was selected. The fallback note is suffixed with the number of grid steps.
GENERAL_NOTE = "nearest_era5"
GENERAL_EMPTY_NOTE = "nearest_era5_all_nan"
LAND_NOTE = "nearest_era5_land"
FALLBACK_NOTE = "fallback_valid_cell_r"
LAND_EMPTY_NOTE = "all_candidate_cells_nan"
UNRESOLVED_NOTES = (GENERAL_EMPTY_NOTE, LAND_EMPTY_NOTE)


def get_grid_cells(grid_df: DataFrame) -> DataFrame:
    """Return one row per cell, marked valid if any variable is non-null at any time step."""
    return grid_df.groupBy(*CELL_KEY).agg(F.expr(f"bool_or({HAS_VALUE}) AS is_valid"))


def compute_cell_coverage(grid_df: DataFrame) -> DataFrame:
    """Count each cell's total and non-null time steps. Expects one row per cell and timestamp."""
    step_counts_df = grid_df.groupBy(*CELL_KEY).agg(
        F.expr("count(*) AS time_steps"),
        F.expr(f"count_if({HAS_VALUE}) AS usable_steps"),
    )
    return step_counts_df.withColumn("is_valid", F.expr("usable_steps > 0"))


def _degree_bucket(degrees: str) -> str:
    return f"floor(least(greatest({degrees}, -360), 360))"


def _build_axis_intervals(cells: DataFrame, axis: str, max_steps: int) -> DataFrame:
    """Build the intervals between adjacent points on an axis, with one row per overlapping bucket.

    The first and last intervals are open-ended. The window only covers the points of one axis,
    which number in the tens of thousands even for a global one-kilometre grid.
    """
    window_spec = "PARTITION BY source_dataset ORDER BY below"
    points = cells.selectExpr("source_dataset", f"{axis} AS below").distinct()
    points = points.selectExpr(
        "*",
        f"lead(below) OVER ({window_spec}) AS above",
        f"row_number() OVER ({window_spec}) AS position",
    )
    intervals = points.selectExpr(
        "*",
        f"""collect_list(struct(position, below AS point))
            OVER ({window_spec} ROWS BETWEEN {max_steps} PRECEDING AND {max_steps + 1} FOLLOWING) AS around""",
    )
    first_bucket = _degree_bucket("if(position = 1, -360, below)")
    last_bucket = _degree_bucket("nvl(above, 360)")
    return intervals.selectExpr(
        "*", f"explode(sequence({first_bucket}, {last_bucket})) AS band"
    )


def _snap_to_axis(
    sites: DataFrame,
    intervals: DataFrame,
    coord_col: str,
    suffix: str,
    tie_goes_up: bool,
) -> DataFrame:
    """Add the nearest axis point as `grid_<suffix>` and the surrounding points as `around_<suffix>`."""
    snaps_up = f"abs(above - {coord_col}) {'<=' if tie_goes_up else '<'} abs(below - {coord_col})"
    return (
        balanced_join(
            sites.selectExpr("*", f"{_degree_bucket(coord_col)} AS band"),
            intervals,
            ["source_dataset", "band"],
            "left",
        )
        .filter(
            f"(below IS NULL OR position = 1 OR below <= {coord_col}) AND (above IS NULL OR {coord_col} < above)"
        )
        .selectExpr(
            *sites.columns,
            f"if({snaps_up}, above, below) AS grid_{suffix}",
            f"""transform(around, other -> struct(
                    other.point AS near_{suffix},
                    abs(other.position - position - if({snaps_up}, 1, 0)) AS {suffix}_steps
                )) AS around_{suffix}""",
        )
    )


def _snap_to_grid(assets: DataFrame, cells: DataFrame, max_steps: int) -> DataFrame:
    routed_assets = filter_with_coordinates(assets).selectExpr(
        "asset_id",
        f"if(technology RLIKE '(?i)offshore', '{GENERAL}', '{LAND}') AS source_dataset",
        "latitude",
        "longitude",
    )
    # Safe to broadcast: one row per grid, so at most two rows.
    lon_conventions = cells.groupBy("source_dataset").agg(
        F.expr("max(longitude) > 180 AS counts_to_360")
    )
    sites = routed_assets.join(
        F.broadcast(lon_conventions), "source_dataset", "left"
    ).selectExpr(
        "asset_id",
        "source_dataset",
        "latitude",
        "if(longitude < 0 AND counts_to_360, pmod(longitude, 360), longitude) AS search_lon",
    )
    sites = _snap_to_axis(
        sites,
        _build_axis_intervals(cells, "latitude", max_steps),
        "latitude",
        "lat",
        tie_goes_up=True,
    )
    return _snap_to_axis(
        sites,
        _build_axis_intervals(cells, "longitude", max_steps),
        "search_lon",
        "lon",
        tie_goes_up=False,
    )


def find_nearest_cells(assets: DataFrame, cells: DataFrame) -> DataFrame:
    """Snap offshore assets to the nearest cell of the general grid, and all others to the land grid.

    Axes may be unevenly spaced. Ties resolve north and west, and sites outside the grid snap to its edge.
    """
    return _snap_to_grid(assets, cells, max_steps=0).drop("around_lat", "around_lon")


def select_cells(
    assets: DataFrame, cells: DataFrame, max_steps: int = MAX_FALLBACK_STEPS
) -> DataFrame:
    """Select a cell for each asset and record how it was chosen in `extraction_note`.

    Coastal assets often snap to a sea cell, where the land grid has no data. They fall back to the
    closest valid cell in the innermost square ring that has one, searching up to `max_steps` rings.
    Offshore assets, and assets with no valid cell in range, keep their nearest cell.
    """

    def with_validity(sites: DataFrame, lat_col: str, lon_col: str) -> DataFrame:
        valid_cells = (
            cells.filter("is_valid")
            .select(*CELL_KEY, "is_valid")
            .toDF("source_dataset", lat_col, lon_col, "is_valid")
        )
        return balanced_join(
            sites, valid_cells, ["source_dataset", lat_col, lon_col], "left"
        )

    search_radius = f"if(is_valid OR source_dataset = '{GENERAL}', 0, {max_steps})"
    candidates = (
        with_validity(_snap_to_grid(assets, cells, max_steps), "grid_lat", "grid_lon")
        .selectExpr(
            "*",
            f"inline_outer(filter(around_lat, near -> near.lat_steps <= {search_radius}))",
        )
        .selectExpr(
            "*",
            f"inline_outer(filter(around_lon, near -> near.lon_steps <= {search_radius}))",
        )
        .selectExpr(
            "asset_id",
            "source_dataset",
            "near_lat",
            "near_lon",
            "greatest(lat_steps, lon_steps) AS ring",
            "sqrt(pow(near_lat - latitude, 2) + pow(near_lon - search_lon, 2)) AS distance",
        )
    )
    sort_key = "struct(is_valid IS NULL AS is_empty, ring, distance, -near_lat AS southward, near_lon, near_lat)"
    return (
        with_validity(candidates, "near_lat", "near_lon")
        .filter("is_valid OR nvl(ring, 0) = 0")
        .groupBy("asset_id", "source_dataset")
        .agg(F.expr(f"min({sort_key}) AS best"))
        .selectExpr(
            "asset_id",
            "source_dataset",
            "best.near_lat AS selected_grid_lat",
            "best.near_lon AS selected_grid_lon",
            f"""CASE WHEN source_dataset = '{GENERAL}' THEN if(best.is_empty, '{GENERAL_EMPTY_NOTE}', '{GENERAL_NOTE}')
                     WHEN best.is_empty THEN '{LAND_EMPTY_NOTE}'
                     WHEN best.ring = 0 THEN '{LAND_NOTE}'
                     ELSE concat('{FALLBACK_NOTE}', best.ring) END AS extraction_note""",
        )
    )


def find_unresolved_assets(selection: DataFrame, assets: DataFrame) -> DataFrame:
    """Return assets with no weather data, so that their coordinates can be reviewed manually."""
    unresolved_df = selection.filter(F.col("extraction_note").isin(*UNRESOLVED_NOTES))
    return unresolved_df.join(assets, "asset_id").select(
        "asset_id", "technology", "extraction_note"
    )
