"""Read long-format weather grids (one row per time step and cell) and normalize their column names."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeray.errors import MissingColumnsError
from galeray.functions.calendar import to_utc_ntz
from galeray.functions.parsing import quoted
from galeray.sources.schemas import GENERAL_GRID_PARTS, LAND_GRID
from galeray.sources.tables import read_tables

# The two reanalysis products: a fine grid over land and a coarse one that also covers the sea.
LAND, GENERAL = "ERA5-Land", "ERA5"

# Accepted column names for each coordinate, in order of preference.
COORDINATES = {
    "valid_time": ("valid_time", "time"),
    "latitude": ("latitude", "lat"),
    "longitude": ("longitude", "lon"),
}

# Maps each variable's short name to its long name.
VARIABLES = {
    "t2m": "2m_temperature",
    "tp": "total_precipitation",
    "ssrd": "surface_solar_radiation_downwards",
    "u10": "10m_u_component_of_wind",
    "v10": "10m_v_component_of_wind",
}


def canonical_grid(raw: DataFrame) -> DataFrame:
    """Normalize a batch or streaming grid to canonical column names, UTC `timestamp_ntz` times and null for NaN.

    A column matches a variable if its name equals the short name or contains the long name, ignoring case.
    The last match is used. Missing variables are null; a missing coordinate raises `MissingColumnsError`.
    """
    columns = {name.lower(): name for name in raw.columns}
    coordinate_cols = {
        coordinate: next((columns[name] for name in aliases if name in columns), None)
        for coordinate, aliases in COORDINATES.items()
    }
    if missing := [
        " or ".join(COORDINATES[coordinate])
        for coordinate, name in coordinate_cols.items()
        if not name
    ]:
        raise MissingColumnsError("weather grid", missing)

    time_col = coordinate_cols.pop("valid_time")
    is_tz_aware = dict(raw.dtypes)[time_col] == "timestamp"
    valid_time = (
        to_utc_ntz(time_col) if is_tz_aware else F.col(time_col).cast("timestamp_ntz")
    )
    select_exprs = [
        f"double({name}) AS {coordinate}"
        for coordinate, name in coordinate_cols.items()
    ]
    for short_name, long_name in VARIABLES.items():
        matches = [
            quoted(name)
            for lower_name, name in columns.items()
            if lower_name == short_name or long_name in lower_name
        ]
        select_exprs.append(
            f"nanvl(double({matches[-1] if matches else 'NULL'}), NULL) AS {short_name}"
        )
    return raw.select(valid_time.alias("valid_time"), *map(F.expr, select_exprs))


@dataclass(frozen=True)
class Grids:
    """The land grid and the parts of the general grid, each in the canonical schema."""

    land: DataFrame
    general_parts: Sequence[DataFrame] = ()

    def stacked(self) -> DataFrame:
        """Union all grids, tagging each row with its `source_dataset`. The general grid's parts are not merged."""
        sources = [
            (LAND, self.land),
            *((GENERAL, part_df) for part_df in self.general_parts),
        ]
        return reduce(
            DataFrame.unionByName,
            (df.withColumn("source_dataset", F.lit(name)) for name, df in sources),
        )


def read_grids(spark: SparkSession, data_dir: str) -> Grids:
    """Read and normalize the land and general grids in `data_dir`."""
    land_df, *general_part_dfs = map(
        canonical_grid, read_tables(spark, data_dir, LAND_GRID, *GENERAL_GRID_PARTS)
    )
    return Grids(land_df, general_part_dfs)
