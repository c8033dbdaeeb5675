"""Input table schemas and required-column validation."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from galeray.errors import MissingColumnsError


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing every missing required column."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(table_name, missing_cols)
    return df


@dataclass(frozen=True)
class Table:
    """A named table schema. All columns are required unless `required` specifies a subset."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] | None = None

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    def check(self, df: DataFrame) -> DataFrame:
        """Validate that `df` has the required columns and return it unchanged."""
        return require_columns(
            df, self.columns if self.required is None else self.required, self.name
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns, filling missing optional columns with null."""
        existing_cols = set(self.check(df).columns)
        return df.selectExpr(
            *(
                f"try_cast({name if name in existing_cols else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


ASSET_REGISTER = Table(
    "asset_register",
    {
        "line_id": "bigint",
        "asset_id": "string",
        "asset_name": "string",
        "technology": "string",
        "latitude": "string",
        "longitude": "string",
        "capacity_mw": "string",
        "country": "string",
        "ownership_pct": "string",
        "operational_status": "string",
        "start_of_operations": "string",
        "commissioning_year": "int",
        "portfolio_capacity_pct": "string",
        "remaining_asset_life_years": "int",
    },
    required=(
        "line_id",
        "asset_id",
        "asset_name",
        "technology",
        "latitude",
        "longitude",
        "capacity_mw",
    ),
)

# Stored grids use several aliases for these columns; `galeray.sources.grids` resolves and validates them.
GRID_COLUMNS = {
    "valid_time": "timestamp_ntz",
    **dict.fromkeys(
        ("latitude", "longitude", "t2m", "tp", "ssrd", "u10", "v10"), "double"
    ),
}
LAND_GRID = Table("land_grid", GRID_COLUMNS, required=())
GENERAL_GRID_PARTS = (
    Table("general_grid_instant", GRID_COLUMNS, required=()),
    Table("general_grid_accum", GRID_COLUMNS, required=()),
)

GENERATION_PAYLOADS = Table(
    "generation_payloads",
    {
        "fetch_id": "bigint",
        "asset_id": "string",
        "year": "int",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    required=("fetch_id", "asset_id", "year", "payload"),
)

GENERATION_PROGRESS = Table(
    "generation_progress",
    {
        "asset_id": "string",
        "date": "date",
        "generation_mwh_per_mw": "double",
        "asset_name": "string",
        "technology": "string",
        "latitude": "double",
        "longitude": "double",
        "capacity_mw": "double",
        "ownership_fraction": "double",
        "generation_mwh_est": "double",
        "generation_mwh_est_owned": "double",
    },
)

PRICE_PAYLOADS = Table(
    "price_payloads",
    {"fetch_id": "bigint", "fetched_at": "timestamp_ntz", "payload": "string"},
    required=("fetch_id", "payload"),
)

# Intermediate tables of the data build. They serve as inputs when a stage was run externally.
CLIMATE_MONTHLY = Table(
    "climate_asset_monthly",
    {
        "asset_id": "string",
        "valid_time": "timestamp_ntz",
        "date": "date",
        "temp_2m_k": "double",
        "temp_2m_c": "double",
        "precip_m": "double",
        "precip_mm": "double",
        "solar_radiation_j_m2": "double",
        "wind_u10": "double",
        "wind_v10": "double",
        "wind_speed_10m": "double",
        "source_dataset": "string",
        "selected_grid_lat": "double",
        "selected_grid_lon": "double",
        "extraction_note": "string",
    },
    required=(
        "asset_id",
        "date",
        "temp_2m_c",
        "precip_mm",
        "solar_radiation_j_m2",
        "wind_speed_10m",
    ),
)
GENERATION_MONTHLY = Table(
    "generation_monthly",
    {"fetch_id": "bigint", "time_key": "string", **GENERATION_PROGRESS.columns},
    required=tuple(GENERATION_PROGRESS.columns),
)
PRICES_MONTHLY = Table(
    "prices_monthly", {"date": "date", "power_price_gbp_mwh": "double"}
)

ASSET_MONTHS = Table(
    "asset_months",
    {
        "line_id": "bigint",
        "asset_id": "string",
        "date": "date",
        "technology": "string",
        "country": "string",
        "operational_status": "string",
        "latitude": "double",
        "longitude": "double",
        "capacity_mw": "double",
        "ownership_fraction": "double",
        "commissioning_year": "int",
        "remaining_asset_life_years": "int",
        "temp_2m_c": "double",
        "precip_mm": "double",
        "solar_radiation_j_m2": "double",
        "wind_speed_10m": "double",
        "power_price_gbp_mwh": "double",
        "generation_per_mw": "double",
    },
    required=(
        "line_id",
        "asset_id",
        "date",
        "generation_per_mw",
        "power_price_gbp_mwh",
    ),
)

FORECASTS = Table(
    "forecasts",
    {
        "asset_id": "string",
        "date": "date",
        "scenario": "string",
        "feature_spec": "string",
        "subset": "string",
        "model": "string",
        "stage": "string",
        "generation_per_mw": "double",
        "prediction": "double",
    },
)

REVENUE_SCENARIOS = Table(
    "revenue_scenarios",
    {"revenue_scenario": "string", "scenario": "string", "model": "string"},
)

FEATURE_SCORES = Table(
    "feature_scores",
    {
        "scenario": "string",
        "model": "string",
        "feature": "string",
        "importance": "double",
        "coefficient": "double",
        "abs_coefficient": "double",
    },
    required=("scenario", "model", "feature"),
)

FEATURE_LABELS = Table("feature_labels", {"feature": "string", "label": "string"})
