"""Clean, deduplicate and cast the manually maintained asset register."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeray.domain import TECHNOLOGIES
from galeray.functions.parsing import (
    parse_day_first_date,
    percent_to_fraction,
    quoted,
    to_number,
    trim_whitespace,
    strip_percent_sign,
)
from galeray.operators.joins import first_per_key
from galeray.sources.schemas import ASSET_REGISTER


def clean_register_lines(register: DataFrame) -> DataFrame:
    """Add missing columns as null, trim `asset_id` and drop lines without an ID."""
    return (
        ASSET_REGISTER.conform(register)
        .withColumn("asset_id", trim_whitespace("asset_id"))
        .filter("asset_id != ''")
    )


def deduplicate_assets(register: DataFrame) -> DataFrame:
    """Return one typed row per asset, keeping the first line for each ID regardless of its contents."""
    assets = first_per_key(
        clean_register_lines(register), ["asset_id"], ["line_id"], count_as="line_count"
    )
    typed_columns = {
        name: to_number(F.col(name))
        for name in ("latitude", "longitude", "capacity_mw")
    }
    typed_columns["start_of_operations"] = parse_day_first_date(
        F.col("start_of_operations")
    )
    attributes = [
        name for name in ASSET_REGISTER.columns if name not in ("asset_id", "line_id")
    ]
    return assets.select("asset_id", "line_id", "line_count", *attributes).withColumns(
        typed_columns
    )


def filter_with_coordinates(assets: DataFrame) -> DataFrame:
    """Keep assets that have both coordinates, which are required to look up weather data."""
    return assets.filter("latitude IS NOT NULL AND longitude IS NOT NULL")


def filter_generating_assets(assets: DataFrame) -> DataFrame:
    """Keep assets whose generation can be estimated. Unknown ownership defaults to 100%."""
    ownership = F.coalesce(percent_to_fraction(F.col("ownership_pct")), F.lit(1.0))
    return (
        filter_with_coordinates(assets)
        .filter(
            F.col("capacity_mw").isNotNull() & F.col("technology").isin(*TECHNOLOGIES)
        )
        .select(
            "asset_id",
            "asset_name",
            "technology",
            "latitude",
            "longitude",
            "capacity_mw",
            ownership.alias("ownership_fraction"),
        )
    )


def get_completed_assets(checkpoint_df: DataFrame) -> DataFrame:
    """Return the distinct asset IDs in a generation load's checkpoint."""
    return checkpoint_df.select(
        trim_whitespace("asset_id").alias("asset_id")
    ).distinct()


def get_pending_assets(assets: DataFrame, checkpoint_df: DataFrame) -> DataFrame:
    """Return the assets that are not in `get_completed_assets`."""
    return assets.join(get_completed_assets(checkpoint_df), "asset_id", "left_anti")


def find_percent_columns(df: DataFrame) -> list[str]:
    """Return the names of string columns in which any value contains a percent sign."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    if not string_columns:
        return []
    percent_flags = df.selectExpr(
        *(f"bool_or(contains({quoted(name)}, '%'))" for name in string_columns)
    ).first()
    return [
        name
        for name, has_percent in zip(string_columns, percent_flags, strict=True)
        if has_percent
    ]


def _percent_status(cell: Column) -> Column:
    is_missing = cell.isNull() | strip_percent_sign(cell).rlike(r"(?i)\A(nan)?\z")
    return (
        F.when(is_missing, "missing")
        .when(percent_to_fraction(cell).isNull(), "invalid")
        .otherwise("ok")
    )


def parse_percent_cells(
    df: DataFrame,
    keys: Sequence[str] = ("line_id",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot percent columns (all by default) into fractions with a status of `ok`, `missing` or `invalid`."""
    columns = find_percent_columns(df) if columns is None else columns
    map_entries = [
        expr for name in columns for expr in (F.lit(name), F.col(quoted(name)))
    ]
    cells = F.explode(F.create_map(*map_entries).cast("map<string, string>")).alias(
        "column_name", "cell"
    )
    return df.select(*keys, cells).select(
        *keys,
        "column_name",
        percent_to_fraction(F.col("cell")).alias("fraction"),
        _percent_status(F.col("cell")).alias("status"),
    )


def convert_percent_columns(
    df: DataFrame, columns: Sequence[str] | None = None, strict: bool = True
) -> DataFrame:
    """Convert percent columns (all by default) to fractions. Invalid values raise if `strict`, else become null."""
    fractions = {}
    for name in find_percent_columns(df) if columns is None else columns:
        cell = F.col(quoted(name))
        fractions[name] = percent_to_fraction(cell)
        if strict:
            error_expr = F.raise_error(
                F.concat(F.lit(f"{name} holds no percentage: "), cell)
            )
            fractions[name] = F.when(
                _percent_status(cell) == "invalid", error_expr
            ).otherwise(fractions[name])
    return df.withColumns(fractions)
