"""Helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galeray.sources.schemas import Table
from galeray.sources.tables import create_small_table


def get_data_folder(scale: str) -> str:
    """Return the path to the sample tables for the given scale factor."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return f"{root}/{scale}"


def month(index: int) -> date:
    """Return the first day of the month `index` months after January 2018."""
    return date(2018 + index // 12, index % 12 + 1, 1)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    return create_small_table(
        spark, (dict(zip(struct.names, row, strict=True)) for row in rows), struct
    )


def store(folder: Path, table: Table, records: Iterable[Mapping]) -> None:
    """Write an input table to a data folder as Parquet. Fields missing from a record are null."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(
        pa.Table.from_pylist(list(records), schema), folder / f"{table.name}.parquet"
    )


def make_plant_row(line_id: int, asset_id: str | None, **overrides: str) -> dict:
    """Build an asset register row for a synthetic 10 MW solar plant, with optional field overrides."""
    defaults = {
        "technology": "solar",
        "latitude": "55",
        "longitude": "-1",
        "capacity_mw": "10",
    }
    return {"line_id": line_id, "asset_id": asset_id, **defaults, **overrides}


def make_yield_response(
    fetch_id: int, asset_id: str, year: int, power: Mapping[str, float | None]
) -> dict:
    """Build a mock yield service response from a mapping of time key to mean power."""
    payload = json.dumps(
        {"data": {key: {"electricity": value} for key, value in power.items()}}
    )
    return {
        "fetch_id": fetch_id,
        "asset_id": asset_id,
        "year": year,
        "payload": payload,
    }


def make_price_page(fetch_id: int, content: object) -> dict:
    """Build a mock price feed page with `content` as its JSON payload."""
    return {"fetch_id": fetch_id, "payload": json.dumps(content)}


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def index_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict keyed by the `key` column, asserting that it is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a data folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    exact_keys, float_keys = {}, {}
    for name in sorted(table.column_names):
        column = table[name]
        if pa.types.is_floating(column.type):
            float_keys[name] = pc.round(pc.multiply(column, math.pi), 5)
        elif not pa.types.is_list(column.type):
            exact_keys[name] = column
    sort_keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"{name} is null in other rows"
            median_magnitude = pc.approximate_median(pc.abs(expected_col)).as_py() or 0
            atol = 1e-12 + 1e-9 * median_magnitude
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=atol,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
            )
