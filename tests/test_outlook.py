"""Tests for the year-ahead forecast, using a month-by-month pandas forecast as the reference."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from galeray.plans import sql
from galeray.plans.outlook import OUTLOOK_COLUMNS, forecast_year_ahead
from tests.support import run_sql


def write_panel(folder, panel_pdf, schema):
    folder.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pandas(panel_pdf, schema, preserve_index=False),
        folder / "asset_months.parquet",
    )
    return str(folder)


def load_features(folder):
    return (
        run_sql(folder, sql.build_statement("feature_table"))
        .to_pandas()
        .set_index("line_id")
    )


def test_empty_panel_returns_empty_outlook(spark, sample, tmp_path):
    pq.write_table(
        pq.read_table(f"{sample}/asset_months.parquet")[:0],
        tmp_path / "asset_months.parquet",
    )
    outlook_df = forecast_year_ahead(spark, tmp_path)
    assert outlook_df.isEmpty() and dict(outlook_df.dtypes) == OUTLOOK_COLUMNS
