"""Tests for the per-row cost of preprocessing a wide panel."""

from galeray.operators.assets import convert_percent_columns
from tests.support import get_final_plan, to_sorted_tuples


def test_lenient_conversion_parses_each_value_once(spark):
    raw_df = spark.range(4).selectExpr(
        "array('50 %', 'half', 'NaN%', NULL)[int(id)] AS share"
    )
    converted_df = convert_percent_columns(raw_df, ["share"], strict=False)
    assert get_final_plan(converted_df).count("RLIKE") == 1
    assert to_sorted_tuples(converted_df.dropna(), "share") == [(0.5,)]
