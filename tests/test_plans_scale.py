"""Tests for the physical plan properties that let queries scale to large inputs."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from galeray.plans import features, ingest, revenue, sql
from tests.support import get_final_plan, month, store


def test_each_payload_is_parsed_once(spark, sample):
    assert (
        get_final_plan(ingest.load_generation_rows(spark, sample)).count("from_json(")
        == 1
    )


@pytest.mark.parametrize("query", [revenue.revenue_panel])
def test_unbounded_groups_are_partially_aggregated_before_shuffle(spark, sample, query):
    plan = get_final_plan(query(spark, sample))
    assert "partial_" in plan
    assert "Window" not in plan


def get_operators_above_scan(df, column):
    """Return the physical operators on the path from the file scan that reads `column` to the plan root."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    nodes = [
        (len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-")) for line in lines
    ]
    (scan_index,) = (
        index
        for index, (_, operator) in enumerate(nodes)
        if re.match(rf"FileScan \w+ \[[^]]*\b{column}#", operator)
    )
    path = [nodes[scan_index]]
    for indent, operator in reversed(nodes[:scan_index]):
        path += [(indent, operator)] * (indent < path[-1][0])
    return [operator for _, operator in path]
