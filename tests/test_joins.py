import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from galeray.operators.joins import (
    balanced_join,
    first_per_key,
    find_key_violations,
    join_many_to_one,
)
from tests.support import get_final_plan, make_df, to_sorted_tuples

# Lower the thresholds so that a few thousand rows are not broadcast and trigger AQE skew handling.
TINY_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_skew_safe_join_splits_hot_key_between_two_aggregations(spark, configured):
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(1_000).selectExpr("id % 500 AS key").groupBy("key").count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.max("value"), F.sum("count"))

    with configured(TINY_CLUSTER_CONF):
        plain_df = aggregate_by_key(facts_df.join(lookup_df, "key", "left"))
        skew_safe_df = aggregate_by_key(
            balanced_join(facts_df, lookup_df, ["key"], "left")
        )
        assert "skew=true" not in get_final_plan(plain_df)
        assert "skew=true" in get_final_plan(skew_safe_df)
        assert to_sorted_tuples(skew_safe_df) == to_sorted_tuples(plain_df)


def test_null_keys_do_not_match_and_signed_zeros_do(spark):
    left_df = make_df(spark, "key double", [(None,), (-0.0,)])
    right_df = make_df(
        spark, "key double, name string", [(None, "null"), (0.0, "zero")]
    )
    assert to_sorted_tuples(balanced_join(left_df, right_df, ["key"], "left")) == [
        (None, None),
        (0, "zero"),
    ]


def test_first_per_key_takes_all_values_from_first_row(spark):
    df = make_df(
        spark, "key string, line int, x int", [("a", 2, 5), ("a", 1, None), ("b", 3, 7)]
    )
    assert to_sorted_tuples(
        first_per_key(df, ["key"], ["line"], "n"), "key", "n", "x"
    ) == [("a", 2, None), ("b", 1, 7)]


def test_join_many_to_one_rejects_duplicate_right_keys(spark):
    left_df = make_df(spark, "key string", [("a",), ("a",), ("c",)])
    unique_rows = [("a", 1), ("b", 2)]
    duplicate_rows = [("a", 1), ("a", 1)]
    joined_df = join_many_to_one(
        left_df, make_df(spark, "key string, x int", unique_rows), ["key"]
    )
    assert to_sorted_tuples(joined_df) == [("a", 1), ("a", 1), ("c", None)]
    with pytest.raises(SparkRuntimeException, match="prices repeats the key a"):
        join_many_to_one(
            left_df,
            make_df(spark, "key string, x int", duplicate_rows),
            ["key"],
            "prices",
        ).collect()


def test_key_violations_count_extra_rows_from_join_fan_out(spark):
    left_df, right_df = (
        make_df(spark, "key string", [(key,) for key in keys])
        for keys in ("aacd", "aaabbc")
    )
    assert to_sorted_tuples(find_key_violations(left_df, right_df, ["key"])) == [
        ("a", 3, 2, 4),
        ("b", 2, 0, 0),
    ]
