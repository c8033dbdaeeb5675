import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galeray.operators.medians import approximate_medians, summarize
from galeray.plans import sql
from galeray.plans.features import approx_training_medians
from tests.support import make_df, index_by_key, run_sql


def test_summaries_are_exact_for_edge_case_distributions(spark):
    rng, num_rows = np.random.default_rng(0), 2_001
    matrix = np.column_stack(
        [
            rng.normal(size=num_rows),
            1e9 + rng.normal(size=num_rows),
            np.where(rng.random(num_rows) < 0.6, 0, rng.normal(size=num_rows)),
            np.append(1e15, rng.random(num_rows - 1)),
            np.arange(num_rows) % 2,
            np.where(rng.random(num_rows) < 0.5, np.nan, rng.normal(size=num_rows)),
            np.full(num_rows, 0.1),
            np.where(np.arange(num_rows) < 1_500, np.nan, 1.0),
        ]
    )
    rows = [
        (i, [None if np.isnan(x) else x for x in row])
        for i, row in enumerate(matrix.tolist())
    ]
    df = make_df(spark, "i int, numbers array<double>", rows).repartition(5)
    cutoffs = [num_rows, 1_000, 2, 1, 0]

    # Use a few coarse buckets to force multiple passes.
    results = summarize(
        df,
        F.col("numbers"),
        [F.col("i") < cutoff for cutoff in cutoffs],
        buckets=8,
        few_values=16,
    )
    for cutoff, summaries in zip(cutoffs, results, strict=True):
        columns = {
            position: x[~np.isnan(x)] for position, x in enumerate(matrix[:cutoff].T)
        }
        assert set(summaries) == {position for position, x in columns.items() if len(x)}
        for position, summary in summaries.items():
            x = columns[position]
            assert summary.count == len(x)
            assert (summary.low, summary.median, summary.high) == (
                x.min(),
                np.median(x),
                x.max(),
            )
            assert (summary.mean, summary.variance) == pytest.approx(
                (x.mean(), x.var()), rel=1e-6
            )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.sampled_from([0.0, -0.0, 1.0]),
        min_size=1,
        max_size=30,
    )
)
def test_median_is_exact_for_arbitrary_values(spark, values):
    df = make_df(spark, "x double", [(value,) for value in values])
    (summaries,) = summarize(df, F.array("x"), [F.lit(True)], buckets=4, few_values=4)
    assert summaries[0].median == np.median(values)


def test_approximate_medians_stay_within_rank_error(spark):
    num_rows = 200_000
    df = spark.range(0, num_rows, 1, 7).selectExpr(
        f"double(id * 7919 % {num_rows}) AS shuffled", "double(NULL) AS empty"
    )
    estimates = index_by_key(approximate_medians(df, ["empty", "shuffled"]), "feature")
    assert list(estimates) == ["shuffled"]
    assert estimates["shuffled"].n == num_rows
    assert abs(estimates["shuffled"].approx_median / num_rows - 0.5) <= 0.001


def test_approx_training_medians_are_within_one_rank_of_exact(spark, sample):
    train_pdf = (
        run_sql(sample, sql.build_statement("extended_values"))
        .to_pandas()
        .query("stage == 'train'")
        .dropna()
    )
    estimates = index_by_key(approx_training_medians(spark, sample), "feature")
    assert set(estimates) == set(train_pdf.feature)
    for name, group in train_pdf.groupby("feature"):
        lower, _, upper = np.sort(group.value)[len(group) // 2 - 1 :][:3]
        assert estimates[name].n == len(group)
        assert estimates[name].approx_median == pytest.approx(
            np.clip(estimates[name].approx_median, lower, upper)
        )
