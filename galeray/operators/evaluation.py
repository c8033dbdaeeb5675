"""Compute error metrics, leaderboards and the ensemble for any number of stored runs in one query plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeray.domain import ASSET_MONTH, TARGET, TEST, VALIDATION
from galeray.functions.calendar import season
from galeray.functions.metrics import METRIC_NAMES, error_metrics
from galeray.functions.names import model_kind
from galeray.operators.joins import balanced_join

MODEL_STAGE_KEY = ("scenario", "model", "stage")
ENSEMBLE = "Ensemble_AvgTop3"
ENSEMBLE_SIZE = 3

# Round errors before ranking so that floating-point summation order cannot break a tie.
RANKING_DECIMALS = 10

# Priority order for selecting the models shown in the monthly error chart.
HEADLINE_PRIORITY = [
    "ExtraTrees",
    "HistGradientBoosting",
    "RandomForest",
    "Ridge",
    "ElasticNet",
    "StochasticBoosting",
    "Baseline_AssetMonthSeasonal",
    "Baseline_AssetMean",
]


def compute_error_metrics(
    forecasts: DataFrame,
    keys: Sequence[str] = MODEL_STAGE_KEY,
    measures: Sequence[str] = METRIC_NAMES,
) -> DataFrame:
    """Compute `n` and error metrics per group (batch or streaming), skipping null targets and predictions."""
    valid_df = forecasts.filter(f"{TARGET} IS NOT NULL AND prediction IS NOT NULL")
    return valid_df.groupBy(*keys).agg(
        F.expr("count(*) AS n"), *error_metrics(TARGET, "prediction", measures)
    )


def error_rank(
    partition_cols: Sequence[str],
    measures: Sequence[str],
    decimals: int = RANKING_DECIMALS,
) -> Column:
    """Rank models within each group by ascending error, using the model name as the final tiebreaker."""
    sort_keys = [F.round(measure, decimals) for measure in measures]
    return F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*sort_keys, "model")
    )


def priority_sort_key(column: str, priority: list[str]) -> Column:
    """Build a sort key that puts the values in `priority` first, in that order, followed by all others."""
    position = F.nullif(F.array_position(F.lit(priority), F.col(column)), F.lit(0))
    return F.struct(F.coalesce(position, F.lit(len(priority) + 1)), column)


def rank_models(metrics: DataFrame) -> DataFrame:
    """Add each model's `rank` within its scenario and stage, including baselines."""
    return metrics.withColumn(
        "rank", error_rank(["scenario", "stage"], ["rmse", "mae"])
    )


def select_best_models(metrics: DataFrame, top_n: int = ENSEMBLE_SIZE) -> DataFrame:
    """Return the `top_n` fitted models with the lowest validation RMSE in each scenario."""
    fitted_df = metrics.filter(
        (F.col("stage") == VALIDATION) & (model_kind(F.col("model")) == "model")
    )
    ranked_df = fitted_df.withColumn("rank", error_rank(["scenario"], ["rmse"])).filter(
        f"rank <= {top_n}"
    )
    return ranked_df.selectExpr("scenario", "model", "rank", "rmse AS validation_rmse")


def build_ensemble(forecasts: DataFrame) -> DataFrame:
    """Average the predictions of each scenario's best models wherever all of them have a prediction.

    Duplicate predictions from a member are averaged first, so that all members have equal weight.
    Members are identified by rank, which allows both means to be computed with a single aggregation.
    """
    members = (
        select_best_models(compute_error_metrics(forecasts, measures=["rmse"]))
        .selectExpr(
            "scenario",
            "model",
            "rank",
            "int(count(*) OVER (PARTITION BY scenario)) AS members",
        )
        .filter("members > 1")
    )
    member_means = ", ".join(
        f"avg(prediction) FILTER (WHERE rank = {rank + 1})"
        for rank in range(ENSEMBLE_SIZE)
    )
    keys = ["scenario", "stage", *ASSET_MONTH]
    return (
        balanced_join(
            forecasts.filter("prediction IS NOT NULL"), members, ["scenario", "model"]
        )
        .groupBy(*keys, "members")
        .agg(
            F.expr(f"avg({TARGET}) AS {TARGET}"),
            F.expr(f"array_compact(array({member_means})) AS votes"),
        )
        .filter("size(votes) = members")
        .selectExpr(
            *keys,
            f"'{ENSEMBLE}' AS model",
            "members",
            TARGET,
            "aggregate(votes, 0D, (total, vote) -> total + vote) / members AS prediction",
        )
    )


def compute_monthly_errors(forecasts: DataFrame) -> DataFrame:
    """Compute each model's test MAE per month, labelled with the season."""
    keys = ["scenario", "model", "date"]
    monthly_errors = compute_error_metrics(
        forecasts.filter(F.col("stage") == TEST), keys, ["mae"]
    )
    return monthly_errors.select(*keys, season("date").alias("season"), "n", "mae")


def select_headline_errors(
    monthly_errors: DataFrame, num_models: int = 3, num_baselines: int = 1
) -> DataFrame:
    """Return the monthly errors of each scenario's top models and baselines by `HEADLINE_PRIORITY`."""
    candidates = monthly_errors.filter("NOT contains(model, 'Ensemble')").withColumns(
        {
            "is_baseline": F.expr("contains(model, 'Baseline')"),
            "priority": priority_sort_key("model", HEADLINE_PRIORITY),
        }
    )
    return (
        candidates.selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY scenario, is_baseline ORDER BY priority) AS place",
        )
        .filter(f"place <= if(is_baseline, {num_baselines}, {num_models})")
        .selectExpr(
            "scenario",
            "model",
            "date",
            "dense_rank() OVER (PARTITION BY scenario ORDER BY is_baseline, place) AS display_order",
            "season",
            "mae",
        )
    )


def compare_with_baselines(metrics: DataFrame) -> DataFrame:
    """Rank baselines and ML models by test RMSE, and add display names for charts."""
    return metrics.filter(F.col("stage") == TEST).select(
        "scenario",
        "model",
        F.expr("replace(model, '_', ' ') AS display_name"),
        F.expr("if(contains(model, 'Baseline'), 'baseline', 'ml') AS model_class"),
        "rmse",
        error_rank(["scenario"], ["rmse"]).alias("rank"),
    )
