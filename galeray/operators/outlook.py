"""Forecast each active asset's output beyond the end of the panel, assuming average weather."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeray.domain import PRICE, TARGET, WEATHER
from galeray.functions.parsing import quoted
from galeray.operators import features
from galeray.operators.history import Anomaly, Lag, Trailing
from galeray.operators.revenue import TRAILING_MONTHS

# The longest lookback window of any feature, in rows.
MAX_LOOKBACK_ROWS = max(
    feature.rows for feature in features.ALL_HISTORY if not isinstance(feature, Anomaly)
)


class MonthRange(NamedTuple):
    """The first and the last month of a panel."""

    first: date
    last: date


class AutoregressiveTerm(NamedTuple):
    """A lag or rolling feature of the target, with its linear model coefficient and imputation value."""

    feature: Trailing
    slope: float
    fill: float

    def term(self) -> str:
        """Return the term as SQL over `series`, the array of all previous outputs, latest first."""
        if isinstance(self.feature, Lag):
            value_sql = f"get(series, {self.feature.rows - 1})"
        else:
            non_null_sql = f"array_compact(slice(series, 1, {self.feature.rows}))"
            mean_sql = f"aggregate({non_null_sql}, 0D, (total, value) -> total + value) / size({non_null_sql})"
            value_sql = f"CASE WHEN size({non_null_sql}) >= {self.feature.min_values} THEN {mean_sql} END"
        return f"{float(self.slope)!r}D * coalesce({value_sql}, {float(self.fill)!r}D)"


def extend_panel(panel: DataFrame, month_range: MonthRange, months: int) -> DataFrame:
    """Return the latest rows of each asset active in the panel's last year, plus one future row per `horizon`.

    A future row has the attributes of the asset's last row, the asset's mean weather for that calendar month, and all
    features except the autoregressive ones. Historical rows have `horizon` <= 0 and only provide the lookback.
    """
    weather_cols = [name for name in WEATHER if name in panel.columns]
    # Filtering on the row number lets each task shuffle only its latest rows per asset, however many it holds.
    recency_rank_sql = (
        "row_number() OVER (PARTITION BY asset_id ORDER BY date DESC, line_id DESC)"
    )
    recent = panel.selectExpr("*", f"{recency_rank_sql} AS age").filter(
        f"age <= {MAX_LOOKBACK_ROWS}"
    )
    last_seen_sql = "max(date) OVER (PARTITION BY asset_id) AS seen"
    with_horizon = recent.selectExpr(
        "* EXCEPT (age)", "1 - age AS horizon", last_seen_sql
    )
    history = with_horizon.filter(F.year("seen") == month_range.last.year).drop("seen")

    monthly_means = (
        F.array(
            *(
                F.avg(F.when(F.month("date") == month, F.col(name)))
                for month in range(1, 13)
            )
        ).alias(name)
        for name in weather_cols
    )
    normals = panel.groupBy("asset_id").agg(
        F.count("*").alias("known_rows"), *monthly_means
    )
    attribute_cols = (
        quoted(name)
        for name in panel.columns
        if name not in ("line_id", "date", TARGET, PRICE, *weather_cols)
    )
    future = (
        history.filter("horizon = 0")
        .select(*attribute_cols)
        .join(normals.drop("known_rows"), "asset_id")
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .withColumn("date", F.add_months(F.lit(month_range.last), "horizon"))
        .withColumns({name: F.col(name)[F.month("date") - 1] for name in weather_cols})
        .withColumns(
            {
                Anomaly(name).name: F.when(F.col(name).isNotNull(), 0.0)
                for name in weather_cols
            }
        )
    )
    time_index = (F.year("date") - month_range.first.year) * 12 + F.month("date")
    extended_panel = history.unionByName(future, allowMissingColumns=True).withColumn(
        "time_index", time_index
    )
    return features.with_all_features(extended_panel, order=["horizon"])


def forecast_recursively(
    extended_panel: DataFrame, ar_terms: Sequence[AutoregressiveTerm]
) -> DataFrame:
    """Return `asset_id`, `horizon` and `prediction` for the future rows, feeding each prediction into the next step.

    In `extended_panel`, historical rows hold the target and future rows hold `base`, the forecast without `ar_terms`.
    """
    collect_sorted_sql = "sort_array(collect_list(struct(horizon, {0})) FILTER (WHERE horizon {1}), {2}).{0}".format
    per_asset = extended_panel.groupBy("asset_id").agg(
        F.expr(f"{collect_sorted_sql(TARGET, '<= 0', 'false')} AS history"),
        F.expr(f"{collect_sorted_sql('base', '> 0', 'true')} AS bases"),
    )
    forecast_sql = " + ".join(["base", *(ar_term.term() for ar_term in ar_terms)])
    full_series_sql = f"aggregate(bases, history, (series, base) -> array_prepend(series, {forecast_sql}))"
    predictions_sql = f"reverse(slice({full_series_sql}, 1, size(bases)))"
    steps = per_asset.selectExpr(
        "asset_id", f"posexplode({predictions_sql}) AS (step, prediction)"
    )
    return steps.selectExpr("asset_id", "step + 1 AS horizon", "prediction")


def compute_recent_mean_price(panel: DataFrame) -> DataFrame:
    """Return one row with the mean spot price of the panel's latest months, using each month's lowest `line_id`."""
    monthly_prices = panel.groupBy("date").agg(F.min_by(PRICE, "line_id").alias(PRICE))
    return (
        monthly_prices.orderBy(F.desc("date"))
        .limit(TRAILING_MONTHS)
        .select(F.avg(PRICE))
    )
