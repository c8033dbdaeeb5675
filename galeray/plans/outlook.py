"""Year-ahead forecast of generation and fixed-price revenue for every current asset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeray.domain import TARGET
from galeray.models.design import Holdout, prepare_designs
from galeray.models.families import RIDGE
from galeray.models.preprocessing import FeatureTable, TrainingRows
from galeray.models.trials import Trial
from galeray.operators import outlook
from galeray.operators.features import TARGET_HISTORY, with_all_features
from galeray.operators.revenue import FIXED_PRICE, owned_capacity
from galeray.operators.scenarios import MAIN_SCENARIO
from galeray.sources.output import OutputFolder
from galeray.sources.schemas import ASSET_MONTHS, to_ddl
from galeray.sources.tables import read_table, create_small_table
from galeray.sources.workspace import stage_as_parquet

OUTLOOK_TABLE = "year_ahead_forecast"
_ENERGY = "predicted_generation_owned_mwh_proxy"
_REVENUE = "predicted_revenue_gbp_fixed"
OUTLOOK_COLUMNS = {
    "asset_id": "string",
    "date": "date",
    "horizon": "int",
    **dict.fromkeys(("prediction", _ENERGY, FIXED_PRICE, _REVENUE), "double"),
}


def forecast_ridge_outlook(
    panel_df: DataFrame,
    months: int = 12,
    feature_spec: str = MAIN_SCENARIO.feature_spec,
) -> DataFrame:
    """Fit a ridge model on the full panel and return `OUTLOOK_COLUMNS` for the following `months` months.

    The model is linear, so the non-autoregressive part of every forecast is scored in one pass. The autoregressive
    terms are then applied recursively over each asset's few rows, so the Spark job count is independent of `months`.
    """
    *date_bounds, max_line_id = panel_df.select(
        F.min("date"), F.max("date"), F.max("line_id")
    ).first()
    if max_line_id is None:
        return create_small_table(panel_df.sparkSession, [], to_ddl(OUTLOOK_COLUMNS))
    month_range = outlook.MonthRange(*date_bounds)
    ar_features = {feature.name: feature for feature in TARGET_HISTORY}
    column_overrides = {
        "line_id": max_line_id + 1 + F.monotonically_increasing_id()
    } | dict.fromkeys(ar_features, F.lit(0.0))
    extended_df = stage_as_parquet(
        outlook.extend_panel(panel_df, month_range, months).withColumns(
            column_overrides
        ),
        "outlook",
    )
    future_df = extended_df.filter("horizon > 0")

    feature_table = FeatureTable.store(
        with_all_features(panel_df).unionByName(future_df.drop("horizon"))
    )
    store, designs = prepare_designs(
        feature_table,
        {"ahead": Holdout(TrainingRows(month_range.last), None, feature_spec)},
    )
    fitted = RIDGE.fit(store, [Trial(designs["ahead"], [RIDGE.defaults])])
    encoder = designs["ahead"].encoder
    slopes = fitted.models[0].coefficients[: encoder.numeric] / encoder.scales
    numeric_terms = zip(
        (feature_table.numeric[index] for index in encoder.slots[: encoder.numeric]),
        slopes,
        encoder.medians,
        strict=True,
    )
    ar_terms = [
        outlook.AutoregressiveTerm(ar_features[name], slope, median)
        for name, slope, median in numeric_terms
        if name in ar_features
    ]

    base_forecasts_df = fitted.forecasts.selectExpr("line_id", "forecasts[0] AS base")
    series_df = extended_df.select("line_id", "asset_id", "horizon", TARGET).join(
        base_forecasts_df, "line_id", "left"
    )
    return (
        future_df.join(
            outlook.forecast_recursively(series_df, ar_terms), ["asset_id", "horizon"]
        )
        .withColumn(_ENERGY, F.col("prediction") * owned_capacity(panel_df))
        .withColumn(FIXED_PRICE, outlook.compute_recent_mean_price(panel_df).scalar())
        .withColumn(_REVENUE, F.col(_ENERGY) * F.col(FIXED_PRICE))
        .select(*OUTLOOK_COLUMNS)
    )


def forecast_year_ahead(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: int = 12
) -> DataFrame:
    """Write each current asset's generation and fixed-price revenue forecast, assuming normal weather."""
    panel_df = read_table(spark, data_dir, ASSET_MONTHS)
    return OutputFolder(spark, output_dir).write(
        OUTLOOK_TABLE, forecast_ridge_outlook(panel_df, months)
    )


QUERIES = (forecast_year_ahead,)
