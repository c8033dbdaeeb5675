"""Queries that derive model inputs from the modelling panel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeray.domain import ASSET_MONTH, MAIN_SPLIT, TARGET, WEATHER
from galeray.functions.matrices import double_array_literal
from galeray.models.preprocessing import (
    FeatureTable,
    NumericInput,
    TrainingRows,
    learn_statistics,
)
from galeray.models.vocabulary import Vocabulary
from galeray.operators import features
from galeray.operators.history import Anomaly, Trailing, with_history
from galeray.operators.medians import approximate_medians
from galeray.sources.schemas import ASSET_MONTHS
from galeray.sources.tables import read_table, create_small_table

ROW_KEY = ("line_id", *ASSET_MONTH)
TRAINING_ROWS = TrainingRows(MAIN_SPLIT.train_end)


def _build_history_features(
    spark: SparkSession, data_dir: str, wanted: Sequence[Trailing | Anomaly]
) -> DataFrame:
    panel = read_table(spark, data_dir, ASSET_MONTHS).select(
        *ROW_KEY, *dict.fromkeys(feature.column for feature in wanted)
    )
    return with_history(panel, wanted).selectExpr(*ROW_KEY, *features.names(wanted))


def short_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's lagged weather and price, and its rolling mean weather over the previous three rows."""
    return _build_history_features(spark, data_dir, features.SHORT_HISTORY)


def long_climate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal lags, 6- and 12-month rolling means, and recent variability of each asset's weather."""
    return _build_history_features(spark, data_dir, features.LONG_HISTORY)


def target_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute autoregressive features of each asset's output, with windows that span the train/test boundary."""
    return _build_history_features(spark, data_dir, features.TARGET_HISTORY)


def climate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's weather deviation from the asset's climate normal for that calendar month."""
    return features.with_terms(
        _build_history_features(spark, data_dir, features.ANOMALIES),
        features.ANOMALY_MAGNITUDES,
    )


def climate_anomalies_to_cutoff(
    spark: SparkSession, data_dir: str, *, cutoff: date = MAIN_SPLIT.train_end
) -> DataFrame:
    """Compute anomalies against normals from the training period only, to avoid leaking later weather."""
    return _build_history_features(
        spark, data_dir, [Anomaly(name, normals_until=cutoff) for name in WEATHER]
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's seasonality features and its time index for the long-run trend."""
    calendar = features.with_calendar(read_table(spark, data_dir, ASSET_MONTHS))
    return calendar.selectExpr(*ROW_KEY, *features.CALENDAR_TERMS, "time_index")


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather-technology interactions and non-linear weather terms, so one model can fit wind and solar."""
    terms = features.INTERACTIONS | features.NONLINEAR_TERMS
    return features.with_terms(
        read_table(spark, data_dir, ASSET_MONTHS), terms
    ).selectExpr(*ROW_KEY, *terms)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every panel row with its stage, its target and all features of the largest feature set."""
    table = features.with_all_features(read_table(spark, data_dir, ASSET_MONTHS))
    numeric_cols, categorical_cols = features.resolve_feature_set(
        features.LARGEST_FEATURE_SET, table.columns
    )
    return table.selectExpr(*ROW_KEY, "stage", TARGET, *categorical_cols, *numeric_cols)


def materialize_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Materialize the feature table once, since model fitting scans it several times."""
    return FeatureTable.store(
        features.with_all_features(read_table(spark, data_dir, ASSET_MONTHS))
    )


def _get_numeric_inputs(table: FeatureTable, feature_spec: str) -> list[NumericInput]:
    return learn_statistics(table, [TRAINING_ROWS])[TRAINING_ROWS].inputs_of(
        feature_spec
    )


def numeric_preprocessing(
    spark: SparkSession, data_dir: str, *, feature_spec: str = "extended"
) -> DataFrame:
    """Return each numeric feature's imputation value, mean and scale, fitted on the training rows."""
    numeric_inputs = _get_numeric_inputs(
        materialize_features(spark, data_dir), feature_spec
    )
    schema = "feature string, missing bigint, median double, mean double, scale double"
    return create_small_table(spark, map(vars, numeric_inputs), schema)


def approx_training_medians(
    spark: SparkSession, data_dir: str, *, feature_spec: str = "extended"
) -> DataFrame:
    """Estimate the imputation medians in a single pass, without materializing the features."""
    train_df = feature_table(spark, data_dir).filter(TRAINING_ROWS.predicate())
    return approximate_medians(
        train_df, features.resolve_feature_set(feature_spec, train_df.columns)[0]
    )


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's one-hot encoding and imputation value, fitted on the training rows."""
    train_df = read_table(spark, data_dir, ASSET_MONTHS).filter(
        TRAINING_ROWS.predicate()
    )
    categories = Vocabulary.of(train_df, features.CATEGORICAL_FEATURES).described()
    return categories.selectExpr(
        "feature",
        "category",
        "rows AS train_rows",
        "is_commonest AS is_fill",
        "position",
    )


def design_matrix(
    spark: SparkSession, data_dir: str, *, feature_spec: str = "extended"
) -> DataFrame:
    """Encode every panel row as an imputed, standardised feature vector, using training statistics only."""
    table = materialize_features(spark, data_dir)
    numeric_inputs = _get_numeric_inputs(table, feature_spec)
    median, mean, scale = (
        double_array_literal(getattr(feature, name) for feature in numeric_inputs)
        for name in ("median", "mean", "scale")
    )
    positions = ", ".join(str(feature.position) for feature in numeric_inputs)
    scaled_sql = f"transform(array({positions}), (at, i) -> (coalesce(numbers[at], {median}[i]) - {mean}[i]) / {scale}[i])"
    encoded_df = Vocabulary.of(
        table.rows.filter(TRAINING_ROWS.predicate()), table.categorical
    ).with_indicators(table.rows)
    return encoded_df.select(
        "line_id",
        MAIN_SPLIT.stage().alias("stage"),
        F.expr(f"{scaled_sql} || indicators AS features"),
    )


QUERIES = (
    short_lag_features,
    long_climate_features,
    target_history_features,
    climate_anomalies,
    climate_anomalies_to_cutoff,
    calendar_features,
    interaction_features,
    feature_table,
    numeric_preprocessing,
    approx_training_medians,
    category_encoding,
    design_matrix,
)
