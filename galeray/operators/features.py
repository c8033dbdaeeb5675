"""Feature engineering for the panel, and the three nested feature sets compared in experiments.

Capacity, ownership and price are excluded from every set: the target is already normalized per MW,
and the models should learn how weather drives output rather than the effect of plant size.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeray.domain import MAIN_SPLIT, PRICE, TARGET, TECHNOLOGIES, WEATHER, Split
from galeray.errors import InputError
from galeray.functions.calendar import SUMMER_MONTHS, WINTER_MONTHS
from galeray.operators.history import Anomaly, Lag, Rolling, Trailing, with_history

SHORT_HISTORY = (
    *(Lag(name, 1) for name in (*WEATHER, PRICE)),
    *(Rolling(name, 3) for name in WEATHER),
)
LONG_HISTORY = (
    *(Lag(name, offset) for offset in (3, 6, 12) for name in WEATHER),
    *(Rolling(name, 6, min_values=2) for name in WEATHER),
    *(Rolling(name, 12, min_values=4) for name in WEATHER),
    *(Rolling(name, 6, min_values=3, statistic="std") for name in WEATHER),
)
TARGET_HISTORY = (
    *(Lag(TARGET, offset) for offset in (1, 3, 6, 12)),
    Rolling(TARGET, 3, min_values=2),
    Rolling(TARGET, 6, min_values=3),
)
ANOMALIES = tuple(Anomaly(name) for name in WEATHER)
ALL_HISTORY = (*SHORT_HISTORY, *LONG_HISTORY, *TARGET_HISTORY, *ANOMALIES)

# Cardinality guard: a panel has only a few technologies, so far more indicates the wrong data in the column.
MAX_TECHNOLOGIES = 1000

_TECHNOLOGY_INTERACTION_INFIX = "__x__tech_"
_NONLINEAR_TRANSFORMS = {
    "solar_radiation_j_m2": ("log_solar_radiation", "log1p(if({0} < 0, 0, {0}))"),
    "wind_speed_10m": ("wind_speed_sq", "{0} * {0}"),
    "temp_2m_c": ("temp_sq", "{0} * {0}"),
}


def build_anomaly_magnitudes(weather_columns: Sequence[str]) -> dict[str, str]:
    """Build SQL expressions for the absolute anomaly of each weather column."""
    return {
        f"{Anomaly(name).name}_abs": f"abs({Anomaly(name).name})"
        for name in weather_columns
    }


def build_interaction_terms(
    weather_columns: Sequence[str], technologies: Sequence[str]
) -> dict[str, str]:
    """Build SQL expressions equal to the weather value for a matching technology, else 0. Nulls stay null."""
    terms = {}
    for technology in technologies:
        suffix = re.sub(r"\W", "_", technology, flags=re.ASCII)
        literal = re.sub(r"['\\]", r"\\\g<0>", technology)
        for name in weather_columns:
            terms[f"{name}{_TECHNOLOGY_INTERACTION_INFIX}{suffix}"] = (
                f"if(technology = '{literal}' OR {name} IS NULL, {name}, 0)"
            )
    return terms


def build_nonlinear_terms(weather_columns: Sequence[str]) -> dict[str, str]:
    """Build SQL expressions for the log and square transforms of weather columns."""
    return {
        term: template.format(name)
        for name, (term, template) in _NONLINEAR_TRANSFORMS.items()
        if name in weather_columns
    }


ANOMALY_MAGNITUDES = build_anomaly_magnitudes(WEATHER)
INTERACTIONS = build_interaction_terms(WEATHER, TECHNOLOGIES)
NONLINEAR_TERMS = build_nonlinear_terms(WEATHER)
CALENDAR_TERMS = {
    "year_num": "year(date)",
    "month_num": "month(date)",
    "quarter_num": "quarter(date)",
    "month_sin": "sin(2 * pi() * month(date) / 12)",
    "month_cos": "cos(2 * pi() * month(date) / 12)",
    "winter_flag": f"int(month(date) IN {WINTER_MONTHS})",
    "summer_flag": f"int(month(date) IN {SUMMER_MONTHS})",
}


def names(features: Iterable[Trailing | Anomaly]) -> list[str]:
    """Return the output column names of the given history features."""
    return [feature.name for feature in features]


_ASSET_FEATURES = (
    "remaining_asset_life_years",
    "commissioning_year",
    "latitude",
    "longitude",
)
_SEASON_AND_TREND = (
    "month_sin",
    "month_cos",
    "winter_flag",
    "summer_flag",
    "time_index",
)
_AUTOREGRESSIVE_FEATURES = (f"{TARGET}_lag1", f"{TARGET}_roll3_mean")
_CORE_FEATURES = (
    *WEATHER,
    *(feature.name for feature in SHORT_HISTORY if feature.column != PRICE),
    *names(ANOMALIES),
    *_ASSET_FEATURES,
    *_SEASON_AND_TREND,
)
_EXTENDED_FEATURES = (
    *_CORE_FEATURES,
    *names(LONG_HISTORY),
    *(name for name in names(TARGET_HISTORY) if name not in _AUTOREGRESSIVE_FEATURES),
    *ANOMALY_MAGNITUDES,
    *INTERACTIONS,
    *NONLINEAR_TERMS,
)
NUMERIC_FEATURES = {
    "core": _CORE_FEATURES,
    "extended": _EXTENDED_FEATURES,
    "autoreg": (*_EXTENDED_FEATURES, *_AUTOREGRESSIVE_FEATURES),
}
LARGEST_FEATURE_SET = "autoreg"
CATEGORICAL_FEATURES = ("country", "operational_status", "technology")


def resolve_feature_set(
    feature_spec: str, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the set's numeric and categorical features that appear in `columns`, each sorted by name."""
    existing_columns = set(columns)
    numeric_features = set(NUMERIC_FEATURES[feature_spec])
    if numeric_features.issuperset(INTERACTIONS):
        numeric_features |= {
            name for name in existing_columns if _TECHNOLOGY_INTERACTION_INFIX in name
        }
    return sorted(existing_columns & numeric_features), sorted(
        existing_columns & set(CATEGORICAL_FEATURES)
    )


def list_technologies(panel: DataFrame) -> list[str]:
    """Return the panel's distinct non-null technologies in sorted order."""
    if "technology" not in panel.columns:
        return []
    distinct_rows = (
        panel.select("technology").dropna().distinct().take(MAX_TECHNOLOGIES + 1)
    )
    if len(distinct_rows) > MAX_TECHNOLOGIES:
        raise InputError(
            f"technology has over {MAX_TECHNOLOGIES} values, and each would get features of its own"
        )
    return sorted(technology for (technology,) in distinct_rows)


def with_terms(panel: DataFrame, terms: Mapping[str, str]) -> DataFrame:
    """Add columns from row-level SQL expressions, skipping any that already exist."""
    existing_columns = set(panel.columns)
    return panel.selectExpr(
        "*",
        *(
            f"{expr} AS {name}"
            for name, expr in terms.items()
            if name not in existing_columns
        ),
    )


def with_calendar(panel: DataFrame) -> DataFrame:
    """Add calendar features and `time_index`, the month number counted from the start of the panel's first year."""
    first_year = panel.select(F.year(F.min("date"))).scalar()
    time_index = (F.col("year_num") - first_year) * 12 + F.col("month_num")
    calendar_df = with_terms(panel, CALENDAR_TERMS)
    return (
        calendar_df
        if "time_index" in panel.columns
        else calendar_df.withColumn("time_index", time_index)
    )


def with_all_features(
    panel: DataFrame,
    order: Sequence[str] = ("date", "line_id"),
    technologies: Sequence[str] = TECHNOLOGIES,
    split: Split = MAIN_SPLIT,
) -> DataFrame:
    """Add every feature that can be derived from the panel's columns, plus the `stage` column.

    Existing features are not recomputed, because the panel build derives its short lags and
    anomalies before cleaning.
    """
    existing_columns = set(panel.columns)
    weather_columns = [name for name in WEATHER if name in existing_columns]
    history_features = [
        feature
        for feature in ALL_HISTORY
        if feature.column in existing_columns and feature.name not in existing_columns
    ]
    interactions = build_interaction_terms(
        weather_columns, technologies if "technology" in existing_columns else ()
    )
    terms = (
        build_anomaly_magnitudes(weather_columns)
        | interactions
        | build_nonlinear_terms(weather_columns)
    )
    features_df = with_terms(with_history(panel, history_features, order), terms)
    return with_calendar(features_df).withColumn("stage", split.stage())
