"""Forecast error metrics as aggregate expressions.

Every metric uses fixed-size partial aggregates, so groups can be arbitrarily large.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floor on the denominator of percentage errors, keeping them finite for months with zero generation.
MIN_DENOMINATOR = 1e-8

# `y` is the actual, `p` the prediction and `e` the error p - y. Constant series are detected by
# min = max, because floating-point error can make their variance nonzero.
_METRIC_FORMULAS = {
    "mae": "avg(abs({e}))",
    "rmse": "sqrt(avg({e} * {e}))",
    "r2": """CASE WHEN count({e}) < 2 THEN NULL
                  WHEN min({y}) = max({y}) THEN double(max(abs({e})) = 0)
                  ELSE 1 - try_divide(avg({e} * {e}), var_pop({y})) END""",
    "mape_pct": "100 * avg(abs({e}) / greatest(abs({y}), {floor}))",
    "smape_pct": "100 * avg(abs({e}) / greatest((abs({y}) + abs({p})) / 2, {floor}))",
    "mean_bias": "avg({e})",
    "corr": """CASE WHEN min({y}) < max({y}) AND min({p}) < max({p})
                    THEN try_divide(covar_pop({y}, {p}), sqrt(var_pop({y}) * var_pop({p}))) END""",
}

METRIC_NAMES = tuple(_METRIC_FORMULAS)


def error_metrics(
    actual: str, predicted: str, metrics: Sequence[str] = METRIC_NAMES, prefix: str = ""
) -> list[Column]:
    """Return one aliased aggregate expression per metric.

    `actual` and `predicted` are column names or SQL expressions and must be null on the same rows.
    A positive `mean_bias` indicates over-forecasting.
    """
    terms = {
        "y": actual,
        "p": predicted,
        "e": f"({predicted} - {actual})",
        "floor": MIN_DENOMINATOR,
    }
    return [
        F.expr(f"{_METRIC_FORMULAS[name].format(**terms)} AS {prefix}{name}")
        for name in metrics
    ]
