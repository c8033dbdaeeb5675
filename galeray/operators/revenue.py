"""Convert generation forecasts to revenue.

A share of output is sold at a fixed price, taken as the trailing mean of spot prices, and the
rest at spot. Revenue is linear in energy, so forecasts are aggregated by month first. Scenario
status, fixed prices and the portfolio series are all derived from that small table, and it is
this table, not the forecasts, that is exploded by fixed share.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeray.domain import ASSET_MONTH, PRICE, TARGET
from galeray.errors import MissingColumnsError
from galeray.functions.parsing import percent_to_fraction
from galeray.operators.joins import balanced_join, first_per_key, bloom_prefilter
from galeray.sources.schemas import require_columns

FIXED_SHARES = (0.7, 0.8, 0.9)
TRAILING_MONTHS = 12

SHARE_COLUMN = "fixed_share_assumption"
FIXED_PRICE = "fixed_reference_price_gbp_mwh"
CASE = ("revenue_scenario", SHARE_COLUMN, "model", "stage")
SCENARIO_MONTH_KEY = ("revenue_scenario", "date")
LISTING_KEY = ("scenario", "model")
SIDES = ("actual", "predicted")
ACTUAL_REVENUE, PREDICTED_REVENUE = (f"{side}_revenue_gbp_blended" for side in SIDES)

_ADDITIVE_COLUMNS = (
    "asset_rows",
    "unmatched_rows",
    *(f"{side}_generation_owned_mwh_proxy" for side in SIDES),
    *(f"{side}_revenue_gbp_merchant" for side in SIDES),
)


def owned_capacity(panel: DataFrame) -> Column:
    """Return owned capacity in MW, falling back to capacity times whichever ownership column the panel has."""
    dtypes = dict(panel.dtypes)
    if "owned_capacity_mw" in dtypes:
        return F.col("owned_capacity_mw")
    for name in ("ownership_fraction", "ownership_pct"):
        if name in dtypes and "capacity_mw" in dtypes:
            is_percent_string = name == "ownership_pct" and dtypes[name] == "string"
            return F.col("capacity_mw") * (
                percent_to_fraction(F.col(name)) if is_percent_string else F.col(name)
            )
    raise MissingColumnsError(
        "panel",
        ["owned_capacity_mw, or capacity_mw with ownership_fraction or ownership_pct"],
    )


def build_pricing_panel(panel: DataFrame) -> DataFrame:
    """Select the pricing columns and deduplicate by asset-month, keeping the lowest `line_id`."""
    required_cols = [*ASSET_MONTH, "line_id", TARGET, PRICE]
    df = require_columns(panel, required_cols, "panel").withColumn(
        "owned_capacity_mw", owned_capacity(panel)
    )
    available_cols = set(df.columns)
    attribute_cols = (
        "capacity_mw",
        "ownership_fraction",
        "owned_capacity_mw",
        "technology",
        "country",
    )
    projected = df.select(
        *required_cols, *(name for name in attribute_cols if name in available_cols)
    )
    return first_per_key(projected, ASSET_MONTH, ["line_id"])


def join_revenue_scenarios(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each row to every `revenue_scenario` that lists its scenario and model."""
    return balanced_join(
        rows, listings.select("revenue_scenario", *LISTING_KEY).distinct(), LISTING_KEY
    )


def compute_owned_energy(
    forecasts: DataFrame, panel: DataFrame, capacity: str = "owned_capacity_mw"
) -> DataFrame:
    """Compute actual and predicted energy for each non-null prediction, and add the month's spot price.

    Actuals come from the pricing panel because a stored run's copy may be stale. The target
    already reflects ownership, so scaling it by owned capacity applies a part-owned plant's share
    twice; hence "proxy". Pass `capacity="capacity_mw"` to apply it once.
    """
    pricing_inputs = panel.select(*ASSET_MONTH, "line_id", TARGET, PRICE, capacity)
    predictions = forecasts.filter("prediction IS NOT NULL").drop(
        "line_id", TARGET, PRICE, capacity
    )
    return balanced_join(predictions, pricing_inputs, ASSET_MONTH, "left").selectExpr(
        "*",
        f"{TARGET} * {capacity} AS actual_generation_owned_mwh_proxy",
        f"prediction * {capacity} AS predicted_generation_owned_mwh_proxy",
    )


def _with_spot_revenue(energy: DataFrame) -> DataFrame:
    spot_exprs = (
        f"{side}_generation_owned_mwh_proxy * {PRICE} AS {side}_revenue_gbp_merchant"
        for side in SIDES
    )
    return energy.selectExpr("*", *spot_exprs)


def _sum_totals(totals: DataFrame, scenario: str) -> DataFrame:
    return totals.groupBy(scenario, "model", "stage", "date").agg(
        F.expr("min(first_line_id) AS first_line_id"),
        F.expr("min_by(first_price, first_line_id) AS first_price"),
        *(F.expr(f"sum({name}) AS {name}") for name in _ADDITIVE_COLUMNS),
    )


def aggregate_monthly_totals(
    energy: DataFrame, scenario: str = "revenue_scenario"
) -> DataFrame:
    """Sum energy and spot revenue over assets, grouped by `scenario`, model, stage and month.

    `first_price` is the spot price of the row with the lowest `line_id` in the group.
    """
    row_totals = _with_spot_revenue(energy).selectExpr(
        "*",
        "1 AS asset_rows",
        "int(predicted_revenue_gbp_merchant IS NULL) AS unmatched_rows",
        "line_id AS first_line_id",
        f"{PRICE} AS first_price",
    )
    return _sum_totals(row_totals, scenario)


def aggregate_scenario_totals(
    forecasts: DataFrame,
    listings: DataFrame,
    panel: DataFrame,
    capacity: str = "owned_capacity_mw",
) -> DataFrame:
    """Compute the monthly totals of every revenue scenario.

    Each run is aggregated once, however many revenue scenarios list it. A Bloom filter removes
    unlisted runs before the shuffle, and the join after aggregation drops its false positives.
    """
    run_totals = aggregate_monthly_totals(
        compute_owned_energy(
            bloom_prefilter(forecasts, listings, LISTING_KEY), panel, capacity
        ),
        "scenario",
    )
    return _sum_totals(join_revenue_scenarios(run_totals, listings), "revenue_scenario")


def get_scenario_status(
    listings: DataFrame, forecasts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Whether each revenue scenario can be priced, and if not, why."""
    stored_scenarios = (
        forecasts.select("scenario").distinct().withColumn("is_stored", F.lit(True))
    )
    listed_scenarios = balanced_join(
        listings.select("revenue_scenario", "scenario"),
        stored_scenarios,
        ["scenario"],
        "left",
    )
    return (
        listed_scenarios.unionByName(
            totals.select("revenue_scenario", "asset_rows", "unmatched_rows"),
            allowMissingColumns=True,
        )
        .groupBy("revenue_scenario")
        .agg(
            F.expr("nvl(sum(asset_rows), 0) AS selected_rows"),
            F.expr("nvl(sum(unmatched_rows), 0) AS unmatched_rows"),
            F.expr(
                """CASE WHEN count(is_stored) = 0 THEN 'no_predictions'
                        WHEN count(asset_rows) = 0 THEN 'no_listed_models'
                        WHEN sum(unmatched_rows) > 0 THEN 'missing_inputs' END AS reason"""
            ),
        )
        .selectExpr(
            "revenue_scenario",
            "if(reason IS NULL, 'ok', 'failed') AS status",
            "reason",
            "selected_rows",
            "unmatched_rows",
        )
    )


def with_prices(totals: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Add spot and fixed prices to the monthly totals, dropping scenarios that cannot be priced.

    The fixed price is the mean spot price over the scenario's last `months` forecast months, across
    all models and stages, so it equals spot in the first month. A scenario has one row per model,
    stage and month regardless of fleet size, so this needs only one small shuffle.
    """
    scenario_window = "PARTITION BY revenue_scenario"
    month_window = f"{scenario_window}, date ORDER BY first_line_id"
    trailing_price_sql = f"(if(opens_month, {PRICE}, NULL)) OVER ({scenario_window} ORDER BY month_number RANGE {months - 1} PRECEDING)"
    return (
        totals.repartition(
            totals.sparkSession.sparkContext.defaultParallelism, "revenue_scenario"
        )
        .selectExpr(
            "*",
            f"sum(unmatched_rows) OVER ({scenario_window}) = 0 AS can_be_priced",
            f"dense_rank() OVER ({scenario_window} ORDER BY date) AS month_number",
            f"row_number() OVER ({month_window}) = 1 AS opens_month",
            f"first(first_price) OVER ({month_window}) AS {PRICE}",
        )
        .filter("can_be_priced")
        .selectExpr(
            "*",
            f"avg{trailing_price_sql} AS {FIXED_PRICE}",
            f"int(count{trailing_price_sql}) AS months_used",
        )
    )


def get_fixed_prices(priced: DataFrame) -> DataFrame:
    """Return the spot and fixed price per revenue scenario and month from the output of `with_prices`."""
    return priced.filter("opens_month").select(
        *SCENARIO_MONTH_KEY, PRICE, FIXED_PRICE, "months_used"
    )


def reprice_from_history(
    priced: DataFrame, price_history: DataFrame, months: int = TRAILING_MONTHS
) -> DataFrame:
    """Recompute the fixed price in the output of `with_prices` from any table of dated spot prices."""
    # Aggregate to one row per month, which bounds the size of both the window and the broadcast.
    monthly_prices = price_history.groupBy("date").agg(F.avg(PRICE).alias(PRICE))
    trailing_window = f"ORDER BY date ROWS {months - 1} PRECEDING"
    fixed_prices = monthly_prices.selectExpr(
        "date", f"avg({PRICE}) OVER ({trailing_window}) AS {FIXED_PRICE}"
    )
    return priced.drop(FIXED_PRICE, "months_used").join(
        F.broadcast(fixed_prices), "date", "left"
    )


def blended_revenue_expr(side: str) -> str:
    """Return SQL that blends fixed and merchant revenue by the row's fixed share, for `side` (actual or predicted)."""
    return f"{SHARE_COLUMN} * {side}_revenue_gbp_fixed + (1 - {SHARE_COLUMN}) * {side}_revenue_gbp_merchant"


def _with_blended_revenue(priced: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Explode rows by share and add fixed and blended revenue. Requires energy, spot revenue and a fixed price."""
    fixed_exprs = (
        f"{side}_generation_owned_mwh_proxy * {FIXED_PRICE} AS {side}_revenue_gbp_fixed"
        for side in SIDES
    )
    blended_exprs = (
        f"{blended_revenue_expr(side)} AS {side}_revenue_gbp_blended" for side in SIDES
    )
    exploded_shares = F.explode(F.lit([float(share) for share in shares]))
    return (
        priced.selectExpr("*", *fixed_exprs)
        .withColumn(SHARE_COLUMN, exploded_shares)
        .selectExpr("*", *blended_exprs)
    )


def revenue_by_asset(
    energy: DataFrame, prices: DataFrame, shares: Sequence[float] = FIXED_SHARES
) -> DataFrame:
    """Compute actual and predicted merchant, fixed and blended revenue for each forecast and share."""
    fixed_prices = prices.select(*SCENARIO_MONTH_KEY, FIXED_PRICE)
    priced = balanced_join(_with_spot_revenue(energy), fixed_prices, SCENARIO_MONTH_KEY)
    return _with_blended_revenue(priced, shares).selectExpr(
        *CASE,
        *ASSET_MONTH,
        *(f"{side}_generation_owned_mwh_proxy" for side in SIDES),
        FIXED_PRICE,
        *(
            f"{side}_revenue_gbp_{kind}"
            for kind in ("merchant", "fixed", "blended")
            for side in SIDES
        ),
        f"{PREDICTED_REVENUE} - {ACTUAL_REVENUE} AS revenue_error_gbp_blended",
        f"abs({PREDICTED_REVENUE} - {ACTUAL_REVENUE}) AS abs_revenue_error_gbp_blended",
    )


def revenue_by_month(
    priced: DataFrame, shares: Sequence[float] = FIXED_SHARES
) -> DataFrame:
    """Compute the portfolio's monthly blended revenue. Errors of different assets can offset each other."""
    return _with_blended_revenue(priced, shares).selectExpr(
        *CASE,
        "date",
        "asset_rows",
        ACTUAL_REVENUE,
        PREDICTED_REVENUE,
        f"{PREDICTED_REVENUE} - {ACTUAL_REVENUE} AS revenue_error_gbp",
        f"abs({PREDICTED_REVENUE} - {ACTUAL_REVENUE}) AS abs_revenue_error_gbp",
    )
