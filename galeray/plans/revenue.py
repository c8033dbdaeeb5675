"""Queries and jobs that compute revenue from forecasts, along with its accuracy and risk metrics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeray.domain import ASSET_MONTH, MAIN_SPLIT, PRICE, TARGET, TEST
from galeray.errors import InputError
from galeray.operators import revenue, risk
from galeray.operators.baselines import SEASONAL, with_baselines
from galeray.operators.joins import bloom_prefilter
from galeray.operators.panel import clean_panel
from galeray.operators.revenue import FIXED_SHARES
from galeray.plans.dataset import panel_rows
from galeray.session import run_concurrently
from galeray.sources.output import Export, OutputFolder
from galeray.sources.schemas import ASSET_MONTHS, FORECASTS, REVENUE_SCENARIOS
from galeray.sources.tables import read_table, read_tables
from galeray.sources.workspace import checkpointed, stage_as_parquet

# Maximum number of scenario names pushed down to the forecast scan. Above this, the join does the filtering.
MAX_PUSHDOWN_SCENARIOS = 1000

EXPORTS = (
    Export("financial_scenario_status", "revenue_scenario_status"),
    Export("asset_level_revenue_predictions", "asset_revenue"),
    Export("asset_level_financial_metrics", "asset_revenue_metrics"),
    Export("portfolio_monthly_revenue", "portfolio_revenue"),
    Export("portfolio_financial_metrics", "portfolio_metrics"),
    Export("portfolio_risk_metrics", "portfolio_risk"),
    Export(
        "financial_model_comparison_summary",
        "financial_summary",
        ["revenue_scenario", revenue.SHARE_COLUMN, "rank"],
    ),
)


@dataclass(frozen=True)
class RevenueCase:
    """Key of one revenue series: revenue scenario, fixed share, model and stage."""

    revenue_scenario: str = "main_extended"
    fixed_share_assumption: float = 0.8
    model: str = "ExtraTrees"
    stage: str = TEST

    def of(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to this case."""
        for name, value in vars(self).items():
            rows = rows.filter(F.col(name) == value)
        return rows


CENTRAL_CASE = RevenueCase()


@dataclass(frozen=True)
class Pricing:
    """Inputs of a revenue run: forecasts, the scenario listings that select which to price, and the pricing panel."""

    forecasts: DataFrame
    listings: DataFrame
    panel: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Pricing":
        forecasts_df, listings_df, panel_df = read_tables(
            spark, data_dir, FORECASTS, REVENUE_SCENARIOS, ASSET_MONTHS
        )
        return cls(
            forecasts_df,
            listings_df,
            revenue.build_pricing_panel(panel_df.drop("technology", "country")),
        )

    def totals(self, capacity_col: str = "owned_capacity_mw") -> DataFrame:
        """Aggregate the monthly totals from which every result except `by_asset` is derived."""
        return revenue.aggregate_scenario_totals(
            self.forecasts, self.listings, self.panel, capacity_col
        )

    def status(self, totals_df: DataFrame) -> DataFrame:
        """Whether each revenue scenario can be priced."""
        return revenue.get_scenario_status(self.listings, self.forecasts, totals_df)

    def by_asset(
        self, totals_df: DataFrame, shares: Sequence[float] = FIXED_SHARES
    ) -> DataFrame:
        """Compute revenue per forecast in a second pass, using the fixed prices derived from `totals_df`."""
        prices_df = stage_as_parquet(
            revenue.get_fixed_prices(revenue.with_prices(totals_df)), "prices"
        )
        forecasts_df = bloom_prefilter(
            self.forecasts, self.listings, revenue.LISTING_KEY
        )
        energy_df = revenue.compute_owned_energy(
            revenue.join_revenue_scenarios(forecasts_df, self.listings), self.panel
        )
        return revenue.revenue_by_asset(energy_df, prices_df, shares)

    def case_by_month(self, case: RevenueCase) -> DataFrame:
        """Return one case's monthly portfolio revenue. The fixed price uses all of its scenario's models and stages."""
        filtered = replace(
            self,
            listings=self.listings.filter(
                F.col("revenue_scenario") == case.revenue_scenario
            ),
        )
        scenario_names = [
            name
            for (name,) in filtered.listings.select("scenario")
            .distinct()
            .take(MAX_PUSHDOWN_SCENARIOS + 1)
        ]
        if len(scenario_names) <= MAX_PUSHDOWN_SCENARIOS:
            filtered = replace(
                filtered,
                forecasts=filtered.forecasts.filter(
                    F.col("scenario").isin(scenario_names)
                ),
            )
        return case.of(
            revenue.revenue_by_month(
                revenue.with_prices(filtered.totals()), [case.fixed_share_assumption]
            )
        )


def revenue_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per asset and month with the actual value, spot price and owned capacity."""
    return revenue.build_pricing_panel(read_table(spark, data_dir, ASSET_MONTHS))


def revenue_scenario_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each revenue scenario has predictions and whether they all have a capacity and price."""
    pricing = Pricing.read(spark, data_dir)
    return pricing.status(pricing.totals())


def reference_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed price per scenario and month: the trailing twelve-month mean spot price."""
    return revenue.get_fixed_prices(
        revenue.with_prices(Pricing.read(spark, data_dir).totals())
    )


def asset_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual and predicted merchant, fixed and blended revenue per listed forecast and fixed share."""
    pricing = Pricing.read(spark, data_dir)
    return pricing.by_asset(pricing.totals())


def asset_revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue forecast accuracy, pooled over all asset-months."""
    return risk.pooled_accuracy(asset_revenue(spark, data_dir))


def approx_asset_revenue_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate downside revenue percentiles over all asset-months."""
    return risk.estimated_tails(asset_revenue(spark, data_dir))


def portfolio_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual and predicted blended portfolio revenue per month."""
    return revenue.revenue_by_month(
        revenue.with_prices(Pricing.read(spark, data_dir).totals())
    )


def portfolio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio revenue accuracy over all months and over the bottom decile of months."""
    return risk.portfolio_accuracy(
        risk.case_statistics(portfolio_revenue(spark, data_dir))
    )


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the level, volatility and lower tail of actual and predicted portfolio revenue."""
    return risk.risk_profile(risk.case_statistics(portfolio_revenue(spark, data_dir)))


def asset_risk_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's contribution to the portfolio's revenue error, volatility and worst months."""
    pricing = Pricing.read(spark, data_dir)
    totals_df = checkpointed(pricing.totals())
    monthly_df = stage_as_parquet(
        revenue.revenue_by_month(revenue.with_prices(totals_df)), "months"
    )
    return risk.asset_contributions(pricing.by_asset(totals_df), monthly_df)


def revenue_assumption_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each case's total revenue to two simplifications in the standard pricing.

    `ownership_once` avoids applying a partly owned plant's ownership fraction twice, and
    `full_price_history` includes the panel's earlier months in the fixed price.
    """
    pricing = Pricing.read(spark, data_dir)
    capacity_cols = ("owned_capacity_mw", "capacity_mw")
    # Union both variants into one query plan so they reuse the forecast and panel shuffles.
    priced_dfs = (
        revenue.with_prices(pricing.totals(name)).withColumn("capacity", F.lit(name))
        for name in capacity_cols
    )
    combined_df = checkpointed(reduce(DataFrame.union, priced_dfs))
    standard_df, ownership_once_df = (
        combined_df.filter(F.col("capacity") == name) for name in capacity_cols
    )
    variants = {
        "standard": standard_df,
        "ownership_once": ownership_once_df,
        "full_price_history": revenue.reprice_from_history(
            standard_df, price_history=pricing.panel
        ),
    }
    monthly_dfs = (
        revenue.revenue_by_month(priced_df).withColumn("assumption", F.lit(name))
        for name, priced_df in variants.items()
    )
    return risk.totals_against(
        reduce(DataFrame.union, monthly_dfs), "assumption", "standard"
    )


def run_revenue_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shares: Sequence[float] = FIXED_SHARES,
    include_validation: bool = True,
    csv: bool = False,
) -> DataFrame:
    """Price every revenue scenario, write all revenue and risk tables, and return the model ranking.

    Scenarios that cannot be priced are recorded in the status table and skipped; the job fails
    only if none can be priced. If `include_validation` is false, only test forecasts are priced.
    If `csv` is true, the tables are also exported as CSV.
    """
    output, pricing = OutputFolder(spark, output_dir), Pricing.read(spark, data_dir)
    if not include_validation:
        pricing = replace(
            pricing, forecasts=pricing.forecasts.filter(F.col("stage") == TEST)
        )
    totals_df = checkpointed(pricing.totals())
    status_df = output.write("revenue_scenario_status", pricing.status(totals_df))
    scenario_counts = status_df.selectExpr(
        "count_if(status = 'ok') AS priced", "count_if(status != 'ok') AS failed"
    ).first()
    if not scenario_counts.priced:
        raise InputError(
            f"no revenue scenario can be priced; see {output.path('revenue_scenario_status')}"
        )

    def write_asset_tables() -> int:
        asset_revenue_df = output.write(
            "asset_revenue", pricing.by_asset(totals_df, shares)
        )
        output.write("asset_revenue_metrics", risk.pooled_accuracy(asset_revenue_df))
        return asset_revenue_df.count()

    def write_portfolio_tables() -> tuple[int, DataFrame]:
        monthly_df = output.write(
            "portfolio_revenue",
            revenue.revenue_by_month(revenue.with_prices(totals_df), shares),
        )
        stats_df = checkpointed(risk.case_statistics(monthly_df))
        tables = {
            "portfolio_metrics": risk.portfolio_accuracy(stats_df),
            "portfolio_risk": risk.risk_profile(stats_df),
            "financial_summary": risk.financial_summary(stats_df),
        }
        return monthly_df.count(), output.write_all(tables)["financial_summary"]

    def write_scenario_list() -> str:
        # The list grows with the number of runs, so write it separately from the metadata.
        path = f"{output.root}/revenue_run_scenarios.json"
        pricing.listings.distinct().write.json(path, mode="overwrite")
        return path

    asset_row_count, (monthly_row_count, summary_df), scenarios_path = run_concurrently(
        spark, [write_asset_tables, write_portfolio_tables, write_scenario_list]
    )
    if csv:
        output.export_all(EXPORTS)
    metadata = {
        "scenarios": {**scenario_counts.asDict(), "listed_in": scenarios_path},
        "fixed_shares": list(shares),
        "asset_revenue_rows": asset_row_count,
        "portfolio_revenue_rows": monthly_row_count,
    }
    output.write_json("revenue_run", metadata)
    return summary_df


def seasonal_revenue_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = CENTRAL_CASE.fixed_share_assumption,
) -> DataFrame:
    """Compute the error and P10 of the seasonal baseline's portfolio revenue forecast from the raw inputs."""
    panel_df = clean_panel(panel_rows(spark, data_dir)).select(
        F.struct("fetch_id", "time_key").alias("line_id"),
        MAIN_SPLIT.stage().alias("stage"),
        *ASSET_MONTH,
        TARGET,
        PRICE,
        "capacity_mw",
        "ownership_fraction",
    )
    panel_df = stage_as_parquet(panel_df, "panel")
    forecasts_df = with_baselines(panel_df, [SEASONAL]).selectExpr(
        "*",
        "'portfolio' AS revenue_scenario",
        f"'{SEASONAL}' AS model",
        f"{SEASONAL} AS prediction",
    )
    totals_df = revenue.aggregate_monthly_totals(
        revenue.compute_owned_energy(
            forecasts_df, revenue.build_pricing_panel(panel_df)
        )
    )
    monthly_df = revenue.revenue_by_month(
        revenue.with_prices(checkpointed(totals_df)), [share]
    )
    return risk.case_statistics(monthly_df).select(
        "stage",
        "months",
        *risk.DOWNSIDE_MEASURES,
        *risk.DOWNSIDE_COLUMNS,
        "actual_p10",
        "predicted_p10",
    )


QUERIES = (
    revenue_panel,
    revenue_scenario_status,
    reference_price,
    asset_revenue,
    asset_revenue_metrics,
    approx_asset_revenue_tails,
    portfolio_revenue,
    portfolio_metrics,
    portfolio_risk,
    asset_risk_contributions,
    revenue_assumption_sensitivity,
    run_revenue_risk,
    seasonal_revenue_risk,
)
