"""The scenarios of the experiment matrix, their sizes and their cross-validation folds.

A scenario combines a split, an asset subset and a feature set. The first two form its *cohort*,
which determines its rows. Anything that does not depend on features is computed once per cohort.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeray.domain import EARLY_SPLIT, MAIN_SPLIT, TEST, TRAIN, VALIDATION, Split
from galeray.sources.tables import create_small_table

ALL_ASSETS = "all_assets"
TECHNOLOGY_SUBSET_PREFIX = "technology_"
TECHNOLOGY_SCENARIO_PREFIX = "main_extended_"
COHORT_KEY = ("split", "subset")

# Maps each stage to its column name prefix and the minimum row count required to run a scenario.
STAGE_MIN_ROWS = {TRAIN: ("train", 24), VALIDATION: ("valid", 6), TEST: ("test", 6)}
FOLDS = 4


@dataclass(frozen=True)
class Subset:
    """A named filter on the panel, given as a Column or a SQL string. Subsets are compared by name only."""

    name: str
    condition: Column | str = field(compare=False)

    def holds(self) -> Column:
        """Return the subset's membership predicate, treating a null condition as false."""
        return (
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        ).eqNullSafe(True)


WHOLE_FLEET = Subset(ALL_ASSETS, "true")


@dataclass(frozen=True)
class Scenario:
    """The configuration of a single experiment."""

    name: str
    feature_spec: str = "extended"
    split: Split = MAIN_SPLIT
    subset: Subset = WHOLE_FLEET

    @property
    def cohort(self) -> tuple[str, str]:
        """The scenario's values for the `COHORT_KEY` columns."""
        return self.split.name, self.subset.name

    @property
    def labels(self) -> dict[str, str]:
        """The column values that identify this scenario's rows in result tables."""
        return {
            "scenario": self.name,
            "feature_spec": self.feature_spec,
            "subset": self.subset.name,
        }


MAIN_SCENARIO = Scenario("main_all_assets")
FLEET_SCENARIOS = (
    MAIN_SCENARIO,
    Scenario("main_core_features", feature_spec="core"),
    Scenario("main_autoreg_features", feature_spec="autoreg"),
    Scenario("alt_split_extended", split=EARLY_SPLIT),
)
_FLEET_SPLITS = tuple(dict.fromkeys(scenario.split for scenario in FLEET_SCENARIOS))


def get_scenario(name: str) -> Scenario:
    """Return the fleet or single-technology scenario with the given name."""
    if name.startswith(TECHNOLOGY_SCENARIO_PREFIX):
        technology = name.removeprefix(TECHNOLOGY_SCENARIO_PREFIX)
        return Scenario(
            name,
            subset=Subset(
                TECHNOLOGY_SUBSET_PREFIX + technology, F.col("technology") == technology
            ),
        )
    for scenario in FLEET_SCENARIOS:
        if scenario.name == name:
            return scenario
    raise ValueError(f"unknown scenario {name}")


def _distinct_cohorts(scenarios: Iterable[Scenario]) -> list[tuple[Split, Subset]]:
    return list(
        dict.fromkeys((scenario.split, scenario.subset) for scenario in scenarios)
    )


def expand_by_cohort(panel: DataFrame, scenarios: Sequence[Scenario] = ()) -> DataFrame:
    """Explode each row into one row per cohort it belongs to, with its `stage` in that cohort.

    Uses the cohorts of `scenarios`, defaulting to those of the fleet scenarios plus one per technology.
    """

    def build_cohort_struct(split: Split, subset: Column) -> Column:
        return F.struct(
            F.lit(split.name).alias("split"),
            subset.alias("subset"),
            split.stage().alias("stage"),
        )

    cohorts = _distinct_cohorts(scenarios or FLEET_SCENARIOS)
    cohort_structs = [
        build_cohort_struct(split, F.when(subset.holds(), subset.name))
        for split, subset in cohorts
    ]
    if not scenarios:
        cohort_structs.append(
            build_cohort_struct(
                MAIN_SPLIT, F.concat(F.lit(TECHNOLOGY_SUBSET_PREFIX), "technology")
            )
        )
    return (
        panel.drop("stage")
        .select("*", F.inline(F.array(*cohort_structs)))
        .filter("subset IS NOT NULL")
    )


def expand_by_scenario(cohort_df: DataFrame) -> DataFrame:
    """Explode each cohort row into one row per scenario of that cohort, adding `scenario` and `feature_spec`."""

    def build_scenario_structs(split: Split) -> str:
        split_scenarios = (
            scenario for scenario in FLEET_SCENARIOS if scenario.split == split
        )
        return ", ".join(
            f"struct('{scenario.name}' AS scenario, '{scenario.feature_spec}' AS feature_spec)"
            for scenario in split_scenarios
        )

    scenario_name_sql = f"'{TECHNOLOGY_SCENARIO_PREFIX}' || substr(subset, {len(TECHNOLOGY_SUBSET_PREFIX) + 1})"
    technology_struct = f"struct({scenario_name_sql} AS scenario, '{Scenario.feature_spec}' AS feature_spec)"
    when_clauses = [
        f"WHEN subset != '{ALL_ASSETS}' THEN array({technology_struct})",
        *(
            f"WHEN split = '{split.name}' THEN array({build_scenario_structs(split)})"
            for split in _FLEET_SPLITS
        ),
    ]
    return cohort_df.selectExpr(f"inline(CASE {' '.join(when_clauses)} END)", "*").drop(
        "split"
    )


def compute_cohort_sizes(
    panel: DataFrame, scenarios: Sequence[Scenario] = ()
) -> DataFrame:
    """Count rows and assets per stage of each cohort, and flag cohorts that are too small to run."""
    stage_counts = (
        expand_by_cohort(panel, scenarios)
        .groupBy(*COHORT_KEY, "stage")
        .agg(F.expr("count(*) AS rows"), F.expr("count(DISTINCT asset_id) AS assets"))
    )
    # Include every requested cohort, even if it has no rows.
    requested_keys = (
        dict(zip(COHORT_KEY, scenario.cohort, strict=True))
        for scenario in scenarios or FLEET_SCENARIOS
    )
    requested_cohorts = create_small_table(
        panel.sparkSession, requested_keys, "split string, subset string"
    )
    count_exprs = [
        F.expr(f"sum(if(stage = '{stage}', {measure}, 0)) AS {prefix}_{measure}")
        for measure in ("rows", "assets")
        for stage, (prefix, _) in STAGE_MIN_ROWS.items()
    ]
    is_empty = " OR ".join(
        f"{prefix}_rows = 0" for prefix, _ in STAGE_MIN_ROWS.values()
    )
    is_too_small = " OR ".join(
        f"{prefix}_rows < {min_rows}" for prefix, min_rows in STAGE_MIN_ROWS.values()
    )
    return (
        stage_counts.unionByName(requested_cohorts, allowMissingColumns=True)
        .groupBy(*COHORT_KEY)
        .agg(*count_exprs)
        .selectExpr(
            "*",
            f"if({is_too_small}, 'skipped', 'ok') AS status",
            f"CASE WHEN {is_empty} THEN 'empty split' WHEN {is_too_small} THEN 'too few rows' END AS reason",
        )
    )


def build_cohort_folds(
    panel: DataFrame, scenarios: Sequence[Scenario] = (), folds: int = FOLDS
) -> DataFrame:
    """Build expanding-window cross-validation folds from each cohort's months before the test period.

    Each of the last `folds` equal-length blocks of months is the validation set of one fold, which
    trains on all earlier months. A cohort with fewer than `folds + 2` months has no folds.
    """
    cohort_window = f"PARTITION BY {', '.join(COHORT_KEY)}"
    pre_test_rows = expand_by_cohort(panel, scenarios).filter(f"stage != '{TEST}'")
    monthly_counts = pre_test_rows.groupBy(*COHORT_KEY, "date").agg(
        F.expr("count(*) AS rows")
    )
    return (
        monthly_counts.selectExpr(
            "*",
            f"count(*) OVER ({cohort_window}) AS months",
            f"row_number() OVER ({cohort_window} ORDER BY date DESC) - 1 AS later_months",
        )
        .filter(f"months >= {folds + 2}")
        .selectExpr(
            "*",
            f"{folds - 1} - later_months DIV greatest(months DIV {folds + 1}, 1) AS block",
            f"explode(sequence(0, {folds - 1})) AS fold",
        )
        .groupBy(*COHORT_KEY, "fold")
        .agg(
            F.expr("max(date) FILTER (WHERE block < fold) AS train_end"),
            F.expr("min(date) FILTER (WHERE block = fold) AS valid_start"),
            F.expr("max(date) FILTER (WHERE block = fold) AS valid_end"),
            F.expr("sum(rows) FILTER (WHERE block < fold) AS train_rows"),
            F.expr("sum(rows) FILTER (WHERE block = fold) AS valid_rows"),
        )
    )
