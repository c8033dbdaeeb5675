"""The seven built-in model families, with their fit functions, default hyperparameters and tuning grids."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

from galeray.models.boosting import fit_boosters
from galeray.models.forests import fit_forests
from galeray.models.linear import fit_linear, solve_elastic_net, solve_ridge
from galeray.models.network import fit_networks
from galeray.models.store import RowStore
from galeray.models.trials import FitResults, Params, Trial

type Grids = Mapping[str, Sequence[Params]]


def grid(**choices: Sequence) -> list[Params]:
    """Return the Cartesian product of the parameter values, with the last parameter varying fastest."""
    return [
        dict(zip(choices, values, strict=True)) for values in product(*choices.values())
    ]


@dataclass(frozen=True)
class ModelFamily:
    """A model type. `fit` runs any number of trials on one row store, sharing computation where possible."""

    name: str
    fit: Callable[[RowStore, Sequence[Trial]], FitResults]
    defaults: Params
    grid: Sequence[Params]


_FOREST_DEFAULTS = {
    "trees": 300,
    "max_depth": 8,
    "min_leaf_rows": 3,
    "inputs_per_split": "sqrt",
}
_FOREST_GRID = grid(
    trees=[300, 600],
    max_depth=[8, 12, None],
    min_leaf_rows=[1, 3],
    inputs_per_split=["sqrt", 0.8],
)

RIDGE = ModelFamily(
    "Ridge",
    partial(fit_linear, solve_ridge),
    {"alpha": 1.0},
    grid(alpha=[0.1, 1.0, 5.0, 10.0]),
)
ELASTIC_NET = ModelFamily(
    "ElasticNet",
    partial(fit_linear, solve_elastic_net),
    {"alpha": 0.001, "l1_ratio": 0.5},
    grid(alpha=[0.001, 0.01, 0.1], l1_ratio=[0.2, 0.5, 0.8]),
)
RANDOM_FOREST = ModelFamily(
    "RandomForest",
    partial(fit_forests, randomised=False),
    _FOREST_DEFAULTS,
    _FOREST_GRID,
)
EXTRA_TREES = ModelFamily(
    "ExtraTrees", partial(fit_forests, randomised=True), _FOREST_DEFAULTS, _FOREST_GRID
)
GRADIENT_BOOSTING = ModelFamily(
    "HistGradientBoosting",
    fit_boosters,
    {"max_depth": 3, "learning_rate": 0.08, "trees": 200, "min_leaf_rows": 20},
    grid(
        max_depth=[3, 6],
        learning_rate=[0.03, 0.08],
        trees=[200, 400],
        min_leaf_rows=[10, 20],
    ),
)
STOCHASTIC_BOOSTING = ModelFamily(
    "StochasticBoosting",
    fit_boosters,
    {
        "trees": 200,
        "max_depth": 3,
        "learning_rate": 0.08,
        "sampled_share": 0.8,
        "l1_penalty": 0.0,
        "l2_penalty": 1.0,
    },
    grid(
        trees=[200, 400],
        max_depth=[3, 6],
        learning_rate=[0.03, 0.08],
        sampled_share=[0.8],
        l1_penalty=[0.0, 0.1],
        l2_penalty=[1.0, 3.0],
    ),
)
NETWORK = ModelFamily(
    "MLP",
    fit_networks,
    {"hidden_layers": (64, 32), "l2_strength": 0.0005, "learning_rate": 0.01},
    grid(
        hidden_layers=[(64, 32), (128, 64)],
        l2_strength=[0.0005, 0.005],
        learning_rate=[0.001, 0.01],
    ),
)

LINEAR_FAMILIES = (RIDGE, ELASTIC_NET)
NONLINEAR_FAMILIES = (
    RANDOM_FOREST,
    EXTRA_TREES,
    GRADIENT_BOOSTING,
    STOCHASTIC_BOOSTING,
    NETWORK,
)
FAMILIES = {family.name: family for family in (*LINEAR_FAMILIES, *NONLINEAR_FAMILIES)}

FULL_GRIDS: Grids = {name: family.grid for name, family in FAMILIES.items()}
LINEAR_GRIDS: Grids = {family.name: family.grid for family in LINEAR_FAMILIES}

# For exploratory runs: the full linear grids, plus one small candidate for each expensive family.
QUICK_GRIDS: Grids = {
    **LINEAR_GRIDS,
    RANDOM_FOREST.name: [{**_FOREST_DEFAULTS, "trees": 20}],
    EXTRA_TREES.name: [{**_FOREST_DEFAULTS, "trees": 20}],
    GRADIENT_BOOSTING.name: [
        {**GRADIENT_BOOSTING.defaults, "trees": 10, "learning_rate": 0.5}
    ],
    STOCHASTIC_BOOSTING.name: [
        {**STOCHASTIC_BOOSTING.defaults, "trees": 10, "learning_rate": 0.5}
    ],
    NETWORK.name: [{**NETWORK.defaults, "max_passes": 15}],
}

# Between quick and full: small candidates that vary the hyperparameter each family is most sensitive to.
SHORT_GRIDS: Grids = {
    **LINEAR_GRIDS,
    RANDOM_FOREST.name: grid(
        trees=[30], max_depth=[8], min_leaf_rows=[3], inputs_per_split=["sqrt", 0.8]
    ),
    EXTRA_TREES.name: grid(
        trees=[30], max_depth=[8, 12], min_leaf_rows=[3], inputs_per_split=["sqrt", 0.8]
    ),
    GRADIENT_BOOSTING.name: grid(
        max_depth=[3, 6], learning_rate=[0.3], trees=[15], min_leaf_rows=[20]
    ),
    STOCHASTIC_BOOSTING.name: grid(
        trees=[15], max_depth=[3, 6], learning_rate=[0.3], sampled_share=[0.8]
    ),
    NETWORK.name: grid(
        hidden_layers=[(64, 32), (128, 64)],
        l2_strength=[0.0005],
        learning_rate=[0.01],
        max_passes=[30],
    ),
}

GRID_PRESETS = {"full": FULL_GRIDS, "short": SHORT_GRIDS, "quick": QUICK_GRIDS}


def get_model_families(
    grids: Grids, extra_families: Sequence[ModelFamily] = ()
) -> list[ModelFamily]:
    """Return the built-in families configured with `grids`, followed by `extra_families`, skipping empty grids."""
    families = [
        *(
            replace(FAMILIES[name], grid=candidates)
            for name, candidates in grids.items()
        ),
        *extra_families,
    ]
    if len({family.name for family in families}) < len(families):
        raise ValueError("two model families have the same name")
    return [family for family in families if family.grid]
