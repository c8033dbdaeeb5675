"""Registry of the predefined queries, used by the CLI to look them up by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from galeray.plans import (
    audits,
    dataset,
    evaluation,
    experiments,
    features,
    forecasting,
    handover,
    ingest,
    outlook,
    reports,
    revenue,
    selection,
    streams,
    study,
    weather,
)

# Listed in pipeline order.
MODULES = (
    ingest,
    weather,
    dataset,
    audits,
    features,
    forecasting,
    selection,
    experiments,
    evaluation,
    revenue,
    outlook,
    reports,
    handover,
    study,
    streams,
)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every function listed in the `QUERIES` of a `galeray.plans` module, keyed by name."""
    return {query.__name__: query for module in MODULES for query in module.QUERIES}
