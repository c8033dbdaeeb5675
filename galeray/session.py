"""SparkSession setup, partition sizing and concurrent job submission."""

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job compiles several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of each column expression costs about a dozen JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {"spark.driver.memory": "8g", "spark.sql.shuffle.partitions": "8"}

CONCURRENT_JOBS = 8

# Partition size bounds for wide rows: large enough to justify the task overhead, small enough to sort or cache whole.
FEWEST_ROWS, MOST_ROWS = 4_000, 250_000


def is_local(master: str) -> bool:
    """Return whether the master URL specifies single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("galeray")
    if master:
        builder = builder.master(master)
        if is_local(master):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def fork_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster with config overrides, leaving the caller's session unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | dict(overrides)).items():
        if initial_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` so it runs with the config of `spark`. This works because a union uses its left side's session."""
    placeholder_df = spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema)
    )
    return placeholder_df.filter(F.lit(False)).union(df)


def choose_partition_count(
    spark: SparkSession, row_count: int, min_partition_rows: int = FEWEST_ROWS
) -> int:
    """Return a partition count for a step with a high per-row compute cost.

    Adaptive query execution sizes partitions by bytes, which would give such a step too few tasks.
    """
    return max(
        min(spark.sparkContext.defaultParallelism, row_count // min_partition_rows),
        ceil(row_count / MOST_ROWS),
        1,
    )


def run_concurrently[T](
    spark: SparkSession,
    steps: Iterable[Callable[[], T]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[T]:
    """Run steps that submit Spark jobs in a thread pool and return their results in order.

    A single job rarely saturates a cluster for its whole duration. The steps inherit the caller's
    job group and tags, so cancelling the caller's jobs cancels theirs too. Once a failure is
    raised, steps that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
