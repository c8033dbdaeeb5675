"""Caching, checkpointing and staging of intermediate results. Losing an executor costs only recomputation."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from galeray.session import is_local
from galeray.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

StagingFunction = Callable[[DataFrame, str], DataFrame]

_setup_lock = threading.Lock()


@cache
def _create_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="galeray-", ignore_cleanup_errors=True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`, made ready for checkpoints.

    Only a local session may leave the setting unset. It gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        current_folder = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
        if not folder:
            if not is_local(sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            folder = _create_temp_folder().name
        if not current_folder:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup for a chain of `stage_as_parquet` steps instead of waiting for GC."""
    previous_value = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_SETTING, previous_value)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and truncate the lineage. Use for results that are read more than once."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def delete_checkpoint(checkpoint_df: DataFrame) -> None:
    """Delete the files that `checkpointed` wrote for a DataFrame. Call once a later checkpoint supersedes it."""
    checkpoint_df.unpersist()
    files.remove_scratch_folder(
        checkpoint_df.sparkSession,
        checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )


def _read_staged(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Like `checkpointed`, but materialize as Parquet. Use for a join result that feeds another join.

    A checkpoint inherits its plan's size estimate, which is far too high after a join. A Parquet
    table reports its actual size, so the next join gets a better plan, and it supports column pruning.
    """
    return _read_staged(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[StagingFunction]:
    """Yield a function like `stage_as_parquet` that writes to a new scratch folder, deleted on exit."""
    folder = new_scratch_path(spark, "scratch")
    try:
        yield lambda rows, label: _read_staged(
            rows, f"{folder}/{label}-{uuid.uuid4().hex}"
        )
    finally:
        files.remove_scratch_folder(spark, folder)
