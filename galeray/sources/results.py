"""Experiment result tables, partitioned by scenario, feature set and subset."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeray.errors import MissingTableError
from galeray.functions.names import model_kind
from galeray.session import rebind_to_session, fork_session
from galeray.sources import files
from galeray.sources.folders import write_folders
from galeray.sources.schemas import FORECASTS, to_ddl

RUN_KEY = ("scenario", "feature_spec", "subset")

# Path-safe names are used as partition values unchanged. Others are encoded as a readable stem plus a hash.
SAFE_NAME_PATTERN = "[a-z][a-z0-9_]{0,99}"
NOT_IN_STEM, STEM_LENGTH = "[^A-Za-z0-9_]", 40

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default, Spark's partition discovery launches one listing task per folder, up to 10,000 tasks.
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


def encode_partition_value(name: str) -> str:
    """Encode a name as a path-safe partition value."""
    if re.fullmatch(SAFE_NAME_PATTERN, name):
        return name
    return f"{re.sub(NOT_IN_STEM, '', name)[:STEM_LENGTH]}-{hashlib.sha1(name.encode()).hexdigest()}"


def _encode_partition_column(names: Column) -> Column:
    stem = F.substring(F.regexp_replace(names, NOT_IN_STEM, ""), 1, STEM_LENGTH)
    return F.when(names.rlike(rf"\A{SAFE_NAME_PATTERN}\z"), names).otherwise(
        F.concat_ws("-", stem, F.sha1(names))
    )


def _run_partition_path(levels: Sequence[str], names: Sequence[str | None]) -> str:
    pairs = zip(levels, names, strict=True)
    return "/".join(
        f"{level}={NULL_PARTITION if name is None else encode_partition_value(name)}"
        for level, name in pairs
    )


class PartitionedResultTable:
    """A result table holding multiple runs, partitioned by run key.

    The original key values are also stored as data columns, so they round-trip on any file system,
    even if they are empty, very long, contain a slash or differ only in case.
    """

    levels = RUN_KEY

    def __init__(self, spark: SparkSession, root: str, columns: Mapping[str, str]):
        self.spark = spark
        self.root = root
        self.columns = {**dict.fromkeys(self.levels, "string"), **columns}

    def publish(self, df: DataFrame) -> None:
        """Write any number of runs in one job, overwriting only the partitions present in `df`."""
        is_new = not files.exists(self.spark, self.root)
        if is_new and (local_root := files.to_local_path(self.spark, self.root)):
            rebalanced_df = self._dealt(df)
            data_cols = [
                name for name in rebalanced_df.columns if name not in self.levels
            ]
            write_folders(
                rebalanced_df,
                local_root,
                self._keys,
                partial(_run_partition_path, self.levels),
                data_cols,
            )
            return
        writer = self._arranged(df).write.partitionBy(*self.levels)
        if not is_new:
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        writer.parquet(self.root)

    def replace_scenario(self, scenario: str, df: DataFrame) -> None:
        """Overwrite all results of one scenario, leaving other scenarios untouched."""
        scenario_df = self._arranged(df.filter(F.col("scenario") == scenario)).drop(
            "scenario"
        )
        writer = scenario_df.write.partitionBy(*self.levels[1:]).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self._folder(scenario), mode="overwrite")

    def read(self, scenarios: Sequence[str] | None = None) -> DataFrame:
        """Read all results, or only the given scenarios without listing the other partitions."""
        folders = (
            [self.root]
            if scenarios is None
            else [self._folder(name) for name in scenarios]
        )
        if not files.exists(self.spark, self.root):
            raise MissingTableError(f"{self.root} holds no results")
        if missing := [
            name
            for name in scenarios or ()
            if not files.glob_paths(self.spark, f"{self._folder(name)}/*=*")
        ]:
            raise MissingTableError(
                f"{self.root} holds no results of {', '.join(missing)}"
            )
        schema = to_ddl(
            {**self.columns, **{f"exact_{name}": "string" for name in RUN_KEY}}
        )
        num_tasks = LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        session = (
            fork_session(self.spark, {LISTING_SETTING: str(num_tasks)})
            if scenarios is None
            else self.spark
        )
        df = rebind_to_session(
            self.spark,
            session.read.schema(schema).option("basePath", self.root).parquet(*folders),
        )
        return df.selectExpr(
            *(
                f"exact_{name} AS {name}" if name in RUN_KEY else name
                for name in self.columns
            )
        )

    @property
    def _keys(self) -> list[str]:
        return [f"exact_{name}" if name in RUN_KEY else name for name in self.levels]

    def _dealt(self, df: DataFrame) -> DataFrame:
        keyed_df = df.selectExpr(
            *self.columns, *(f"{name} AS exact_{name}" for name in RUN_KEY)
        )
        # Rebalancing writes a small run as one file and splits a large run across many tasks.
        return keyed_df.drop(*RUN_KEY).hint("rebalance", *self._keys)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return self._dealt(df).withColumns(
            {name: _encode_partition_column(F.col(f"exact_{name}")) for name in RUN_KEY}
        )

    def _folder(self, scenario: str) -> str:
        return f"{self.root}/scenario={encode_partition_value(scenario)}"


class PartitionedPredictionTable(PartitionedResultTable):
    """A prediction table, partitioned by run key and model kind (baseline, fitted model or ensemble)."""

    levels = (*RUN_KEY, "kind")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, FORECASTS.columns)

    def _dealt(self, df: DataFrame) -> DataFrame:
        return super()._dealt(df.withColumn("kind", model_kind(F.col("model"))))
