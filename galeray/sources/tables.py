"""Readers for the input tables in a data folder."""

from collections.abc import Iterable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galeray.errors import MissingTableError
from galeray.functions.parsing import quoted
from galeray.session import run_concurrently
from galeray.sources import files
from galeray.sources.csv import read_csv
from galeray.sources.schemas import Table

# Below this on-disk size per core, a table has too few row groups to use every core.
MIN_BYTES_PER_CORE = 32 * 1024 * 1024


def resolve_table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the path of `<name>.parquet`, falling back to `<name>.csv`. Either may be a file or a folder."""
    for extension in ("parquet", "csv"):
        path = f"{data_dir}/{table.name}.{extension}"
        if files.exists(spark, path):
            return path
    raise MissingTableError(f"{data_dir} holds no table {table.name}")


def nan_as_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns. Spark aggregates skip null but propagate NaN."""
    return rows.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in rows.dtypes
        )
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table, validating its required columns and replacing NaN with null."""
    path = resolve_table_path(spark, data_dir, table)
    if path.endswith(".csv"):
        return nan_as_null(read_csv(spark, path, table))
    return nan_as_null(table.check(spark.read.parquet(path)))


def read_optional(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the table is missing."""
    try:
        return read_table(spark, data_dir, table)
    except MissingTableError:
        return create_small_table(spark, [], table.schema)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several input tables, listing their files concurrently."""
    return run_concurrently(
        spark, (partial(read_table, spark, data_dir, table) for table in tables)
    )


def read_payloads(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table of raw JSON payloads, partitioned to use all cores.

    JSON compresses well but is slow to parse, so a table that is small on disk is repartitioned
    before parsing. A large table keeps its input partitioning.
    """
    payloads_df = read_table(spark, data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.size_in_bytes(spark, resolve_table_path(spark, data_dir, table))
        < num_cores * MIN_BYTES_PER_CORE
    )
    return payloads_df.repartition(num_cores) if is_small else payloads_df


def create_small_table(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as coefficients or row counts."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
