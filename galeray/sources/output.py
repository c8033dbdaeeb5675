"""Output folder for a job's tables and audit documents."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from galeray.errors import MissingTableError
from galeray.session import run_concurrently
from galeray.sources import files
from galeray.sources.csv import csv_writer
from galeray.sources.tables import nan_as_null
from galeray.sources.workspace import new_scratch_path

# CSV is several times larger than Parquet, so exports of tables above this on-disk size are gzipped.
PLAIN_EXPORT_BYTES = 32 << 20


class Export(NamedTuple):
    """A CSV export specification: output name, source table and sort columns."""

    name: str
    table: str
    order: Sequence[str] = ()


class OutputFolder:
    """Named Parquet tables under one root, laid out so that another job can use it as its data folder.

    A write overwrites only its target table. A table is considered present only after Spark has
    committed it, so an interrupted job is safe to rerun.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named Parquet table."""
        return f"{self.root}/{name}.parquet"

    def csv_path(self, name: str) -> str:
        """Return the path of the named CSV export."""
        return f"{self.root}/{name}.csv"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        self._replace(self.path(name), df.write.format("parquet"))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, (partial(self.write, *table) for table in tables.items())
        )
        return dict(zip(tables, written_dfs, strict=True))

    def export_csv(
        self,
        name: str,
        df: DataFrame,
        sort_cols: Sequence[str] = (),
        compressed: bool = False,
    ) -> str:
        """Write a table to `<name>.csv`, a folder of CSV files with headers, and return its path."""
        path = self.csv_path(name)
        self._replace(path, csv_writer(df, sort_cols, compressed))
        return path

    def export_all(self, exports: Iterable[Export]) -> None:
        """Export stored tables concurrently, writing NaN as an empty cell. Large tables use `.csv.gz` files."""

        def export_table(name: str, table: str, sort_cols: Sequence[str]) -> None:
            df = nan_as_null(self.read(table))
            self.export_csv(
                name,
                df,
                sort_cols,
                files.size_in_bytes(self.spark, self.path(table)) > PLAIN_EXPORT_BYTES,
            )

        run_concurrently(self.spark, (partial(export_table, *spec) for spec in exports))

    def _replace(self, path: str, writer: DataFrameWriter) -> None:
        # Spark writes folders, so a single file at this path is user input rather than previous job output.
        if files.is_file(self.spark, path):
            raise FileExistsError(
                f"{path} was not written by a job and will not be replaced"
            )
        writer.save(path, mode="overwrite")

    def has(self, name: str) -> bool:
        """Return whether the named table has been committed."""
        return files.is_committed(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a committed table, raising `MissingTableError` if it is missing or incomplete."""
        if not self.has(name):
            raise MissingTableError(f"{self.root} holds no finished table {name}")
        return self.spark.read.parquet(self.path(name))

    def write_json(self, name: str, document: Mapping) -> None:
        """Write a small document, such as an audit report, to `<name>.json`."""
        text = json.dumps(document, indent=2, ensure_ascii=False, default=str)
        files.write_text(self.spark, f"{self.root}/{name}.json", text + "\n")

    def read_json(self, name: str) -> dict | None:
        """Read the named JSON document, or return None if it is missing or truncated."""
        path = f"{self.root}/{name}.json"
        try:
            return (
                json.loads(files.read_text(self.spark, path))
                if files.exists(self.spark, path)
                else None
            )
        except ValueError:
            return None
