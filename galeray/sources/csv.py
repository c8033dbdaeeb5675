"""Read spreadsheet CSV exports and write CSV that round-trips losslessly."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from galeray.functions.parsing import quoted
from galeray.sources.schemas import Table, to_ddl

# Multiline CSV files are not splittable across tasks, so cap the file size.
ROWS_PER_FILE = 1_000_000

# Matches the names that Spark and spreadsheet tools generate for columns with a blank header.
_UNNAMED_COLUMN_PATTERN = re.compile(r"_c\d+|Unnamed.*")

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LINE_END = "\n"

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def csv_writer(
    df: DataFrame, sort_cols: Sequence[str] = (), compressed: bool = False
) -> DataFrameWriter:
    """Return a CSV writer whose output, in file name order, is sorted by `sort_cols`. Nested columns become JSON."""
    json_cols = {
        name: F.to_json(quoted(name))
        for name, data_type in df.dtypes
        if data_type.endswith(">")
    }
    output_df = (df.orderBy(*sort_cols) if sort_cols else df).withColumns(json_cols)
    options = {
        "quoteAll": True,
        "lineSep": LINE_END,
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    return output_df.write.format("csv").options(
        **_DIALECT, **options, **(_GZIP_OPTIONS if compressed else {})
    )


def read_csv(
    spark: SparkSession, path: str, table: Table, line_sep: str | None = None
) -> DataFrame:
    """Read CSV, taking column names from the header and types from the schema of `table`.

    Unnamed columns are dropped, undeclared columns stay strings and unparseable values become null.
    If the schema has a `line_id` and the file does not, rows are numbered in file order. The line
    separator is auto-detected by default; passing `line_sep` preserves carriage returns inside values.
    """
    options = {
        **_DIALECT,
        "multiLine": True,
        **({"lineSep": line_sep} if line_sep else {}),
    }
    header = spark.read.options(**options).csv(path).columns
    schema = to_ddl(
        {quoted(name): table.columns.get(name, "string") for name in header}
    )
    df = (
        spark.read.options(**options)
        .schema(schema)
        .csv(path)
        .drop(*filter(_UNNAMED_COLUMN_PATTERN.fullmatch, header))
    )
    if "line_id" in table.columns and "line_id" not in df.columns:
        df = df.select((F.monotonically_increasing_id() + 1).alias("line_id"), "*")
    return table.check(df)
