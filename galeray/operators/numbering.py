"""Skew-safe row numbering within groups, without a window over each whole group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeray.sources.workspace import stage_as_parquet


def with_group_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `position`, the zero-based row number within each `keys` group, sorted by `order`.

    Rows are range-partitioned evenly, and each partition is offset by the key's row count in earlier
    partitions, so arbitrarily skewed keys are safe. Keys must not be null.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    indexed_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    # Range boundaries are resampled on every execution, so materialize the partitions before counting them.
    staged_df = stage_as_parquet(indexed_df, "ranges")
    preceding_rows_sql = (
        f"sum(_rows) OVER (PARTITION BY {', '.join(keys)} ORDER BY _range) - _rows"
    )
    offsets_df = (
        staged_df.groupBy(*keys, "_range")
        .agg(F.expr("count(*) AS _rows"), F.expr("min(_place) AS _first"))
        .selectExpr(*keys, "_range", f"{preceding_rows_sql} - _first AS _shift")
    )
    return staged_df.join(offsets_df, [*keys, "_range"]).select(
        *df.columns, F.expr("_place + _shift AS position")
    )
