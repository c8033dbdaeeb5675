"""Split rows into contiguous shards of near-equal byte size using global prefix sums.

One range shuffle sorts the rows, and each partition computes local prefix sums of their sizes. The partition
totals convert the local sums into global ones, which are split at evenly spaced boundaries. Each task
processes only its own range, regardless of how few shards there are.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeray.functions.arrays import lengths_to_offsets
from galeray.llm.corpus import text_or_empty
from galeray.sources.tables import create_small_table
from galeray.sources.workspace import stage_as_parquet


def _with_local_prefix_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    row_offset = byte_offset = 0
    for batch in batches:
        prefix_sums = byte_offset + lengths_to_offsets(batch["size"].to_numpy())
        numbered = batch.append_column(
            "local_row", pa.array(row_offset + np.arange(batch.num_rows))
        )
        yield numbered.append_column("local_byte", pa.array(prefix_sums[:-1]))
        row_offset = row_offset + batch.num_rows
        byte_offset = prefix_sums[-1]


def _range_partition(
    docs: DataFrame, size: Column, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition, sort and add local prefix sums. Staged to disk because each run resamples the range bounds."""
    partitioned = (
        docs.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            F.struct("*").alias("document"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            F.spark_partition_id().alias("part"),
        )
    )
    schema = partitioned.selectExpr("*", "0L AS local_row", "0L AS local_byte").schema
    return stage_as_parquet(
        partitioned.mapInArrow(_with_local_prefix_sums, schema), "ordered-documents"
    )


def stored_size() -> Column:
    """Return the text size in UTF-8 bytes, plus one for a separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def shard_by_bytes(
    docs: DataFrame, n_shards: int, order_by: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Assign each row to one of `n_shards` contiguous shards of near-equal size, ordered by `order_by`.

    Returns `document` (the whole input row, as a struct), `size` (UTF-8 bytes of the text, plus one
    for a separator), `shard` and `slot` (the row's 0-based position in its shard). Rows are assigned by
    their byte midpoint, so a shard differs from its target size by at most one document, and is empty only if
    a document exceeds the target size. A null text has size 1. Null keys sort first, ties are broken by
    a hash of the text, and duplicate rows get consecutive slots. The struct prevents column name
    collisions, and empty input returns no rows.
    """
    return shard_by_size(
        docs, n_shards, stored_size(), [*order_by, F.xxhash64(text_or_empty())]
    )


def shard_by_size(
    docs: DataFrame, n_shards: int, size: Column, order_by: Sequence[str | Column]
) -> DataFrame:
    """Like `shard_by_bytes`, but with an explicit `size` column, so shards can be planned without shuffling text.

    A size that is null or less than 1 counts as 1. The order of rows that tie in `order_by` is undefined.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    partitioned = _range_partition(docs, size, order_by)

    # Collects only one row per partition to the driver.
    totals = sorted(
        partitioned.groupBy("part")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
        .collect()
    )
    row_offsets = accumulate((total.rows for total in totals), initial=0)
    byte_offsets = list(accumulate((total.size for total in totals), initial=0))
    partition_offsets = create_small_table(
        docs.sparkSession,
        (
            {"part": total.part, "first_row": row_offset, "first_byte": byte_offset}
            for total, row_offset, byte_offset in zip(
                totals, row_offsets, byte_offsets, strict=False
            )
        ),
        "part int, first_row long, first_byte long",
    )

    doubled_midpoint_sql = (
        "CAST(2 * (first_byte + local_byte) + size AS decimal(20, 0))"
    )
    assigned = partitioned.join(F.broadcast(partition_offsets), "part").selectExpr(
        "document",
        "size",
        f"int({doubled_midpoint_sql} * {n_shards} DIV {2 * max(byte_offsets[-1], 1)}) AS shard",
        "first_row + local_row AS row",
    )
    shard_offsets = assigned.groupBy("shard").agg(F.min("row").alias("first_row"))
    return assigned.join(F.broadcast(shard_offsets), "shard").selectExpr(
        "document", "size", "shard", "row - first_row AS slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shard_by_bytes` to a new Parquet dataset partitioned by shard, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
