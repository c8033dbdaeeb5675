"""Join utilities that keep partitions balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DIGEST = "_key_digest"

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 18


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose hot keys can always be split by adaptive query execution.

    Spark only splits a skewed partition if no other operator relies on the join's shuffles. When an
    adjacent aggregate or window shares the join's partitioning, as with a deduplicated lookup
    table, the hot key silently stays in one task. Adding a hash of the keys to the join condition
    matches the same rows under a partitioning that no other operator shares. Spark can still
    broadcast a side that is small enough.
    """
    key_hash = F.expr(f"hash({', '.join(keys)}) AS {_DIGEST}")
    return (
        left.select("*", key_hash)
        .join(right.select("*", key_hash), [*keys, _DIGEST], how)
        .drop(_DIGEST)
    )


def bloom_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    Each key sets one bit in a broadcast Bloom filter of bounded size. Keys can collide, so an exact join
    must follow.
    """
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {num_words})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0"),
        "left_semi",
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str = ""
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order` and optionally adding the key's row count as `count_as`.

    Uses an aggregate rather than a window, so that partial aggregation reduces hot keys before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = F.min_by(
        F.struct(*value_columns), F.struct(*order) if len(order) > 1 else order[0]
    ).alias("first")
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(first_row, *count_aggs)
        .select("*", "first.*")
        .drop("first")
    )


def assert_unique_keys(
    df: DataFrame, keys: Sequence[str], table_name: str
) -> DataFrame:
    """Return the same rows with a lazy check that fails on duplicate keys. No separate Spark job is needed."""
    value_aggs = (
        F.expr(f"first({name}) AS {name}") for name in df.columns if name not in keys
    )
    key_strings = ", ".join(f"string({key})" for key in keys)
    error_expr = f"raise_error(concat('{table_name} repeats the key ', concat_ws(', ', {key_strings})))"
    counts_df = df.groupBy(*keys).agg(F.expr("count(*) AS _copies"), *value_aggs)
    return counts_df.filter(f"if(_copies = 1, true, {error_expr})").drop("_copies")


def join_many_to_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    table_name: str = "lookup",
    hot_keys: bool = True,
) -> DataFrame:
    """Perform a left join that fails instead of fanning out if `right` has duplicate keys.

    Pass `hot_keys=False` if `left` is known not to be skewed, so the check and the join share one shuffle of `right`.
    """
    unique_df = assert_unique_keys(right, keys, table_name)
    return (
        balanced_join(left, unique_df, keys, "left")
        if hot_keys
        else left.join(unique_df, list(keys), "left")
    )


def find_key_violations(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the duplicate keys in `right`, with row counts for each side and the extra rows a join would produce."""
    duplicates_df = (
        right.groupBy(*keys)
        .agg(F.count("*").alias("right_rows"))
        .filter("right_rows > 1")
    )
    # Join before counting so that only left rows matching a duplicate key are aggregated.
    matched_df = balanced_join(left.select(*keys), duplicates_df, keys).withColumn(
        "left_rows", F.lit(1)
    )
    return (
        matched_df.unionByName(duplicates_df.withColumn("left_rows", F.lit(0)))
        .groupBy(*keys, "right_rows")
        .agg(F.sum("left_rows").alias("left_rows"))
        .withColumn("extra_rows", F.expr("left_rows * (right_rows - 1)"))
    )
