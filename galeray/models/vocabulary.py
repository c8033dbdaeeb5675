"""Vocabulary of the categorical features, stored as a lookup table.

Categories are encoded and decoded by joining on this table, so models only see integer codes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeray.functions.arrays import lengths_to_offsets
from galeray.operators.joins import balanced_join
from galeray.operators.numbering import with_group_position
from galeray.sources.workspace import stage_as_parquet


@dataclass(frozen=True)
class Vocabulary:
    """Category lookup table with per-feature statistics.

    `table` has one row per `feature` and `category`, with its count (`rows`) and index in code point order
    (`position`). Per feature, `sizes` holds the cardinality and `commonest` the most frequent category's index.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    commonest: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from `df`. Categories are matched exactly, and nulls are excluded."""
        map_entries = ", ".join(f"'{name}', {name}" for name in features)
        counts_df = (
            df.selectExpr(
                f"explode(CAST(map({map_entries}) AS map<string, string>)) AS (feature, category)"
            )
            .filter("category IS NOT NULL")
            .groupBy("feature", "category")
            .agg(F.expr("count(*) AS rows"))
        )
        indexed_df = with_group_position(counts_df, ["feature"], ["category"])
        vocab_df = stage_as_parquet(
            indexed_df.withColumn("position", F.col("position").cast("int")),
            "vocabulary",
        )
        mode_position = F.expr("min_by(position, struct(-rows, position)) AS commonest")
        stats = (
            vocab_df.groupBy("feature")
            .agg(F.expr("count(*) AS size"), mode_position)
            .collect()
        )
        sizes = dict.fromkeys(features, 0) | {row.feature: row.size for row in stats}
        return cls(vocab_df, sizes, {row.feature: row.commonest for row in stats})

    @property
    def first_codes(self) -> np.ndarray:
        """Start offset of each feature's codes, plus the end offset. A feature's first code is reserved for null."""
        return lengths_to_offsets(np.array([size + 1 for size in self.sizes.values()]))

    def _by_feature(self, values: Mapping[str, int]) -> Column:
        map_entries = ", ".join(f"'{name}', {value}" for name, value in values.items())
        return F.expr(f"CAST(map({map_entries}) AS map<string, int>)[feature]")

    def described(self) -> DataFrame:
        """Return the table with each category's `code` (unique across features) and an `is_commonest` flag."""
        offset = self._by_feature(dict(zip(self.sizes, self.first_codes, strict=False)))
        is_most_frequent = F.col("position") == self._by_feature(self.commonest)
        return self.table.withColumns(
            {"code": offset + F.col("position") + 1, "is_commonest": is_most_frequent}
        )

    def _with_positions(self, df: DataFrame) -> DataFrame:
        for name in self.sizes:
            lookup_df = self.table.filter(F.col("feature") == name).selectExpr(
                f"category AS {name}", f"position AS _{name}"
            )
            df = balanced_join(df, lookup_df, [name], "left")
        return df

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add a `codes` array with one code per feature. Expects the data the vocabulary was built from."""
        offsets = zip(self.sizes, self.first_codes, strict=False)
        code_exprs = ", ".join(
            f"{offset} + coalesce(_{name} + 1, 0)" for name, offset in offsets
        )
        return self._with_positions(df).withColumn(
            "codes", F.expr(f"CAST(array({code_exprs}) AS array<int>)")
        )

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add one-hot `indicators`. Nulls are imputed with the mode, and unseen categories encode as all zeros."""
        array_exprs = ["CAST(array() AS array<double>)"]
        for name, size in self.sizes.items():
            if size:
                position = f"if({name} IS NULL, {self.commonest[name]}, _{name})"
                array_exprs.append(
                    f"transform(array_repeat({position}, {size}), (own, other) -> double(own <=> other))"
                )
        return self._with_positions(df).withColumn(
            "indicators", F.expr(f"concat({', '.join(array_exprs)})")
        )
