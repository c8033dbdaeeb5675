"""Per-asset time series features: lags, rolling statistics and anomalies.

Windows are row-based rather than month-based: missing months are skipped and duplicate months count separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeray.operators.joins import balanced_join
from galeray.session import choose_partition_count
from galeray.sources.workspace import checkpointed

# Assets with more rows than this are split across multiple tasks.
MAX_UNSPLIT_SERIES_ROWS = 50_000

# Chunks are hash-partitioned, which only balances the load if there are more chunks than tasks.
CHUNKS_PER_TASK = 4


@dataclass(frozen=True)
class Lag:
    """The value of `column` lagged by `rows` rows."""

    column: str
    rows: int

    @property
    def name(self) -> str:
        return f"{self.column}_lag{self.rows}"

    def over(self, window_spec: str) -> str:
        return f"lag({self.column}, {self.rows}) OVER ({window_spec}) AS {self.name}"


@dataclass(frozen=True)
class Rolling:
    """The `mean` or sample `std` of the previous `rows` rows, requiring at least `min_values` non-null values."""

    column: str
    rows: int
    min_values: int = 1
    statistic: str = "mean"

    @property
    def name(self) -> str:
        return f"{self.column}_roll{self.rows}_{self.statistic}"

    def over(self, window_spec: str) -> str:
        agg_func = {"mean": "avg", "std": "stddev_samp"}[self.statistic]
        window_expr = f"({self.column}) OVER ({window_spec} ROWS BETWEEN {self.rows} PRECEDING AND 1 PRECEDING)"
        return f"CASE WHEN count{window_expr} >= {self.min_values} THEN {agg_func}{window_expr} END AS {self.name}"


@dataclass(frozen=True)
class Anomaly:
    """The deviation from the asset's normal (long-term mean) for the same calendar month.

    The normal covers all years, including later ones, unless `normals_until` sets a cutoff date.
    """

    column: str
    normals_until: date | None = None

    @property
    def name(self) -> str:
        return f"{self.column}_anomaly"

    @property
    def normal(self) -> str:
        if self.normals_until is None:
            return f"avg({self.column})"
        return (
            f"avg(CASE WHEN date <= DATE'{self.normals_until}' THEN {self.column} END)"
        )


type Trailing = Lag | Rolling


@dataclass(frozen=True)
class Layout:
    """Partitioning strategy for a panel: by asset, or in chunks if any asset has too many rows for one task."""

    partitions: int
    in_pieces: bool

    @classmethod
    def suiting(
        cls, df: DataFrame, longest_whole: int = MAX_UNSPLIT_SERIES_ROWS
    ) -> "Layout":
        """Choose a layout from the row count of each asset, reading only `asset_id`."""
        counts_df = df.groupBy("asset_id").count()
        total_rows, max_asset_rows = counts_df.selectExpr(
            "nvl(sum(count), 0)", "nvl(max(count), 0)"
        ).first()
        # Use at least two partitions so that small and large panels get the same query plan.
        return cls(
            max(choose_partition_count(df.sparkSession, total_rows), 2),
            in_pieces=max_asset_rows > longest_whole,
        )


def with_history(
    panel: DataFrame,
    features: Sequence[Trailing | Anomaly],
    order: Sequence[str] = ("date", "line_id"),
    layout: Layout | None = None,
) -> DataFrame:
    """Add the given features. The `order` columns must uniquely identify a row within an asset.

    Normally all features share one shuffle by asset. A chunked layout computes the same values
    without any task holding an entire asset. If `layout` is omitted, the panel is counted first to choose one.
    """
    layout = layout or Layout.suiting(panel)
    trailing = [feature for feature in features if not isinstance(feature, Anomaly)]
    anomalies = [feature for feature in features if isinstance(feature, Anomaly)]
    if not layout.in_pieces:
        partitioned_df = panel.repartition(layout.partitions, "asset_id")
        return _anomalies_by_window(
            _with_trailing_features(partitioned_df, trailing, "asset_id", order),
            anomalies,
        )
    if trailing:
        panel = _with_trailing_features_chunked(
            panel, trailing, order, layout.partitions
        )
    return _anomalies_by_join(panel, anomalies) if anomalies else panel


def _with_trailing_features(
    df: DataFrame, features: Sequence[Trailing], partition_by: str, order: Sequence[str]
) -> DataFrame:
    window_spec = f"PARTITION BY {partition_by} ORDER BY {', '.join(order)}"
    return df.selectExpr("*", *(feature.over(window_spec) for feature in features))


def _with_trailing_features_chunked(
    panel: DataFrame,
    features: Sequence[Trailing],
    order: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Compute trailing features over evenly sized range partitions, each padded with its lookback rows.

    Later chunks only need the last N rows of a chunk, where N is the longest lookback. Those rows
    are replicated to the next N chunks, which is enough even if each chunk holds a single row.
    """
    max_lookback = max(feature.rows for feature in features)
    partitioned_df = panel.repartitionByRange(
        num_partitions * CHUNKS_PER_TASK, "asset_id", *order
    )
    # Range boundaries are resampled each time the shuffle is planned, so checkpoint to keep them stable.
    chunked_df = checkpointed(
        partitioned_df.withColumn("_piece", F.spark_partition_id())
    )
    order_desc = ", ".join(f"{name} DESC" for name in ("asset_id", *order))
    overlap_df = (
        chunked_df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY _piece ORDER BY {order_desc}) AS _from_end",
        )
        .filter(f"_from_end <= {max_lookback}")
        .withColumn(
            "_piece", F.expr(f"explode(sequence(_piece + 1, _piece + {max_lookback}))")
        )
    )
    padded_df = chunked_df.unionByName(
        overlap_df, allowMissingColumns=True
    ).repartition(num_partitions, "asset_id", "_piece")
    result_df = _with_trailing_features(padded_df, features, "asset_id, _piece", order)
    return result_df.filter("_from_end IS NULL").drop("_piece", "_from_end")


def _anomalies_by_window(panel: DataFrame, features: Sequence[Anomaly]) -> DataFrame:
    window_spec = "PARTITION BY asset_id, month(date)"
    anomaly_exprs = (
        f"{feature.column} - {feature.normal} OVER ({window_spec}) AS {feature.name}"
        for feature in features
    )
    return panel.selectExpr("*", *anomaly_exprs)


def _anomalies_by_join(panel: DataFrame, features: Sequence[Anomaly]) -> DataFrame:
    keys = ["asset_id", "_month"]
    df = panel.withColumn("_month", F.month("date"))
    normals_df = df.groupBy(*keys).agg(
        *(
            F.expr(f"{feature.normal} AS _{feature.column}_normal")
            for feature in features
        )
    )
    return balanced_join(df, normals_df, keys, "left").selectExpr(
        *panel.columns,
        *(
            f"{feature.column} - _{feature.column}_normal AS {feature.name}"
            for feature in features
        ),
    )
