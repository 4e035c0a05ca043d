"""Rank-based selection that avoids sorting an unbounded group or a whole table in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from bidloom.storage.scratch import materialize


def top_per_group(
    df: DataFrame, group_col: str, metric_col: str, tiebreak_col: str, k: int
) -> DataFrame:
    """Return the top `k` rows per group by `metric_col`, with their rank in `place`.

    Ties are broken by ascending `tiebreak_col`. Spark also applies the row number limit before the
    shuffle, so each task sends at most `k` rows even for a skewed group.
    """
    window = Window.partitionBy(group_col).orderBy(F.desc(metric_col), tiebreak_col)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def top_shares(
    df: DataFrame, group_col: str, item_col: str, metric_col: str, k: int
) -> DataFrame:
    """Return `top_per_group` with each item's `share` of the metric's total over the whole group."""
    totals = df.groupBy(group_col).agg(F.sum(metric_col).alias("total"))
    return (
        top_per_group(df, group_col, metric_col, item_col, k)
        .join(totals, group_col)
        .select(
            group_col,
            item_col,
            "place",
            metric_col,
            (F.col(metric_col) / F.col("total")).alias("share"),
        )
    )


def with_weighted_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the smallest `value` whose cumulative `weight` reaches half of the group's total.

    Only suitable for groups of bounded size.
    """
    window = Window.partitionBy(*group_cols)
    flagged = df.withColumn(
        output_col,
        2 * F.sum(weight).over(window.orderBy(value)) >= F.sum(weight).over(window),
    )
    return flagged.withColumn(
        output_col, F.min(F.when(F.col(output_col), value)).over(window)
    )


def row_at_fraction(
    df: DataFrame, order_cols: Sequence[Column], fraction: Fraction
) -> Row | None:
    """Return the row at 1-based rank ceil(row count * `fraction`), or None if there is no such row.

    The rows are range-partitioned. Partition sizes identify the partition containing the target
    row, and only that partition is sorted.
    """
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    partition_sizes = dict(materialized.groupBy("range").count().collect())
    target_rank = math.ceil(sum(partition_sizes.values()) * fraction)
    for partition_id, size in sorted(partition_sizes.items()):
        if target_rank <= size:
            local_rank = F.row_number().over(
                Window.partitionBy("range").orderBy(*order_cols)
            )
            ranked = materialized.filter(F.col("range") == partition_id).withColumn(
                "place", local_rank
            )
            return (
                ranked.filter(F.col("place") == target_rank).select(df.columns).first()
            )
        target_rank -= size
    return None
