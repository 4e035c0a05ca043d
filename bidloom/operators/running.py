"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.storage.scratch import materialize


def running_totals(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a cumulative sum of each of the `amounts` within each `group`, including the current row.

    A plain window would sort a whole group in one task. Instead, rows are split into equal-sized range
    partitions, summed locally, and offset by the group's total from preceding partitions. Null keys
    form their own group, and nulls sort first in `order`. Tied rows are accumulated one at a time.
    """
    # Use the input partition ID as a tiebreaker so identical rows also spread across range partitions.
    with_amounts = rows.withColumns({**amounts, "_range": F.spark_partition_id()})
    partitioned = with_amounts.repartitionByRange(*group, *order, "_range")
    materialized = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    keyed = materialized.withColumn("_group", F.struct(F.lit(0), *group))

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = keyed.groupBy("_group", "_range").agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    preceding_totals = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in amounts]
    )
    # Only a partition's first group can start in an earlier one, so this has at most one row per partition.
    offsets = subtotals.select(
        "_group",
        "_range",
        F.when(F.count("*").over(preceding_window) > 0, preceding_totals).alias(
            "_carried"
        ),
    ).filter("_carried IS NOT NULL")

    cumulative_window = (
        Window.partitionBy("_range", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        keyed.repartitionById(max(1, len(materialized.inputFiles())), "_range")
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(cumulative_window))
                for name in amounts
            }
        )
        .join(F.broadcast(offsets), ["_group", "_range"], "left")
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(F.col("_carried")[name])
                for name in amounts
            }
        )
        .drop("_group", "_range", "_carried")
    )
