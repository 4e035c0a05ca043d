"""Upsert and merge operations for stored dictionaries and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.reports import sum_kpis
from bidloom.storage.scratch import materialize
from bidloom.storage.store import build_day_partition_filter


def upsert_with_actions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert (key, value) rows and add an `action` column marking each as inserted, updated or kept."""
    key, value = updates.columns
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted").when(old != new, "updated").otherwise("kept")
    )
    return (
        existing.select(key, F.col(value).alias("old"))
        .join(updates.toDF(key, "new"), key, "full")
        .select(key, F.coalesce(new, old).alias(value), action.alias("action"))
    )


def merge_daily_partitions(
    existing: DataFrame, new_kpis: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return merged KPI totals for the `event_day` partitions in `new_kpis`, without reading other partitions."""
    new_kpis = materialize(new_kpis, "added-kpis")
    affected_partitions = existing.filter(
        build_day_partition_filter(new_kpis, "event_day")
    )
    return sum_kpis(affected_partitions.unionByName(new_kpis), dimensions)
