"""Helpers for partitioned writes that avoid a sort or shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Each open writer buffers several megabytes for wide rows. More writers would cost more than the sort they avoid.
MAX_PARTITIONS_PER_TASK = 16

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Each open writer buffers a row group, plus a page and a dictionary per column.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size": 64 * 2**10,
    "parquet.dictionary.page.size": 64 * 2**10,
}


@contextmanager
def open_folders(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily allow each task to write up to `count` partitions concurrently without sorting.

    A task that exceeds this limit falls back to sorting its remaining rows.
    """
    previous_value = spark.conf.get(_MAX_WRITERS_CONFIG_KEY)
    # Add one because Spark falls back to sorting when the limit is reached, not when it is exceeded.
    spark.conf.set(_MAX_WRITERS_CONFIG_KEY, count + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONFIG_KEY, previous_value)


def can_append_without_shuffle(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Scan the partition columns and return whether every task writes at most `MAX_PARTITIONS_PER_TASK` partitions."""
    num_partitions = F.size(F.collect_set(F.struct(*partition_by))).alias("folders")
    return (
        df.groupBy(F.spark_partition_id())
        .agg(num_partitions)
        .filter(f"folders > {MAX_PARTITIONS_PER_TASK}")
        .isEmpty()
    )


def append_without_shuffle(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Append to a partitioned Parquet table directly from each task, without a shuffle."""
    with open_folders(df.sparkSession, MAX_PARTITIONS_PER_TASK):
        df.write.mode("append").options(**_SMALL_BUFFER_OPTIONS).partitionBy(
            *partition_by
        ).parquet(path)
