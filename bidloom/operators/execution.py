"""Helpers that tune Spark's query plan and parallelism without changing results."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.storage.filesystem import FileSystem

_MIN_BYTES_PER_TASK = 256 * 2**10
_MIN_SPLIT_BYTES = 4 * 2**20
_REPARTITION_FILE_THRESHOLD = 16


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters and joins reuse instead of recomputing.

    Predicate pushdown through a projection inlines the projected expression once per reference.
    Spark can't do this through a generator, so a single-row generator acts as an optimisation barrier.
    """
    record = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(record)))


def select_wide(
    df: DataFrame, passthrough_columns: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Select `passthrough_columns` and dozens of named SQL expressions.

    Whole-stage codegen would compile them into one method, too large for the JVM to optimise. A lambda
    in the last column makes Spark use many small methods instead, at up to twice the speed. A query
    that needs only a few columns prunes that column and keeps the single method.
    """
    *leading_names, last_name = exprs
    last_expr = (
        f"transform(array({exprs[last_name]}), value -> value)[0] AS {last_name}"
    )
    return df.selectExpr(
        *passthrough_columns,
        *[f"{exprs[name]} AS {name}" for name in leading_names],
        last_expr,
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to use idle cores before expensive per-row work.

    This shuffles only when the input is a few files that Spark would read with less than half of the
    cores, such as a single row group or a gzip file.
    """
    if df.isStreaming or len(files := df.inputFiles()) > _REPARTITION_FILE_THRESHOLD:
        return df
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    max_splits = (
        sum(_max_file_splits(spark, file_uri) for file_uri in files) or math.inf
    )
    num_scan_tasks = max(1, len(files), min(max_splits, size_bytes // _MIN_SPLIT_BYTES))
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return df.repartition(num_partitions) if num_partitions > 2 * num_scan_tasks else df


def estimated_bytes(df: DataFrame) -> int:
    """Return the query plan's size estimate, which derives from file sizes and is very large when unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _max_file_splits(spark: SparkSession, file_uri: str) -> float:
    if file_uri.endswith(".parquet"):
        path = unquote(file_uri)
        return FileSystem(spark, path).row_groups(path)
    return 1 if file_uri.endswith(".gz") else math.inf
