"""Readers for line-oriented input in two formats.

* Text files, plain or compressed (bzip2, gzip): any file path, directory or glob.
* A line archive, identified by a path ending in `.parquet`: the same data stored as a table with
  `line`, its position `line_id` and, optionally, the source `log_file`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize

LINE_SCHEMA = "log_file string, line_id long, line string"

_FILE_SPLIT_KEYS = ["log_file", "split_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read rows with `line` and `log_file` columns. Use `with_line_ids` if line order matters."""
    if is_archive(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return _select_line_columns(spark.read.text(path))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in a directory, with the same schema as `read_lines`."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_archive(path):
        return reader.schema(LINE_SCHEMA).parquet(path)
    return _select_line_columns(reader.text(path))


def with_line_ids(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Return (log_file, line_id, line) for the output of `read_lines`, preserving an archive's ids.

    Text lines are numbered consecutively across all files in file name order, so ids are unique and
    independent of Spark's input splits. The lines are materialized first, because Spark may split
    the files differently on a second pass if the number of executors changes.
    """
    if "line_id" in lines.columns:
        return lines
    indexed_df = materialize(
        lines.withColumn("row", F.monotonically_increasing_id()), "lines"
    )
    splits = indexed_df.groupBy(_FILE_SPLIT_KEYS).agg(
        F.count("*").alias("count"), F.min("row").alias("first_row")
    )
    preceding_count = F.sum("count").over(Window.orderBy(_FILE_SPLIT_KEYS)) - F.col(
        "count"
    )
    offsets = materialize(
        splits.withColumn("shift", first_id + preceding_count - F.col("first_row")),
        "splits",
    )
    joined_df = lookup_join(
        indexed_df,
        offsets.select(*_FILE_SPLIT_KEYS, "shift"),
        _FILE_SPLIT_KEYS,
        key_counts=offsets,
    )
    return joined_df.selectExpr("log_file", "row + shift AS line_id", "line")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `log_file` names under a path. Text files are listed without being opened.

    Archived lines with a null `log_file` are attributed to the Parquet file that contains them.
    """
    if is_archive(path):
        return _with_file_names(read_lines(spark, path)).select("log_file").distinct()
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS log_file")
    )


def read_files(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read lines from a subset of the files returned by `list_files`. Filter pushdown skips the rest."""
    lines = read_lines(spark, path)
    is_requested = F.col("log_file").isin(*names)
    if is_archive(path):
        lines = _with_file_names(
            lines.filter(is_requested | F.col("log_file").isNull())
        )
    return lines.filter(is_requested)


def is_archive(path: str) -> bool:
    """Return whether the path refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS log_file",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def _with_file_names(archive_df: DataFrame) -> DataFrame:
    return archive_df.withColumn(
        "log_file", F.coalesce("log_file", "_metadata.file_path")
    )
