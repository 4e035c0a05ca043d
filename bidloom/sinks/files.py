"""File sinks. Each write fails if its path exists, unless asked to overwrite previous output."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from bidloom.storage.filesystem import FileSystem
from bidloom.storage.store import NULL_PARTITION

PARQUET_CODECS = ("snappy", "gzip", "zstd", "lz4", "lzo", "uncompressed")

# Maximum file name length in bytes on most file systems.
_MAX_DIR_NAME_LENGTH = 255
# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""

# RFC 4180 quoting. Whitespace is preserved; '' is written as "" and null as an empty field.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise if any output path exists. Multi-step jobs call this up front to fail fast."""
    for path in paths:
        if FileSystem(spark, path).exists(path):
            raise FileExistsError(f"{path} already exists")


def write_parquet(
    df: DataFrame, path: str, codec: str = "snappy", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    Partitioned writes are rebalanced first, so a small partition produces one file and a skewed
    partition is split across many tasks.
    """
    if codec not in PARQUET_CODECS:
        raise ValueError(
            f"unknown codec {codec!r}; choose from {', '.join(PARQUET_CODECS)}"
        )
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    _create_writer(output_df, path).partitionBy(*partition_by).parquet(
        path, compression=codec
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_valid_partition_value(column: str) -> Column:
    """Check that values round-trip through a partition directory name, `<column>=<escaped value>`."""
    value = F.col(column)
    name_length = len(f"{column}=") + F.octet_length(
        F.regexp_replace(value, _ESCAPED_CHARS_PATTERN, "%XX")
    )
    return (
        (name_length <= _MAX_DIR_NAME_LENGTH)
        & ~value.rlike(r"\x00")
        & (value != NULL_PARTITION)
    )


def write_json(
    df: DataFrame, path: str, single_file: bool = False, replace: bool = False
) -> DataFrame:
    """Write JSON Lines and return a DataFrame that reads the output back.

    `single_file` is intended for final reports. It shuffles the rows into one partition, so the
    upstream computation stays parallel.
    """
    output_df = df.repartition(1) if single_file else df
    _create_writer(output_df, path, "json" if replace else None).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_delimited(df: DataFrame, path: str) -> DataFrame:
    """Write headerless CSV, quoting where needed, and return a DataFrame that reads it back."""
    _create_writer(df, path).options(**_CSV_OPTIONS).csv(path)
    reader = df.sparkSession.read.schema(df.schema).options(**_CSV_OPTIONS)
    # The reader also parses "" as null unless nullValue is a sentinel that never occurs in the data.
    return reader.csv(path, multiLine=True, lineSep="\n", nullValue=uuid.uuid4().hex)


def write_text(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Write a DataFrame with a single string column as text, one line per row."""
    _create_writer(lines, path, "txt" if replace else None).text(path)


def _create_writer(
    df: DataFrame, path: str, overwrite_extension: str | None = None
) -> DataFrameWriter:
    """Create a writer for a new path, or one containing only previous `overwrite_extension` output."""
    if not overwrite_extension:
        require_absent(df.sparkSession, path)
        return df.write
    output_file_pattern = re.compile(rf"[._].*|part-.*\.{overwrite_extension}")
    for entry in FileSystem(df.sparkSession, path).names(path):
        if not output_file_pattern.fullmatch(entry):
            raise FileExistsError(
                f"{path} holds {entry}, which is not an earlier output"
            )
    return df.write.mode("overwrite")
