"""Read and write directories of task-generated binary files using Spark's built-in file sources.

Spark's commit protocol commits only one attempt per task, so a lost executor leaves no orphaned files.
"""

from __future__ import annotations

import logging
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm.batches import Batches

logger = logging.getLogger(__name__)

_SPARK_SUFFIX = ".txt"


def write_binary_files(files_df: DataFrame, output_dir: str, suffix: str) -> None:
    """Write each row's `content`, followed by a NUL byte, to a separate file in a new directory.

    Spark names the files `*.txt`, so tasks then rename them to use `suffix`. If Arrow can't access the
    file system, the files keep their original names, which `read_binary_files` also matches.
    """
    writer = files_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    # Ignore missing files because an earlier task attempt may have already renamed some.
    reader = files_df.sparkSession.read.format("binaryFile").option(
        "ignoreMissingFiles", True
    )
    paths_df = reader.load(output_dir).select("path")
    if (first_row := paths_df.first()) and _is_reachable(first_row.path):
        paths_df.mapInArrow(
            partial(_rename_files, suffix=suffix), paths_df.schema
        ).count()


def read_binary_files(spark: SparkSession, path: str, *suffixes: str) -> DataFrame:
    """Return (path, content) for files matching any of `suffixes` or Spark's default part-file names."""
    patterns = ",".join(
        [*(f"*{suffix}" for suffix in suffixes), f"part-*{_SPARK_SUFFIX}"]
    )
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"{{{patterns}}}")
    return reader.load(path).select("path", "content")


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def _is_reachable(uri: str) -> bool:
    try:
        filesystem, path = _locate(uri)
        return filesystem.get_file_info(path).is_file
    except (pa.ArrowException, OSError) as error:
        logger.warning(
            "files such as %s keep their names, since Arrow can't reach them: %s",
            uri,
            error,
        )
        return False


def _rename_files(batches: Batches, suffix: str) -> Batches:
    for batch in batches:
        for filesystem, path in map(_locate, batch["path"].to_pylist()):
            filesystem.move(path, path.removesuffix(_SPARK_SUFFIX) + suffix)
        yield batch
