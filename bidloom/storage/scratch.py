"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

They are written out rather than cached, so losing an executor never loses them.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext, suppress
from contextvars import ContextVar, copy_context

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from bidloom.storage.filesystem import TempDirectory
from bidloom.storage.writers import open_folders

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_process_scratch_dirs: dict[str, TempDirectory] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. It is only cleaned up within a `scratch_scope`."""
    return _make_unique_path(
        _scope_scratch_dir.get() or _get_shared_scratch_dir(spark), label
    )


def materialize(
    rows: DataFrame, label: str, codec: str | None = None, split_by: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read it back. The table lasts until its scope or process ends.

    This truncates the lineage. Unlike a checkpoint, a Parquet table is compressed, supports column
    pruning and has a known size, which downstream joins use to decide whether to broadcast it.
    Upstream shuffle files are released immediately, since they are no longer needed.

    `split_by` names a boolean column to partition by, which must be the last column. Filters on it
    then benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = _make_unique_path(
        _scope_scratch_dir.get() or _get_process_scratch_dir(spark), label
    )
    with _enable_shuffle_cleanup(spark), (
        open_folders(spark, 2) if split_by else nullcontext()
    ):
        rows.write.parquet(path, partitionBy=split_by, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build_fn` and delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_fn(), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this context to a temporary directory that is deleted on exit.

    DataFrames that depend on those tables become invalid on exit, so write results inside the block.
    """
    temp_dir = TempDirectory(
        spark, _scope_scratch_dir.get() or _get_shared_scratch_dir(spark), "scope"
    )
    token = _scope_scratch_dir.set(temp_dir.path)
    try:
        yield
    finally:
        _scope_scratch_dir.reset(token)
        temp_dir.remove()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _make_unique_path(parent_dir: str, label: str) -> str:
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


def _get_process_scratch_dir(spark: SparkSession) -> str:
    shared_dir = _get_shared_scratch_dir(spark)
    if shared_dir not in _process_scratch_dirs:
        _process_scratch_dirs[shared_dir] = TempDirectory(spark, shared_dir, "process")
    return _process_scratch_dirs[shared_dir].path


@atexit.register
def _remove_process_scratch_dirs() -> None:
    with suppress(Py4JError, ConnectionError):  # The JVM may have already shut down.
        for temp_dir in _process_scratch_dirs.values():
            temp_dir.remove()


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidloom-"))
    return sc.getCheckpointDir()
