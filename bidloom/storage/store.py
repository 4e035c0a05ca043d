"""Persistent, updatable tables stored as Parquet directories, with a manifest of the active ones.

    <store>/<table>/[<partition>=<value>/]commit=<id>/part-*.parquet
    <store>/_manifests/<version>.json

A commit writes new directories, then publishes the next manifest by renaming it into place. Nothing
is overwritten, so an interrupted commit leaves the store unchanged, and a job can safely read the
table it is replacing. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidloom.storage.filesystem import FileSystem
from bidloom.storage.writers import append_without_shuffle, can_append_without_shuffle

COMMITS_BEFORE_COMPACTION = 24

# The partition value that Spark uses for null in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    `day_column` is the date column to partition by. `merge` combines rows with the same key into
    one row (merge-on-read), so updates can be appended without rewriting the table. Keys must
    already be unique within a commit.

    `in_time_order` is intended for wide rows that usually arrive in date order. If a commit's rows
    do, the shuffle is skipped and each task writes one file per day.
    """

    name: str
    schema: str
    day_column: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    in_time_order: bool = False


class Store:
    """A directory of tables that supports atomic multi-table commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)
        self._own_folders: set[str] = set()
        self._manifest = {"version": 0, "last_batch": -1, "folders": {}}
        if version := self._newest_version():
            self._manifest = json.loads(
                self._files.read_text(self._manifest_path(version))
            )

    @property
    def last_batch(self) -> int:
        """The id of the last committed micro-batch, or -1 if there is none."""
        return self._manifest["last_batch"]

    def holds(self, table: Table) -> bool:
        """Return whether the table has ever been committed, even if empty."""
        return table.name in self._manifest["folders"]

    def read(self, table: Table) -> DataFrame:
        """Return the table's current snapshot, which is unaffected by later commits."""
        df = self.entries(table)
        has_multiple_commits = any(
            len(commit_dirs) > 1 for commit_dirs in self._partitions(table)
        )
        return table.merge(df) if table.merge and has_multiple_commits else df

    def entries(self, table: Table) -> DataFrame:
        """Return the table's committed rows without applying `merge`."""
        return self._scan(table, self._manifest["folders"].get(table.name, []))

    def commit(
        self,
        replace: Mapping[Table, DataFrame] | None = None,
        append: Mapping[Table, DataFrame] | None = None,
        batch: int | None = None,
    ) -> None:
        """Update multiple tables atomically.

        Each DataFrame in `replace` overwrites its whole table or, for a partitioned table, only the
        days it contains (dynamic partition overwrite). DataFrames in `append` are appended.
        """
        dirs_by_table = dict(self._manifest["folders"])
        for table, df in (replace or {}).items():
            new_dirs = self._write(table, df)
            replaced_partitions = {posixpath.dirname(path) for path in new_dirs}
            existing_dirs = (
                dirs_by_table.get(table.name, []) if table.day_column else []
            )
            retained_dirs = [
                path
                for path in existing_dirs
                if posixpath.dirname(path) not in replaced_partitions
            ]
            dirs_by_table[table.name] = retained_dirs + new_dirs
        for table, df in (append or {}).items():
            dirs_by_table[table.name] = dirs_by_table.get(table.name, []) + self._write(
                table, df
            )
        self._publish(dirs_by_table, self.last_batch if batch is None else batch)

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table, dropping any day partitions that are absent from `df`."""
        self._publish(
            {**self._manifest["folders"], table.name: self._write(table, df)},
            self.last_batch,
        )

    def compact(self, table: Table, commits: int = COMMITS_BEFORE_COMPACTION) -> None:
        """Compact the latest commits of each partition, or of the table, once they number at least `commits`.

        Compaction is size-tiered: an older commit is included only if it is at most twice the combined
        size of the newer ones. Small updates therefore don't rewrite large commits, and each row is
        rewritten a logarithmic number of times.
        """
        tiers = [
            self._latest_tier(table, dirs)
            for dirs in self._partitions(table)
            if len(dirs) >= commits
        ]
        dirs_to_compact = {
            path for tier in tiers if len(tier) >= commits for path in tier
        }
        if dirs_to_compact:
            df = self._scan(table, sorted(dirs_to_compact))
            retained_dirs = [
                path
                for path in self._manifest["folders"][table.name]
                if path not in dirs_to_compact
            ]
            new_dirs = self._write(table, table.merge(df) if table.merge else df)
            self._publish(
                {**self._manifest["folders"], table.name: retained_dirs + new_dirs},
                self.last_batch,
            )

    def unused_folders(self, table: Table) -> list[str]:
        """List directories that were superseded or never published. Commits never delete files.

        A retention job may delete them while no job is writing to the store or reading an older snapshot.
        """
        root = f"{self.path}/{table.name}"
        active_dirs = set(self._manifest["folders"].get(table.name, []))
        return [
            f"{root}/{path}"
            for path in self._folders(table, "*")
            if path not in active_dirs
        ]

    def discard_own(self, *tables: Table) -> list[str]:
        """Delete unused directories written by this instance and return the remaining unused ones."""
        unused_dirs = {path for table in tables for path in self.unused_folders(table)}
        for path in unused_dirs & self._own_folders:
            self._files.remove_own(path)
        return sorted(unused_dirs - self._own_folders)

    def _folders(self, table: Table, commit_pattern: str) -> list[str]:
        segments = [f"{table.day_column}=*"] if table.day_column else []
        segments.append(f"commit={commit_pattern}")
        matches = self._files.glob("/".join([self.path, table.name, *segments]))
        return ["/".join(path.split("/")[-len(segments) :]) for path in matches]

    def _partitions(self, table: Table) -> list[list[str]]:
        """Group commit directories by partition, oldest first. An unpartitioned table is a single group."""
        dirs_by_partition = defaultdict(list)
        for path in self._manifest["folders"].get(table.name, []):
            dirs_by_partition[posixpath.dirname(path)].append(path)
        return list(dirs_by_partition.values())

    def _latest_tier(self, table: Table, commit_dirs: list[str]) -> list[str]:
        tier, total_size = [], 0
        for path in reversed(commit_dirs):
            size = self._files.size(f"{self.path}/{table.name}/{path}")
            if tier and size > 2 * total_size:
                break
            tier.append(path)
            total_size += size
        return tier

    def _scan(self, table: Table, commit_dirs: list[str]) -> DataFrame:
        if not commit_dirs:
            return self.spark.createDataFrame([], table.schema).filter("false")
        root = f"{self.path}/{table.name}"
        reader = self.spark.read.schema(table.schema).option("basePath", root)
        columns = StructType.fromDDL(table.schema).names
        return reader.parquet(*[f"{root}/{path}" for path in commit_dirs]).selectExpr(
            columns
        )

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        if set(self.path) & set("*?[]{}"):
            raise ValueError(f"the path of a store can't be a pattern: {self.path}")
        root = f"{self.path}/{table.name}"
        commit_id = f"c{uuid.uuid4().hex}"
        if (
            table.day_column
            and table.in_time_order
            and can_append_without_shuffle(df, [table.day_column])
        ):
            append_without_shuffle(
                df.withColumn("commit", F.lit(commit_id)),
                root,
                [table.day_column, "commit"],
            )
        elif table.day_column:
            # Rebalance so that a small partition produces one file and a large one is split across tasks.
            output_df = df.hint("rebalance", table.day_column).withColumn(
                "commit", F.lit(commit_id)
            )
            output_df.write.mode("append").partitionBy(
                table.day_column, "commit"
            ).parquet(root)
        else:
            df.write.parquet(f"{root}/commit={commit_id}")
        new_dirs = self._folders(table, commit_id)
        self._own_folders.update(f"{root}/{path}" for path in new_dirs)
        return new_dirs

    def _publish(self, dirs_by_table: dict[str, list[str]], last_batch: int) -> None:
        version = self._manifest["version"] + 1
        manifest = {
            "version": version,
            "last_batch": last_batch,
            "folders": dirs_by_table,
        }
        staging_path = f"{self.path}/_manifests/{uuid.uuid4().hex}.draft"
        self._files.write_text(staging_path, json.dumps(manifest))
        self._files.rename(staging_path, self._manifest_path(version))
        self._manifest = manifest

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def build_day_partition_filter(df: DataFrame, day_column: str) -> Column:
    """Build a partition-pruning filter for the days present in `df`, including null."""
    partition_value = _day_partition_value(day_column)
    return partition_value.isin(
        [day for (day,) in df.select(partition_value).distinct().collect()]
    )


def _day_partition_value(day_column: str) -> Column:
    return F.coalesce(F.col(day_column).cast("string"), F.lit(NULL_PARTITION))
