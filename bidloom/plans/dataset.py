"""Access to a directory of the platform's standard tables, each stored as `<name>.parquet`."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators.tagging import TagDictionaries
from bidloom.sinks.database import URL_CONFIG_KEY, Database
from bidloom.sources.dictionaries import (
    read_app_dictionary,
    read_stop_words,
    read_stored_table,
)
from bidloom.sources.events import read_events
from bidloom.storage.scratch import scratch_path
from bidloom.tables import BUSINESS_AREAS, PROFILE_DAYS


@dataclass(frozen=True)
class Dataset:
    """Paths and readers for the tables in `folder`, plus output locations for queries."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def paths(self, *tables: str) -> list[str]:
        """Return the paths of the given tables."""
        return [self.path(table) for table in tables]

    def events(self) -> DataFrame:
        """Read the stored events."""
        return read_events(self.spark, self.path("ad_events"))

    def apps(self) -> DataFrame:
        """Read the app dictionary file, keeping the last line for each id."""
        return read_app_dictionary(self.spark, self.path("app_dict_lines"))

    def stop_words(self) -> DataFrame:
        """Read the stop words."""
        return read_stop_words(self.spark, self.path("stop_words"))

    def areas(self) -> DataFrame:
        """Read the stored business areas."""
        return read_stored_table(
            self.spark, self.path("business_areas"), BUSINESS_AREAS
        )

    def profile_days(self) -> DataFrame:
        """Read the stored daily profiles."""
        return read_stored_table(self.spark, self.path("profile_days"), PROFILE_DAYS)

    def tag_dictionaries(self) -> TagDictionaries:
        """Read the lookup tables used by the built-in taggers."""
        return TagDictionaries(self.apps(), self.stop_words(), self.areas())

    def output(self) -> str:
        """Return a new scratch path for a job's output."""
        return scratch_path(self.spark, "output")

    def new_table(self) -> tuple[Database, str]:
        """Return the configured database (or an embedded fallback) and a unique table name."""
        table = f"report_{uuid.uuid4().hex[:12]}"
        if self.spark.conf.get(URL_CONFIG_KEY, None):
            return Database.configured(self.spark), table
        return Database.embedded(self.spark, "queries"), table
