"""Read and write report tables in a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.storage.scratch import is_local

URL_CONFIG_KEY = "spark.bidloom.jdbc.url"
OPTION_CONFIG_PREFIX = "spark.bidloom.jdbc.option."
TABLE_CONFIG_PREFIX = "spark.bidloom.jdbc.table."

MAX_CONNECTIONS = 8


@dataclass(frozen=True)
class Database:
    """A JDBC URL and Spark JDBC options, such as `user` and `password`."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Build a `Database` from the session's `spark.bidloom.jdbc.*` settings."""
        url = spark.conf.get(URL_CONFIG_KEY, None)
        if not url:
            raise RuntimeError(
                f"set {URL_CONFIG_KEY} to a database that all executors can reach"
            )
        options = {
            key.removeprefix(OPTION_CONFIG_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(OPTION_CONFIG_PREFIX)
        }
        return cls(url, options)

    @classmethod
    def embedded(cls, spark: SparkSession, name: str | None = None) -> Database:
        """Return an in-memory Derby database for local-mode test runs. Omit `name` for a new one."""
        if not is_local(spark):
            raise RuntimeError(
                f"executors can't see an embedded database; set {URL_CONFIG_KEY}"
            )
        return cls(f"jdbc:derby:memory:{name or uuid.uuid4().hex};create=true")

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists") -> None:
        """Write a DataFrame to a table. `mode` is "errorifexists", "overwrite" or "append".

        Most databases reject NaN and infinity, so non-finite doubles are written as NULL.
        """
        double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
        finite_exprs = {
            name: F.when(F.abs(name) < float("inf"), F.col(name))
            for name in double_columns
        }
        options = {"numPartitions": str(MAX_CONNECTIONS), **self.options}
        df.withColumns(finite_exprs).write.jdbc(self.url, table, mode, options)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a database table as a DataFrame."""
        return spark.read.jdbc(self.url, table, properties=dict(self.options))


def get_report_table_name(spark: SparkSession, report_name: str) -> str:
    """Return the table set by `spark.bidloom.jdbc.table.<report_name>`, defaulting to `report_name`."""
    return spark.conf.get(TABLE_CONFIG_PREFIX + report_name, report_name)
