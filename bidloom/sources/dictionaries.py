"""Readers for side inputs: dictionaries, saved geocoder responses and stored profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.operators.tagging import TagDictionaries
from bidloom.sources.lines import is_archive, read_lines, with_line_ids
from bidloom.storage.store import Store, Table
from bidloom.tables import BUSINESS_AREAS

GEO_REPLY_SCHEMA = "lat string, long string, status int, body string"

# Field indexes in the tab-separated app dictionary file.
_APP_NAME_FIELD, _APP_ID_FIELD = 1, 4


def read_app_dictionary(
    spark: SparkSession, path: str, keep: str = "last"
) -> DataFrame:
    """Read (appid, appname) rows, deduplicated by appid; `keep` selects the "first" or "last" line."""
    agg_funcs = {"first": F.min_by, "last": F.max_by}
    if keep not in agg_funcs:
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    fields = F.split("line", "\t")
    app_name = agg_funcs[keep](fields[_APP_NAME_FIELD], F.struct("log_file", "line_id"))
    return (
        with_line_ids(read_lines(spark, path))
        .filter(F.size(fields) > _APP_ID_FIELD)
        .groupBy(F.get(fields, _APP_ID_FIELD).alias("appid"))
        .agg(app_name.alias("appname"))
    )


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read untrimmed stop words from a text file (one per line) or Parquet table into a `word` column."""
    if is_archive(path):
        return spark.read.schema("word string").parquet(path)
    return spark.read.text(path).toDF("word")


def read_geo_replies(spark: SparkSession, path: str) -> DataFrame:
    """Read saved reverse-geocoder responses: the requested coordinates, HTTP status and body."""
    return spark.read.schema(GEO_REPLY_SCHEMA).parquet(path)


def read_stored_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table from the store at `path`, or from a plain Parquet export of it."""
    store = Store(spark, path)
    if store.holds(table):
        return store.read(table)
    return spark.read.schema(table.schema).parquet(path)


def read_tag_dictionaries(
    spark: SparkSession,
    app_dictionary_path: str,
    stop_words_path: str,
    area_store_path: str | None = None,
) -> TagDictionaries:
    """Read the app dictionary, the stop words and, optionally, the stored business areas."""
    return TagDictionaries(
        read_app_dictionary(spark, app_dictionary_path),
        read_stop_words(spark, stop_words_path),
        (
            read_stored_table(spark, area_store_path, BUSINESS_AREAS)
            if area_store_path
            else None
        ),
    )
