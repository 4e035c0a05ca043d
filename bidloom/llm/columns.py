"""Built-in expressions over a table of documents that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """The `text` column, with null as '' and bytes that aren't UTF-8 as U+FFFD."""
    return F.make_valid_utf8(_raw_text())


def text_bytes() -> Column:
    """The bytes of the `text` column as they are stored, with null as none."""
    return _raw_text().cast("binary")


def content_key(value: Column) -> Column:
    """128 bits of a value's SHA-256, which stand in for it in shuffles."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key() -> Column:
    """A key that is never null, and that only rows with the same `doc_id` and `text` share."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return content_key(F.concat(doc_id, F.lit(":"), _raw_text()))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """(key, row), with all columns inside `row`, where no name of theirs can clash in a join."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def is_held_out(folds: int) -> Column:
    """Whether a document is in the first of so many folds, by the CRC-32 of its id. A null id isn't."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return remainder.eqNullSafe(0)


def _raw_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
