"""Render profiles as comma-separated `tag:weight` pairs, sorted by tag.

This is the only step that collects a profile's rows, and it always produces one value per profile.
Oversized profiles from placeholder identifiers are range-partitioned by tag, sorted and rendered in
parallel, and the chunks are then concatenated. Inputs are read more than once and should be materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.operators.joins import lookup_join
from bidloom.operators.tally import NUM_BUCKETS, BucketCounter
from bidloom.storage.scratch import materialize

CELL_KEYS = ["user_id", "profile_day"]
ENTRIES_PER_TASK = 1_000_000

_BUCKETS_PER_TASK = 16
_MAX_SKEWED_SHARE = 0.1

# Maximum Java array size, minus headroom for the rest of the row.
_LONGEST_TEXT_BYTES = 2**31 - 2**20


def profile_lines(
    profiles: DataFrame, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    r"""Render one line per user: the ID, a tab and the tag pairs. Line breaks are escaped as `\n` and `\r`."""
    entries = profiles.select(
        "user_id", F.col("tag").alias("item"), _format_tag_weight("tag").alias("tags")
    )
    return _format_lines(_render_entries(entries, ["user_id"], entries_per_task))


def unified_profile_lines(
    profiles: DataFrame, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Render one line per component, like `profile_lines`: the component, its members and the tag pairs."""
    is_tag = F.col("kind") == "tag"
    members = F.when(~is_tag, F.col("item"))
    tags = F.when(is_tag, _format_tag_weight("item"))
    entries = profiles.select(
        "component", "item", members.alias("members"), tags.alias("tags")
    )
    return _format_lines(_render_entries(entries, ["component"], entries_per_task))


def daily_cells(
    profiles: DataFrame,
    entries_per_task: int = ENTRIES_PER_TASK,
    tally: BucketCounter | None = None,
) -> DataFrame:
    """Return unescaped (user_id, profile_day, tags) rows for the profile store.

    Pass a `tally` of the profile rows by `CELL_KEYS` to avoid the skew detection scan.
    """
    entries = profiles.select(
        *CELL_KEYS, F.col("tag").alias("item"), _format_tag_weight("tag").alias("tags")
    )
    return _render_entries(entries, CELL_KEYS, entries_per_task, tally)


def _format_tag_weight(tag: str) -> Column:
    return F.concat_ws(":", tag, "weight")


def _format_lines(rendered: DataFrame) -> DataFrame:
    line = F.concat_ws("\t", *rendered.columns)
    for line_break, escape in (("\n", r"\n"), ("\r", r"\r")):
        line = F.replace(line, F.lit(line_break), F.lit(escape))
    return rendered.select(line.alias("line"))


def _render_entries(
    entries: DataFrame,
    keys: list[str],
    entries_per_task: int,
    tally: BucketCounter | None = None,
) -> DataFrame:
    """Render one row per key. `entries` must have the keys, the `item` sort column, then the text columns."""
    text_cols = entries.columns[len(keys) + 1 :]
    bucket, skewed_buckets = _find_skewed_buckets(
        entries, keys, entries_per_task, tally
    )
    if not skewed_buckets:
        return _concat_by_key(entries, keys, "item", text_cols)
    candidates = entries.filter(bucket.isin(skewed_buckets))
    size_bytes = F.sum(F.octet_length(F.concat_ws("", *text_cols)) + 1).alias("bytes")
    profile_sizes = candidates.groupBy(keys).agg(
        F.count("*").alias("entries"), size_bytes
    )
    skewed_keys = materialize(
        profile_sizes.filter(F.col("entries") > entries_per_task), "huge"
    )
    largest = skewed_keys.orderBy(F.desc("bytes")).first()
    if largest is None:
        return _concat_by_key(entries, keys, "item", text_cols)
    if largest.bytes > _LONGEST_TEXT_BYTES:
        raise ValueError(
            f"a profile is too large for one Spark string; keep it as rows: {largest.asDict()}"
        )
    skewed_entries = lookup_join(
        entries, skewed_keys, keys, "left_semi"
    ).repartitionByRange(*keys, "item")
    chunks = _concat_by_key(
        skewed_entries.withColumn("chunk", F.spark_partition_id()),
        [*keys, "chunk"],
        "item",
        text_cols,
    )
    regular_profiles = _concat_by_key(
        lookup_join(entries, skewed_keys, keys, "left_anti"), keys, "item", text_cols
    )
    return regular_profiles.unionByName(
        _concat_by_key(chunks, keys, "chunk", text_cols)
    )


def _find_skewed_buckets(
    entries: DataFrame, keys: list[str], max_entries: int, tally: BucketCounter | None
) -> tuple[Column, list[int]]:
    """Return the hash bucket expression and the IDs of buckets where a key may exceed `max_entries`.

    Only a skewed bucket can contain an oversized profile, and counting by bucket avoids shuffling keys.
    """
    # If too many of the counter's coarse buckets are skewed, rescan with finer ones to narrow the search.
    if (
        tally
        and len(skewed_buckets := tally.crowded(max_entries))
        <= _MAX_SKEWED_SHARE * NUM_BUCKETS
    ):
        return tally.bucket, skewed_buckets
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_TASK))
    skewed_counts = entries.groupBy(bucket).count().filter(F.col("count") > max_entries)
    return bucket, [bucket_id for bucket_id, _ in skewed_counts.collect()]


def _concat_by_key(
    rows: DataFrame, keys: list[str], order_col: str, text_cols: list[str]
) -> DataFrame:
    """Comma-join each text column's non-null values per key, sorted by `order_col`; null if there are none."""

    def concat_sorted(text_col: str) -> Column:
        entries = F.collect_list(
            F.when(F.col(text_col).isNotNull(), F.struct(order_col, text_col))
        )
        return F.when(
            F.size(entries) > 0, F.array_join(F.sort_array(entries)[text_col], ",")
        ).alias(text_col)

    # The rows are already summed, so map-side aggregation would not reduce the shuffle. Spark uses
    # sort-based aggregation here, which is much faster with a numeric hash ahead of the string keys.
    hashed = rows.withColumn("number", F.xxhash64(*keys)).repartition("number", *keys)
    return (
        hashed.groupBy("number", *keys)
        .agg(*map(concat_sorted, text_cols))
        .drop("number")
    )
