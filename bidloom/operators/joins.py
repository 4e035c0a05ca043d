"""Fact-to-dimension joins that handle skewed join keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.operators.execution import estimated_bytes
from bidloom.storage.scratch import materialize

_BUCKETS_PER_TASK = 16
_SALTS_PER_TASK = 4
# A bitmap prefilter pays off when the facts are at least _BITMAP_FACT_RATIO times the dimension's size,
# and stays selective for a dimension of up to _BITMAP_MAX_SIZE_RATIO times the broadcast threshold.
_BITMAP_FACT_RATIO = 10
_BITMAP_MAX_SIZE_RATIO = 50


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    costly_facts: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` that has few rows per key; `how` is any left or inner join.

    The dimension is broadcast if its size is within `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise both sides are shuffled and the hot keys of `facts` are salted. Spark's own skew
    handling isn't enough here, because it skips joins that read from or feed an aggregation.

    Detecting hot keys takes an extra scan of the join keys. Set `costly_facts` to materialize the
    facts first so that this scan doesn't recompute them. If counts are already available, pass a
    DataFrame of the join keys and a `count` column as `key_counts` to skip the scan.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    if costly_facts:
        facts = materialize(facts, "facts")
    if how in ("inner", "left_semi"):
        facts = _bitmap_prefilter(facts, dimension, keys)
    if key_counts is None:
        key_counts = facts.select(*keys, F.lit(1).alias("count"))
    return _salted_join(facts, dimension, keys, how, key_counts)


def semi_join(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Return the rows whose join key is in `keys_df`. Intended for evenly distributed keys, such as IDs.

    Unlike `lookup_join`, this scans `df` only once.
    """
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), on, "left_semi")
    return _bitmap_prefilter(df, keys_df, [on]).join(keys_df, on, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Return the rows whose join key is not in `keys_df`. Rows that miss the key bitmap skip the shuffle."""
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), on, "left_anti")
    unmatched = _bitmap_prefilter(df, keys_df, [on]).join(keys_df, on, "left_anti")
    if not _should_use_bitmap(df, keys_df):
        return unmatched
    return unmatched.unionByName(_join_bitmap(df, keys_df, [on], "left_anti"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of `df`, estimated from its files, is within the broadcast threshold."""
    return estimated_bytes(df) <= _broadcast_limit(df.sparkSession)


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _bitmap_prefilter(
    facts: DataFrame, dimension: DataFrame, keys: list[str]
) -> DataFrame:
    """Prefilter the facts to possible matches with a bitmap of the dimension's key hashes, if worthwhile.

    When a daily batch is joined to years of history, this keeps nearly all historical rows out of the
    shuffle. The bitmap has as many 16-byte rows as fit within the broadcast threshold.
    """
    return (
        _join_bitmap(facts, dimension, keys, "left_semi")
        if _should_use_bitmap(facts, dimension)
        else facts
    )


def _should_use_bitmap(facts: DataFrame, dimension: DataFrame) -> bool:
    limit = _broadcast_limit(facts.sparkSession)
    dim_bytes = estimated_bytes(dimension)
    return (
        dim_bytes <= _BITMAP_MAX_SIZE_RATIO * limit
        and estimated_bytes(facts) >= _BITMAP_FACT_RATIO * dim_bytes
    )


def _join_bitmap(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str
) -> DataFrame:
    limit = _broadcast_limit(facts.sparkSession)
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(max(1, limit // 16)))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = dimension.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return facts.join(F.broadcast(bitmap), is_set, how)


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    key_counts: DataFrame,
) -> DataFrame:
    # Detect hot keys by counting rows in a fixed number of hash buckets, which avoids shuffling every key.
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_sizes = dict(key_counts.groupBy(bucket).sum("count").collect())
    rows_per_salt = sum(bucket_sizes.values()) / (num_partitions * _SALTS_PER_TASK)
    hot_buckets = [
        f"{bucket_id}L, {math.ceil(size / rows_per_salt)}"
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_salt
    ]
    if not hot_buckets:
        return facts.join(dimension, keys, how)
    num_salts = F.coalesce(F.expr(f"map({', '.join(hot_buckets)})")[bucket], F.lit(1))
    # Salt by input partition ID: it spreads even identical rows and is deterministic across task retries.
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")
