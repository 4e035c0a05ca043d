"""Shards of near-equal bytes that keep similar documents together, from a k-d tree.

All copies of a text are one point, whose coordinates are its metadata. A node of the tree is cut along
its widest dimension, at the median weighted by bytes, until every leaf holds one shard's worth. For an
odd number of shards, the cut moves in proportion to the shards on each side.

A heavy point at the median would unbalance a cut. So points fall into tiers by weight, and a node cuts
each tier at a median of its own, the heaviest first. Lighter tiers make up for what heavier ones miss.

Medians are exact. All nodes of a level are cut together, by running totals over a table without the
texts, which is stored after each level. Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from bidloom.llm.columns import content_key, keyed_rows, row_key, text_bytes
from bidloom.operators.joins import lookup_join
from bidloom.operators.running import running_totals
from bidloom.storage.scratch import materialize, materialize_with_cleanup

ROW_OVERHEAD_BYTES = 8
# The shares of a shard that separate the tiers.
TIER_BOUNDS = (1 / 2, 1 / 32)

_COORDINATE_BITS = 20
_POINT_KEY_COLUMNS = ["text_key", "part"]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """(key, doc_id, size, text_crc32, shard, slot) for each row of `docs`.

    Give either the number of `shards` or their `target_bytes`. A row's `size` is its text's UTF-8
    bytes plus 8, and `slot` numbers the rows of a shard from 0. Numbers and times among the
    `dimensions` keep their order; other values are placed by their hash. A width is relative to the
    dimension's whole range, and the earlier dimension wins a tie.

    Equal texts lie at the point of their first copy, and get adjacent slots of one shard. Only a group
    that is larger than a shard is divided, into as few equal parts as fit one each.

    A null text has no bytes, and a text of any length is one point. Null and non-finite metadata sort
    first. Ids may be null. Repeated rows share a shard and get a slot each. Other columns are
    ignored, too few rows leave shards empty, and no rows give no rows.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and a positive value for shards or target_bytes"
        )
    axes = [f"axis{number}" for number in range(len(dimensions))]
    described = docs.select(
        row_key().alias("key"),
        "doc_id",
        (F.length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        content_key(text_bytes()).alias("text_key"),
        *[
            _dimension_value(docs, name).alias(axis)
            for name, axis in zip(dimensions, axes)
        ],
    )
    rows = materialize(described, "sizes")
    extents = [F.array(F.min(axis), F.max(axis)) for axis in axes]
    total, *ranges = rows.agg(F.zeroifnull(F.sum("size")), *extents).first()
    shards = shards or max(1, math.ceil(total / target_bytes))
    scaled = rows.withColumns(
        {axis: _quantize_coordinate(axis, *ends) for axis, ends in zip(axes, ranges)}
    )
    members = _with_parts(scaled, total / shards)

    points = _build_root_node(members, axes, shards, total / shards)
    for _ in range((shards - 1).bit_length()):
        points = materialize_with_cleanup(
            docs.sparkSession, partial(_split, points, axes), "points"
        )
    placed = lookup_join(
        members.drop(*axes),
        points.select(*_POINT_KEY_COLUMNS, "shard"),
        _POINT_KEY_COLUMNS,
    )
    numbered = running_totals(placed, ["shard"], ["text_key", "key"], place=F.lit(1))
    return numbered.selectExpr(
        "key", "doc_id", "size", "text_crc32", "shard", "place - 1 AS slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents into a new folder, with a Parquet partition for each shard of `assign_shards`.

    Several tasks may share a shard; its files, taken by name, hold the rows in the order of their slots.
    Nulls and long texts are written as they are, and so is each of repeated rows. A `shard` column of
    their own is replaced, and no rows give a folder without shards.
    """
    places = assignment.groupBy("key").agg(
        F.min("shard").alias("shard"), F.min("slot").alias("slot")
    )
    ordered = (
        keyed_rows(docs.drop("shard"))
        .join(places, "key")
        .repartitionByRange("shard", "slot")
    )
    ordered.sortWithinPartitions("shard", "slot").select(
        "row.*", "shard"
    ).write.parquet(path, partitionBy="shard")


def _dimension_value(docs: DataFrame, name: str) -> Column:
    """A dimension as a finite number, or null."""
    value = docs[name]
    kind = docs.select(name).schema[0].dataType
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        value = value.cast("timestamp")
    elif not isinstance(kind, NumericType):
        value = F.when(value.isNotNull(), F.xxhash64(value))
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def _quantize_coordinate(axis: str, low: float | None, high: float | None) -> Column:
    # Halves keep the widest range of doubles from overflowing.
    share = F.try_divide(
        F.col(axis) / 2 - (low or 0) / 2, F.lit((high or 0) / 2 - (low or 0) / 2)
    )
    steps = 1 + F.floor(F.zeroifnull(share) * (2**_COORDINATE_BITS - 2))
    return F.when(F.col(axis).isNull(), 0).otherwise(steps)


def _with_parts(rows: DataFrame, shard_bytes: float) -> DataFrame:
    """Add `part`, which is 0 unless the copies of the row's text are too many for one shard."""
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("weight"))
    large = materialize(groups.filter(F.col("weight") > shard_bytes), "large")
    if large.isEmpty():
        return rows.withColumn("part", F.lit(0))
    copies = lookup_join(rows, large, "text_key", "inner").groupBy(
        "text_key", "weight", "key"
    )
    sized = copies.agg(F.sum("size").alias("size"))
    ranked = running_totals(sized, ["text_key"], ["key"], reached=F.col("size"))
    part = F.floor(
        F.expr("(reached - size / 2) / weight") * F.ceil(F.col("weight") / shard_bytes)
    )
    parts = materialize(ranked.select("key", part.alias("part")), "parts")
    return lookup_join(rows, parts, "key").fillna(0, "part")


def _build_root_node(
    members: DataFrame, axes: list[str], shards: int, shard_bytes: float
) -> DataFrame:
    """All points in one node. A node is named by its first `shard`, and has `span` shards to fill."""
    points = members.groupBy(_POINT_KEY_COLUMNS).agg(
        F.sum("size").alias("weight"), F.min(F.struct("doc_id", *axes)).alias("first")
    )
    tier = sum(
        (F.col("weight") <= bound * shard_bytes).cast("int") for bound in TIER_BOUNDS
    )
    located = points.select(
        *_POINT_KEY_COLUMNS,
        "weight",
        tier.alias("tier"),
        *[f"first.{axis}" for axis in axes],
    )
    return materialize(
        located.withColumns({"shard": F.lit(0), "span": F.lit(shards)}), "points"
    )


def _split(points: DataFrame, axes: list[str]) -> DataFrame:
    """Move every point one level down."""
    aimed = lookup_join(points, _plan_splits(points, axes), "shard").select(
        *points.columns,
        F.array(*axes)[F.col("widest")].alias("position"),
        F.col("goals")[F.col("tier")].alias("goal"),
    )
    ranked = running_totals(
        aimed,
        ["shard", "tier"],
        ["position", *_POINT_KEY_COLUMNS],
        reached=F.col("weight"),
    )
    goes_left = _goes_left(F.col("reached"), F.col("weight"), F.col("goal"))
    shard = F.when(goes_left, F.col("shard")).otherwise(
        F.col("shard") + _left_shard_count()
    )
    span = F.when(goes_left, _left_shard_count()).otherwise(
        F.col("span") - _left_shard_count()
    )
    return ranked.withColumns({"shard": shard, "span": span}).select(points.columns)


def _plan_splits(points: DataFrame, axes: list[str]) -> DataFrame:
    """(shard, widest, goals): each node's dimension, and the bytes that each tier should send left.

    The heavy tiers are cut here in advance. By their weight, they have only a few points per shard.
    """
    lightest = len(TIER_BOUNDS)
    widths = F.array(*[F.max(axis) - F.min(axis) for axis in axes])
    described = F.struct(
        "tier", F.array(*axes).alias("place"), *_POINT_KEY_COLUMNS, "weight"
    )
    weights = [
        F.expr(f"sum(IF(tier <= {tier}, weight, 0))") for tier in range(lightest + 1)
    ]
    nodes = points.groupBy("shard", "span").agg(
        (F.array_position(widths, F.array_max(widths)) - 1).alias("widest"),
        F.collect_list(F.when(F.col("tier") < lightest, described)).alias("heavy"),
        *[
            (weight * (_left_shard_count() / F.col("span"))).alias(f"goal{n}")
            for n, weight in enumerate(weights)
        ],
    )
    goals = [f"goal{tier}" for tier in range(lightest + 1)]
    for tier in range(lightest):
        nodes = nodes.withColumn("taken", _left_tier_bytes(tier, F.col(goals[tier])))
        nodes = nodes.withColumns(
            {goal: F.col(goal) - F.col("taken") for goal in goals[tier + 1 :]}
        )
    return materialize(
        nodes.select("shard", "widest", F.array(*goals).alias("goals")), "cuts"
    )


def _left_tier_bytes(tier: int, goal: Column) -> Column:
    """The bytes that a node's `heavy` points of one tier send left."""

    def placed(point: Column) -> Column:
        fields = [point[name].alias(name) for name in [*_POINT_KEY_COLUMNS, "weight"]]
        return F.struct(point.place[F.col("widest")].alias("position"), *fields)

    def advance(sums: Column, point: Column) -> Column:
        reached = sums[0] + point.weight
        return F.array(
            reached,
            F.when(_goes_left(reached, point.weight, goal), reached).otherwise(sums[1]),
        )

    ordered = F.sort_array(
        F.transform(F.filter("heavy", lambda point: point.tier == tier), placed)
    )
    return F.aggregate(ordered, F.lit([0, 0]).cast("array<long>"), advance)[1]


def _goes_left(reached: Column, weight: Column, goal: Column) -> Column:
    """Whether the middle of a point that ends at `reached` bytes lies within the goal."""
    return reached - weight / 2 <= goal


def _left_shard_count() -> Column:
    return F.ceil(F.col("span") / 2).cast("int")
