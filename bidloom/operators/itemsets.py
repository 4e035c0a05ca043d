"""Closed frequent itemset mining: combinations of interests that meet a minimum support.

An itemset is *closed* if no proper superset has the same support. Five people with fifty items in common
produce one closed itemset but 2 ** 50 frequent ones, so only closed itemsets are enumerated, each exactly
once. This is the prefix-preserving closure extension of Uno et al., "LCM ver. 2" (2004), run breadth first.

Each level keeps the projected *baskets* (transactions) of every itemset: only the items that can still
extend it, with identical baskets merged. A level takes one aggregation and one join over those rows, so
no single task collects all baskets of an itemset, however high its support.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.joins import lookup_join
from bidloom.operators.profiles import person_keywords, with_person
from bidloom.operators.running import running_totals
from bidloom.storage.scratch import materialize

# Item IDs start at 1. Item 0 is implicitly in every basket, so it seeds the search and counts support.
_UNIVERSAL_ITEM = 0


def interest_segments(
    events: DataFrame,
    stop_words: DataFrame,
    min_persons: int = 5,
    min_share: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Return (segment, tag_count, persons, lift) for closed itemsets of two or more keyword tags.

    A segment must cover at least `min_persons` people and `min_share` of all people with a keyword. Its
    name is its sorted tags joined by '|'. `lift` is the ratio of its observed support to the support
    expected if the tags were independent.
    """
    person_events, _ = with_person(events, events)
    owner_items = materialize(
        person_keywords(person_events, stop_words).toDF("owner", "item"), "interests"
    )
    population = owner_items.select("owner").distinct().count()
    itemsets = closed_itemsets(
        owner_items, max(min_persons, math.ceil(population * min_share))
    )
    total = F.lit(float(max(population, 1)))
    lift = F.aggregate(
        "item_owners",
        F.col("owners") / total,
        lambda acc, support: acc * (total / support),
    )
    return itemsets.filter("size(items) > 1").select(
        F.array_join("items", "|").alias("segment"),
        F.size("items").alias("tag_count"),
        F.col("owners").alias("persons"),
        lift.alias("lift"),
    )


def closed_itemsets(owner_items: DataFrame, min_support: int) -> DataFrame:
    """Return (items, owners, item_owners) for every closed itemset with at least `min_support` owners.

    `owner_items` must be a materialized table of distinct (owner, item) rows. `items` is sorted and never
    empty, and `item_owners` holds the support count of each individual item.
    """
    if min_support < 1:
        raise ValueError("a set needs at least one owner")
    frequent_items = (
        owner_items.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    # Number items by ascending support, so the itemsets with the most extensions have the fewest baskets.
    item_ids = materialize(
        running_totals(frequent_items, [], ["count", "item"], number=F.lit(1)), "items"
    )
    encoded = lookup_join(
        owner_items, item_ids.drop("count"), "item", "inner", key_counts=item_ids
    )
    baskets = encoded.groupBy("owner").agg(F.collect_list("number").alias("basket"))
    initial_columns = {
        "seed": F.lit([_UNIVERSAL_ITEM]).cast("array<long>"),
        "owners": F.lit(1),
    }
    candidates = materialize(
        baskets.drop("owner").withColumns(initial_columns), "baskets"
    )
    levels = [_compute_closures(candidates, min_support)]
    while not (baskets := _project_baskets(candidates, levels[-1])).isEmpty():
        candidates = _extend_itemsets(baskets)
        levels.append(_compute_closures(candidates, min_support))

    closed_items = reduce(DataFrame.union, levels).select(
        "seed", "owners", F.explode("members").alias("number")
    )
    grouped = lookup_join(closed_items, item_ids, "number", "inner").groupBy(
        "seed", "owners"
    )
    itemsets = grouped.agg(
        F.sort_array(F.collect_list(F.struct("item", "count"))).alias("listed")
    )
    return itemsets.selectExpr(
        "listed.item AS items", "owners", "listed.count AS item_owners"
    )


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Return (seed, basket, owners), where each seed is a closed itemset plus one later basket item."""
    return (
        baskets.withColumn("added", F.explode("basket"))
        .filter("added > newest")
        .selectExpr(
            "array_append(members, added) AS seed",
            "array_remove(basket, added) AS basket",
            "owners",
        )
    )


def _compute_closures(candidates: DataFrame, min_support: int) -> DataFrame:
    """Return each seed's closure and possible extension items as (seed, newest, members, owners, open).

    A seed that implies an item ordered before its `newest` is pruned, since another seed produces the
    same closure.
    """
    item_counts = (
        candidates.select(
            "seed",
            "owners",
            F.explode(F.array_prepend("basket", _UNIVERSAL_ITEM)).alias("item"),
        )
        .groupBy("seed", "item")
        .agg(F.sum("owners").alias("count"))
        .filter(F.col("count") >= min_support)
    )
    seeds = item_counts.groupBy("seed").agg(
        F.max("count").alias("owners"),
        F.collect_list(F.struct("item", "count")).alias("counts"),
    )
    closures = seeds.selectExpr(
        "seed",
        "element_at(seed, -1) AS newest",
        f"array_remove(filter(counts, one -> one.count = owners).item, {_UNIVERSAL_ITEM}) AS implied",
        "filter(counts, one -> one.count < owners).item AS open",
        "owners",
    )
    prefix_preserving = closures.filter("forall(implied, item -> item > newest)")
    closed = prefix_preserving.withColumn("members", F.concat("seed", "implied"))
    return materialize(closed.drop("implied"), "closed")


def _project_baskets(candidates: DataFrame, closures: DataFrame) -> DataFrame:
    """Return the next level's distinct projected baskets as (members, newest, basket, owners)."""
    extendable = closures.filter("array_max(open) > newest").withColumnRenamed(
        "owners", "count"
    )
    joined = lookup_join(candidates, extendable, "seed", "inner", key_counts=extendable)
    projected = joined.withColumn("basket", F.array_intersect("open", "basket"))
    grouped = projected.filter("array_max(basket) > newest").groupBy(
        "members", "newest", "basket"
    )
    return materialize(grouped.agg(F.sum("owners").alias("owners")), "baskets")
