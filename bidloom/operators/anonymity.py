"""A k-anonymous audience map: locations are generalized until each group reaches a minimum size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.geo import CELL_PRECISION
from bidloom.operators.geo import geohash_within_bbox
from bidloom.operators.profiles import person_keywords, with_person
from bidloom.storage.scratch import materialize

# Geohash lengths processed per shuffle. Their common prefix covers at most 32 ** 3 zones per tag.
_LENGTHS_PER_SHUFFLE = 3


def audience_map(
    events: DataFrame, stop_words: DataFrame, least_persons: int = 5
) -> DataFrame:
    """Return (tag, zone, persons) counts per keyword tag and location, generalized by `coarsen`.

    Each person counts in their most frequent cell (smallest geohash on a tie), or is excluded if they have none.
    """
    resolved, _ = with_person(events, events)
    cell_counts = geohash_within_bbox(resolved).groupBy("component", "geohash").count()
    most_common_cell = F.min(F.struct(-F.col("count"), "geohash")).geohash
    person_zones = cell_counts.groupBy("component").agg(most_common_cell.alias("zone"))
    located_tags = person_keywords(resolved, stop_words).join(person_zones, "component")
    return coarsen(
        located_tags.groupBy("tag", "zone").agg(F.count("*").alias("persons")),
        least_persons,
    )


def coarsen(cells: DataFrame, least_persons: int) -> DataFrame:
    """Generalize unique (tag, zone, persons) cell counts into groups of at least `least_persons`.

    Undersized groups drop the last character of their geohash and merge with each other, down to the
    empty (global) zone. Groups that are still too small are suppressed. Nobody is counted twice, so
    differencing two published groups cannot reveal a smaller one.
    """
    if least_persons < 1:
        raise ValueError("a group needs at least one person")
    meets_threshold = F.col("persons") >= least_persons
    pending, released = cells, []
    for max_length in range(CELL_PRECISION, 0, -_LENGTHS_PER_SHUFFLE):
        lengths = range(max(0, max_length - _LENGTHS_PER_SHUFFLE), max_length)
        groups = pending.withColumn(
            "prefix", F.substring("zone", 1, lengths[0])
        ).repartition("tag", "prefix")
        for length in reversed(lengths):
            zone = (
                F.when(meets_threshold, F.col("zone"))
                .otherwise(F.substring("zone", 1, length))
                .alias("zone")
            )
            groups = groups.groupBy("tag", "prefix", zone).agg(
                F.sum("persons").alias("persons")
            )
        generalized = materialize(groups.drop("prefix"), "zones")
        released.append(generalized.filter(meets_threshold))
        pending = generalized.filter(~meets_threshold)
    return reduce(DataFrame.union, released)


def validate_k_anonymity(zones: DataFrame, least_persons: int) -> None:
    """Raise ValueError unless the columns are exactly (tag, zone, persons) and no group is undersized."""
    if zones.columns != ["tag", "zone", "persons"]:
        raise ValueError(f"an audience map must not have the columns {zones.columns}")
    if undersized_count := zones.filter(
        F.zeroifnull("persons") < least_persons
    ).count():
        raise ValueError(
            f"{undersized_count} groups hold fewer than {least_persons} people"
        )
