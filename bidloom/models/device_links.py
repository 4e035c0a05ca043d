"""Probabilistic cross-device matching of identities that are not linked by any event.

Identities are the groups in the guarded identity map. Each pair is scored on two components:

* `proximity`: sharing an IP address or place with few other identities. A location used by n identities
  is weighted by 1 / (n - 1), so a home gets full weight and a carrier gateway almost none.
* `likeness`: the overlap between their apps, active times of day and device models.

`score` is proximity * (1 + likeness) / 2.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.text import BLANK_OR_NULL_PATTERN
from bidloom.functions.times import request_time
from bidloom.operators.geo import with_geohash
from bidloom.operators.identity import resolve_guarded
from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize

LOCATION_FEATURES = ("address", "place")
BEHAVIOR_FEATURES = ("app", "daypart", "model")

# Maximum proximity that a single shared IP address or place can contribute.
LOCATION_CONFIDENCE = 0.8
PLACE_PRECISION = 7
DAYPART_HOURS = 3

_FEATURE_KEYS = ["kind", "value"]


def find_probable_links(events: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return all identity pairs that score at least `min_score`, with their shared feature counts."""
    if not 0.1 <= min_score <= 1:
        raise ValueError("min_score must be between 0.1 and 1")
    features = materialize(extract_identity_features(events), "traits")
    location_counts = materialize(
        features.filter(F.col("kind").isin(*LOCATION_FEATURES))
        .groupBy(_FEATURE_KEYS)
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1"),
        "crowds",
    )
    feature_counts = materialize(
        features.groupBy("identity").agg(_behavior_counts().alias("size")), "sizes"
    )

    pairs = _candidate_pairs(features, location_counts, min_score)
    pairs = lookup_join(
        pairs, feature_counts.toDF("identity_a", "size_a"), "identity_a"
    )
    pairs = materialize(
        lookup_join(pairs, feature_counts.toDF("identity_b", "size_b"), "identity_b"),
        "pairs",
    )
    scored = (
        lookup_join(
            _shared_features(pairs, features),
            location_counts,
            _FEATURE_KEYS,
            costly_facts=True,
        )
        .groupBy("identity_a", "identity_b", "size_a", "size_b")
        .agg(
            *[
                _count(kind).alias(f"{kind}_matches")
                for kind in (*LOCATION_FEATURES, *BEHAVIOR_FEATURES)
            ],
            (
                1 - math.prod(1 - _proximity_score(kind) for kind in LOCATION_FEATURES)
            ).alias("proximity"),
            (
                sum(map(_overlap_coefficient, BEHAVIOR_FEATURES))
                / len(BEHAVIOR_FEATURES)
            ).alias("likeness"),
        )
        .selectExpr(
            "* EXCEPT (size_a, size_b)", "proximity * (1 + likeness) / 2 AS score"
        )
    )
    return scored.filter(F.col("score") >= min_score)


def extract_identity_features(events: DataFrame) -> DataFrame:
    """Return distinct (identity, kind, value) rows for all location and behavior features."""
    feature_exprs = {
        "address": F.col("ip"),
        "place": F.substring("geohash", 1, PLACE_PRECISION),
        "app": F.col("appid"),
        "daypart": F.floor(F.hour(request_time()) / DAYPART_HOURS).cast("string"),
        "model": F.col("device"),
    }
    return (
        with_geohash(resolve_guarded(events).events.filter("identity IS NOT NULL"))
        .select("identity", *[expr.alias(kind) for kind, expr in feature_exprs.items()])
        .unpivot("identity", list(feature_exprs), *_FEATURE_KEYS)
        .filter(~F.col("value").rlike(BLANK_OR_NULL_PATTERN))
        .distinct()
    )


def _candidate_pairs(
    features: DataFrame, location_counts: DataFrame, min_score: float
) -> DataFrame:
    """Generate candidate pairs by blocking on locations with few enough identities to reach `min_score`.

    Proximity is an upper bound on the score. If all of a pair's shared addresses and places exceed
    `max_block_size`, it cannot reach `min_score` regardless of its behavior features. Pruning therefore
    loses no results and keeps the blocks in the self-join small.
    """
    max_block_size = 1 + LOCATION_CONFIDENCE / (1 - math.sqrt(1 - min_score))
    blocking_keys = location_counts.filter(F.col("crowd") <= math.ceil(max_block_size))
    members = lookup_join(features, blocking_keys, _FEATURE_KEYS, "left_semi").select(
        *_FEATURE_KEYS, "identity"
    )
    pairs = members.toDF(*_FEATURE_KEYS, "identity_a").join(
        members.toDF(*_FEATURE_KEYS, "identity_b"), _FEATURE_KEYS
    )
    return pairs.filter("identity_a < identity_b").drop(*_FEATURE_KEYS).distinct()


def _shared_features(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per pair and shared feature, probing from the identity with fewer features."""
    ordered_pairs = pairs.selectExpr(
        "*",
        "IF(size_a <= size_b, identity_a, identity_b) AS smaller",
        "IF(size_a <= size_b, identity_b, identity_a) AS identity",
    )
    probes = lookup_join(
        features.withColumnRenamed("identity", "smaller"),
        ordered_pairs,
        "smaller",
        "inner",
    )
    return lookup_join(
        probes, features, ["identity", *_FEATURE_KEYS], "left_semi", costly_facts=True
    )


def _count(kind: str) -> Column:
    return F.count_if(F.col("kind") == kind)


def _behavior_counts() -> Column:
    return F.struct(
        F.count("*").alias("traits"),
        *[_count(kind).alias(kind) for kind in BEHAVIOR_FEATURES],
    )


def _proximity_score(kind: str) -> Column:
    min_identity_count = F.min(F.when(F.col("kind") == kind, F.col("crowd")))
    return F.coalesce(LOCATION_CONFIDENCE / (min_identity_count - 1), F.lit(0))


def _overlap_coefficient(kind: str) -> Column:
    min_set_size = F.least(F.col("size_a")[kind], F.col("size_b")[kind])
    return F.coalesce(F.try_divide(_count(kind), min_set_size), F.lit(0))
