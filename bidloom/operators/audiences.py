"""Audience sizes of tags, ads and apps, in users or resolved people, and rule-based segmentation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.identifiers import user_id
from bidloom.functions.kpis import IMPRESSION
from bidloom.operators.cooccurrence import cooccurrence_counts
from bidloom.operators.joins import lookup_join
from bidloom.operators.profiles import with_user
from bidloom.operators.ranking import top_per_group, top_shares
from bidloom.storage.scratch import materialize


@dataclass(frozen=True)
class SegmentRule:
    """Membership criteria for a segment. Each field maps tags to the minimum weight needed to match.

    A person needs all `required` tags, one of the `alternatives` if any are given, and none of the
    `excluded` ones.
    """

    required: Mapping[str, int] = field(default_factory=dict)
    alternatives: Mapping[str, int] = field(default_factory=dict)
    excluded: Mapping[str, int] = field(default_factory=dict)

    @property
    def tags(self) -> list[str]:
        """The tags referenced by the rule."""
        return sorted({*self.required, *self.alternatives, *self.excluded})

    def verdict(self) -> Column:
        """Return an aggregate expression for whether a group of (tag, weight) rows matches the rule."""

        def weight_conditions(min_weights: Mapping[str, int]) -> list[Column]:
            return [
                F.sum(F.when(F.col("tag") == tag, F.col("weight")).otherwise(0))
                >= min_weight
                for tag, min_weight in min_weights.items()
            ]

        has_required = reduce(and_, weight_conditions(self.required), F.lit(True))
        has_alternative = reduce(
            or_, weight_conditions(self.alternatives), F.lit(not self.alternatives)
        )
        return (
            has_required
            & has_alternative
            & ~reduce(or_, weight_conditions(self.excluded), F.lit(False))
        )


def segment_members(
    profiles: DataFrame, identities: DataFrame, rule: SegmentRule
) -> DataFrame:
    """Return all identifiers of the people whose merged profile matches the rule."""
    rule_tags = _with_person(profiles.filter(F.col("tag").isin(rule.tags)), identities)
    # Include every person, because an exclusion-only rule also selects people with none of its tags.
    all_people = identities.filter("identifier = component").select("component")
    evaluated = (
        rule_tags.unionByName(all_people, allowMissingColumns=True)
        .groupBy("component")
        .agg(rule.verdict().alias("selected"))
    )
    selected = materialize(evaluated.filter("selected").select("component"), "selected")
    return lookup_join(identities, selected, "component", "left_semi").select(
        "identifier", "component"
    )


def tag_audience_sizes(profiles: DataFrame, identities: DataFrame) -> DataFrame:
    """Return exact counts of events, users and resolved people for each tag."""
    return (
        _with_person(profiles, identities)
        .groupBy("tag", "component")
        .agg(F.sum("weight").alias("events"), F.count("*").alias("users"))
        .groupBy("tag")
        .agg(
            F.sum("events").alias("events"),
            F.sum("users").alias("users"),
            F.count("*").alias("persons"),
        )
    )


def reach_and_frequency(events: DataFrame, identities: DataFrame) -> DataFrame:
    """Compute each ad's person-level reach, 3+ reach and average frequency."""
    impressions = events.filter(f"{IMPRESSION} AND adorderid != 0")
    per_user = impressions.groupBy("adorderid", user_id().alias("user_id")).count()
    views = F.col("views")
    is_identified = F.col("component").isNotNull()
    return (
        _with_person(per_user, identities)
        .groupBy("adorderid", "component")
        .agg(F.sum("count").alias("views"))
        .groupBy("adorderid")
        .agg(
            F.sum(views).alias("impressions"),
            F.sum(F.when(is_identified, views).otherwise(0)).alias("identified"),
            F.count_if(is_identified).alias("persons"),
            F.count_if(is_identified & (views >= 3)).alias("persons_3_plus"),
        )
        .withColumn("frequency", F.try_divide("identified", "persons"))
    )


def top_keywords(keyword_profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's top `k` keyword tags by weight, with their share of the user's total keyword weight."""
    return top_shares(keyword_profiles, "user_id", "tag", "weight", k)


def app_overlap(events: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return each pair of apps with users in common, with the Jaccard index of their audiences."""
    user_apps = with_user(events.filter("appid != ''")).selectExpr(
        "user_id AS owner", "appid AS item"
    )
    pairs = cooccurrence_counts(
        materialize(user_apps.distinct(), "app-users"), min_shared
    )
    return pairs.toDF(
        "app_a", "app_b", "users_a", "users_b", "shared_users"
    ).selectExpr("*", "shared_users / (users_a + users_b - shared_users) AS jaccard")


def keyword_affinity(
    keyword_profiles: DataFrame, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return the top `k` co-occurring tags for each keyword tag, ranked by shared users.

    `lift` is the ratio of shared users to the number expected if the two tags were independent.
    """
    user_tags = materialize(
        keyword_profiles.selectExpr("user_id AS owner", "tag AS item"), "tags"
    )
    population = user_tags.select(F.count_distinct("owner").cast("double")).scalar()
    lift = F.col("shared") * population / F.col("owners_a") / F.col("owners_b")
    pairs = cooccurrence_counts(user_tags, min_shared, best_partners=k).select(
        F.expr("stack(2, item_a, item_b, item_b, item_a) AS (tag, partner)"),
        F.col("shared").alias("shared_users"),
        lift.alias("lift"),
    )
    top_pairs = top_per_group(pairs, "tag", "shared_users", "partner", k)
    return top_pairs.select("tag", "partner", "place", "shared_users", "lift")


def _with_person(df: DataFrame, identities: DataFrame) -> DataFrame:
    person_lookup = identities.selectExpr("identifier AS user_id", "component")
    return lookup_join(df, person_lookup, "user_id", costly_facts=True)
