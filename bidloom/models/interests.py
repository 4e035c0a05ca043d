"""Models over users' keyword interests: segments of similar users, and lookalike audiences.

`profiles` are rows of (user_id, tag, weight). They are read several times, so they should be a
stored table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidloom.models.outcomes import logistic_regression, positive_class_probability
from bidloom.operators.joins import lookup_join
from bidloom.operators.ranking import row_at_fraction
from bidloom.storage.scratch import materialize, scratch_path

VOCABULARY_BUCKETS = 256
LOOKALIKE_PENALTY_EXAMPLES = 1.0


def interest_vectors(profiles: DataFrame) -> DataFrame:
    """(user_id, keywords, features): each user's tag weights as a sparse vector of length 1.

    Every tag has a dimension of its own. Tags are numbered within hash buckets, so the vocabulary
    is never sorted as a whole.
    """
    bucket = F.pmod(F.hash("tag"), F.lit(VOCABULARY_BUCKETS))
    place = F.row_number().over(Window.partitionBy(bucket).orderBy("tag")) - 1
    numbered = (
        profiles.groupBy("tag")
        .count()
        .withColumn("index", place * VOCABULARY_BUCKETS + bucket)
    )
    vocabulary = materialize(numbered, "vocabulary")
    size = 1 + (vocabulary.agg(F.max("index")).first()[0] or 0)
    users = (
        lookup_join(profiles, vocabulary.drop("count"), "tag", key_counts=vocabulary)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("keywords"),
            F.sqrt(F.sum(F.pow("weight", 2))).alias("length"),
            F.sort_array(F.collect_list(F.struct("index", "weight"))).alias("entries"),
        )
    )
    values = F.transform("entries.weight", lambda weight: weight / F.col("length"))
    vector = _sparse_vector(size, F.col("entries.index"), values)
    return materialize(
        users.select("user_id", "keywords", vector.alias("features")), "vectors"
    )


def cluster_users(
    profiles: DataFrame, segments: int = 12, starts: int = 3
) -> DataFrame:
    """(user_id, keywords, segment), by k-means over the users' interest vectors.

    On sparse vectors the outcome depends much on the first centres, so the tightest result of
    several `starts` is kept.
    """
    vectors = interest_vectors(profiles)
    if vectors.isEmpty():
        return vectors.select("user_id", "keywords", F.lit(0).alias("segment"))
    # The block solver fails when there are fewer distinct vectors than segments.
    learner = KMeans(
        k=segments, maxIter=40, tol=2e-3, solver="row", predictionCol="segment"
    )
    attempts = [learner.fit(vectors, {learner.seed: seed}) for seed in range(starts)]
    tightest = min(attempts, key=lambda model: model.summary.trainingCost)
    return tightest.transform(vectors).drop("features")


def describe_segments(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """(segment, users, tag, centre): each segment's size, and its mean vector tag by tag."""
    lengths = profiles.groupBy("user_id").agg(
        F.sqrt(F.sum(F.pow("weight", 2))).alias("length")
    )
    members = materialize(assignments.join(lengths, "user_id"), "members")
    totals = (
        lookup_join(profiles, members, "user_id")
        .groupBy("segment", "tag")
        .agg(F.sum(F.col("weight") / F.col("length")).alias("total"))
    )
    sizes = members.groupBy("segment").agg(F.count("*").alias("users"))
    return totals.join(sizes, "segment").selectExpr(
        "segment", "users", "tag", "total / users AS centre"
    )


def lookalike_audience(
    profiles: DataFrame, audience: DataFrame, fraction: Fraction = Fraction(1, 10)
) -> DataFrame:
    """(user_id, known, score, selected) for an `audience` given as rows of `user_id`.

    `score` is the learned chance of being in the audience, from keyword interests alone. Of the
    users outside it, the best-scoring `fraction` is selected; ties go to the smaller id.
    """
    members = audience.select("user_id").distinct().withColumn("label", F.lit(1))
    labelled = (
        interest_vectors(profiles).join(members, "user_id", "left").fillna(0, "label")
    )
    examples = materialize(labelled, "examples")
    users = examples.count()
    if not users:
        return examples.selectExpr(
            "user_id", "false AS known", "0D AS score", "false AS selected"
        )
    # A newly fitted model refers to its session, which can't always be sent to the tasks.
    saved = scratch_path(profiles.sparkSession, "lookalike-model")
    logistic_regression("label", users, LOOKALIKE_PENALTY_EXAMPLES).fit(examples).save(
        saved
    )
    model = LogisticRegressionModel.load(saved)
    scored = model.transform(examples).select(
        "user_id",
        (F.col("label") == 1).alias("known"),
        positive_class_probability().alias("score"),
    )
    scores = materialize(scored, "scores")

    score, user = F.col("score"), F.col("user_id")
    last = row_at_fraction(scores.filter("NOT known"), [score.desc(), user], fraction)
    if last is None:
        return scores.withColumn("selected", F.lit(False))
    ahead = (score > last.score) | ((score == last.score) & (user <= last.user_id))
    return scores.withColumn("selected", ahead & ~F.col("known"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    # No cast leads to a vector, but the JSON reader builds one from its stored form in the JVM.
    stored = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    document = F.to_json(F.struct(stored.alias("vector")))
    return F.from_json(document, StructType().add("vector", VectorUDT())).vector
