"""Tests for running totals, checked against a pure Python reference."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from bidloom.operators.running import running_totals
from tests.builders import make_df
from tests.compare import assert_rows


@pytest.fixture(autouse=True)
def many_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_groups_spanning_range_partitions_match_reference(spark):
    rng, totals, expected = Random(0), Counter(), []
    for position in range(600):
        group = rng.choice(["hot", "hot", None, f"g{position % 40}"])
        amount = rng.choice([None, -2, 7])
        totals[group] += amount or 0
        expected.append((group, position, amount, totals[group]))
    df = make_df(
        spark, "name string, place int, amount long", [row[:3] for row in expected]
    )
    assert_rows(
        running_totals(df, ["name"], ["place"], total=F.col("amount")), expected
    )


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    df = spark.range(0, 800, numPartitions=8).selectExpr("id DIV 800 AS same")
    result_df = running_totals(df, [], ["same"], number=F.lit(1)).select(
        "number", F.spark_partition_id()
    )
    row_numbers, partition_ids = zip(*result_df.collect())
    assert (
        sorted(row_numbers) == list(range(1, 801))
        and max(Counter(partition_ids).values()) <= 200
    )


def test_empty_input_returns_no_rows(spark):
    assert running_totals(spark.range(0), [], ["id"], number=F.lit(1)).isEmpty()
