"""Tests for k-d tree sharding: size balance, data locality and slot assignment."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import defaultdict
from datetime import date, timedelta
from random import Random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from bidloom.llm import queries, sharding
from bidloom.llm.sharding import assign_shards, write_shards
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows


def shard_bytes(rows, n_shards):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(n_shards))
    assert all(
        sorted(row.slot for row in group) == list(range(len(group)))
        for group in rows_by_shard.values()
    )
    return [sum(row.size for row in rows_by_shard[shard]) for shard in range(n_shards)]


def assign_shards_recursively(rows, n_shards):
    """Map each text in (doc_id, text, *coordinates) rows to a shard. Assumes all dimensions have equal ranges."""
    weights, points = defaultdict(int), {}
    for _, text, *coordinates in sorted(rows):
        weights[text] += len(text.encode()) + 8
        points.setdefault(text, coordinates)
    shard_size = sum(weights.values()) / n_shards
    tiers = {
        text: (size <= shard_size / 2) + (size <= shard_size / 32)
        for text, size in weights.items()
    }

    def partition(texts, first_shard, span):
        if span == 1 or not texts:
            return dict.fromkeys(texts, first_shard)
        widths = [max(values) - min(values) for values in zip(*map(points.get, texts))]
        axis = widths.index(max(widths))
        left_span = math.ceil(span / 2)
        left = set()
        left_weight = 0
        ordered = sorted(
            texts,
            key=lambda text: (
                points[text][axis],
                hashlib.sha256(text.encode()).digest(),
            ),
        )
        for tier in range(3):
            target_weight = sum(
                weights[text] for text in texts if tiers[text] <= tier
            ) * (left_span / span)
            for text in (text for text in ordered if tiers[text] == tier):
                if left_weight + weights[text] / 2 > target_weight:
                    break
                left.add(text)
                left_weight += weights[text]
        return partition(left, first_shard, left_span) | partition(
            texts - left, first_shard + left_span, span - left_span
        )

    return partition(set(weights), 0, n_shards)


def make_rows_with_coordinates(texts):
    rng = Random(0)
    corners = [(0, "low corner", 0, 0), (1, "high corner", 2**19 - 1, 2**19 - 1)]
    return corners + [
        (n, text, rng.randrange(2**19), 1000 * (n % 7))
        for n, text in enumerate(texts, 2)
    ]


def test_large_duplicate_groups_are_colocated_in_balanced_shards_matching_reference(
    spark,
):
    # 30 groups of 40 duplicates, each 40% of a shard, plus 1,200 unique texts.
    texts = [f"group {n % 30}" if n < 1200 else f"single {n}" for n in range(2400)]
    rows = make_rows_with_coordinates(text.ljust(92) for text in texts)
    docs = make_df(spark, "doc_id long, text string, x int, y int", rows)
    actual = assign_shards(docs, ["x", "y"], 24).collect()
    expected = assign_shards_recursively(rows, 24)
    assert_rows(
        [(row.doc_id, row.shard) for row in actual],
        [(row[0], expected[row[1]]) for row in rows],
    )
    assert all(abs(size - 10_000) <= 150 for size in shard_bytes(actual, 24))
    slots_by_checksum = defaultdict(list)
    for row in actual:
        slots_by_checksum[row.text_crc32].append(row.slot)
    assert all(
        max(slots) - min(slots) + 1 == len(slots)
        for slots in slots_by_checksum.values()
    )


def test_query_plan_does_not_grow_with_tree_depth(spark):
    rows = make_rows_with_coordinates("x" * (n % 9) + str(n) for n in range(40_000))
    docs = make_df(spark, "doc_id long, text string, x int, y int", rows)
    with mock.patch.object(
        sharding, "running_totals", wraps=sharding.running_totals
    ) as totals_spy:
        actual = assign_shards(docs, ["x", "y"], 600)
    plans = [
        call.args[0]._jdf.queryExecution().optimizedPlan().toString()
        for call in totals_spy.call_args_list
    ]
    assert len(plans) == 11 and len({plan.count("axis0") for plan in plans[:10]}) == 1
    expected = assign_shards_recursively(rows, 600)
    assert_rows(
        actual.select("doc_id", "shard"), [(row[0], expected[row[1]]) for row in rows]
    )


def test_splits_at_weighted_median_of_widest_dimension(spark):
    # Rows with x = 0 hold as many bytes as the other three x values combined.
    grid = [(x, date(2020, 1, 1) + timedelta(y)) for x in range(4) for y in range(4)]
    rows = [
        (n, str(n).ljust(292 if x == 0 else 92), x, day)
        for n, (x, day) in enumerate(grid)
    ]
    docs = make_df(spark, "doc_id long, text string, x int, day date", rows)
    expected = [(n, 2 * (x > 0) + (day.day > 2)) for n, (x, day) in enumerate(grid)]
    assert_rows(
        assign_shards(docs, ["x", "day"], target_bytes=600).select("doc_id", "shard"),
        expected,
    )


def test_skewed_source_and_text_are_split_while_small_groups_stay_colocated(
    spark, no_broadcast
):
    rng = Random(0)
    rows = [
        (
            n,
            "hot text" if n % 3 == 0 else f"text {n // 6}",
            "hot" if n % 2 else f"s{rng.randrange(9)}",
        )
        for n in range(12_000)
    ]
    actual = assign_shards(
        make_df(spark, "doc_id long, text string, source string", rows), ["source"], 5
    ).collect()
    sizes = shard_bytes(actual, 5)
    assert max(sizes) - min(sizes) <= 2 * 4 * 17
    shards_by_text = defaultdict(set)
    for row in actual:
        shards_by_text[rows[row.doc_id][1]].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot text"
    ]
    assert len(shards_by_text["hot text"]) == 2


def test_all_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    edge_values = F.array(*map(F.lit, [None, math.nan, math.inf, -1e308, 1e308]))
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "rank", F.get(edge_values, (F.col("doc_id") % 5).cast("int"))
    )
    assignment = assign_shards(docs, ["rank", "size"], 3)
    actual = assignment.collect()
    shard_bytes(actual, 3)
    texts = [(doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()]
    assert_rows(
        [row[1:4] for row in actual],
        [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in texts],
    )
    write_shards(docs, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        written.select("doc_id", "shard"), [(row.doc_id, row.shard) for row in actual]
    )


def test_empty_input_and_invalid_arguments(spark, tmp_path):
    assignment = assign_shards(documents(spark, []), ["doc_id"], 4)
    write_shards(documents(spark, []), assignment, str(tmp_path / "shards"))
    assert assignment.isEmpty() and not list(tmp_path.glob("shards/shard=*"))
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), ["doc_id"], 4, target_bytes=10)


def test_query_produces_balanced_shards_for_sample(spark, data_dir, sample_rows):
    actual = queries.metadata_shards(spark, data_dir).collect()
    sizes = shard_bytes(actual, 24)
    assert sorted(row.doc_id for row in actual) == sorted(
        doc_id for doc_id, _ in sample_rows
    )
    assert max(abs(size - sum(sizes) / 24) for size in sizes) <= max(
        row.size for row in actual
    )
    assert len({(row.text_crc32, row.shard) for row in actual}) == len(
        {row.text_crc32 for row in actual}
    )
