"""Query plan tests for performance at scale: scan pruning, shuffle counts and join skew handling."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from bidloom.functions.kpis import KPI_INPUT_COLUMNS
from bidloom.functions.tags import media_tagger
from bidloom.jobs.ingest import ingest_logs_by_region
from bidloom.operators import execution, parsing, profiles, reports, tagging
from bidloom.operators.joins import lookup_join
from bidloom.plans import estimates
from bidloom.plans import reports as report_queries
from bidloom.plans.dataset import Dataset
from bidloom.schema import REGION_COLUMNS
from bidloom.storage.scratch import materialize
from tests.builders import make_tag_dictionaries, events, make_log_line, write_lines
from tests.compare import assert_rows
from tests.task_metrics import measure_query


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(0, 24_000, 1, 24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS k"
    )


def test_kpi_report_prunes_columns_and_shuffles_once(spark, data, plan_of):
    sql_report_df = report_queries.region_kpis_sql_functions(spark, data.folder)
    for plan in map(plan_of, [reports.kpi_report(data.events()), sql_report_df]):
        scanned_columns = re.findall(
            r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
        )
        assert set(scanned_columns) == {*REGION_COLUMNS, *KPI_INPUT_COLUMNS}
        assert plan.count("Exchange") == 1


def test_filters_are_pushed_down_to_scan(spark, data, plan_of):
    plan = plan_of(estimates.approx_win_price_quantiles(spark, data.folder))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(iswin,1\)", plan)


def test_region_partitions_are_pruned(spark, tmp_path, plan_of):
    log_path = write_lines(tmp_path / "a.log", make_log_line(provincename="East"))
    partitioned_df = ingest_logs_by_region(spark, log_path, str(tmp_path / "out"))
    plan = plan_of(partitioned_df.filter("provincename = 'East'"))
    assert re.search(r"PartitionFilters: \[[^]]*East", plan)


def test_parsing_large_log_splits_lines_once_without_shuffle(spark, plan_of):
    plan = plan_of(
        parsing.parse_log(spark.range(10**12).selectExpr("string(id) AS line"))
    )
    assert plan.count("split(") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("rows_per_group", "is_shuffled"), [(4_000_000, True), (100_000, False)]
)
def test_repartitions_only_files_with_few_row_groups(
    spark, tmp_path, plan_of, monkeypatch, rows_per_group, is_shuffled
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    path = str(tmp_path / "one file.parquet")
    table = pa.table({"id": np.arange(4_000_000)})
    pq.write_table(table, path, row_group_size=rows_per_group, compression="none")
    assert (
        "Exchange"
        in plan_of(execution.repartition_for_parallelism(spark.read.parquet(path)))
    ) == is_shuffled


def test_profiles_use_one_scan_and_one_shuffle_with_codegen(data, plan_of):
    plan = plan_of(profiles.user_profiles(data.events(), data.tag_dictionaries()))
    assert plan.count("ad_events.parquet") == 1
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert not re.search("lambdafunction|Python|SortMergeJoin", plan)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (profiles.user_profiles, 1),
        (lambda *args: profiles.user_profiles(*args, [media_tagger()]), 1),
        (tagging.tag_kpis, 1),
        (profiles.unified_profiles, 2),
    ],
)
def test_large_area_and_identity_tables_add_no_event_scans(
    spark, configure, query, scans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "2KB")
    num_rows = 100_000
    exprs = ["md5(string(id % 500)) AS imei", "'39.9042' AS lat", "'116.4074' AS long"]
    events_df = (
        spark.range(num_rows)
        .selectExpr(*exprs)
        .unionByName(events(spark), allowMissingColumns=True)
    )
    materialized_df = materialize(events_df, "events")
    lookups = make_tag_dictionaries(
        spark, areas=[("wx4g0bm6", "North"), *[(str(n), "Far") for n in range(500)]]
    )
    assert (
        measure_query(spark, lambda: query(materialized_df, lookups)).rows_read
        // num_rows
        == scans
    )


def test_extra_taggers_add_no_event_scans(data, plan_of):
    plan = plan_of(
        tagging.event_tags(data.events(), data.tag_dictionaries(), [media_tagger()])
    )
    assert plan.count("ad_events.parquet") == 1


def test_lookup_join_broadcasts_only_dimensions_within_threshold(
    spark, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1KB")
    fact_df = spark.range(1000)
    assert "BroadcastHashJoin" in plan_of(lookup_join(fact_df, spark.range(100), "id"))
    assert "Broadcast" not in plan_of(lookup_join(fact_df, spark.range(200), "id"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, no_broadcast, how):
    dim_df = spark.range(0, 24_000, 2).selectExpr("id AS k", "-id AS value")
    assert_rows(lookup_join(skewed, dim_df, "k", how), skewed.join(dim_df, "k", how))


def test_salted_lookup_join_distributes_hot_keys_across_partitions(
    spark, skewed, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(
        skewed, spark.range(24_000).selectExpr("id AS k", "-id AS value"), "k"
    )
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 24_000 / 4


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_lookup_join_filters_unmatched_facts_before_shuffle(
    spark, plan_of, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "2KB")
    fact_df = spark.range(50_000)
    dim_df = spark.range(0, 100_000, 97)
    joined_df = lookup_join(fact_df, dim_df, "id", how)
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*BroadcastHashJoin .*_word",
        plan_of(joined_df),
    )
    assert_rows(joined_df, fact_df.join(dim_df, "id", how))
