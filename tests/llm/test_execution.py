"""Test that corpus operators avoid Python execution and shuffles where they guarantee to."""

from __future__ import annotations

import re

import pytest

from bidloom.llm import queries
from bidloom.llm.pii import redact_personal_data
from bidloom.llm.quality import drop_low_quality
from bidloom.llm.quality_rules import STANDARD_RULES
from bidloom.llm.toxicity import ToxicityModel, drop_toxic


@pytest.fixture
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.metadata_shards]
)
def test_physical_plans_have_no_python_operators(spark, small_dir, query):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_last_execution_id()
    query(spark, small_dir).collect()
    executions = [
        status_store.execution(i + 1).get()
        for i in range(baseline_id, get_last_execution_id())
    ]
    assert len(executions) > 3
    assert not any(
        re.search("Python|Pandas|Arrow|RDD", execution.physicalPlanDescription())
        for execution in executions
    )


def test_filters_and_redaction_run_in_single_pass_without_shuffle(
    spark, small_dir, capsys
):
    docs = queries.read_table(spark, small_dir, "documents")
    for df in (
        drop_toxic(docs, ToxicityModel()),
        drop_low_quality(docs, STANDARD_RULES),
        redact_personal_data(docs),
    ):
        df.explain()
        plan = capsys.readouterr().out
        assert plan.count("apply(") == 1 and "Exchange" not in plan
