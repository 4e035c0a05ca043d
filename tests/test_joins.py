"""Tests for anti joins with key tables at and above the broadcast threshold."""

from __future__ import annotations

import pytest

from bidloom.operators.execution import estimated_bytes
from bidloom.operators.joins import anti_join
from bidloom.storage.scratch import materialize
from tests.compare import assert_rows
from tests.task_metrics import measure_query


# At twice the broadcast threshold, the bitmap has about 10 bits per key and a false positive rate below 10%.
@pytest.mark.parametrize(
    ("times_the_limit", "most_shuffled"), [(1, 0), (2, 5000), (100, 41_000)]
)
def test_anti_join_removes_matches_with_bounded_shuffle(
    spark, configure, times_the_limit, most_shuffled
):
    df = materialize(
        spark.range(40_000).selectExpr("nullif(id DIV 2, 0) AS key", "id"), "rows"
    )
    excluded_df = materialize(
        spark.range(0, 20_000, 50, 1).selectExpr("nullif(id, 0) AS key"), "unwanted"
    )
    configure(
        "spark.sql.autoBroadcastJoinThreshold",
        str(estimated_bytes(excluded_df) // times_the_limit),
    )
    expected = [(n // 2 or None, n) for n in range(40_000) if n < 2 or n // 2 % 50]
    assert_rows(anti_join(df, excluded_df, "key"), expected)
    assert (
        measure_query(spark, lambda: anti_join(df, excluded_df, "key")).rows_shuffled
        <= most_shuffled
    )
