"""The physical plans the engine relies on at scale."""

import os

from mirrorline.depot import change_queries, staging_queries
from mirrorline.sources.scans import change_range_scan


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_parquet_scan(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "parcel_log.parquet"))
    plan = plan_text(change_range_scan(log, bytes(10), b"\xff" * 10))
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line][0]
    assert "GreaterThan(lsn" in pushed and "LessThanOrEqual(lsn" in pushed
    assert "GreaterThan(lsn" in plan_text(change_queries.change_range_scan(spark, sf001))


def test_last_change_is_reduced_before_the_shuffle(spark, sf001):
    plan = plan_text(change_queries.latest_by_position(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_no_python_evaluation_in_the_hot_path(spark, sf001):
    for df in (change_queries.merge_changes(spark, sf001), change_queries.stage_changes(spark, sf001),
               staging_queries.change_counts_by_hour(spark, sf001)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counting_query_reads_only_needed_columns(spark, sf001):
    plan = plan_text(staging_queries.top_changed_keys(spark, sf001))
    assert "notes" not in plan and "label_png" not in plan
    assert os.path.isdir(sf001)
