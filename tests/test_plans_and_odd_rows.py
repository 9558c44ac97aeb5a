"""Plan shape of the jobs, and every job on the small table copy with nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import pytest

from clickweave.plans import (
    history,
    identity,
    ip,
    sessions,
    store,
)


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BAD_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_session_scan_reads_only_needed_columns(spark, sf0001):
    plan = executed(sessions.session_summary(spark, sf0001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("page_url", "postal_code", "consent", "app_id", "data_source", "tz:"):
        assert unused not in read_schema


def test_prefix_lookup_is_pushed_to_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = executed(history.history_prefix_scan(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert "StringStartsWith(row_key,1)" in pushed and "StringStartsWith(qualifier,value_)" in pushed


def test_top_k_limits_rows_before_the_shuffle(spark, sf0001):
    plan = executed(identity.recent_events(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_hot_key_sequences_are_split_by_time_bucket(spark, sf0001):
    import re

    # Rows move by (key, time bucket); only the one-row-per-bucket summaries move by key.
    gap_plan = executed(sessions.gap_sessions(spark, sf0001))
    assert re.search(r"hashpartitioning\(guid#\d+, _bucket#\d+L?, \d+\)", gap_plan)
    burst_plan = executed(ip.ip_bursts(spark, sf0001))
    assert re.search(r"hashpartitioning\(ip#\d+, _slice#\d+L?, \d+\)", burst_plan)
    assert not re.search(r"hashpartitioning\(ip#\d+, \d+\)", burst_plan)


TIME_BUCKET_JOBS = ["activity_by_time", "activity_anomalies", "version_trend", "unresolved_by_reason",
                    "ip_activity_report", "behavior_graph", "events_by_hour", "odd_hour_activity",
                    "build_history", "customer_timeline"]
