"""Session jobs read only the click columns that their answer depends on."""

from __future__ import annotations

import re

import pytest

from clickweave.plans import audience, ip, sessions

KEY = {"session_id", "event_ts", "event_id", "load_ts"}


@pytest.mark.parametrize(("job", "more"), [
    (audience.activity_by_time, set()),
    (audience.activity_anomalies, set()),
    (sessions.top_paths, {"click_name"}),
    (sessions.unusual_paths, {"click_name"}),
    (ip.metric_counts, {"ip", "device_class"}),
    (ip.ip_bursts, {"ip"}),
    (ip.ip_range_engagement, {"ip", "guid"}),
])
def test_scan_reads_few_columns(spark, sf0001, job, more):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # or the plan cuts the list of columns short
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [set(re.findall(r"(\w+):", schema)) for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "session_id" in schema]
    # Columns that decide between rows of one load come before those that the job needs.
    ties = {"guid", "click_name", "event_type", "ip", "user_agent"} if "device_class" in more else {"guid", "click_name", "event_type"} if more else set()
    assert scans
    for columns in scans:
        assert KEY <= columns <= KEY | more | ties
