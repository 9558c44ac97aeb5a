"""Address analytics jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickweave.functions import is_valid_ipv4
from clickweave.operators import graph
from clickweave.operators import ip as ops
from clickweave.operators.clicks import with_device_id
from clickweave.operators.sessions import SESSION_INPUT, session_summary
from clickweave.plans.common import clicks, sessions
from clickweave.sources import new_work_dir, read_table


def device_clicks(spark: SparkSession, base_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    return with_device_id(clicks(spark, base_dir, [*SESSION_INPUT, *extra]))


def sessions_by_ip(
    spark: SparkSession, base_dir: str, ips: Sequence[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Sessions of the given addresses (default: every valid address in the click table);
    malformed input addresses are written to a rejects folder."""
    if ips is None:
        requested = read_table(spark, base_dir, "click_log").select("ip").where(is_valid_ipv4("ip"))
    else:
        requested = spark.createDataFrame([(i,) for i in ips], "ip string")
    valid, rejected = ops.check_addresses(requested)
    rejected.write.parquet(out_dir or new_work_dir(spark, "rejected_addresses"))
    c = clicks(spark, base_dir, SESSION_INPUT)
    return ops.sessions_by_ip(c, session_summary(c), valid)


def geo_insights_by_ip(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each address's latest place, the place's mean session duration and its top pages."""
    c = clicks(spark, base_dir, [*SESSION_INPUT, "page_name"])
    return ops.geo_insights_by_ip(c, session_summary(c), k)


def metric_counts(spark: SparkSession, base_dir: str, metric: str = "device_class") -> DataFrame:
    """Sessions per metric value for each address."""
    s = ops.valid_ip_sessions(sessions(spark, base_dir, [metric], only=["ip"]))
    return ops.metric_counts(s, "ip", metric)


def ip_bursts(spark: SparkSession, base_dir: str, within_seconds: int = 600, threshold: int = 5) -> DataFrame:
    """Sessions started while their address was starting many sessions."""
    return ops.ip_bursts(
        ops.valid_ip_sessions(sessions(spark, base_dir, only=["session_id", "start_ts", "ip"])), within_seconds, threshold
    )


def ip_device_fanout(spark: SparkSession, base_dir: str, threshold: int = 3) -> DataFrame:
    """Addresses used by several devices."""
    return ops.ip_device_fanout(device_clicks(spark, base_dir), threshold)


def ip_range_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement per inclusive IPv4 range."""
    return ops.ip_range_engagement(
        ops.valid_ip_sessions(sessions(spark, base_dir, only=["ip", "guid", "clicks", "duration_s"])), read_table(spark, base_dir, "ip_ranges")
    )


def ip_reputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 0..1 risk score per address from sessions, devices and past fraud."""
    c = device_clicks(spark, base_dir)
    return ops.ip_reputation(
        ops.valid_ip_sessions(session_summary(c)), c, read_table(spark, base_dir, "fraud_incidents")
    )


def session_risk_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known of each session's address and device when it began, beside fraud reported later."""
    found = sessions(spark, base_dir)
    return ops.session_risk_facts(found, read_table(spark, base_dir, "fraud_incidents"))


def threat_match(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks whose address is in the threat feed, with its indicators; the address nodes of
    the behaviour graph are tagged too and written beside."""
    feed = read_table(spark, base_dir, "threat_feed")
    c = clicks(spark, base_dir, ["ip", "session_id"])
    tagged = ops.threat_match(c, feed)
    ip_nodes = graph.address_vertices(c)
    ip_nodes.join(ops.threat_indicators(feed).withColumnRenamed("ip", "label"), "label").write.parquet(
        out_dir or new_work_dir(spark, "threat_ip_nodes")
    )
    return tagged


def ip_activity_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-address daily activity table as CSV with a header and return it."""
    out_dir = out_dir or new_work_dir(spark, "ip_activity")
    report = ops.ip_activity(clicks(spark, base_dir, ["ip", "event_ts", "session_id", "guid", "event_type"]))
    report.write.option("header", "true").csv(out_dir)
    return spark.read.option("header", "true").schema(
        "ip string, day date, clicks bigint, sessions bigint, guids bigint, errors bigint"
    ).csv(out_dir)
