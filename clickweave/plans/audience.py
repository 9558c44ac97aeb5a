"""Audience analytics jobs over sessions and clicks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import audience as ops
from clickweave.operators.clicks import with_device_id
from clickweave.operators.sessions import SESSION_INPUT, session_summary
from clickweave.plans.common import clicks, sessions

DEVICE_FIRST = ("browser_name", "browser_version", "os_name", "os_version", "device_class")


def shared_device_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices seen under several GUIDs and sessions."""
    return ops.shared_device_sessions(with_device_id(clicks(spark, base_dir, SESSION_INPUT)))


def rapid_sessions(spark: SparkSession, base_dir: str, within_seconds: int = 12 * 3600) -> DataFrame:
    """Sessions starting soon after the same device's previous session, under another GUID."""
    return ops.rapid_sessions(sessions(spark, base_dir), within_seconds)


def segment_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per activity band, conversion and most-used device class."""
    cols = ["guid", "session_id", "click_name", "device_class"]
    return ops.segment_users(clicks(spark, base_dir, cols))


def geo_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, users and duration by country, region and city, with z-scores."""
    return ops.geo_engagement(sessions(spark, base_dir))


def geo_device_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device-class share of sessions per region and its lift over the overall share."""
    return ops.geo_device_mix(sessions(spark, base_dir, ["device_class"]))


def compatibility_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounce rate, error rate and duration by browser version, OS version and both."""
    return ops.compatibility_stats(sessions(spark, base_dir, DEVICE_FIRST))


def version_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly share and error rate per browser version, with the week-on-week change."""
    return ops.version_trend(sessions(spark, base_dir, DEVICE_FIRST))


def activity_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per hour with the busiest hours ranked."""
    return ops.activity_by_time(sessions(spark, base_dir, only=["start_ts"]))


def activity_anomalies(spark: SparkSession, base_dir: str, trailing: int = 24, z: float = 3.0) -> DataFrame:
    """Hours whose session count departs sharply from the preceding hours."""
    return ops.activity_anomalies(sessions(spark, base_dir, only=["start_ts"]), trailing, z)


def odd_hour_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's share of clicks in local night hours."""
    cols = ["event_ts", "tz", *SESSION_INPUT]
    return ops.odd_hour_activity(with_device_id(clicks(spark, base_dir, cols)))


def sessions_by_device(
    spark: SparkSession,
    base_dir: str,
    attrs: Mapping[str, str | None] | None = None,
    min_os_version: str | None = "17",
) -> DataFrame:
    """Sessions whose first-click device matches the attributes and minimum OS version."""
    return ops.sessions_by_device(
        sessions(spark, base_dir, DEVICE_FIRST), attrs or {"os_name": "iOS"}, min_os_version
    )


def offer_gaming_suspects(spark: SparkSession, base_dir: str, within_seconds: int = 12 * 3600) -> DataFrame:
    """Devices that look like one user clearing cookies to apply for offers again."""
    c = with_device_id(clicks(spark, base_dir, SESSION_INPUT))
    return ops.offer_gaming_suspects(c, session_summary(c), within_seconds)
