"""Session and path jobs over the click table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickweave.functions import utc_day

from clickweave.operators import sessions as ops
from clickweave.plans.common import clicks, sessions


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per session with its start, end, duration, counts, path and first values."""
    return sessions(spark, base_dir)


def gap_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each GUID split at inactivity gaps longer than ``gap_seconds``."""
    cols = ["guid", "event_ts", "event_id", "click_name"]
    return ops.gap_sessions(clicks(spark, base_dir, cols), gap_seconds)


def click_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each click name is followed by each other click name within a session."""
    cols = ["session_id", "event_ts", "event_id", "click_name"]
    return ops.click_transitions(clicks(spark, base_dir, cols))


def top_paths(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The commonest paths to the first application, and to exit for the rest."""
    return ops.top_paths(sessions(spark, base_dir, only=["path"]), k=k)


def drop_off(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, exits and exit rate per click name."""
    cols = ["session_id", "event_ts", "event_id", "click_name"]
    return ops.drop_off(clicks(spark, base_dir, cols))


def application_funnel(spark: SparkSession, base_dir: str, steps: Sequence[str] = ops.APPLICATION_STEPS) -> DataFrame:
    """How many sessions reach each step of a card application, where they are lost, and how long steps take."""
    return ops.application_funnel(clicks(spark, base_dir, ["session_id", "event_ts", "event_id", "click_name"]), steps)


def unusual_paths(spark: SparkSession, base_dir: str, min_support: int = 2) -> DataFrame:
    """Sessions whose path repeats a step or is rarer than ``min_support`` sessions."""
    return ops.unusual_paths(sessions(spark, base_dir, only=["session_id", "path"]), min_support)


# Every first-click column any session job reports.
ALL_FIRST_CLICK = ("browser_name", "browser_version", "os_name", "os_version", "device_class")


def write_sessions(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Build the session table once, with every first-click column the session jobs use,
    and write it partitioned by start day.

    The operators in :mod:`clickweave.operators.audience`, :mod:`~clickweave.operators.ip`
    and :mod:`~clickweave.operators.sessions` take a sessions DataFrame, so scheduled jobs can
    read this table instead of regrouping the clicks every time.
    """
    table = sessions(spark, base_dir, ALL_FIRST_CLICK).withColumn("start_day", utc_day("start_ts"))
    table.write.partitionBy("start_day").parquet(out_dir)
    return spark.read.parquet(out_dir)
