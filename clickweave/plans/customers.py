"""Jobs that describe customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickweave.functions import DEVICE_FIELDS
from clickweave.operators import customers as ops
from clickweave.operators.clicks import with_device_id
from clickweave.plans.identity import resolved_clicks
from clickweave.sources import read_table


def device_clicks(spark: SparkSession, base_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    return with_device_id(resolved_clicks(spark, base_dir, ["guid", *columns, *DEVICE_FIELDS]))


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity, devices, applications and fraud reports of every customer account."""
    clicks = device_clicks(spark, base_dir, ["event_ts", "session_id", "click_name", "event_type"])
    return ops.customer_profile(read_table(spark, base_dir, "customer_accounts"), clicks, read_table(spark, base_dir, "fraud_incidents"))


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many visitors of each starting week come back in later weeks."""
    return ops.visitor_retention(resolved_clicks(spark, base_dir, ["guid", "event_ts"]))


def fraud_exposure(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """How few shared devices separate each customer from one with reported fraud."""
    return ops.fraud_exposure(
        spark, read_table(spark, base_dir, "customer_accounts"), device_clicks(spark, base_dir),
        read_table(spark, base_dir, "fraud_incidents"), work_dir,
    )
