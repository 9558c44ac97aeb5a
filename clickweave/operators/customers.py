"""What is known of each customer: activity, return visits, and distance to reported fraud."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions import CONVERSION_CLICK, ERROR_EVENT, non_empty, utc_day, utc_week
from clickweave.sources import new_work_dir


def customer_profile(accounts: DataFrame, resolved: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each account with its clicks, devices, applications and fraud reports in one row.

    ``resolved`` holds clicks with ``customer_id``, ``reason`` and ``device_id``. Accounts without clicks or
    reports have zero counts and null times; reports without a customer count for nobody.
    """
    activity = resolved.where(F.col("reason").isNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("guid").alias("guids"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("device_id").alias("devices"),
        F.count_if(F.col("click_name") == CONVERSION_CLICK).alias("applications"),
        F.count_if(F.col("event_type") == ERROR_EVENT).alias("errors"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    reports = incidents.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("incidents"))
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return accounts.join(activity, "customer_id", "left").join(reports, "customer_id", "left").select(
        "customer_id", "status", "segment",
        *[number(c) for c in ("clicks", "guids", "sessions", "devices", "applications", "errors")],
        "first_ts", "last_ts", number("incidents"),
    )


def visitor_retention(resolved: DataFrame) -> DataFrame:
    """Per week of first visit and week since, the visitors who came and their share of the first week's.

    A visitor is a customer, or a GUID that belongs to none. Clicks without a GUID have no visitor.
    Weeks in which nobody of a cohort came are listed with zero, up to the last week with any click.
    """
    who = F.when(F.col("reason").isNull(), F.struct(F.col("customer_id"), F.lit(None).cast("string").alias("guid")))
    who = who.otherwise(F.struct(F.lit(None).cast("bigint").alias("customer_id"), F.col("guid")))
    weeks = resolved.where(non_empty("guid").isNotNull() & F.col("event_ts").isNotNull()).select(
        who.alias("visitor"), utc_day(utc_week("event_ts")).alias("week")
    ).distinct()
    # One set of weeks per visitor: as many entries as the table spans weeks, at most.
    visits = weeks.groupBy("visitor").agg(F.min("week").alias("cohort"), F.collect_set("week").alias("weeks"))
    counts = visits.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("visitors"))
    # From here on there is one row per pair of calendar weeks, however many visitors there are.
    last = F.max("week").over(Window.partitionBy(F.lit(0)))
    cohorts = counts.withColumn("last", last).where(F.col("cohort") == F.col("week")).select(
        "cohort", F.col("visitors").alias("started"), F.explode(F.sequence("cohort", "last", F.expr("interval 7 days"))).alias("week")
    )
    visitors = F.coalesce("visitors", F.lit(0))
    return cohorts.join(counts, ["cohort", "week"], "left").select(
        "cohort", (F.date_diff("week", "cohort") / 7).cast("int").alias("week_no"),
        visitors.alias("visitors"), (visitors / F.col("started")).alias("share"),
    )


def fraud_exposure(spark: SparkSession, accounts: DataFrame, resolved: DataFrame, incidents: DataFrame, work_dir: str | None = None) -> DataFrame:
    """For each account, ``hops``: over how many shared devices the nearest customer with reported fraud
    is reached, and ``source_id``: the smallest id among the nearest ones.

    The search starts at all reported customers at once and goes one device further in every round.
    It steps from customers to devices and back, never from customer to customer, so that a device used
    by very many of them costs one row for each. A device is entered once. Every round is a table in
    ``work_dir``, and there are as many rounds as the farthest customer is hops away.
    """
    work_dir = work_dir or new_work_dir(spark, "fraud-exposure")
    resolved.where(F.col("reason").isNull()).select("customer_id", "device_id").distinct().write.parquet(f"{work_dir}/uses")
    uses = spark.read.parquet(f"{work_dir}/uses")

    def store(found: DataFrame, path: str) -> DataFrame:
        found.write.parquet(f"{work_dir}/{path}")
        return spark.read.schema(found.schema).parquet(f"{work_dir}/{path}")

    reported = incidents.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    nearest = store(reported.withColumn("source_id", F.col("customer_id")), "reached/hops=0")
    entered = None
    for hops in itertools.count(1):
        devices = uses.join(nearest, "customer_id").groupBy("device_id").agg(F.min("source_id").alias("source_id"))
        if entered is not None:  # older ones have no customers left to reach
            devices = devices.join(entered, "device_id", "left_anti")
        entered = store(devices, f"devices/hops={hops}")
        known = spark.read.parquet(f"{work_dir}/reached").select("customer_id")
        others = uses.join(entered, "device_id").groupBy("customer_id").agg(F.min("source_id").alias("source_id"))
        nearest = store(others.join(known, "customer_id", "left_anti"), f"reached/hops={hops}")
        if nearest.isEmpty():
            break
    reached = spark.read.parquet(f"{work_dir}/reached")
    return accounts.select("customer_id").join(reached, "customer_id", "left").select("customer_id", F.col("hops").cast("int"), "source_id")
