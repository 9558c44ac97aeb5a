"""Audience analytics over sessions and clicks: shared devices, segments, geography,
compatibility and activity over time.

Groupings aggregate map-side first. Windows without a partition key run only on aggregated
tables whose size is bounded by the number of places, versions or hours, never on raw rows.
"""

from __future__ import annotations

import zoneinfo
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions import (
    CONVERSION_CLICK,
    local_hour,
    non_empty,
    utc_hour,
    utc_week,
    version_at_least,
)
from clickweave.operators.ordering import with_previous

# Zone names the JVM does not accept although the IANA database lists them.
JVM_UNKNOWN_ZONES = ("Factory", "ROC", "localtime")


def known_zones() -> list[str]:
    """IANA zone names usable in Spark's time-zone functions."""
    return sorted(set(zoneinfo.available_timezones()) - set(JVM_UNKNOWN_ZONES))


def shared_device_sessions(clicks: DataFrame, min_guids: int = 2) -> DataFrame:
    """Devices seen under at least ``min_guids`` non-empty GUIDs, with session counts and
    first and last click times (the sign of cleared cookies)."""
    per_device = clicks.groupBy("device_id").agg(
        F.count_distinct(non_empty("guid")).alias("guids"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return per_device.where(F.col("guids") >= min_guids)


def rapid_sessions(sessions: DataFrame, within_seconds: int = 12 * 3600,
                   bucket_seconds: int = 86400) -> DataFrame:
    """Sessions that start within ``within_seconds`` after the same device's previous session
    ended, under a different (non-null) GUID.

    The previous session per device comes from a time-bucketed lookup, so a shared kiosk
    device with a large share of all sessions does not serialise on one task.
    """
    df = sessions.select("session_id", "device_id", "guid", "start_ts", "end_ts")
    df = with_previous(df, "device_id", "start_ts", "session_id",
                       ["session_id", "guid", "end_ts"], bucket_seconds)
    gap = (F.unix_micros("start_ts") - F.unix_micros("prev_end_ts")).cast("double") / F.lit(1e6)
    return df.where(
        F.col("prev_session_id").isNotNull()
        & F.col("guid").isNotNull()
        & F.col("prev_guid").isNotNull()
        & (F.col("guid") != F.col("prev_guid"))
        & (gap >= 0)
        & (gap <= within_seconds)
    ).select(
        "session_id", "device_id", "guid", "prev_session_id", "prev_guid", gap.alias("gap_s")
    )


def segment_users(clicks: DataFrame) -> DataFrame:
    """Users (non-empty GUIDs) per activity band, conversion and most-used device class."""
    users = clicks.where(non_empty("guid").isNotNull()).groupBy("guid").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.coalesce(F.bool_or(F.col("click_name") == F.lit(CONVERSION_CLICK)), F.lit(False)).alias(
            "converted"
        ),
        F.mode("device_class", deterministic=True).alias("top_device_class"),
    )
    band = (
        F.when(F.col("sessions") >= 6, F.lit("heavy"))
        .when(F.col("sessions") >= 2, F.lit("regular"))
        .otherwise(F.lit("light"))
    )
    return users.groupBy(band.alias("band"), "converted", "top_device_class").agg(
        F.count(F.lit(1)).alias("users")
    )


def geo_engagement(sessions: DataFrame) -> DataFrame:
    """Sessions, users and mean duration per place at four levels (all, country, region,
    city), with a z-score of the mean duration against places of the same level."""
    rolled = sessions.rollup("country", "region", "city").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("guid").alias("users"),
        F.avg("duration_s").alias("mean_duration_s"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("city"))
        .when(F.col("_gid") == 1, F.lit("region"))
        .when(F.col("_gid") == 3, F.lit("country"))
        .otherwise(F.lit("all"))
    )
    rolled = rolled.withColumn("level", level)
    w = Window.partitionBy("level")
    sd = F.stddev_pop("mean_duration_s").over(w)
    z = F.when((F.col("level") != "all") & (sd != 0),
               (F.col("mean_duration_s") - F.avg("mean_duration_s").over(w)) / sd)
    return rolled.select(
        "level", "country", "region", "city", "sessions", "users", "mean_duration_s", z.alias("z")
    )


def geo_device_mix(sessions: DataFrame) -> DataFrame:
    """Each device class's share of a region's sessions and its lift over the overall share."""
    counted = sessions.groupBy("country", "region", "device_class").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    region_total = F.sum("sessions").over(Window.partitionBy("country", "region"))
    class_total = F.sum("sessions").over(Window.partitionBy("device_class"))
    all_total = F.sum("sessions").over(Window.partitionBy())
    share = F.col("sessions") / region_total
    return counted.select(
        "country", "region", "device_class", "sessions",
        share.alias("share"),
        (share / (class_total / all_total)).alias("lift"),
    )


def compatibility_stats(sessions: DataFrame) -> DataFrame:
    """Bounce rate, error rate and mean duration by browser version, OS version and both."""
    cols = ["browser_name", "browser_version", "os_name", "os_version"]
    grouped = sessions.groupingSets(
        [["browser_name", "browser_version"], ["os_name", "os_version"], cols], *cols
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("sessions"),
        F.avg((F.col("clicks") == 1).cast("double")).alias("bounce_rate"),
        (F.sum("errors") / F.sum("clicks")).alias("error_rate"),
        F.avg("duration_s").alias("mean_duration_s"),
    )
    label = (
        F.when(F.col("_gid") == 3, F.lit("browser"))
        .when(F.col("_gid") == 12, F.lit("os"))
        .otherwise(F.lit("both"))
    )
    return grouped.select(
        label.alias("grouping"), *cols, "sessions", "bounce_rate", "error_rate", "mean_duration_s"
    )


def version_trend(sessions: DataFrame) -> DataFrame:
    """Each browser version's weekly share of sessions and error rate, and the change in
    share from the week before (null when it had no sessions then)."""
    browser = F.concat(
        F.coalesce("browser_name", F.lit("")), F.lit(" "), F.coalesce("browser_version", F.lit(""))
    )
    weekly = sessions.groupBy(
        utc_week("start_ts").alias("week"), browser.alias("browser")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum("errors") / F.sum("clicks")).alias("error_rate"),
    )
    weekly = weekly.withColumn(
        "share", F.col("sessions") / F.sum("sessions").over(Window.partitionBy("week"))
    )
    before = weekly.select(
        F.timestamp_seconds(F.unix_seconds("week") + 7 * 86400).alias("week"), "browser",
        F.col("share").alias("_prev_share"),
    )
    return weekly.join(before, ["week", "browser"], "left").select(
        "week", "browser", "sessions", "share", "error_rate",
        (F.col("share") - F.col("_prev_share")).alias("share_change"),
    )


def hourly_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(utc_hour("start_ts").alias("period")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def activity_by_time(sessions: DataFrame) -> DataFrame:
    """Sessions per UTC hour with a dense rank, 1 being the busiest."""
    hourly = hourly_sessions(sessions)
    w = Window.orderBy(F.col("sessions").desc())
    return hourly.select("period", "sessions", F.dense_rank().over(w).cast("int").alias("rank"))


def activity_anomalies(sessions: DataFrame, trailing: int = 24, z: float = 3.0) -> DataFrame:
    """Hours whose session count departs from the preceding ``trailing`` hours by at least
    ``z`` population standard deviations; hours without sessions count as zero."""
    hourly = hourly_sessions(sessions)
    grid = hourly.agg(F.min("period").alias("lo"), F.max("period").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("period")
    )
    filled = grid.join(hourly, "period", "left").select(
        "period", F.coalesce("sessions", F.lit(0)).alias("sessions")
    )
    w = Window.orderBy("period").rowsBetween(-trailing, -1)
    scored = filled.select(
        "period",
        "sessions",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("sessions").over(w).alias("trailing_mean"),
        F.stddev_pop("sessions").over(w).alias("trailing_sd"),
    ).where(F.col("_n") == trailing)
    score = F.when(F.col("trailing_sd") != 0,
                   (F.col("sessions") - F.col("trailing_mean")) / F.col("trailing_sd"))
    return scored.select(
        "period", F.col("sessions").cast("bigint"), "trailing_mean", "trailing_sd", score.alias("score")
    ).where(F.abs("score") >= z).withColumn(
        "kind", F.when(F.col("score") > 0, F.lit("spike")).otherwise(F.lit("lull"))
    )


def odd_hour_activity(clicks: DataFrame, first_hour: int = 0, last_hour: int = 5) -> DataFrame:
    """Each device's share of clicks made between two local hours, both inclusive.

    The local hour uses the click's IANA zone; a null or unknown zone means UTC.
    """
    zone = F.when(F.col("tz").isin(known_zones()), F.col("tz")).otherwise(F.lit("UTC"))
    hour = local_hour("event_ts", zone)
    per_device = clicks.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(hour.between(first_hour, last_hour)).alias("night_clicks"),
    )
    return per_device.withColumn("night_share", F.col("night_clicks") / F.col("clicks"))


def sessions_by_device(sessions: DataFrame, attrs: Mapping[str, str | None],
                       min_os_version: str | None = None) -> DataFrame:
    """Sessions whose first-click device matches the attributes exactly (null-safe), and,
    when given, whose OS version is numerically at least ``min_os_version``."""
    cond = F.lit(True)
    for name, value in attrs.items():
        cond = cond & F.col(name).eqNullSafe(F.lit(value))
    if min_os_version is not None:
        cond = cond & version_at_least("os_version", min_os_version)
    return sessions.where(cond).select("session_id", "device_class", "os_name", "os_version", "start_ts")


def offer_gaming_suspects(
    clicks: DataFrame,
    sessions: DataFrame,
    within_seconds: int = 12 * 3600,
    min_guids: int = 2,
    min_applying_guids: int = 2,
    min_rapid_switches: int = 1,
) -> DataFrame:
    """Devices whose users appear to clear cookies to take an offer again.

    A device is a suspect when it was seen under at least ``min_guids`` GUIDs, offer
    applications were submitted under at least ``min_applying_guids`` of them, and at least
    ``min_rapid_switches`` of its sessions began within ``within_seconds`` of the previous
    session under another GUID. All three signals are per-device aggregates combined
    map-side; the rapid switches come from the skew-safe :func:`rapid_sessions`.
    """
    applied = F.col("click_name") == F.lit(CONVERSION_CLICK)
    per_device = clicks.groupBy("device_id").agg(
        F.count_distinct(non_empty("guid")).alias("guids"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(applied).alias("applications"),
        F.count_distinct(F.when(applied, non_empty("guid"))).alias("applying_guids"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    switches = rapid_sessions(sessions, within_seconds).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rapid_switches")
    )
    scored = per_device.join(switches, "device_id", "left").withColumn(
        "rapid_switches", F.coalesce("rapid_switches", F.lit(0)).cast("bigint")
    )
    return scored.where(
        (F.col("guids") >= min_guids)
        & (F.col("applying_guids") >= min_applying_guids)
        & (F.col("rapid_switches") >= min_rapid_switches)
    ).select(
        "device_id", "guids", "sessions", "applications", "applying_guids", "rapid_switches",
        "first_ts", "last_ts",
    )
