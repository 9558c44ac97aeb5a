"""Address analytics: sessions per address, bursts, fan-out, ranges, reputation, threats.

One carrier gateway address can carry a large share of all traffic, so per-address work is
either a map-side-combined aggregate or, for trailing-window counts, bucketed by time (see
:func:`trailing_count`) so the gateway is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions import (
    ERROR_EVENT,
    ipv4_to_long,
    is_valid_ipv4,
    non_empty,
    order_key,
    utc_day,
)
from clickweave.operators.ordering import sums_before

# Bits of an IPv4 number kept in the range-join bucket (a /16 block).
RANGE_BUCKET_SHIFT = 16


def valid_ip_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(is_valid_ipv4("ip"))


def address_sessions(clicks: DataFrame) -> DataFrame:
    """Distinct (valid address, session) pairs: a session belongs to every address its clicks
    carry, exactly as stored."""
    return clicks.where(is_valid_ipv4("ip")).select("ip", "session_id").distinct()


def check_addresses(ips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trim requested addresses; returns ``(valid, rejected)``."""
    trimmed = ips.select(F.col("ip").alias("requested"), F.trim("ip").alias("ip"))
    return (
        trimmed.where(is_valid_ipv4("ip")).select("ip").distinct(),
        trimmed.where(~is_valid_ipv4("ip")).select("requested"),
    )


def sessions_by_ip(clicks: DataFrame, sessions: DataFrame, ips: DataFrame) -> DataFrame:
    """Sessions of the requested (already validated) addresses with times, device, path and
    errors."""
    pairs = address_sessions(clicks).join(ips, "ip", "left_semi")
    return pairs.join(sessions.drop("ip"), "session_id").select(
        "ip", "session_id", "start_ts", "end_ts", "device_id", "path", "errors"
    )


def geo_insights_by_ip(clicks: DataFrame, sessions: DataFrame, k: int = 3) -> DataFrame:
    """Each valid address's latest place, that place's mean session duration and its ``k``
    most clicked pages (ties to the smaller name)."""
    place = ["country", "region", "city"]
    latest = clicks.where(is_valid_ipv4("ip")).groupBy("ip").agg(
        F.max_by(F.struct(*place), order_key()).alias("_p")
    ).select("ip", *[F.col("_p").getField(c).alias(c) for c in place])
    durations = sessions.groupBy(*place).agg(F.avg("duration_s").alias("mean_duration_s"))
    pages = clicks.where(F.col("page_name").isNotNull()).groupBy(*place, "page_name").agg(
        F.count(F.lit(1)).alias("page_clicks")
    )
    w = Window.partitionBy(*place).orderBy(F.col("page_clicks").desc(), F.col("page_name").asc())
    top = pages.withColumn("page_rank", F.row_number().over(w)).where(F.col("page_rank") <= k)

    def same_place(a: DataFrame, b: DataFrame):
        cond = None
        for c in place:
            eq = a[c].eqNullSafe(b[c])
            cond = eq if cond is None else cond & eq
        return cond

    with_mean = latest.join(durations, same_place(latest, durations), "left").select(
        latest["ip"], *[latest[c] for c in place], "mean_duration_s"
    )
    out = with_mean.join(top, same_place(with_mean, top)).select(
        with_mean["ip"], *[with_mean[c] for c in place], "mean_duration_s",
        F.col("page_rank").cast("int").alias("page_rank"), "page_name", "page_clicks",
    )
    return out


def metric_counts(sessions: DataFrame, by: str = "ip", metric: str = "device_class") -> DataFrame:
    """Sessions per value of a metric (null is a value) for each address."""
    return sessions.groupBy(F.col(by).alias(by), F.col(metric).alias("metric_value")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def trailing_count(df: DataFrame, key: str, ts: str, within_seconds: int, out: str) -> DataFrame:
    """Add ``out`` = rows of the same key with ``ts`` in ``[ts - within, ts]`` (ties included).

    Rows are bucketed by ``within``-wide time slices. Every row is also copied once into the
    next slice, so a range window partitioned by (key, slice) sees all it needs: the frame
    ``[ts - within, ts]`` never reaches back further than the previous slice. A busy key is
    thus split across all of its slices instead of landing in one task.
    """
    width = within_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    base = df.withColumn("_t", micros).withColumn("_slice", F.floor(F.col("_t") / F.lit(width)))
    own = base.withColumn("_ghost", F.lit(False))
    ghosts = base.withColumn("_slice", F.col("_slice") + 1).withColumn("_ghost", F.lit(True))
    w = Window.partitionBy(key, "_slice").orderBy("_t").rangeBetween(-width, 0)
    counted = own.unionByName(ghosts).withColumn(out, F.count(F.lit(1)).over(w))
    return counted.where(~F.col("_ghost")).drop("_t", "_slice", "_ghost")


def ip_bursts(sessions: DataFrame, within_seconds: int = 600, threshold: int = 5) -> DataFrame:
    """Sessions that start while their address has started at least ``threshold`` sessions
    (itself and ties included) in the trailing ``within_seconds``."""
    counted = trailing_count(
        sessions.select("ip", "session_id", "start_ts"), "ip", "start_ts", within_seconds, "in_window"
    )
    return counted.where(F.col("in_window") >= threshold).select(
        "ip", "session_id", "start_ts", "in_window"
    )


def ip_device_fanout(clicks: DataFrame, threshold: int = 3) -> DataFrame:
    """Valid addresses used by at least ``threshold`` distinct devices."""
    per_ip = clicks.where(is_valid_ipv4("ip")).groupBy("ip").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return per_ip.where(F.col("devices") >= threshold)


def ip_range_engagement(sessions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Sessions, users, clicks and mean duration per inclusive IPv4 range; a session counts
    in every range holding its address, and empty ranges are kept with zero counts.

    The range join is an equi-join on /16 blocks (each range is expanded into the blocks it
    spans) followed by the exact ``between`` test, never a cross join.
    """
    shift = RANGE_BUCKET_SHIFT
    located = sessions.withColumn("_n", ipv4_to_long("ip")).where(F.col("_n").isNotNull())
    located = located.withColumn("_block", F.shiftright("_n", shift))
    blocks = ranges.withColumn(
        "_block", F.explode(F.sequence(F.shiftright("ip_lo", shift), F.shiftright("ip_hi", shift)))
    )
    hits = blocks.join(located, "_block").where(F.col("_n").between(F.col("ip_lo"), F.col("ip_hi")))
    stats = hits.groupBy("range_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("guid").alias("users"),
        F.sum("clicks").alias("clicks"),
        F.avg("duration_s").alias("mean_duration_s"),
    )
    return ranges.select("range_id", "owner").join(stats, "range_id", "left").select(
        "range_id",
        "owner",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        "mean_duration_s",
    )


def ip_reputation(
    sessions: DataFrame,
    clicks: DataFrame,
    incidents: DataFrame,
    weights: Sequence[float] = (0.4, 0.3, 0.3),
    caps: Sequence[int] = (100, 10, 5),
) -> DataFrame:
    """Score each address with sessions from 0 to 1: a weighted sum of capped session count,
    distinct devices and past fraud incidents, each scaled to 0..1 by its cap."""
    per_ip = sessions.groupBy("ip").agg(F.count(F.lit(1)).alias("sessions"))
    devices = clicks.where(is_valid_ipv4("ip")).groupBy("ip").agg(
        F.count_distinct("device_id").alias("devices")
    )
    fraud = incidents.select(F.trim("ip").alias("ip")).where(F.col("ip").isNotNull()).groupBy(
        "ip"
    ).agg(F.count(F.lit(1)).alias("incidents"))
    scored = per_ip.join(devices, "ip", "left").join(fraud, "ip", "left").select(
        "ip",
        "sessions",
        F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"),
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
    )
    w_s, w_d, w_i = weights
    c_s, c_d, c_i = caps

    def factor(c: str, cap: int):
        return F.least(F.col(c), F.lit(cap)).cast("double") / F.lit(float(cap))

    return scored.withColumn(
        "score",
        F.lit(w_s) * factor("sessions", c_s) + F.lit(w_d) * factor("devices", c_d)
        + F.lit(w_i) * factor("incidents", c_i),
    )


def session_risk_facts(sessions: DataFrame, incidents: DataFrame) -> DataFrame:
    """What was known of each session's address and device when it began, beside fraud reported later.

    Sessions, first uses of a device or GUID, and reports are facts with a time. A count of what was known is
    a running sum over earlier facts, so no session is compared with another. Facts about addresses
    are null where the session's address is not valid.
    """
    began = sessions.where(F.col("session_id").isNotNull()).select("session_id", "start_ts", "ip", "device_id", "guid")
    known = began.where(is_valid_ipv4("ip"))

    def facts(rows: DataFrame, kind: str, key: str, ts: str, counted: str) -> DataFrame:
        """One fact per row about an address or device, counted under one of the three names."""
        names = ("sessions", "members", "incidents")
        return rows.select(F.lit(kind).alias("kind"), F.col(key).alias("key"), F.col(ts).alias("start_ts"),
                           *[F.lit(int(n == counted)).cast("bigint").alias(n) for n in names])

    first = F.min("start_ts").alias("start_ts")
    reports = incidents.select(F.trim("ip").alias("ip"), "reported_at").where(is_valid_ipv4("ip"))
    timeline = (
        facts(known, "ip", "ip", "start_ts", "sessions")
        .unionByName(facts(known.groupBy("ip", "device_id").agg(first), "ip", "ip", "start_ts", "members"))
        .unionByName(facts(reports, "ip", "ip", "reported_at", "incidents"))
        .unionByName(facts(began, "device", "device_id", "start_ts", "sessions"))
        .unionByName(facts(
            began.where(F.col("guid").isNotNull()).groupBy("device_id", "guid").agg(first), "device", "device_id", "start_ts", "members"
        ))
    )
    before = sums_before(timeline, ["kind", "key"], "start_ts", ["sessions", "members", "incidents"])
    of_ip = before.where(F.col("kind") == "ip").select(
        F.col("key").alias("ip"), "start_ts", F.col("sessions").alias("ip_sessions"), F.col("members").alias("ip_devices"),
        F.col("incidents").alias("ip_incidents"), (F.col("incidents_ever") > F.col("incidents")).alias("fraud_later"),
    )
    of_device = before.where(F.col("kind") == "device").select(
        F.col("key").alias("device_id"), "start_ts", F.col("members").alias("device_guids")
    )
    return began.join(of_ip, ["ip", "start_ts"], "left").join(of_device, ["device_id", "start_ts"], "left").select(
        "session_id", "start_ts", "ip_sessions", "ip_devices", "ip_incidents", "device_guids", "fraud_later"
    )


def threat_indicators(feed: DataFrame) -> DataFrame:
    """Per valid feed address (trimmed): its distinct indicators in order and top confidence."""
    return feed.select(F.trim("ip").alias("ip"), "indicator", "confidence").where(
        is_valid_ipv4("ip")
    ).groupBy("ip").agg(
        F.sort_array(F.collect_set("indicator")).alias("indicators"),
        F.max("confidence").alias("max_confidence"),
    )


def threat_match(events: DataFrame, feed: DataFrame, id_cols: Sequence[str] = ("event_id",)) -> DataFrame:
    """Tag each event whose address (as stored) is a feed address with its indicators."""
    return events.join(threat_indicators(feed), "ip").select(
        *id_cols, "ip", "indicators", "max_confidence"
    )


def ip_activity(clicks: DataFrame) -> DataFrame:
    """Per valid address and UTC day: clicks, distinct sessions and GUIDs, and errors."""
    return clicks.where(is_valid_ipv4("ip")).groupBy("ip", utc_day("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(non_empty("guid")).alias("guids"),
        F.count_if(F.col("event_type") == F.lit(ERROR_EVENT)).alias("errors"),
    )
