"""Comparing the events of a message topic with those of the click table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions import utc_day
from clickweave.operators.messages import parse_click_messages
from clickweave.operators.triples import parse_iso_instant

IN_BOTH, ONLY_LOG, ONLY_TOPIC = "in_both", "only_log", "only_topic"


def topic_events(records: DataFrame) -> DataFrame:
    """``event_id`` and ``event_ts`` of the topic's events, envelopes and republished flat rows alike."""
    parsed = parse_click_messages(records, keep=["msg_value"])
    flat = F.col("reason").isNotNull() & (F.col("reason") != "not_json_object")
    field = lambda name: F.when(flat, F.get_json_object("msg_value", f"$.{name}"))
    events = parsed.select(
        F.when(F.col("reason").isNull(), F.col("event_id")).otherwise(field("event_id")).alias("event_id"),
        F.when(F.col("reason").isNull(), F.col("ts")).otherwise(parse_iso_instant(field("event_ts"))).alias("event_ts"),
    )
    return events.where(F.col("event_id").isNotNull() & F.col("event_ts").isNotNull())


def reconcile(log: DataFrame, topic: DataFrame) -> DataFrame:
    """Every event once, with its ``day`` (of its earliest time on either side) and the ``side`` it is found on.

    Both sides meet in one aggregate over the event id: copies are combined before the shuffle, and no
    join has to hold one side against the other.
    """
    sides = log.select("event_id", "event_ts", F.lit(1).alias("side")).unionByName(topic.select("event_id", "event_ts", F.lit(2).alias("side")))
    found = sides.groupBy("event_id").agg(F.min("event_ts").alias("first"), F.bit_or("side").alias("sides"))
    names = F.when(F.col("sides") == 3, F.lit(IN_BOTH)).when(F.col("sides") == 1, F.lit(ONLY_LOG)).otherwise(F.lit(ONLY_TOPIC))
    return found.select("event_id", utc_day("first").alias("day"), names.alias("side"))


def daily_audit(events: DataFrame) -> DataFrame:
    """Per day, the events found on both sides or on one, and the share that is missing somewhere."""
    count = lambda side: F.count_if(F.col("side") == side).alias(side)
    missing = F.count_if(F.col("side") != IN_BOTH) / F.count(F.lit(1))
    return events.groupBy("day").agg(count(IN_BOTH), count(ONLY_LOG), count(ONLY_TOPIC), missing.alias("missing_share"))
