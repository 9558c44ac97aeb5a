"""Cleaning the click table into one row per event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions import device_id


# Columns that settle which row of an event counts when several share its earliest load; the
# remaining columns follow in table order.
TIE_BREAK = (
    "event_ts", "session_id", "guid", "click_name", "event_type", "ip", "user_agent", "device_class", "os_name",
    "os_version", "screen_resolution", "viewport", "country", "region", "city",
)


def earliest_load(click_log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``event_id``: the row with the earliest ``load_ts``.

    The click table holds exact duplicates and re-sent events (the same ``event_id`` loaded
    again later); the first load is the event as it happened. Rows of one load that differ are
    ordered by ``TIE_BREAK``, nulls first, so every job picks the same one. Columns that come
    after the last of ``columns`` in that order cannot change its values and are not read.

    The shuffle is on ``event_id``, which is close to unique, so no task gets a hot key; the
    ``row_number() == 1`` filter lets Spark keep only one row per key before the shuffle.
    """
    keep = list(dict.fromkeys(["event_id", "load_ts", *(columns or click_log.columns)]))
    order = [c for c in dict.fromkeys([*TIE_BREAK, *click_log.columns]) if c in click_log.columns and c not in ("event_id", "load_ts")]
    last = max((order.index(c) for c in keep if c in order), default=-1)
    ties = order[: last + 1]
    w = Window.partitionBy("event_id").orderBy(F.col("load_ts"), *[F.col(c).asc_nulls_first() for c in ties])
    df = click_log.select(*dict.fromkeys([*keep, *ties])).withColumn("_rn", F.row_number().over(w))
    return df.where(F.col("_rn") == 1).select(*keep)


def with_device_id(clicks: DataFrame) -> DataFrame:
    """Add ``device_id``, the stable hash of the six device fields."""
    return clicks.withColumn("device_id", device_id())
