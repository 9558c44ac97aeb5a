"""Sessions and click paths.

Clicks are always ordered by ``(event_ts, event_id)``. Per-session facts come from
aggregates (``min_by``/``max_by`` on that order, combined map-side before the shuffle), not
from sorting each session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions import (
    CONVERSION_CLICK,
    ERROR_EVENT,
    device_id,
    non_empty,
    order_key,
    seconds_between,
)
from clickweave.operators.ordering import exact_median, running_count, with_previous

# Columns of the session's first click that session_summary always reports.
FIRST_CLICK = ("device_id", "country", "region", "city")

# Click columns a session summary needs; callers add the first-click extras they want.
SESSION_INPUT = (
    "session_id",
    "event_ts",
    "event_id",
    "event_type",
    "click_name",
    "guid",
    "ip",
    "user_agent",
    "device_class",
    "os_name",
    "os_version",
    "screen_resolution",
    "viewport",
    "country",
    "region",
    "city",
)


def ordered_names(name: str = "click_name"):
    """Aggregate: the click names of a group in click order."""
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("event_ts"), F.col("event_id"), F.col(name).alias("n")))
    )
    return F.transform(entries, lambda e: e.getField("n"))


def first_non_empty(c: str):
    """Aggregate: the first value in click order that is neither null nor empty."""
    return F.min_by(F.col(c), F.when(non_empty(c).isNotNull(), order_key()))


def session_summary(clicks: DataFrame, first_click: Sequence[str] = ()) -> DataFrame:
    """One row per session: start, end, duration, clicks, errors, conversion, ordered path,
    first non-empty GUID and address, and the device and place of the first click.

    ``first_click`` names further click columns to report as of the session's first click
    (browser, OS, device class, ...).
    """
    extras = [c for c in first_click if c not in FIRST_CLICK]
    if "device_id" not in clicks.columns:
        clicks = clicks.withColumn("device_id", device_id())
    first = F.min_by(F.struct(*[F.col(c) for c in (*FIRST_CLICK, *extras)]), order_key())
    agg = clicks.groupBy("session_id").agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("event_type") == F.lit(ERROR_EVENT)).alias("errors"),
        F.coalesce(F.bool_or(F.col("click_name") == F.lit(CONVERSION_CLICK)), F.lit(False)).alias(
            "converted"
        ),
        ordered_names().alias("path"),
        first_non_empty("guid").alias("guid"),
        first_non_empty("ip").alias("ip"),
        first.alias("_first"),
    )
    return agg.select(
        "session_id",
        "start_ts",
        "end_ts",
        seconds_between("start_ts", "end_ts").alias("duration_s"),
        "clicks",
        "errors",
        "converted",
        "path",
        "guid",
        "ip",
        *[F.col("_first").getField(c).alias(c) for c in (*FIRST_CLICK, *extras)],
    )


def gap_sessions(
    clicks: DataFrame,
    gap_seconds: int = 1800,
    key: str = "guid",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Split each key's clicks into sessions wherever the time since the previous click is
    greater than ``gap_seconds`` (an equal gap continues the session).

    One row per session: key, ``session_no`` (1, 2, ... in time order), start, end, clicks
    and conversion. The previous-click lookup and the session numbering are bucketed by
    time (see :mod:`clickweave.operators.ordering`), so one very busy key is spread over
    many tasks instead of landing in one.
    """
    df = clicks.where(non_empty(key).isNotNull()).select(
        key, "event_ts", "event_id", "click_name"
    )
    df = with_previous(df, key, "event_ts", "event_id", ["event_ts"], bucket_seconds)
    gap_micros = F.lit(gap_seconds * 1_000_000)
    df = df.withColumn(
        "_starts",
        F.col("prev_event_ts").isNull()
        | ((F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")) > gap_micros),
    )
    df = running_count(df, key, "event_ts", "event_id", "_starts", "session_no")
    return df.groupBy(key, "session_no").agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("clicks"),
        F.coalesce(F.bool_or(F.col("click_name") == F.lit(CONVERSION_CLICK)), F.lit(False)).alias(
            "converted"
        ),
    ).select(
        key,
        F.col("session_no").cast("int").alias("session_no"),
        "start_ts",
        "end_ts",
        "clicks",
        "converted",
    )


def click_transitions(clicks: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Count each directed step from a click name to the next click's name in its session.

    Each click is paired with the click before it in its session (the same pairs as with
    the next one); the previous-click lookup is time-bucketed, so one enormous session does
    not end up in a single task.
    """
    df = clicks.where(F.col("session_id").isNotNull()).select(
        "session_id", "event_ts", "event_id", "click_name", F.lit(True).alias("_seen")
    )
    df = with_previous(df, "session_id", "event_ts", "event_id", ["click_name", "_seen"], bucket_seconds)
    steps = df.where(F.col("prev__seen")).select(
        F.col("prev_click_name").alias("from_click"), F.col("click_name").alias("to_click")
    )
    return steps.groupBy("from_click", "to_click").agg(F.count(F.lit(1)).alias("transitions"))


def path_to_goal(path: str = "path", goal: str = CONVERSION_CLICK):
    """The path up to and including the first ``goal``, or the whole path without one."""
    pos = F.array_position(F.col(path), F.lit(goal))
    return F.when(pos > 0, F.slice(F.col(path), 1, pos.cast("int"))).otherwise(F.col(path))


def top_paths(sessions: DataFrame, goal: str = CONVERSION_CLICK, k: int = 10) -> DataFrame:
    """The ``k`` commonest paths per outcome: to the first ``goal`` ('converted') or to exit.

    Ties go to the smaller path (element by element, a proper prefix first). The per-path
    counts are aggregated before ranking, and the ``rank <= k`` filter is applied per
    partition before the final exchange, so only ``k`` rows per task move.
    """
    pos = F.array_position(F.col("path"), F.lit(goal))
    counted = (
        sessions.select(
            F.when(pos > 0, F.lit("converted")).otherwise(F.lit("exit")).alias("outcome"),
            path_to_goal(goal=goal).alias("path"),
        )
        .groupBy("outcome", "path")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    w = Window.partitionBy("outcome").orderBy(F.col("sessions").desc(), F.col("path").asc())
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("outcome", F.col("rank").cast("int").alias("rank"), "path", "sessions")
    )


def drop_off(clicks: DataFrame) -> DataFrame:
    """Per click name: visits, exits (sessions whose last click has the name) and exit rate."""
    visits = clicks.groupBy("click_name").agg(F.count(F.lit(1)).alias("visits"))
    last = clicks.groupBy("session_id").agg(
        F.max_by(F.col("click_name"), order_key()).alias("click_name")
    )
    exits = last.groupBy("click_name").agg(F.count(F.lit(1)).alias("exits"))
    joined = visits.join(exits, visits["click_name"].eqNullSafe(exits["click_name"]), "left")
    return joined.select(
        visits["click_name"],
        "visits",
        F.coalesce(F.col("exits"), F.lit(0)).alias("exits"),
        (F.coalesce(F.col("exits"), F.lit(0)) / F.col("visits")).cast("double").alias("exit_rate"),
    )


def unusual_paths(sessions: DataFrame, min_support: int = 2) -> DataFrame:
    """Flag sessions whose path repeats a step or is shared by fewer than ``min_support``
    sessions.

    Support is an aggregate per path joined back, not a window over the path: a very common
    path would otherwise put all of its sessions in one task. The join is skew-split by
    adaptive execution when one path dominates.
    """
    support = sessions.groupBy("path").agg(F.count(F.lit(1)).alias("support"))
    flagged = sessions.select("session_id", "path").join(support, "path")
    flagged = flagged.select(
        "session_id",
        "path",
        (F.size(F.array_distinct("path")) < F.size("path")).alias("repeats_step"),
        "support",
        (F.col("support") < F.lit(min_support)).alias("rare"),
    )
    return flagged.where(F.col("repeats_step") | F.col("rare"))


# The clicks of a card application, in order.
APPLICATION_STEPS = ("apply_start", "apply_step", "apply_submit")


def step_times(clicks: DataFrame, steps: Sequence[str]) -> DataFrame:
    """When each session reaches each step: ``session_id``, ``step_no`` (from 1) and ``wait``, the microseconds
    since the step before.

    A session reaches a step at its first click of that name after the click that reached the step
    before. Only clicks named like a step are looked at, and each step keeps one row per session.
    """
    places = clicks.where(F.col("session_id").isNotNull()).select("session_id", "click_name", order_key().alias("at"))
    reached, out = None, None
    for number, name in enumerate(steps, 1):
        found = places.where(F.col("click_name") == name).select("session_id", "at")
        if reached is not None:
            before = reached.select("session_id", F.col("at").alias("before"))
            found = found.join(before, "session_id").where(F.col("at") > F.col("before"))
        since = [] if reached is None else [F.min("before").alias("before")]
        reached = found.groupBy("session_id").agg(F.min("at").alias("at"), *since)
        wait = F.lit(None) if number == 1 else F.unix_micros("at.t") - F.unix_micros("before.t")
        step = reached.select("session_id", F.lit(number).alias("step_no"), wait.cast("long").alias("wait"))
        out = step if out is None else out.unionByName(step)
    return out


def application_funnel(clicks: DataFrame, steps: Sequence[str] = APPLICATION_STEPS) -> DataFrame:
    """Per step, the sessions that reach it, their share of those that start, how many are lost before the
    next step, and the median wait since the step before. Steps that no session reaches have a row too."""
    times = step_times(clicks, steps)
    counts = times.groupBy("step_no").agg(F.count(F.lit(1)).alias("sessions"))
    waits = exact_median(times.where("wait IS NOT NULL"), "step_no", "wait", "median_wait_s")
    named = clicks.sparkSession.createDataFrame(list(enumerate(steps, 1)), "step_no int, click_name string")
    rows = named.join(counts, "step_no", "left").join(waits, "step_no", "left").withColumn("sessions", F.coalesce("sessions", F.lit(0)))
    every = Window.partitionBy(F.lit(0)).orderBy("step_no")  # one row per step
    started = F.first("sessions").over(every)
    return rows.select(
        "step_no", "click_name", "sessions", F.when(started > 0, F.col("sessions") / started).alias("share"),
        (F.col("sessions") - F.lead("sessions").over(every)).alias("lost"), "median_wait_s",
    )
