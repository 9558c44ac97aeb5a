"""Resolving device GUIDs to customers, and the per-customer event timeline.

Joins here are plain equi-joins. The identity map grows with the data, so no side is forced
to broadcast: adaptive execution switches a join to broadcast when the runtime size of a side
is under ``spark.sql.autoBroadcastJoinThreshold``, and splits a skewed key (a shared kiosk
GUID) across tasks otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions import non_empty, utc_day

NULL_GUID = "null_guid"
UNMAPPED = "unmapped"
INVALID = "invalid"
MAX_LONG = 9223372036854775807
REASONS = (NULL_GUID, UNMAPPED, INVALID)

# Days before and after every refresh of the identity map.
FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def refresh_identity(identity: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a batch of GUID mappings into the map: per GUID the newest ``updated_at`` wins,
    on a tie an update beats the current map, and among tied updates the larger customer id.
    Repeated update rows change nothing."""
    current = identity.select("guid", "customer_id", "updated_at", F.lit(0).alias("_src"))
    batch = updates.select("guid", "customer_id", "updated_at", F.lit(1).alias("_src"))
    both = current.unionByName(batch)
    rank = F.struct("updated_at", "_src", "customer_id")
    return both.groupBy("guid").agg(
        F.max_by(F.struct("customer_id", "updated_at"), rank).alias("_m")
    ).select("guid", "_m.customer_id", "_m.updated_at")


def resolve(clicks: DataFrame, identity: DataFrame, accounts: DataFrame, guid: str = "guid") -> DataFrame:
    """Attach ``customer_id`` and ``reason`` to each click.

    ``reason`` is 'null_guid' for a null or empty GUID, 'unmapped' when the map has no entry,
    'invalid' when the mapped customer has no account (the id is kept), and null when the
    click resolves.
    """
    mapped = clicks.join(
        identity.select(F.col("guid").alias("_g"), F.col("customer_id").alias("_mapped")),
        non_empty(F.col(guid)) == F.col("_g"),
        "left",
    )
    known = accounts.select(F.col("customer_id").alias("_acct"))
    resolved = mapped.join(known, F.col("_mapped") == F.col("_acct"), "left")
    reason = (
        F.when(non_empty(F.col(guid)).isNull(), F.lit(NULL_GUID))
        .when(F.col("_g").isNull(), F.lit(UNMAPPED))
        .when(F.col("_acct").isNull(), F.lit(INVALID))
    )
    return resolved.withColumn("customer_id", F.col("_mapped")).withColumn("reason", reason).drop(
        "_g", "_mapped", "_acct"
    )


def mapping_periods(identity: DataFrame, updates: DataFrame) -> DataFrame:
    """The identity map over time: ``guid``, ``customer_id`` and the days it holds for.

    Every UTC day ends with a refresh by the updates of that day, by the rules of
    :func:`refresh_identity`. A mapping holds after the refreshes from ``since`` to the day before
    ``until``; the map that a day's events meet is the one after the refresh of the day before. Each
    GUID's periods follow each other without a gap, the last one without end. A GUID that is missing
    from ``identity`` has none before its first update.
    """
    rank = lambda source: F.struct("updated_at", F.lit(source).alias("source"), "customer_id")
    current = identity.select("guid", F.lit(FIRST_DAY).cast("date").alias("since"), rank(0).alias("newest"))
    daily = updates.groupBy("guid", utc_day("updated_at").alias("since")).agg(F.max(rank(1)).alias("newest"))
    so_far = Window.partitionBy("guid").orderBy("since")
    held = current.unionByName(daily).withColumns({
        "newest": F.max("newest").over(so_far.rowsBetween(Window.unboundedPreceding, 0)),
        "until": F.coalesce(F.lead("since").over(so_far), F.lit(LAST_DAY).cast("date")),
    })
    return held.select("guid", F.col("newest.customer_id").alias("customer_id"), "since", "until")


def unresolved_trend(clicks: DataFrame, periods: DataFrame, accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Per day and reason, the events left unresolved and the backlog before and after the day's refresh.

    ``clicks`` counts the ``clicks`` of each ``guid`` (null if it has none) and ``day``; ``periods`` comes from
    :func:`mapping_periods`. A count is in the backlog from the day of its clicks for as long as its
    GUID has no valid customer. It is added where that time starts and taken off where it ends, so that
    running sums over the days give all backlogs and no click is looked at once per day.
    """
    first, last = F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date")
    known = accounts.select("customer_id", F.lit(True).alias("known"))
    states = periods.join(known, "customer_id", "left").select(
        "guid", "since", "until", F.when(F.col("known").isNull(), F.lit(INVALID)).alias("reason")
    )
    # Before its first mapping a GUID is unmapped, for good if it never gets one.
    starts = periods.groupBy("guid").agg(F.min("since").alias("until"))
    unmapped = clicks.select("guid").distinct().join(starts, "guid", "left").select(
        "guid", first.alias("since"), F.coalesce("until", last).alias("until"),
        F.when(F.col("guid").isNull(), F.lit(NULL_GUID)).otherwise(F.lit(UNMAPPED)).alias("reason"),
    )
    open_states = states.unionByName(unmapped).where(F.col("reason").isNotNull() & (F.col("since") < F.col("until")))
    held = clicks.alias("c").join(open_states.alias("s"), F.col("c.guid").eqNullSafe(F.col("s.guid")))

    def change(day, events=F.lit(0), before=F.lit(0), after=F.lit(0)):
        return F.struct(day.alias("day"), *[c.cast("long").alias(n) for c, n in ((events, "events"), (before, "before"), (after, "after"))])

    n, day, since, until = F.col("clicks"), F.col("day"), F.col("since"), F.col("until")
    meets = F.greatest(day, F.date_add(since, 1))  # the first day whose events meet the state in the map
    stays = F.greatest(day, since)
    changes = held.select("reason", F.inline(F.array_compact(F.array(
        F.when((since < day) & (day <= until), change(day, events=n)),
        F.when(meets <= until, change(meets, before=n)),
        F.when((meets <= until) & (until < last), change(F.date_add(until, 1), before=-n)),
        F.when(stays < until, change(stays, after=n)),
        F.when((stays < until) & (until < last), change(until, after=-n)),
    ))))
    refreshed = updates.groupBy(utc_day("updated_at").alias("day")).agg(F.count_distinct("guid").alias("refreshed"))
    shown = clicks.groupBy("day").agg(F.sum("clicks").alias("total")).join(refreshed, "day", "full")
    every = shown.select("day", F.explode(F.array(*[F.lit(r) for r in REASONS])).alias("reason"), "total", "refreshed", F.lit(True).alias("shown"))
    daily = changes.groupBy("day", "reason").agg(*[F.sum(c).alias(c) for c in ("events", "before", "after")])
    so_far = Window.partitionBy("reason").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    backlog = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    sums = every.join(daily, ["day", "reason"], "full").withColumns({"backlog_before": backlog("before"), "backlog_after": backlog("after")})
    events = F.coalesce("events", F.lit(0))
    return sums.where("shown").select(
        "day", "reason", events.alias("events"), (events / F.col("total")).alias("share"),
        F.coalesce("refreshed", F.lit(0)).alias("refreshed_guids"), "backlog_before", "backlog_after",
    )


def customer_timeline(resolved: DataFrame) -> DataFrame:
    """Resolved events per customer with ``rev_ts`` = max long minus epoch milliseconds, so
    ascending ``(customer_id, rev_ts, event_id)`` lists each customer's events newest first.
    Events in the same millisecond all stay."""
    return resolved.where(F.col("reason").isNull()).select(
        "customer_id",
        F.try_subtract(F.lit(MAX_LONG), F.unix_millis("event_ts")).alias("rev_ts"),
        "event_ts",
        "event_id",
        "guid",
        "session_id",
        "click_name",
    )


def cluster_timeline(timeline: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lay the timeline out clustered by customer, newest first within each customer.

    Range partitioning on ``(customer_id, rev_ts)`` keeps the global order while letting one
    very active customer span several files instead of one.
    """
    cols = ["customer_id", "rev_ts", "event_id"]
    laid = timeline.repartitionByRange(partitions, *cols) if partitions else timeline.repartitionByRange(*cols)
    return laid.sortWithinPartitions(*cols)


def recent_events(timeline: DataFrame, n: int = 10, per_guid: bool = False) -> DataFrame:
    """The newest ``n`` events per customer (or per customer and GUID), ranked 1 = newest.

    The ``rank <= n`` filter on ``row_number`` lets Spark keep only ``n`` rows per group in
    each task before the shuffle, so a customer with millions of events moves ``n`` rows per
    task, not millions.
    """
    keys = ["customer_id", "guid"] if per_guid else ["customer_id"]
    w = Window.partitionBy(*keys).orderBy(F.col("event_ts").desc(), F.col("event_id").desc())
    return (
        timeline.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("customer_id", "guid", "event_id", "event_ts", "click_name", F.col("rank").cast("int"))
    )


def events_by_guid(timeline: DataFrame, identity: DataFrame, guids: DataFrame) -> DataFrame:
    """Each requested GUID's customer, then that GUID's events in the customer's timeline."""
    owners = identity.join(guids.select("guid"), "guid", "left_semi").select(
        "guid", "customer_id"
    )
    return timeline.join(owners, ["customer_id", "guid"]).select(
        "guid", "customer_id", "event_id", "event_ts", "click_name"
    )
