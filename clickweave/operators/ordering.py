"""Skew-safe "previous row" lookups over long per-key sequences.

A window partitioned by a key sends every row of that key to one task. When one key (a
shared kiosk device, a carrier gateway) holds a large share of all rows, that task becomes
the whole job. :func:`with_previous` splits each key's sequence into time buckets, takes the
previous row inside a bucket with an ordinary window, and carries the last row of the
preceding non-empty bucket across bucket edges from a small per-bucket aggregate. The result
is exact for any bucket width; the width only trades task size against aggregate size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def time_bucket(ts: str, bucket_seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def with_previous(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    carry: Sequence[str],
    bucket_seconds: int = 3600,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of the key.

    Rows are ordered by ``(ts, tiebreak)`` within ``key``; the first row of a key gets nulls.
    Also adds ``_bucket`` (kept so callers can reuse the partitioning).
    """
    carry = list(carry)
    df = df.withColumn(BUCKET, time_bucket(ts, bucket_seconds))
    w = Window.partitionBy(key, BUCKET).orderBy(F.col(ts), F.col(tiebreak))
    inner = df.withColumn("_is_first", F.row_number().over(w) == 1)
    for c in carry:
        inner = inner.withColumn("_lag_" + c, F.lag(c).over(w))

    # The last row of every (key, bucket), then the one before each bucket.
    order = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"))
    last = df.groupBy(key, BUCKET).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), order).alias("_last")
    )
    wb = Window.partitionBy(key).orderBy(BUCKET)
    before = last.select(key, BUCKET, F.lag("_last").over(wb).alias("_before"))

    out = inner.join(before, [key, BUCKET], "left")
    for c in carry:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_is_first"), F.col("_before").getField(c)).otherwise(F.col("_lag_" + c)),
        )
    return out.drop("_is_first", "_before", *["_lag_" + c for c in carry])


def running_count(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    flag: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = number of rows with ``flag`` true up to and including this row, per key.

    Needs the ``_bucket`` column from :func:`with_previous`. The count inside a bucket comes
    from a window on ``(key, bucket)``; the count of all earlier buckets from a prefix sum
    over the small per-bucket table.
    """
    w = (
        Window.partitionBy(key, BUCKET)
        .orderBy(F.col(ts), F.col(tiebreak))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = df.withColumn("_in_bucket", F.sum(F.col(flag).cast("bigint")).over(w))
    per_bucket = df.groupBy(key, BUCKET).agg(F.sum(F.col(flag).cast("bigint")).alias("_n"))
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = per_bucket.select(
        key, BUCKET, (F.sum("_n").over(wb) - F.col("_n")).alias("_offset")
    )
    return (
        counted.join(offsets, [key, BUCKET], "left")
        .withColumn(out, F.col("_offset") + F.col("_in_bucket"))
        .drop("_offset", "_in_bucket")
    )


def exact_median(df: DataFrame, key: str, micros: str, out: str = "median") -> DataFrame:
    """The exact median of a column of microseconds per ``key``, in seconds; the mean of the middle two
    where their number is even.

    Values are first counted by whole second. That shows in which seconds the middle ones lie, and only
    values of those are looked at one by one, so no task has to hold or sort all values of a key.
    """
    second = F.floor(F.col(micros) / 1_000_000).alias("_second")
    rows = df.select(key, second, F.col(micros).alias("_value"))
    by_second, in_second = Window.partitionBy(key).orderBy("_second"), Window.partitionBy(key, "_second").orderBy("_value")
    to_here = (Window.unboundedPreceding, Window.currentRow)
    counts = rows.groupBy(key, "_second").agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_second", "_n", F.sum("_n").over(by_second.rowsBetween(*to_here)).alias("_end"), F.sum("_n").over(Window.partitionBy(key)).alias("_all")
    )
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    middle = counts.where((F.col("_end") > low) & (F.col("_end") - F.col("_n") <= high)).select(
        key, "_second", (F.col("_end") - F.col("_n")).alias("_before"), low.alias("_low"), high.alias("_high")
    )
    near = rows.join(middle, [key, "_second"]).groupBy(key, "_second", "_before", "_low", "_high", "_value").agg(F.count(F.lit(1)).alias("_n"))
    ends = near.withColumn("_end", F.col("_before") + F.sum("_n").over(in_second.rowsBetween(*to_here)))
    holds = lambda rank: ((F.col("_end") - F.col("_n") <= F.col(rank)) & (F.col(rank) < F.col("_end"))).cast("long")
    return ends.groupBy(key).agg((F.sum(F.col("_value") * (holds("_low") + holds("_high"))) / 2_000_000).alias(out))


def sums_before(facts: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str], bucket_seconds: int = 86400) -> DataFrame:
    """Per key and time, each of ``values`` summed over the key's rows with an earlier time, and over all
    of its rows as ``<value>_ever``. Rows of equal time do not count for each other.

    Sums run within time buckets; what came before a bucket is added from a small table of bucket
    totals, so that a busy key is spread over all its buckets.
    """
    keys, values = list(keys), list(values)
    add_up = [F.sum(v).alias(v) for v in values]
    at = facts.groupBy(*keys, ts).agg(*add_up).withColumn(BUCKET, time_bucket(ts, bucket_seconds))
    earlier = Window.partitionBy(*keys, BUCKET).orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    buckets = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    totals = at.groupBy(*keys, BUCKET).agg(*add_up).select(
        *keys, BUCKET, *[zero(F.sum(v).over(buckets)).alias(f"_before_{v}") for v in values],
        *[F.sum(v).over(Window.partitionBy(*keys)).alias(f"{v}_ever") for v in values],
    )
    inside = at.select(*keys, ts, BUCKET, *[zero(F.sum(v).over(earlier)).alias(v) for v in values])
    return inside.join(totals, [*keys, BUCKET]).select(
        *keys, ts, *[(F.col(v) + F.col(f"_before_{v}")).alias(v) for v in values], *[f"{v}_ever" for v in values]
    )
