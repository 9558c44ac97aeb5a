"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An IPv4 address: exactly four dot-separated groups of one to three ASCII digits and
# nothing else. ``\z`` anchors at the very end, so a trailing newline does not pass.
IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

# The value of ``click_name`` that marks a conversion (an offer application).
CONVERSION_CLICK = "apply_submit"

# The value of ``event_type`` that marks an error page.
ERROR_EVENT = "ERROR"

# The device fields that identify a device, in hashing order.
DEVICE_FIELDS = (
    "user_agent",
    "device_class",
    "os_name",
    "os_version",
    "screen_resolution",
    "viewport",
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_ipv4(c: str | Column) -> Column:
    """True when the text is a dotted-quad IPv4 address with every part in 0..255.

    Null input gives false, never null, so the result can be used directly in filters.
    """
    c = col_of(c)
    parts_ok = F.forall(
        F.split(c, r"\."), lambda p: p.cast("int") <= F.lit(255)
    )
    return F.coalesce(c.rlike(IPV4_SHAPE) & parts_ok, F.lit(False))


def ipv4_to_long(c: str | Column) -> Column:
    """The address as an unsigned number a*2^24 + b*2^16 + c*2^8 + d (null when invalid)."""
    c = col_of(c)
    parts = F.split(c, r"\.")
    number = (
        parts.getItem(0).cast("bigint") * F.lit(16777216)
        + parts.getItem(1).cast("bigint") * F.lit(65536)
        + parts.getItem(2).cast("bigint") * F.lit(256)
        + parts.getItem(3).cast("bigint")
    )
    return F.when(is_valid_ipv4(c), number)


def mask_ipv4(c: str | Column) -> Column:
    """Replace the last octet of a valid IPv4 address with ``X``; anything else becomes null."""
    c = col_of(c)
    return F.when(is_valid_ipv4(c), F.regexp_replace(c, r"[0-9]+\z", "X"))


def non_empty(c: str | Column) -> Column:
    """The value when it is neither null nor the empty string, else null."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def sha256_join(cols: Sequence[str | Column], sep: str) -> Column:
    """Lower-case hex SHA-256 of the non-null values joined with ``sep``.

    Nulls are skipped, so ``(a, null, b)`` and ``(a, b, null)`` collide and all-null input
    hashes the empty string. An empty string is a value and keeps its place.
    """
    return F.sha2(F.concat_ws(sep, *[col_of(c) for c in cols]), 256)


def length_prefixed_id(cols: Sequence[str | Column]) -> Column:
    """Lower-case hex SHA-256 over ``len:value`` for each field, ``~`` for null.

    Unlike :func:`sha256_join` this tells nulls from empty strings and never lets two
    different tuples share an id.
    """
    pieces = []
    for c in cols:
        c = col_of(c)
        pieces.append(
            F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("~"))
        )
    return F.sha2(F.concat(*pieces), 256)


def device_id(prefix: str = "") -> Column:
    """The stable device id of a click, made from :data:`DEVICE_FIELDS`."""
    return length_prefixed_id([F.col(prefix + f) for f in DEVICE_FIELDS])


def epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, fractions of a millisecond dropped."""
    return F.unix_millis(col_of(c))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, exact to the microsecond."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))).cast("double") / F.lit(
        1_000_000.0
    )


def order_key(ts: str = "event_ts", tiebreak: str = "event_id") -> Column:
    """The ordering of clicks used throughout: event time, then event id."""
    return F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"))


def double_text(c: str | Column) -> Column:
    """A double as its shortest round-trip decimal text, always with a fraction part.

    Spark's cast gives exactly that (``37.453125``, ``120.0``) for magnitudes in
    ``[1e-3, 1e7)``; outside that range it switches to scientific form (``1.0E7``).
    """
    return col_of(c).cast("string")


def version_parts(c: str | Column) -> Column:
    """A dotted version string as ``array<bigint>``; null when any part is not digits."""
    c = col_of(c)
    parts = F.transform(F.split(c, r"\."), lambda p: p.try_cast("bigint"))
    return F.when(
        c.rlike(r"^[0-9]+(\.[0-9]+)*\z") & F.forall(parts, lambda p: p.isNotNull()),
        parts,
    )


def version_at_least(c: str | Column, minimum: str) -> Column:
    """True when the dotted version is numerically at least ``minimum``.

    Parts are compared left to right with missing parts counting 0, so ``17.5.1 >= 17`` and
    ``9 < 10``. A null or non-numeric version never qualifies.
    """
    got = version_parts(c)
    want = [int(p) for p in minimum.split(".")]
    width = F.greatest(F.size(got), F.lit(len(want)))
    padded = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda i: F.coalesce(F.get(got, i), F.lit(0).cast("bigint")),
    )
    want_padded = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda i: F.coalesce(
            F.get(F.array(*[F.lit(w).cast("bigint") for w in want]), i),
            F.lit(0).cast("bigint"),
        ),
    )
    # Arrays of equal length compare element by element.
    return F.coalesce(padded >= want_padded, F.lit(False)) & got.isNotNull()


# Time buckets in UTC, computed from epoch seconds so that they do not depend on the
# session time zone (1970-01-01, day 0 of the epoch, was a Thursday).
SECONDS_PER_DAY = 86400


def utc_day(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(c)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(c: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(c)) / 3600) * 3600)


def utc_week(c: str | Column) -> Column:
    """The timestamp truncated to Monday 00:00 UTC of its week."""
    days = F.floor(F.unix_seconds(col_of(c)) / SECONDS_PER_DAY)
    monday = days - F.pmod(days + 3, F.lit(7))
    return F.timestamp_seconds(monday * SECONDS_PER_DAY)


def utc_hour_label(c: str | Column) -> Column:
    """``yyyy-MM-dd HH`` of the timestamp in UTC."""
    hour = F.floor(F.pmod(F.unix_seconds(col_of(c)), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
    return F.concat(utc_day(c).cast("string"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"))


def local_hour(c: str | Column, zone: Column) -> Column:
    """The hour of day (0-23) of a timestamp on the wall clock of ``zone``."""
    shifted = F.unix_seconds(F.from_utc_timestamp(col_of(c), zone))
    return F.floor(F.pmod(shifted, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
