"""Time series kept as store cells: ``value_<ms>`` cells plus stored latest value and time.

Lookups work for any number of ids at once. A short list of ids becomes filters that reach
the Parquet scan; a long list or a DataFrame of ids is matched with an equi-join on each
key's prefixes, never with a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators.state import latest_cells

HISTORY_PREFIX = "value_"
LATEST_VALUE = "latest_value"
LATEST_TIMESTAMP = "latest_timestamp"
HISTORY_FAMILY = "cf1"

# A base-10 integer with an optional sign and nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
MAX_LONG = 9223372036854775807


def parse_long(c: Column) -> Column:
    """Text read as a signed 64-bit integer; null for anything else (spaces, decimals,
    exponents, overflow)."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def binary_long(c: Column) -> Column:
    """Eight bytes, highest first, read as a signed 64-bit integer; null for any other length."""
    return F.when(F.octet_length(c) == 8, F.conv(F.hex(c), 16, -10).cast("bigint"))


def any_prefix(c: Column, prefixes: Sequence[str]) -> Column:
    """True when ``c`` starts with at least one prefix (the empty prefix matches all)."""
    if "" in prefixes:
        return F.lit(True)
    cond = F.lit(False)
    for p in dict.fromkeys(prefixes):
        cond = cond | c.startswith(p)
    return cond


def ids_frame(spark: SparkSession, ids: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], "id string")


def prefix_matches(df: DataFrame, ids: DataFrame, key: str = "row_key") -> DataFrame:
    """Pair each row with every id that is a prefix of its key, by an equi-join.

    Each key is expanded into its prefixes (lengths 0 to its own length) and joined to the
    ids; the fan-out is the key length, not the number of ids.
    """
    expanded = df.withColumn(
        "_prefix",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.length(F.col(key))),
                lambda n: F.substring(F.col(key), 1, n),
            )
        ),
    )
    return expanded.join(ids.withColumnRenamed("id", "_prefix"), "_prefix").withColumnRenamed(
        "_prefix", "id"
    )


def latest_value(
    cells: DataFrame, ids: DataFrame | None = None, version: str = "cell_ts", ts_encoding: str = "text"
) -> DataFrame:
    """The stored latest value and time of each key, matched exactly.

    Reads the stored ``latest_value`` and ``latest_timestamp`` cells (newest version of each);
    it does not compute a maximum over the history. A key lacking either cell, or whose time
    is not an integer, gives no row. Times are decimal text, or eight bytes with
    ``ts_encoding="binary"``.
    """
    read_time = {"text": parse_long, "binary": binary_long}[ts_encoding]
    wanted = cells.where(
        (F.col("family") == HISTORY_FAMILY)
        & F.col("qualifier").isin(LATEST_VALUE, LATEST_TIMESTAMP)
    )
    if ids is not None:
        wanted = wanted.join(ids.select(F.col("id").alias("row_key")), "row_key", "left_semi")
    latest = wanted.groupBy("row_key").agg(
        F.max_by("value", F.when(F.col("qualifier") == LATEST_VALUE, F.col(version))).alias(
            "latest_value"
        ),
        F.max_by("value", F.when(F.col("qualifier") == LATEST_TIMESTAMP, F.col(version))).alias(
            "_ts_text"
        ),
    )
    return latest.select(
        "row_key", "latest_value", read_time(F.col("_ts_text")).alias("latest_timestamp")
    ).where(F.col("latest_value").isNotNull() & F.col("latest_timestamp").isNotNull())


# Up to this many ids become pushed-down ``startswith`` filters; more become a join.
MAX_FILTER_IDS = 64


def with_key_prefix(df: DataFrame, ids: Sequence[str], key: str = "row_key") -> DataFrame:
    """Rows whose key starts with at least one id, each row once.

    A short list is an ``OR`` of ``startswith`` tests that reaches the Parquet scan. A long
    one matches the distinct keys to the ids with :func:`prefix_matches` (an equi-join on each
    key's prefixes) and keeps the rows of the matching keys with a semi-join, so the work
    does not grow with the number of ids times the number of rows.
    """
    ids = list(dict.fromkeys(ids))
    if len(ids) <= MAX_FILTER_IDS:
        return df.where(any_prefix(F.col(key), ids))
    keys = df.select(F.col(key).alias("_key")).distinct()
    matching = prefix_matches(keys, ids_frame(df.sparkSession, ids), "_key").select("_key")
    return df.join(matching, F.col(key) == F.col("_key"), "left_semi")


def scan_prefix(cells: DataFrame, ids: Sequence[str], qualifier_prefix: str = HISTORY_PREFIX) -> DataFrame:
    """Cell versions whose row key starts with any id and whose qualifier starts with the
    prefix, in any family. For a short id list both tests are pushed to the scan."""
    wanted = cells.where(F.col("qualifier").startswith(qualifier_prefix))
    return with_key_prefix(wanted, ids).select("row_key", "family", "qualifier", "value", "cell_ts")


def history_points(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn ``value_<ms>`` cells (newest version each) into ``(row_key, ts, value)`` points.

    Returns ``(points, rejects)``; a cell whose suffix is not a 64-bit integer goes to
    ``rejects`` with its row key, qualifier and reason and never disturbs the points.
    """
    return split_points(newest_history_cells(cells))


def newest_history_cells(cells: DataFrame) -> DataFrame:
    """The newest version of each ``value_`` cell with its suffix read as a time (or null)."""
    history = cells.where(
        (F.col("family") == HISTORY_FAMILY) & F.col("qualifier").startswith(HISTORY_PREFIX)
    )
    return latest_cells(history).withColumn(
        "ts", parse_long(F.substring(F.col("qualifier"), len(HISTORY_PREFIX) + 1, 1 << 30))
    )


def split_points(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Points and rejects of :func:`newest_history_cells`."""
    points = current.where(F.col("ts").isNotNull()).select("row_key", "ts", "value")
    rejects = current.where(F.col("ts").isNull()).select(
        "row_key", "qualifier", F.lit("suffix is not an integer time").alias("reason")
    )
    return points, rejects


def history_range(
    points: DataFrame,
    ids: Sequence[str],
    start: int = 0,
    end: int = MAX_LONG,
    match: str = "prefix",
) -> DataFrame:
    """Points of the ids with ``start <= ts <= end`` (both inclusive), by key and time."""
    in_range = points.where(F.col("ts").between(start, end))
    if match == "exact" and len(set(ids)) <= MAX_FILTER_IDS:
        chosen = in_range.where(F.col("row_key").isin(list(dict.fromkeys(ids))))
    elif match == "exact":
        chosen = in_range.join(ids_frame(points.sparkSession, ids).withColumnRenamed("id", "row_key"),
                               "row_key", "left_semi")
    elif match == "prefix":
        chosen = with_key_prefix(in_range, ids)
    else:
        raise ValueError("match must be 'prefix' or 'exact'")
    return chosen.orderBy("row_key", "ts")


def history_map(points: DataFrame, ids: DataFrame) -> DataFrame:
    """One time-to-value map per id over the points of every key the id prefixes.

    When two matched keys hold the same time, the greater key wins. The per-time choice is
    aggregated before the map is built, so the map never sees duplicate times.
    """
    matched = prefix_matches(points, ids)
    per_time = matched.groupBy("id", "ts").agg(F.max_by("value", F.col("row_key")).alias("value"))
    return per_time.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("ts", "value"))).alias("history")
    )


def history_report(points: DataFrame) -> DataFrame:
    """Render points as ``Value at <ts>: <v>``, ordered by key and numeric time."""
    return points.select(
        "row_key",
        "ts",
        F.concat(F.lit("Value at "), F.col("ts").cast("string"), F.lit(": "), F.col("value")).alias(
            "line"
        ),
    ).orderBy("row_key", "ts")


def latest_report(latest: DataFrame) -> DataFrame:
    """Render latest values as ``Latest value: <v>, Latest timestamp: <ts>``."""
    return latest.select(
        "row_key",
        F.format_string(
            "Latest value: %s, Latest timestamp: %d", F.col("latest_value"), F.col("latest_timestamp")
        ).alias("line"),
    )


def build_history(
    df: DataFrame,
    key: str,
    ts: str,
    value: str,
    tiebreak: str,
    family: str = HISTORY_FAMILY,
) -> DataFrame:
    """The ``value_<ms>``, ``latest_value`` and ``latest_timestamp`` cells of a history table.

    One cell per key and millisecond (the row with the greatest ``tiebreak`` wins, so
    repeated rows collapse), plus the value and time of each key's latest millisecond.
    Returns ``(row_key, family, qualifier, value, cell_ts)`` with ``cell_ts`` the millisecond.
    """
    per_ms = (
        df.where(F.col(key).isNotNull())
        .select(
            F.col(key).cast("string").alias("row_key"),
            F.unix_millis(F.col(ts)).alias("ms"),
            F.col(value).alias("value"),
            F.col(tiebreak).alias("_tb"),
        )
        .groupBy("row_key", "ms")
        .agg(F.max_by("value", F.col("_tb")).alias("value"))
    )
    history = per_ms.select(
        "row_key",
        F.lit(family).alias("family"),
        F.concat(F.lit(HISTORY_PREFIX), F.col("ms").cast("string")).alias("qualifier"),
        "value",
        F.col("ms").alias("cell_ts"),
    )
    latest = per_ms.groupBy("row_key").agg(F.max_by(F.struct("ms", "value"), F.col("ms")).alias("_l"))
    latest_cells_ = latest.select(
        "row_key",
        F.lit(family).alias("family"),
        F.explode(
            F.array(
                F.struct(F.lit(LATEST_VALUE).alias("qualifier"), F.col("_l.value").alias("value")),
                F.struct(
                    F.lit(LATEST_TIMESTAMP).alias("qualifier"),
                    F.col("_l.ms").cast("string").alias("value"),
                ),
            )
        ).alias("_c"),
        F.col("_l.ms").alias("cell_ts"),
    ).select("row_key", "family", "_c.qualifier", "_c.value", "cell_ts")
    return history.unionByName(latest_cells_)


HISTORY_CELL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("cell_ts", T.LongType()),
    ]
)
