"""Keyed state kept as an append-only table of cells, folded on read.

The store is ``(row_key, family, qualifier, value, seq)``: every write appends cells, and the
current state is the greatest-``seq`` cell per coordinate. Appending the same cells twice
changes nothing, which is what makes stream replays and restarts safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert_raw(records: DataFrame, key: str = "msg_key", value: str = "msg_value",
               seq: str = "msg_offset") -> DataFrame:
    """The last whole message per key, unparsed: ``(row_key, data, seq)``.

    ``max_by`` is combined map-side, so a key with millions of messages costs one row per
    task in the shuffle.
    """
    return (
        records.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("row_key"))
        .agg(F.max_by(F.struct(F.col(value).alias("data"), F.col(seq).alias("seq")), F.col(seq)).alias("_m"))
        .select("row_key", "_m.data", "_m.seq")
    )


def upsert_fields(cells: DataFrame) -> DataFrame:
    """The last non-null value per key and field: a row can blend several messages."""
    return (
        cells.where(F.col("value").isNotNull())
        .groupBy("row_key", "family", "qualifier")
        .agg(F.max_by(F.struct("value", "seq"), F.col("seq")).alias("_m"))
        .select("row_key", "family", "qualifier", "_m.value", "_m.seq")
    )


def latest_cells(cells: DataFrame, version: str = "cell_ts") -> DataFrame:
    """The newest version of each cell of a store export."""
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("value", F.col(version)).alias("value")
    )


def read_mapped(
    cells: DataFrame,
    mapping: Sequence[str] | Mapping[str, tuple[str, str]],
    family: str = "cf",
    version: str = "cell_ts",
) -> DataFrame:
    """Row key plus one column per mapped cell, newest version, null where a row lacks it.

    ``mapping`` is a list of qualifiers in ``family`` or a dict of output column to
    ``(family, qualifier)``. Every row key with any cell gets a row. This is one grouped
    aggregate with a conditional ``max_by`` per column rather than a pivot. Taking the newest text
    sorts its input, so only mapped cells go there; of all others no more than their row keys.
    """
    if not isinstance(mapping, Mapping):
        mapping = {q: (family, q) for q in mapping}
    cols, mapped = [], F.lit(False)
    for out, (fam, qual) in mapping.items():
        hit = (F.col("family") == F.lit(fam)) & (F.col("qualifier") == F.lit(qual))
        cols.append(F.max_by(F.col("value"), F.when(hit, F.col(version))).alias(out))
        mapped = mapped | F.coalesce(hit, F.lit(False))
    wanted = cells.where(mapped).select("row_key", "family", "qualifier", "value", version)
    others = cells.where(~mapped).select("row_key").distinct()
    return wanted.unionByName(others, allowMissingColumns=True).groupBy("row_key").agg(*cols)


def row_count(cells: DataFrame, table: str = "table_name") -> DataFrame:
    """Stored rows per table: distinct row keys, not cells or versions."""
    return cells.groupBy(table).agg(F.count_distinct("row_key").alias("rows"))


def to_cells(df: DataFrame, key: str, columns: Sequence[str], family: str = "cf",
             version: int | None = None) -> DataFrame:
    """Unpivot chosen columns into string cells, dropping nulls (the store has no nulls)."""
    stacked = df.select(
        F.col(key).cast("string").alias("row_key"),
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
                for c in columns
            ])
        ).alias("_c"),
    )
    out = stacked.select(
        "row_key", F.lit(family).alias("family"), "_c.qualifier", "_c.value"
    ).where(F.col("value").isNotNull())
    if version is not None:
        out = out.withColumn("cell_ts", F.lit(version).cast("bigint"))
    return out


def write_mapped(df: DataFrame, key: str, columns: Sequence[str], target: str,
                 family: str = "cf", version: int | None = None) -> None:
    """Append only the mapped columns of ``df``, as string cells, to the store at ``target``."""
    to_cells(df, key, columns, family, version).write.mode("append").parquet(target)


def write_back(table: DataFrame, derived: DataFrame, key: str, target: str) -> None:
    """Write ``table`` with ``derived``'s columns added by ``key`` to a new snapshot path.

    Other columns are kept. ``target`` must not be the path ``table`` is read from: the new
    snapshot is written beside the old one, never over it.
    """
    extra = [c for c in derived.columns if c != key]
    table.drop(*[c for c in extra if c in table.columns]).join(derived, key, "left").write.mode(
        "errorifexists"
    ).parquet(target)


def value_periods(cells: DataFrame, fields: Sequence[str], bucket_ms: int = 7 * 86_400_000) -> DataFrame:
    """Each row's ``fields`` over time: one row per ``row_key`` and period in which none of them changes.

    A field keeps the value of its newest cell and is null before its first. Cells of one time take effect
    together, and a cell that repeats the value in force starts no period. ``valid_to`` is the start of
    the next period, null for the last.

    Values are carried forward within time buckets, and across their edges from one row per bucket, so that
    a row with very many versions is spread over all its buckets.
    """
    value = lambda f: F.when(F.col("qualifier") == f, F.struct(F.col("value")))
    at = cells.where(F.col("qualifier").isin(*fields) & F.col("value").isNotNull()).groupBy("row_key", "cell_ts").agg(
        *[F.max(value(f)).alias(f) for f in fields]
    ).withColumn("bucket", F.floor(F.col("cell_ts") / bucket_ms))
    inside = Window.partitionBy("row_key", "bucket").orderBy("cell_ts")
    buckets = Window.partitionBy("row_key").orderBy("bucket")
    so_far = buckets.rowsBetween(Window.unboundedPreceding, -1)

    ends = at.groupBy("row_key", "bucket").agg(*[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("cell_ts"))).alias(f) for f in fields])
    carried = ends.select("row_key", "bucket", F.struct(*[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in fields]).alias("carried"))
    held = at.join(carried, ["row_key", "bucket"]).select(
        "row_key", "bucket", "cell_ts", "carried",
        F.struct(*[F.coalesce(F.last(f, ignorenulls=True).over(inside), F.col(f"carried.{f}")).alias(f) for f in fields]).alias("held"),
    )
    starts = held.withColumn("previous", F.coalesce(F.lag("held").over(inside), "carried")).where(~F.col("held").eqNullSafe(F.col("previous")))
    following = starts.groupBy("row_key", "bucket").agg(F.min("cell_ts").alias("first")).select(
        "row_key", "bucket", F.lead("first").over(buckets).alias("following")
    )
    return starts.join(following, ["row_key", "bucket"]).select(
        "row_key", F.col("cell_ts").alias("valid_from"), F.coalesce(F.lead("cell_ts").over(inside), "following").alias("valid_to"),
        *[F.col(f"held.{f}.value").alias(f) for f in fields],
    )
