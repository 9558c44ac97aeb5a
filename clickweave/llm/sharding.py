"""Balanced shards over fixed virtual slots.

Rows are hashed by key into a fixed number of virtual slots, which never changes. A slot map,
stored as a table with one folder per version, says which shard holds each slot. Rebalancing
edits the map from the bytes measured per slot: a shard keeps its slots up to the new mean and
gives up the rest, so most bytes stay where they are when the data or the shard count changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a key. Null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_bytes(rows: DataFrame, key: str, size: str, slots: int = SLOTS) -> DataFrame:
    """Bytes per virtual slot, with a row for every slot, empty ones included.

    ``size`` names a column of bytes. The sums combine before the shuffle, and the result has
    ``slots`` rows whatever the input.
    """
    spark = rows.sparkSession
    filled = rows.select(virtual_slot(F.col(key), slots).alias("virtual_slot"), F.col(size).alias("bytes"))
    every = spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(0).cast("long").alias("bytes"))
    return filled.unionByName(every).groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes"))


def rebalance(loads: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A slot map ``(virtual_slot, shard)`` with near-equal bytes per shard.

    Without a ``current`` map every slot is free. With one, each shard keeps its largest slots
    while they fit in the mean, and only the others are free; shards beyond the new count give
    up all theirs. Free slots, largest first, go to the shard that has the fewest bytes so far.
    The work is on one row per slot, a fixed number, so it runs as one array fold.
    """
    mean = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards
    held = loads.withColumn("shard", F.lit(None).cast("int")) if current is None else loads.join(current, "virtual_slot", "left")
    by_size = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    fits = (F.col("shard") < shards) & (F.sum("bytes").over(by_size) <= mean)
    held = held.withColumn("kept", F.coalesce(fits, F.lit(False)))
    slots = F.sort_array(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "shard", "kept")))
    kept = held.agg(slots.alias("all")).select(
        F.filter("all", lambda s: s["kept"]).alias("kept"), F.filter("all", lambda s: ~s["kept"]).alias("free")
    )
    start = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda n: F.aggregate(
            F.filter("kept", lambda s: s["shard"] == n), F.lit(0).cast("long"), lambda total, s: total - s["less"]
        ),
    )

    def place(state: Column, slot: Column) -> Column:
        to = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        loads = F.transform(state["loads"], lambda load, n: F.when(n == to, load - slot["less"]).otherwise(load))
        return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(to)).alias("shards"))

    placed = F.aggregate(
        "free", F.struct(start.alias("loads"), F.array().cast("array<int>").alias("shards")), place, lambda state: state["shards"]
    )
    moved = F.zip_with("free", placed, lambda s, n: F.struct(s["virtual_slot"].alias("virtual_slot"), n.alias("shard")))
    stayed = F.transform("kept", lambda s: F.struct(s["virtual_slot"].alias("virtual_slot"), s["shard"].alias("shard")))
    return kept.select(F.inline(F.concat(stayed, moved)))


def write_map(slot_map: DataFrame, store: str, version: int) -> DataFrame:
    """Store a slot map as one version and read it back; an existing version is never replaced."""
    path = f"{store}/version={version}"
    slot_map.coalesce(1).write.mode("errorifexists").parquet(path)
    return read_map(slot_map.sparkSession, store, version)


def read_map(spark: SparkSession, store: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{store}/version={version}")


def assign(rows: DataFrame, slot_map: DataFrame, key: str, slots: int = SLOTS) -> DataFrame:
    """Each row with its ``virtual_slot`` and ``shard``. The map has a fixed number of rows, so
    it is broadcast and the rows are not moved. Columns of those names are replaced."""
    rows = rows.drop("shard").withColumn("virtual_slot", virtual_slot(F.col(key), slots))
    return rows.join(F.broadcast(slot_map), "virtual_slot").select(*rows.columns, "shard")


def number_within_shard(assigned: DataFrame, key: str) -> DataFrame:
    """Add ``slot``: each row's place in its shard, gapless from 0.

    Rows are numbered inside their virtual slot, thousands of groups instead of one per shard,
    and moved up by the row counts of the shard's earlier virtual slots.
    """
    counts = assigned.groupBy("shard", "virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("virtual_slot").orderBy(*[F.col(c) for c in dict.fromkeys([key, *assigned.columns])])
    numbered = assigned.withColumn("slot", F.row_number().over(inside) - 1)
    return numbered.join(F.broadcast(starts), "virtual_slot").select(
        *assigned.columns, (F.col("slot") + F.col("start")).cast("long").alias("slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write whole rows with one folder per shard."""
    assigned.write.partitionBy("shard").parquet(path)
