"""History lookups over the ``click_history`` table of the store export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import history as ops
from clickweave.sources import new_work_dir, read_table


def history_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_cells").where(F.col("table_name") == "click_history")


def latest_value(spark: SparkSession, base_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Stored latest value and time per requested key (default: every key), exact match."""
    cells = history_cells(spark, base_dir)
    id_frame = ops.ids_frame(spark, ids) if ids is not None else None
    return ops.latest_value(cells, id_frame)


def history_prefix_scan(
    spark: SparkSession,
    base_dir: str,
    ids: Sequence[str] = ("1", "7"),
    qualifier_prefix: str = ops.HISTORY_PREFIX,
) -> DataFrame:
    """Cell versions whose key starts with a requested id and qualifier with the prefix."""
    return ops.scan_prefix(history_cells(spark, base_dir), list(ids), qualifier_prefix)


def points_and_rejects(
    spark: SparkSession, base_dir: str, ids: Sequence[str] = ("",)
) -> tuple[DataFrame, DataFrame]:
    return ops.history_points(ops.with_key_prefix(history_cells(spark, base_dir), list(ids)))


def history_points(
    spark: SparkSession, base_dir: str, ids: Sequence[str] = ("",), out_dir: str | None = None
) -> DataFrame:
    """Every ``value_<ms>`` cell of the requested key prefixes as a time point, written with
    the cells whose suffix is not a time (and their reason) beside it, from one pass."""
    out_dir = out_dir or new_work_dir(spark, "history_points")
    cells = ops.with_key_prefix(history_cells(spark, base_dir), list(ids))
    current = ops.newest_history_cells(cells).persist(StorageLevel.MEMORY_AND_DISK)
    points, rejects = ops.split_points(current)
    rejects.write.parquet(f"{out_dir}/rejects")
    points.write.parquet(f"{out_dir}/points")
    current.unpersist()
    return spark.read.parquet(f"{out_dir}/points")


def history_range(
    spark: SparkSession,
    base_dir: str,
    ids: Sequence[str] = ("1",),
    start: int = 0,
    end: int = ops.MAX_LONG,
    match: str = "prefix",
) -> DataFrame:
    """Points of the requested ids between start and end inclusive, by key and time."""
    points, _ = points_and_rejects(spark, base_dir, ids)
    return ops.history_range(points, list(ids), start, end, match)


def history_map(spark: SparkSession, base_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    """One time-to-value map per id (default: every key, each used as a prefix)."""
    points, _ = points_and_rejects(spark, base_dir)
    if ids is None:
        id_frame = history_cells(spark, base_dir).select(F.col("row_key").alias("id")).distinct()
    else:
        id_frame = ops.ids_frame(spark, ids)
    return ops.history_map(points, id_frame)


def history_report(spark: SparkSession, base_dir: str, ids: Sequence[str] = ("1",)) -> DataFrame:
    """Text lines ``Value at <ts>: <v>`` for the history of the requested ids."""
    return ops.history_report(history_range(spark, base_dir, ids))


def build_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build history cells per customer from the click table and write them as a store
    table that the latest-value and history lookups read back."""
    click_log = read_table(spark, base_dir, "click_log")
    cells = ops.build_history(click_log, "user_id", "event_ts", "click_name", "event_id")
    target = target or new_work_dir(spark, "click_history")
    cells.withColumn("table_name", F.lit("click_history")).select(
        *ops.HISTORY_CELL_SCHEMA.fieldNames()
    ).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("row_key", "family", "qualifier", "value")
