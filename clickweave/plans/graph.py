"""Behaviour-graph jobs: devices, shared nodes, linked sessions and similar devices."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import graph as ops
from clickweave.operators.clicks import with_device_id
from clickweave.operators.sessions import SESSION_INPUT
from clickweave.plans.common import clicks
from clickweave.sources import new_work_dir, read_table

GRAPH_INPUT = (*SESSION_INPUT, "page_name", "browser_name", "browser_version")


def device_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices with their stable id."""
    return ops.device_dimension(read_table(spark, base_dir, "click_log"))


def behavior_graph(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vertex and edge tables of the behaviour graph and return the edges."""
    out_dir = out_dir or new_work_dir(spark, "behavior_graph")
    edges = ops.behavior_edges(with_device_id(clicks(spark, base_dir, GRAPH_INPUT)))
    edges.write.parquet(f"{out_dir}/edges")
    stored = spark.read.parquet(f"{out_dir}/edges")
    ops.vertices(stored).write.parquet(f"{out_dir}/vertices")
    return stored.select("src", "dst", "kind")


def session_links(
    spark: SparkSession, base_dir: str, max_degree: int = 1000, out_dir: str | None = None
) -> DataFrame:
    """Pairs of sessions sharing a device, address or GUID, written with a side table of the
    values too common to expand and their session counts; the clicks are prepared once."""
    out_dir = out_dir or new_work_dir(spark, "session_links")
    prepared = with_device_id(clicks(spark, base_dir, SESSION_INPUT)).persist(StorageLevel.MEMORY_AND_DISK)
    pairs, capped = ops.session_links(prepared, max_degree)
    capped.write.parquet(f"{out_dir}/capped")
    pairs.write.parquet(f"{out_dir}/pairs")
    prepared.unpersist()
    return spark.read.parquet(f"{out_dir}/pairs")


def similar_devices(spark: SparkSession, base_dir: str, min_shared: int = 4) -> DataFrame:
    """Pairs of devices agreeing on at least ``min_shared`` of five attributes."""
    return ops.similar_devices(device_dimension(spark, base_dir), min_shared)


def linked_session_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions grouped by shared devices and addresses, directly or indirectly."""
    return ops.linked_session_groups(spark, with_device_id(clicks(spark, base_dir, SESSION_INPUT)))


def shared_attribute_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sessions behind every device, address or GUID that several sessions share."""
    return ops.shared_attribute_sessions(with_device_id(clicks(spark, base_dir, SESSION_INPUT)))
