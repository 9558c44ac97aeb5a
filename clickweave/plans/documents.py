"""Event documents and spreadsheet exports turned into graph triples, and graph lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import graph_store as store
from clickweave.operators import triples as ops
from clickweave.sources import json_files, new_work_dir, read_table

DEFAULT_START = "2026-03-01T00:00:00Z"
DEFAULT_END = "2026-04-01T00:00:00Z"


def parsed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.parse_documents(json_files(read_table(spark, base_dir, "event_files")))


def graph(spark: SparkSession, base_dir: str, predicates: Sequence[str] | None = None) -> DataFrame:
    """The triples of every usable exported event document (only ``predicates`` if given)."""
    return ops.documents_to_triples(parsed_documents(spark, base_dir), predicates)


def documents_to_triples(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn every ``.json`` document into triples, write them as one line per triple and
    write the rejected files with their reason."""
    out_dir = out_dir or new_work_dir(spark, "triples")
    # Each document is parsed once for both outputs.
    parsed = parsed_documents(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    parsed.where(F.col("reason").isNotNull()).select("file_path", "reason").write.parquet(
        f"{out_dir}/rejects"
    )
    ops.documents_to_triples(parsed).write.parquet(f"{out_dir}/triples")
    parsed.unpersist()
    stored = spark.read.parquet(f"{out_dir}/triples")
    ops.write_triples(stored, f"{out_dir}/lines")
    return stored


def repair_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the spreadsheet's JSON column only where it fails to parse."""
    rows = read_table(spark, base_dir, "sheet_rows")
    return ops.repair_json(rows, "json_column").select("row_no", "json_text", "status")


def sheet_id_triples(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type and id triples of each repaired spreadsheet event; rejects and lines written."""
    out_dir = out_dir or new_work_dir(spark, "sheet_triples")
    repaired = ops.repair_json(read_table(spark, base_dir, "sheet_rows"), "json_column")
    repaired = repaired.persist(StorageLevel.MEMORY_AND_DISK)
    triples, rejects = ops.id_triples(repaired)
    rejects.write.parquet(f"{out_dir}/rejects")
    triples.write.parquet(f"{out_dir}/triples")
    repaired.unpersist()
    stored = spark.read.parquet(f"{out_dir}/triples")
    ops.write_triples(stored, f"{out_dir}/lines")
    return stored


def store_graph(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> str:
    """Store the graph of all exported documents with its indexes, for any number of lookups, and return
    its folder."""
    out_dir = out_dir or new_work_dir(spark, "graph")
    graph(spark, base_dir).write.parquet(f"{out_dir}/source")
    store.write_graph(spark.read.parquet(f"{out_dir}/source"), out_dir)
    return out_dir


def find_event(spark: SparkSession, base_dir: str, ids: Sequence[str] | None = None, graph_dir: str | None = None) -> DataFrame:
    """Event nodes by exact id, one row each with id, timestamp and type.

    Like the other lookups, this reads the graph that :func:`store_graph` left in ``graph_dir``. Without
    one it builds the part of the graph that it needs.
    """
    id_frame = None if ids is None else spark.createDataFrame([(i,) for i in ids], "id string")
    needed = [ops.TYPE, "id", "timestamp", "type"]
    return ops.find_event(store.stored_triples(spark, graph_dir) if graph_dir else graph(spark, base_dir, needed), id_frame)


def events_by_hour(
    spark: SparkSession, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, graph_dir: str | None = None
) -> DataFrame:
    """Event nodes with a timestamp in ``[start, end]`` and their UTC hour."""
    if graph_dir:
        return store.events_between(spark, graph_dir, start, end)
    return ops.find_by_time(graph(spark, base_dir, [ops.TYPE, "id", "timestamp"]), start, end)


def find_by_terms(
    spark: SparkSession,
    base_dir: str,
    predicate: str = "type",
    terms: Sequence[str] = ("page", "VIEW"),
    mode: str = "all",
    graph_dir: str | None = None,
) -> DataFrame:
    """Nodes whose literal for an indexed predicate holds any or all of the words."""
    if graph_dir:
        return store.literals_with_words(spark, graph_dir, predicate, terms, mode)
    return ops.find_by_terms(graph(spark, base_dir, [predicate]), predicate, terms, mode)


def traverse_graph(
    spark: SparkSession,
    base_dir: str,
    start: Sequence[str] | None = None,
    path: Sequence[tuple[str, str]] = (("hasEventData", "forward"), ("hasPageInfo", "forward")),
    graph_dir: str | None = None,
) -> DataFrame:
    """Nodes reached from the start nodes (default: every Event node) along a path."""
    hops = list(dict.fromkeys(p for p, _ in path))
    triples = store.stored_triples(spark, graph_dir) if graph_dir else graph(spark, base_dir, [ops.TYPE, *hops])
    if start is None:
        start_nodes = triples.where(
            (F.col("predicate") == ops.TYPE) & (F.col("object") == "Event")
        ).select(F.col("subject").alias("node")).distinct()
    else:
        start_nodes = spark.createDataFrame([(s,) for s in start], "node string")
    return ops.traverse(triples, start_nodes, list(path))
