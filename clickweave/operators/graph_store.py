"""The event graph on disk, laid out for its lookups.

``triples`` is split by predicate and sorted by object, so a lookup of an id or a hop along an edge reads
one predicate, and a filter on values skips most of its files' row groups. ``times`` holds the events by
UTC day and time, and ``words`` the words of every indexed literal. No lookup parses a document or a
timestamp again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions import utc_day, utc_hour
from clickweave.operators.triples import TERM_PREDICATES, TYPE, parse_iso_instant, words


def write_graph(triples: DataFrame, path: str) -> None:
    """Store the triples and their indexes under a new path. ``triples`` is read three times, so it should
    itself come from storage."""
    by_value = triples.repartition("predicate", F.pmod(F.xxhash64("object"), F.lit(8))).sortWithinPartitions("predicate", "object")
    by_value.write.partitionBy("predicate").parquet(f"{path}/triples")

    literals = triples.where(~F.col("is_node"))
    events = literals.where((F.col("predicate") == TYPE) & (F.col("object") == "Event")).select("subject")
    ids = literals.where(F.col("predicate") == "id").groupBy("subject").agg(F.min("object").alias("event_id"))
    stamps = literals.where(F.col("predicate") == "timestamp").select("subject", parse_iso_instant(F.col("object")).alias("ts"))
    times = stamps.where(F.col("ts").isNotNull()).join(events, "subject", "left_semi").distinct().join(ids, "subject", "left")
    times.withColumn("day", utc_day("ts")).repartition("day").sortWithinPartitions("day", "ts").write.partitionBy("day").parquet(f"{path}/times")

    indexed = literals.where(F.col("predicate").isin(*TERM_PREDICATES))
    entries = indexed.select("predicate", "subject", "object", F.explode(F.array_distinct(words(F.col("object")))).alias("word"))
    by_word = entries.repartition("predicate", F.pmod(F.xxhash64("word"), F.lit(8))).sortWithinPartitions("predicate", "word")
    by_word.write.partitionBy("predicate").parquet(f"{path}/words")


def stored_triples(spark: SparkSession, path: str) -> DataFrame:
    schema = "subject string, object string, is_node boolean, predicate string"
    return spark.read.schema(schema).parquet(f"{path}/triples").select("subject", "predicate", "object", "is_node")


def events_between(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Event nodes with a timestamp in ``[start, end]``, labelled with the UTC hour."""
    times = spark.read.schema("subject string, ts timestamp, event_id string, day date").parquet(f"{path}/times")
    low, high = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    found = times.where(F.col("day").between(utc_day(low), utc_day(high)) & F.col("ts").between(low, high))
    return found.select("subject", "event_id", "ts", utc_hour("ts").alias("hour"))


def literals_with_words(spark: SparkSession, path: str, predicate: str, terms: Sequence[str], mode: str = "all") -> DataFrame:
    """Literals of an indexed predicate that contain any or all of the words in ``terms``."""
    if predicate not in TERM_PREDICATES:
        raise ValueError(f"{predicate} has no term index")
    if mode not in ("any", "all"):
        raise ValueError("mode must be 'any' or 'all'")
    wanted = spark.range(1).select(F.array_distinct(words(F.lit(" ".join(terms))))).first()[0]
    index = spark.read.schema("subject string, object string, word string, predicate string").parquet(f"{path}/words")
    hits = index.where((F.col("predicate") == predicate) & F.col("word").isin(wanted))
    found = hits.groupBy("subject", "predicate", "object").agg(F.count(F.lit(1)).alias("words"))
    return found.where(F.col("words") >= (len(wanted) if mode == "all" else 1)).drop("words")
