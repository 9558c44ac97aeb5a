"""Removal of lines that repeat across documents, one batch of documents at a time.

The line hashes seen so far lie in sorted runs, tables bucketed by hash in the same way, and every hash
stands in one run only. A new batch is anti-joined with the runs, bucket by bucket, without moving
them: hashes that none of them holds become the batch's own run, each with the number of documents
that hold it and the largest document id among them. The same figures of hashes that were known
already are stored beside the runs, as repeats. When a level has gathered ``FAN_IN`` runs they are
merged into one run of the next level, so a hash is rewritten only once per level and a batch meets
few runs.

A line found in ``min_docs`` documents or more stays only in the one with the largest id, and which
that is, no earlier batch can tell. Lines to drop are therefore looked up after the last batch, in the
small table of lines that are that common.

Only hashes and places are moved for the search; texts meet their list of dropped places in one
join at the end. Lines are compared without outer white space and with A-Z in lower case, by MD5.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.text import WHITE_SPACE, lower_ascii
from clickweave.sources import new_work_dir

FAN_IN = 4


def line_keys(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """``doc_id``, ``text_hash``, ``place`` and ``line`` (a hash) for every line of at least
    ``min_chars`` characters. The hash of the text tells apart rows that share an id."""
    key = lower_ascii(F.btrim(F.col("line"), F.lit(WHITE_SPACE)))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .where(F.length(F.btrim(F.col("line"), F.lit(WHITE_SPACE))) >= min_chars)
        .select("doc_id", "text_hash", "place", F.unhex(F.md5(key)).alias("line"))
    )


@dataclass(frozen=True)
class LineRuns:
    """The stored runs as ``(level, table)`` pairs, the repeats of known lines, and the line keys of every
    batch taken in. The tables are in the session's catalog, their files under ``root``."""

    root: str
    buckets: int
    runs: tuple[tuple[int, str], ...] = ()
    repeats: tuple[str, ...] = ()
    batches: tuple[str, ...] = ()

    @classmethod
    def new(cls, spark: SparkSession, buckets: int | None = None) -> LineRuns:
        """Without ``buckets`` there are as many as shuffle partitions, so that a batch is written with
        one file per bucket. Choose more for a store that will outgrow its first batch."""
        return cls(new_work_dir(spark, "line-runs"), buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))

    def _store(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        lines.write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.root}/{name}").saveAsTable(name)
        return name

    def add(self, docs: DataFrame, min_chars: int = 40) -> LineRuns:
        """The runs with one more batch of documents, merged where a level is full."""
        spark, n = docs.sparkSession, len(self.batches)
        keys = f"{self.root}/keys/batch={n}"
        line_keys(docs, min_chars).write.parquet(keys)
        held = spark.read.parquet(keys).groupBy("doc_id", "text_hash", "line").agg(F.lit(1).alias("one"))
        found = self._store(held.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last_doc")))
        added = replace(self, batches=(*self.batches, keys))
        if not self.runs:
            return replace(added, runs=((0, found),))
        new = spark.table(found)
        for _, run in self.runs:
            new = new.join(spark.table(run), "line", "left_anti")
        run, repeats = self._store(new), f"{self.root}/repeats/batch={n}"
        spark.table(found).join(spark.table(run), "line", "left_anti").write.parquet(repeats)
        return replace(added, runs=(*self.runs, (0, run)), repeats=(*self.repeats, repeats))._compact(spark, 0)

    def _compact(self, spark: SparkSession, level: int) -> LineRuns:
        full = [run for at, run in self.runs if at == level]
        if len(full) < FAN_IN:
            return self
        merged = spark.table(full[0])
        for run in full[1:]:
            merged = merged.unionByName(spark.table(run))
        rest = tuple(run for run in self.runs if run[0] != level)
        run = self._store(merged.repartition(self.buckets, "line"))
        return replace(self, runs=(*rest, (level + 1, run)))._compact(spark, level + 1)

    def common(self, spark: SparkSession, min_docs: int) -> DataFrame:
        """``line`` and ``last_doc`` of every line that ``min_docs`` documents or more hold, as a stored table."""
        path = f"{self.root}/common-{uuid.uuid4().hex}"
        again = None
        if self.repeats:
            repeats = spark.read.parquet(*self.repeats).groupBy("line")
            again = repeats.agg(F.sum("docs").alias("more"), F.max("last_doc").alias("later"))
        for _, run in self.runs:
            lines = spark.table(run)
            if again is not None:
                lines = lines.join(again, "line", "left").select(
                    "line", (F.col("docs") + F.coalesce("more", F.lit(0))).alias("docs"), F.greatest("last_doc", "later").alias("last_doc")
                )
            lines.where(F.col("docs") >= min_docs).select("line", "last_doc").write.mode("append").parquet(path)
        return spark.read.parquet(path)


def add_in_batches(docs: DataFrame, runs: LineRuns, batches: int = 4, min_chars: int = 40) -> LineRuns:
    """Take in a table too large for one batch as consecutive ranges of document ids.

    The ranges cover every id; a null id belongs to the first. The range test reaches the scan,
    so each batch reads mainly its own part of a table written in id order.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [n / batches for n in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:]):
        inside = F.lit(True)
        if low is not None:
            inside = F.col("doc_id") > low
        if high is not None:
            inside = inside & (F.col("doc_id") <= high)
        if low is None:
            inside = F.col("doc_id").isNull() | inside
        runs = runs.add(docs.where(inside), min_chars)
    return runs


def drop_repeated(docs: DataFrame, runs: LineRuns, min_docs: int = 5) -> DataFrame:
    """Every document with ``__cleaned`` added, a struct of ``text``, ``n_lines`` and ``n_dropped``.

    ``runs`` must have taken in the documents. A null or empty text is one empty line. A document
    that loses all its lines keeps an empty text.
    """
    spark = docs.sparkSession
    dropped = (
        spark.read.parquet(*runs.batches).join(runs.common(spark, min_docs), "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash")).agg(F.collect_set("place").alias("__dropped"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__hash"))
    joined = docs.join(dropped, same, "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__dropped")
    text = F.when(F.col("__dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda place: F.get("__lines", place)), "\n")
    )
    cleaned = F.struct(
        text.alias("text"),
        F.size("__lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    return joined.withColumn("__lines", lines).select(*docs.columns, cleaned.alias("__cleaned"))
