"""How document filters overlap: what each one removes in every order they could run in.

A document is known by its mask, the set of filters it fails. In a given order, the first filter of
the mask removes it. Orders are numbered in lexicographic sequence (by their Lehmer code), so all
orders that begin alike stand side by side, and a mask is removed by one filter at one step over
whole ranges of numbers. Documents are therefore counted by mask only once; each count is added at
the start of its ranges and taken off after their end, and running sums over the numbers give the
removals of every order.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.text import words
from clickweave.sources import new_work_dir

FILTERS = "ABCDE"
COUNTS = ("docs", "good", "toxic")


def removal_ranges(filters: str = FILTERS) -> Iterator[tuple[int, int, int, int]]:
    """``(mask, step, first, end)``: at ``step`` of the orders numbered from ``first`` to ``end - 1``,
    the filter that comes there removes the documents of ``mask``."""
    n = len(filters)
    for step in range(1, n + 1):
        same = math.factorial(n - step)  # orders that share their first filters up to this step
        for number, begin in enumerate(itertools.permutations(range(n), step)):
            before = sum(1 << f for f in begin[:-1])
            for mask in range(1 << n):
                if mask >> begin[-1] & 1 and not mask & before:
                    yield mask, step, number * same, (number + 1) * same


def failures(text: Column) -> tuple[Column, ...]:
    """Whether a text fails the filters A to D: fewer than 50 words; under 65 percent of them distinct; over
    5 percent capital letters A-Z; any of ``#$%&*|``."""
    body = F.coalesce(text, F.lit(""))
    capitals = F.length(F.regexp_replace(body, "[^A-Z]+", ""))
    return (
        F.size("__words") < 50,
        100 * F.size(F.array_distinct("__words")) < 65 * F.size("__words"),
        100 * capitals.cast("long") > 5 * F.length(body),
        body.rlike(r"[#$%&*|]"),
    )


def fail_masks(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source")) -> DataFrame:
    """``columns``, ``digest`` (of the text) and ``mask``, whose bits 0 to 3 are the filters A to D."""
    failed = failures(F.col("text"))
    mask = sum(f.cast("int") * (1 << n) for n, f in enumerate(failed))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.select(*columns, "text", words(F.col("text")).alias("__words")).select(*columns, digest.alias("digest"), mask.alias("mask"))


def count_masks(measured: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``part``, ``mask`` and the documents, good and toxic ones in ``COUNTS``, repeats of a text marked as
    failing the last filter.

    The first of equal texts is the one with the smallest id; rows that share this id are all first,
    and rows without an id come after those with one. Ids with several labels count as good or toxic
    if any label says so.
    """
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("__first"), F.lit(True).alias("__is_first"))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    same = (measured["digest"] == first["digest"]) & measured["doc_id"].eqNullSafe(first["__first"])
    rows = measured.join(first, same, "left").join(known, "doc_id", "left")
    repeated = F.col("__is_first").isNull()
    return rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), (F.col("mask") + 16 * repeated.cast("int")).alias("mask")).agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


def removals(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, ``number`` of the order and ``step``, the counts removed there (as in ``COUNTS``), zeros included."""
    spark, orders = counts.sparkSession, math.factorial(len(filters))
    ranges = spark.createDataFrame(list(removal_ranges(filters)), "mask int, step int, first int, end int")
    at = lambda place, sign: F.struct(F.col(place).alias("number"), *[(sign * F.col(c)).alias(c) for c in COUNTS])
    # The ranges depend on the number of filters alone: 840 rows for five.
    edges = counts.join(F.broadcast(ranges), "mask").select("part", "step", F.inline(F.array(at("first", 1), at("end", -1))))
    every = lambda first, last: F.explode(F.sequence(F.lit(first), F.lit(last)))
    zeros = counts.select("part").distinct().withColumn("step", every(1, len(filters))).withColumn("number", every(0, orders - 1))
    steps = edges.unionByName(zeros.select("*", *[F.lit(0).cast("long").alias(c) for c in COUNTS]))
    changes = steps.groupBy("part", "step", "number").agg(*[F.sum(c).alias(c) for c in COUNTS])
    along = Window.partitionBy("part", "step").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("part", "step", "number", *[F.sum(c).over(along).alias(c) for c in COUNTS]).where(F.col("number") < orders)


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does in every order, per part, from counted masks (see :func:`count_masks`)."""
    orders = [(number, "".join(order)) for number, order in enumerate(itertools.permutations(filters))]
    numbered = counts.sparkSession.createDataFrame(orders, "number int, filter_order string")
    removed = removals(counts, filters).join(F.broadcast(numbered), "number").withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    sums = lambda chosen: F.array(*[F.coalesce(F.sum(F.when(chosen(1 << n), F.col("docs"))), F.lit(0)) for n in range(len(filters))])
    totals = counts.groupBy("part").agg(
        F.sum("docs").alias("all"), sums(lambda bit: F.col("mask").bitwiseAND(F.lit(bit)) > 0).alias("failing"), sums(lambda bit: F.col("mask") == bit).alias("only")
    )
    of_filter = lambda name: F.get(name, F.instr(F.lit(filters), F.col("filter")) - 1)
    so_far = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return removed.join(totals, "part").select(
        "part", "filter_order", "step",
        (F.col("all") - F.sum("docs").over(so_far)).alias("kept"),
        F.col("docs").alias("removed"),
        (of_filter("failing") - F.col("docs")).alias("redundant"),
        of_filter("only").alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def audit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure all documents once and audit the five filters for every source. No documents, no rows."""
    path = f"{new_work_dir(spark, 'filter-audit')}/measured"
    fail_masks(docs).write.parquet(path)
    return audit_orders(count_masks(spark.read.parquet(path), labels))
