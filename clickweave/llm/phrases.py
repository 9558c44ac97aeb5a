"""Phrases whose words stand together more often than by themselves, per language.

Every run of up to four words is counted by a 64-bit fingerprint. Python workers hash whole batches of
texts and add up equal fingerprints; the shuffle then moves, per distinct fingerprint, a count, the
range of a second hash, and a pointer to one document that holds the run. Only fingerprints that
reach ``min_count`` are looked up in their documents and become text. Where the second hash varies,
different runs share the fingerprint, and they are counted again by their text.

Longer runs are counted only where all their word pairs are frequent, which loses nothing, since a run
is never more frequent than its parts. The frequent pairs reach the workers as a bit table of fixed
size. In a corpus with more frequent pairs than bits the table fills up and saves less, but the counts
stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.hashing import BYTE_BASES, U64, Words, mix, ngram_codes, split_words, text_slices, word_codes
from clickweave.sources import new_work_dir

BREAKS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN = "und"
TABLE_BITS = 26  # 8 MiB


def _holds(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slot = prints & U64(64 * len(table) - 1)
    return table[slot >> U64(6)] >> (slot & U64(63)) & U64(1) == 1


class Runs:
    """The word runs of some texts: where each starts, its fingerprint and its second hash.

    The language is part of both. The run of no words occurs at every word, so it counts them.
    """

    def __init__(self, words: Words, langs: list[str], bits: int) -> None:
        self.words, self.bits = words, bits
        self.seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], dtype=U64)[words.row]
        self.codes = [word_codes(words, base) for base in BYTE_BASES]

    def hashes(self, size: int, which: int = 0) -> np.ndarray:
        """Hashes of the runs of ``size`` words at every place: fingerprints, or with ``which`` 1 the second ones."""
        runs = ngram_codes(self.codes[which], size) if size else np.zeros(len(self.seeds), dtype=U64)
        runs = mix(runs ^ self.seeds[:len(runs)])
        return runs if which else runs >> U64(64 - self.bits)

    def places(self, size: int, pairs: np.ndarray | None = None) -> np.ndarray:
        """Where runs start that stay inside one piece and, given a table of ``pairs``, have all theirs in it."""
        piece = self.words.piece
        if size < 2 or len(piece) < size:
            return np.arange(len(piece) if size < 2 else 0)
        inside = piece[:len(piece) - size + 1] == piece[size - 1:]
        if pairs is not None:
            frequent = _holds(pairs, self.hashes(2))
            for k in range(size - 1):
                inside &= frequent[k:k + len(inside)]
        return np.flatnonzero(inside)


def _scan(docs: DataFrame, columns: Callable[[Runs, pa.RecordBatch], Iterator[dict]], schema: str, bits: int) -> DataFrame:
    """The ``columns`` made of all texts and their word runs, about a megabyte of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(text.as_py() for text in batch["text"]):
                part = batch.slice(first, len(texts))
                for made in columns(Runs(split_words(texts, BREAKS), part["lang"].to_pylist(), bits), part):
                    yield pa.RecordBatch.from_pydict(made)

    return docs.mapInArrow(run, schema)


def count_runs(docs: DataFrame, sizes: Sequence[int], min_count: int, pairs: np.ndarray | None = None, bits: int = 64) -> DataFrame:
    """Fingerprints of runs that occur ``min_count`` times or more: ``print``, ``n`` and ``pointer``, and
    whether different runs are behind it (``shared``)."""

    def columns(runs: Runs, part: pa.RecordBatch) -> Iterator[dict]:
        pointers = part["pointer"].to_numpy()
        for size in sizes:
            places = runs.places(size, pairs)
            if len(places):
                prints, checks = runs.hashes(size)[places], runs.hashes(size, 1)[places]
                order = np.argsort(prints, kind="stable")
                prints, checks = prints[order], checks[order]
                new = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])))
                yield {
                    "print": prints[new].view(np.int64), "n": np.diff(new, append=len(prints)), "check": checks[new].view(np.int64),
                    "pointer": pointers[runs.words.row[places[order[new]]]],
                }

    counted = _scan(docs, columns, "print long, n long, check long, pointer long", bits).groupBy("print").agg(
        F.sum("n").alias("n"), F.min("check").alias("low"), F.max("check").alias("high"), F.min("pointer").alias("pointer")
    )
    return counted.where(F.col("n") >= min_count).select("print", "n", "pointer", (F.col("low") != F.col("high")).alias("shared"))


def bit_table(prints: DataFrame, bits: int = TABLE_BITS) -> np.ndarray:
    """A table of ``2 ** bits`` bits with those of the given fingerprints set, whatever their number."""
    slot = F.col("print").bitwiseAND(F.lit((1 << bits) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    cells = prints.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("set")).toArrow()
    table = np.zeros(1 << (bits - 6), dtype=np.int64)
    table[cells["cell"].to_numpy()] = cells["set"].to_numpy()
    return table.view(U64)


def _texts(runs: Runs, part: pa.RecordBatch, size: int, places: np.ndarray) -> dict:
    langs = part["lang"].to_pylist()
    return {
        "print": runs.hashes(size)[places].view(np.int64),
        "lang": pa.array([langs[row] for row in runs.words.row[places]], pa.string()),
        "phrase": pa.array([runs.words.text(place, size) for place in places], pa.string()),
        "size": pa.array([size] * len(places), pa.int32()),
    }


TEXTS = "print long, lang string, phrase string, size int"


def spell(docs: DataFrame, found: DataFrame, longest: int, bits: int = 64) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of fingerprints, read from the documents they point to."""

    def columns(runs: Runs, part: pa.RecordBatch) -> Iterator[dict]:
        wanted = part["prints"].flatten().to_numpy().view(U64)
        for size in range(longest + 1):
            places = runs.places(size)
            prints, first = np.unique(runs.hashes(size)[places], return_index=True)
            yield _texts(runs, part, size, places[first[np.isin(prints, wanted)]])

    asked = docs.join(found.groupBy("pointer").agg(F.collect_list("print").alias("prints")), "pointer")
    return _scan(asked, columns, TEXTS, bits).dropDuplicates(["print"]).join(found, "print").select("lang", "phrase", "size", "n")


def recount(docs: DataFrame, shared: DataFrame, longest: int, min_count: int, bits: int = 64) -> DataFrame:
    """The frequent runs behind shared fingerprints, as :func:`spell` gives them, counted by their text."""
    table = bit_table(shared)

    def columns(runs: Runs, part: pa.RecordBatch) -> Iterator[dict]:
        for size in range(longest + 1):
            places = runs.places(size)
            yield _texts(runs, part, size, places[_holds(table, runs.hashes(size)[places])])

    met = _scan(docs, columns, TEXTS, bits).join(shared.select("print"), "print", "left_semi")
    return met.groupBy("lang", "phrase", "size").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def frequent_runs(spark: SparkSession, docs: DataFrame, longest: int = 4, min_count: int = 30, bits: int = 64) -> DataFrame:
    """Every run of up to ``longest`` words that occurs ``min_count`` times or more in a language:
    ``lang``, ``phrase``, ``size`` (its words) and ``n``. The empty phrase has the count of all words.

    ``docs`` has ``doc_id``, ``lang`` and ``text``. A null text is empty and a null language ``und``.
    Rows may repeat ids or lack them. Fewer fingerprint ``bits`` mean more runs to count by their text.
    """
    work = new_work_dir(spark, "phrases")
    docs = docs.select(F.xxhash64("doc_id", "text").alias("pointer"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    count_runs(docs, (0, 1, 2), min_count, bits=bits).write.parquet(f"{work}/runs/pass=1")
    short = spark.read.parquet(f"{work}/runs/pass=1")
    count_runs(docs, range(3, longest + 1), min_count, bit_table(short), bits).write.parquet(f"{work}/runs/pass=2")
    found = spark.read.parquet(f"{work}/runs").groupBy("print").agg(
        F.sum("n").alias("n"), F.min("pointer").alias("pointer"), (F.max("shared") | (F.count(F.lit(1)) > 1)).alias("shared")
    )
    spell(docs, found.where(~F.col("shared")), longest, bits).write.parquet(f"{work}/phrases/by=print")
    shared = found.where("shared")
    if not shared.isEmpty():
        recount(docs, shared, longest, min_count, bits).write.parquet(f"{work}/phrases/by=text")
    return spark.read.parquet(f"{work}/phrases").drop("by")


def collocations(phrases: DataFrame, top: int = 2000, max_share: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts.

    A phrase that occurs ``a`` times is cut in two wherever it can be; a cut into parts that occur
    ``l`` and ``r`` times scores ``2000000 * a / (l + r)``, rounded down, and the lowest cut counts.
    Left out are phrases that mostly (``max_share`` percent) occur inside one longer frequent phrase.
    """
    words = F.split("phrase", " ")
    several = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    inner = several.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("width"))
    inner = inner.select("lang", "a", "width", "words", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)).alias("at"))
    around = inner.groupBy("lang", part(F.col("at"), F.col("width")).alias("phrase")).agg(F.max("a").alias("around"))
    own = several.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < max_share * F.col("a"), F.lit(True)))

    cuts = own.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size")).alias("rest"))
    counts = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    both = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
    exact = F.col("a").cast("decimal(19,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    score = F.call_function("div", exact, (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    lowest = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = phrases.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
