"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints are linked when at most four bits differ. To find such pairs without comparing
all, a fingerprint is cut into segments of 23, 23 and 18 bits. Four errors leave two segments with
at most two errors together, so it is enough that fingerprints meet when two segments are each
within two errors. The perfect binary Golay code does that: every 23-bit word lies within three
bits of exactly one codeword, and two words at distance two have a common neighbour, so the
codewords of a word's neighbours (one or six of them) include a shared one. A key is a pair of
segments with a codeword index in each; fingerprints that share a key are compared bit by bit.

Equal fingerprints are one node from the start, so exact copies never form pairs. Near copies are
first linked to one fingerprint per key; only what those stars leave apart is compared pair by pair.

Tables with a row per document or fingerprint are joined by sorting both sides. Their files are small
enough for Spark to broadcast one side, and the driver's memory would then grow with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.operators.graph import connected_components
from clickweave.sources import new_work_dir

SEGMENTS = ((0, 23), (23, 23), (46, 18))
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text over its word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def _syndrome_table() -> np.ndarray:
    """Remainder of ``data * x^11`` by the generator, for each of the 4096 data words."""
    rest = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def _error_table(parity: np.ndarray) -> np.ndarray:
    """The error pattern of up to three bits behind each of the 2048 remainders."""
    errors = np.zeros(2048, dtype=np.int64)
    for count in (1, 2, 3):
        for bits in combinations(range(23), count):
            word = sum(1 << b for b in bits)
            errors[parity[word >> 11] ^ (word & 2047)] = word
    return errors


PARITY = _syndrome_table()
ERRORS = _error_table(PARITY)


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the Golay codeword nearest to each 23-bit word."""
    return (words ^ ERRORS[PARITY[words >> 11] ^ (words & 2047)]) >> 11


def _neighbour_codes(prints: np.ndarray, start: int, width: int) -> np.ndarray:
    """For each fingerprint, the codeword indices around one segment in a row, -1 for repeats."""
    words = (prints >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
    flips = np.concatenate(([0], 1 << np.arange(width)))
    codes = np.sort(codeword_index(words[:, None] ^ flips[None, :]), axis=1)
    codes[:, 1:][codes[:, 1:] == codes[:, :-1]] = -1
    return -np.sort(-codes, axis=1)[:, :7]


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocking keys of unsigned 64-bit fingerprints, as (row of the fingerprint, key)."""
    codes = [_neighbour_codes(prints, start, width) for start, width in SEGMENTS]
    rows, out = [], []
    for pair, (a, b) in enumerate(combinations(codes, 2)):
        both = (pair << 24) | (a[:, :, None] << 12) | b[:, None, :]
        row, i, j = np.nonzero((a[:, :, None] >= 0) & (b[:, None, :] >= 0))
        rows.append(row)
        out.append(both[row, i, j])
    return np.concatenate(rows), np.concatenate(out)


def fingerprints(docs: DataFrame, shingle: int = 4, ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The numbers that identify each document and its ``fingerprint`` as a signed 64-bit number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield batch[list(ids)].assign(fingerprint=prints.view(np.int64))

    # As text, ids stay whole numbers in pandas beside a null.
    made = docs.select(*[F.col(c).cast("string") for c in ids], "text").mapInPandas(run, "".join(f"{c} string, " for c in ids) + "fingerprint long")
    return made.select(*[F.col(c).cast("long") for c in ids], "fingerprint")


def _keyed(prints: DataFrame) -> DataFrame:
    """``key``, ``value`` and ``label`` for every blocking key of each labelled fingerprint."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at:at + 4096]
                values = part["fingerprint"].to_numpy()
                rows, found = keys(values.view(np.uint64))
                yield pd.DataFrame({"key": found.astype(np.int32), "value": values[rows], "label": part["label"].to_numpy()[rows]})

    return prints.select("fingerprint", "label").mapInPandas(run, "key int, value long, label long")


def _near(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def star_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``src, dst`` from fingerprints to the smallest one under each shared key.

    At most one link per key, so a dense group of near copies is joined up without its pairs.
    """
    leader = F.min("value").over(Window.partitionBy("key"))
    led = _keyed(prints).select(F.col("value").alias("src"), leader.alias("dst"))
    return led.where((F.col("src") != F.col("dst")) & _near("src", "dst", max_bits)).distinct()


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``src, dst`` of labels that hold fingerprints at most ``max_bits`` (up to 4) bits apart.

    ``prints`` has distinct values in ``fingerprint``, each with a ``label``. Fingerprints under one
    label are known to belong together and form no pairs. Each has some 85 keys, which the size of
    ``prints`` does not show, so the join is told to sort both sides rather than to broadcast one.
    """
    a, b = _keyed(prints).alias("a"), _keyed(prints).alias("b")
    apart = (F.col("a.value") < F.col("b.value")) & (F.col("a.label") != F.col("b.label"))
    met = a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & apart & _near("a.value", "b.value", max_bits))
    return met.select(F.col("a.label").alias("src"), F.col("b.label").alias("dst")).distinct()


def _relabel(prints: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace labels by the component that ``groups`` gives them, if any."""
    joined = prints.join(groups.hint("merge"), prints["label"] == groups["node"], "left")
    return joined.withColumn("label", F.coalesce("component", "label")).select(*prints.columns)


def _components(spark: SparkSession, documents: DataFrame, first: Column, max_bits: int, work: str) -> DataFrame:
    """``fingerprint``, ``first_doc`` (its ``first``) and ``label`` (its component) of each distinct fingerprint."""
    documents.groupBy("fingerprint").agg(first.alias("first_doc")).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct").withColumn("label", F.col("fingerprint"))
    joined = _relabel(distinct, connected_components(spark, star_links(distinct, max_bits), f"{work}/stars"))
    joined.write.parquet(f"{work}/joined")
    joined = spark.read.parquet(f"{work}/joined")
    return _relabel(joined, connected_components(spark, links(joined, max_bits), f"{work}/components"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    The component is the smallest document id reachable over links. Documents without words have
    fingerprint zero and are linked like any other. Repeated ids are kept as repeated rows.
    """
    work = new_work_dir(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{work}/documents")
    documents = spark.read.parquet(f"{work}/documents")
    member = _components(spark, documents, F.min("doc_id"), max_bits, work)
    smallest = member.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    labels = member.join(smallest.hint("merge"), "label").select("fingerprint", "component_id")
    return documents.join(labels.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One whole row of each group of near duplicates: the one with the smallest id.

    Rows without an id come after those with one, and the hash of the text decides between equal
    ids. Where rows agree in both, one of them is kept.
    """
    work = new_work_dir(spark, "simhash")
    keyed = docs.withColumns({"__no_id": F.col("doc_id").isNull().cast("long"), "__id": F.coalesce("doc_id", F.lit(0)).cast("long"), "__hash": F.xxhash64("text")})
    key = ("__no_id", "__id", "__hash")
    fingerprints(keyed, shingle, key).write.parquet(f"{work}/documents")
    member = _components(spark, spark.read.parquet(f"{work}/documents"), F.min(F.struct(*key)), max_bits, work)
    first = member.groupBy("label").agg(F.min("first_doc").alias("row")).select("row.*")
    alike = Window.partitionBy(*key).orderBy(F.xxhash64(*docs.columns))
    return keyed.join(first.hint("merge"), list(key), "left_semi").withColumn("__n", F.row_number().over(alike)).where("__n = 1").select(*docs.columns)
