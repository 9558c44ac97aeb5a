"""Near-duplicate documents by the overlap of their word shingles.

Each document's distinct five-word shingles are hashed once. The hashes fall into bins, and the
smallest of each bin is kept: one permutation gives the whole MinHash signature. An empty bin borrows
from a filled one, trying all bins in a fixed random order of its own, so that signatures of short
documents still agree as often as their shingles do ("optimal densification"). Groups of bins form
bands, and documents that agree in a band meet in one bucket.

A bucket first compares all its documents with a single one, its hub, so a group of copies costs one
pair for each. The hub is the document that meets most others over all its buckets: among copies that
were each edited in places of their own, that is the one closest to all. Connected documents then count
as one group. Two documents of different groups that still share a bucket are compared only if their
overlaps with the hub leave room for a link, or if they share a shingle that the hub lacks. No other
pair can overlap enough. Every pair is confirmed on the full sets of shingles.

Documents 85 percent alike share a bucket with a probability above 0.99999 (``1 - (1 - 0.85**8)**40``);
documents with equal sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.hashing import U64, mix, ngram_codes, split_words, text_slices, word_codes
from clickweave.operators.graph import connected_components
from clickweave.sources import new_work_dir

BANDS, ROWS = 40, 8
BINS = BANDS * ROWS
SHINGLE = 5
SKETCH = "n long, low long, high long, bands array<long>"
NODE = ("node", "n", "low", "high", "first_doc", "bands")


def shingle_sets(texts: list[bytes], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as ``(row, hash)``, sorted by both. A text with fewer words than
    ``size`` has its whole sequence as one shingle; one without words has none."""
    words = split_words(texts)
    codes, row = word_codes(words), words.row
    counts = np.bincount(row, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    rows, hashes = [], []
    for n in range(1, size + 1):
        if n < size:
            at = starts[counts == n]
        else:
            at = np.flatnonzero(row[:max(0, len(row) - n + 1)] == row[n - 1:])
        rows.append(row[at])
        hashes.append(ngram_codes(codes, n)[at] if len(at) else np.empty(0, dtype=U64))
    row, code = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.append(True, (row[1:] != row[:-1]) | (code[1:] != code[:-1]))[:len(row)]
    return row[new], code[new]


def _probes() -> np.ndarray:
    """For every bin, all bins in the random order in which it looks for a filled one."""
    return np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1).astype(np.int16)


PROBES = _probes()


def signatures(row: np.ndarray, code: np.ndarray, texts: int) -> np.ndarray:
    """The smallest hash of each bin for every text, as ``texts`` rows of ``BINS``. Texts need a shingle."""
    found = np.zeros((texts, BINS), dtype=U64)
    filled = np.zeros((texts, BINS), dtype=bool)
    bins = ((code >> U64(32)) * U64(BINS) >> U64(32)).astype(np.int64)  # grows with the hash, so the first is the smallest
    first = np.append(True, (row[1:] != row[:-1]) | (bins[1:] != bins[:-1]))[:len(row)]
    found[row[first], bins[first]] = code[first]
    filled[row[first], bins[first]] = True
    at, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for attempt in range(BINS):
        if not len(at):
            break
        source = PROBES[empty, attempt]
        hit = filled[at, source]
        found[at[hit], empty[hit]] = found[at[hit], source[hit]]
        at, empty = at[~hit], empty[~hit]
    return found


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band of each signature; different bands never share keys by intent."""
    bands = mix(signature).reshape(-1, BANDS, ROWS)
    weights = mix(np.arange(1, ROWS + 1, dtype=U64)) | U64(1)
    return mix((bands * weights).sum(axis=2, dtype=U64) + np.arange(BANDS, dtype=U64))


def _sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Size and digests of each text's set of shingles, and its band keys."""
    for batch in texts:
        parts = []
        for _, held in text_slices(batch):
            row, code = shingle_sets(held)
            n = np.bincount(row, minlength=len(held))
            digests = []
            for salt in (1, 2):
                sums = np.append(U64(0), np.cumsum(mix(code + U64(salt)), dtype=U64))
                digests.append((sums[np.cumsum(n)] - sums[np.cumsum(n) - n]).view(np.int64))
            keys = band_keys(signatures(row, code, len(held))).view(np.int64)
            parts.append(pd.DataFrame({"n": n, "low": digests[0], "high": digests[1], "bands": list(keys)}))
        yield pd.concat(parts) if parts else pd.DataFrame({"n": [], "low": [], "high": [], "bands": []})


def _shingles(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each text's sorted set of shingle hashes."""
    for batch in texts:
        sets = []
        for _, held in text_slices(batch):
            row, code = shingle_sets(held)
            sets += np.split(code.view(np.int64), np.cumsum(np.bincount(row, minlength=len(held)))[:-1])
        yield pd.Series(sets)


def _overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``src, dst`` of nodes with the number of shingles in ``common``, and whether these are enough to be ``linked``."""
    of = lambda node, name: sets.select(F.col("node").alias(node), F.col("shingles").alias(name))
    both = pairs.join(of("src", "a"), "src").join(of("dst", "b"), "dst")
    common = F.size(F.array_intersect("a", "b"))
    linked = 100 * common >= percent * (F.size("a") + F.size("b") - common)
    return both.select("src", "dst", common.cast("long").alias("common"), linked.alias("linked"))


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The buckets ``node, key`` that several nodes share, with their number in ``held``."""
    return buckets.join(buckets.groupBy("key").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "key")


def with_hubs(buckets: DataFrame) -> DataFrame:
    """``node, key, hub`` of shared buckets: the hub is the node that meets most others over all its buckets."""
    crowds = buckets.groupBy("node").agg(F.sum("held").alias("crowd"))
    most = F.max(F.struct("crowd", (-F.col("node")).alias("rank")))
    hubs = buckets.join(crowds, "node").groupBy("key").agg((-most["rank"]).alias("hub"))
    return buckets.join(hubs, "key").select("node", "key", "hub")


def mixed_buckets(buckets: DataFrame) -> DataFrame:
    """The buckets that hold nodes with different labels."""
    mixed = buckets.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
    return buckets.join(mixed, "key", "left_semi")


def beyond_hubs(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """``hub, node, shingle``: the shingles of each node that the hub of one of its buckets lacks."""
    of_hubs = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("known"))
    both = buckets.where("node != hub").select("hub", "node").distinct().join(sets, "node").join(of_hubs, "hub")
    return both.select("hub", "node", F.explode(F.array_except("shingles", "known")).alias("shingle"))


def possible_pairs(buckets: DataFrame, beyond: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: nodes with different labels that share a bucket and could overlap enough.

    ``common`` counts the shingles that a node shares with the hub. Two nodes share at most the smaller
    ``common`` of these; whatever else they share is ``beyond`` the hub, where both must hold it.
    """
    held = beyond.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").select("hub", "shingle")
    shared = beyond.join(held, ["hub", "shingle"])
    more = shared.groupBy("hub", "node").agg(F.count(F.lit(1)).alias("more"))
    rated = buckets.select("hub", "node", "n", "label", "common").distinct().join(more, ["hub", "node"])
    able = shared.join(rated.where(100 * (F.col("common") + F.col("more")) >= percent * F.col("n")), ["hub", "node"])
    apart = (F.col("a.node") > F.col("b.node")) & (F.col("a.label") != F.col("b.label"))
    needed = percent * (F.col("a.n") + F.col("b.n"))
    in_hub = F.least("a.common", "b.common")
    ends = (F.col("a.node").alias("src"), F.col("b.node").alias("dst"))
    near = buckets.where(100 * F.col("common") >= percent * F.col("n"))
    by_hub = near.alias("a").join(near.alias("b"), (F.col("a.key") == F.col("b.key")) & apart & ((100 + percent) * in_hub >= needed))
    same = (F.col("a.hub") == F.col("b.hub")) & (F.col("a.shingle") == F.col("b.shingle"))
    room = (100 + percent) * (in_hub + F.least("a.more", "b.more")) >= needed
    by_shingle = able.alias("a").join(able.alias("b"), same & apart & room)
    return by_hub.select(*ends).unionByName(by_shingle.select(*ends)).distinct()


class _Search:
    """The stored sketches and nodes of one run, and the steps that link nodes."""

    def __init__(self, spark: SparkSession, docs: DataFrame, percent: int) -> None:
        self.spark, self.percent, self.work = spark, percent, new_work_dir(spark, "minhash")
        self.texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        sketched = self.texts.withColumn("sketch", F.pandas_udf(_sketch, SKETCH)("text")).select("doc_id", "text_hash", "sketch.*")
        self.sketches = self.stored(sketched, "sketches")
        distinct = self.sketches.where("n > 0").groupBy("n", "low", "high").agg(
            F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "text_hash")).alias("holder"), F.first("bands").alias("bands")
        )
        self.nodes = self.stored(distinct.withColumn("node", F.monotonically_increasing_id()), "nodes")

    def stored(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.work}/{name}")
        return self.spark.read.parquet(f"{self.work}/{name}")

    def sets(self, nodes: DataFrame, name: str) -> DataFrame:
        """``node`` and its ``shingles``, read from the document that stands for it."""
        holders = self.nodes.join(nodes, "node", "left_semi").select("node", F.col("holder.doc_id").alias("id"), F.col("holder.text_hash").alias("hash"))
        same = (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id"))
        # Rows may repeat an id with its text; one of them stands for the node.
        held = self.texts.join(holders, same).dropDuplicates(["node"])
        return self.stored(held.select("node", F.pandas_udf(_shingles, "array<long>")("text").alias("shingles")), name)

    def joined(self, links: DataFrame, name: str) -> DataFrame:
        """All nodes, each with a ``label``: the smallest node that links lead to."""
        found = connected_components(self.spark, links, f"{self.work}/{name}/components")
        return self.stored(self.nodes.join(found, "node", "left").select(*NODE, F.coalesce("component", "node").alias("label")), f"{name}/nodes")

    def groups(self) -> DataFrame:
        """All nodes labelled by their group, from stars first and then from the pairs that they leave apart."""
        shared = self.stored(shared_buckets(self.nodes.select("node", F.explode("bands").alias("key"))), "stars/shared")
        buckets = self.stored(with_hubs(shared), "stars/buckets")
        pairs = self.stored(buckets.where("node != hub").select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct(), "stars/pairs")
        sets = self.sets(pairs.select(F.explode(F.array("src", "dst")).alias("node")), "stars/sets")
        stars = self.stored(_overlaps(pairs, sets, self.percent), "stars/overlaps")
        links = stars.where("linked").select("src", "dst")
        nodes = self.joined(links, "stars").select("node", "n", "label")
        with_hub = stars.select(F.col("src").alias("node"), F.col("dst").alias("hub"), "common")
        left = mixed_buckets(buckets.join(nodes, "node")).join(with_hub, ["node", "hub"], "left")
        left = self.stored(left.withColumn("common", F.coalesce("common", "n")), "rest/buckets")  # a hub shares all with itself
        sets = self.stored(sets.join(left.select("node").distinct(), "node", "left_semi"), "rest/sets")
        beyond = self.stored(beyond_hubs(left, sets), "rest/beyond")
        pairs = self.stored(possible_pairs(left, beyond, self.percent), "rest/pairs")
        found = _overlaps(pairs, sets, self.percent).where("linked").select("src", "dst")
        return self.joined(links.unionByName(found), "rest")


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when they share at least ``percent`` of all their distinct shingles; the
    component is the smallest id reachable over links, and the document with that id is kept. Null
    and empty texts have no shingles and are linked with nothing. Rows without an id link like others
    but never name a component; where no row of a component has an id, all its rows are kept.
    """
    search = _Search(spark, docs, percent)
    nodes = search.groups()
    smallest = nodes.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    groups = nodes.join(smallest, "label").select("n", "low", "high", "component_id")
    component = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return search.sketches.join(groups, ["n", "low", "high"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
