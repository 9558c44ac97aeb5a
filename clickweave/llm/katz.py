"""Backoff n-gram scores of documents (Katz).

A token is a word or the end of its text. The probability of a token after its context is the
n-gram's share of the context's count, lowered by a Good-Turing discount; where the n-gram is not
stored, it is the probability after the context without its first word, times a backoff weight. The
weight is computed exactly from the stored n-grams of each context, so probabilities add up to one.
At the bottom, words that were never seen share the discounted mass as a single unknown word.

N-grams are keyed by 64-bit hashes. Most n-grams of a corpus are rare, so a row for every token would
need several times the disk of the texts. Documents are therefore packed into blocks of about a million
tokens. A block sends each of its distinct n-grams once, as arrays of sorted hashes, to the ranges of
hashes where they are counted or looked up, and gets the values back in the same order. Large corpora
take the ranges in turns, and the files of a turn's shuffle are removed when it is done.
``KatzModel.log_probability`` gives the same probabilities for rows of n-grams, by joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.hashing import U64
from clickweave.llm.text import lower_ascii, words
from clickweave.sources import new_work_dir

END = "\n"  # no word contains it
LARGEST_DISCOUNTED = 5
BLOCK = 1 << 20  # tokens of a block, and of a range of hashes
TURNS = 2
WORDS = ("g1", "c2")  # keyed by single words, so few that they need no turns
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
KINDS = {"g": 1, "c": 2}  # an n-gram has its count; a context its total and the log10 of its backoff weight
VALUES = "field string, bucket int, block long, keys binary, vals binary"
ROWS = pa.schema({"field": pa.string(), "bucket": pa.int32(), "block": pa.int64(), "keys": pa.binary(), "vals": pa.binary()})


def _tokens(text: Column) -> Column:
    return F.transform(F.concat(words(lower_ascii(text)), F.array(F.lit(END))), lambda w: F.xxhash64(w))


def ngrams(docs: DataFrame, order: int = 2, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per token with the hashes of the n-grams that end there: ``g1`` is the token, ``g2``
    with the one before it, and so on. ``c2`` is the context of ``g2``, and so on. Texts follow each
    other as if an end came before every text. A null or empty text is one end."""
    end = F.xxhash64(F.lit(END))
    before = lambda i, n: F.coalesce(F.when(i >= n, F.get("__tokens", i - n)), end)
    context = lambda i, n: before(i, 1) if n == 2 else F.xxhash64(*[before(i, k) for k in range(n - 1, 0, -1)])

    def at(token: Column, i: Column) -> Column:
        longer = [F.xxhash64(*[before(i, k) for k in range(n - 1, 0, -1)], token).alias(f"g{n}") for n in range(2, order + 1)]
        return F.struct(token.alias("g1"), *longer, *[context(i, n).alias(f"c{n}") for n in range(2, order + 1)])

    return docs.select(*columns, _tokens(F.col("text")).alias("__tokens")).select(*columns, F.inline(F.transform("__tokens", at)))


def hash_longs(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of 64-bit numbers, as Spark's ``xxhash64`` chains them: each hash seeds the next."""
    turn = lambda x, bits: (x << U64(bits)) | (x >> U64(64 - bits))
    one, two, three = U64(0x9E3779B185EBCA87), U64(0xC2B2AE3D27D4EB4F), U64(0x165667B19E3779F9)
    codes = (seeds + U64(0x27D4EB2F165667C5 + 8)) ^ (turn(values * two, 31) * one)
    codes = turn(codes, 27) * one + U64(0x85EBCA77C2B2AE63)
    codes = (codes ^ (codes >> U64(33))) * two
    codes = (codes ^ (codes >> U64(29))) * three
    return codes ^ (codes >> U64(32))


def _squeezed(numbers: np.ndarray) -> bytes:
    """Compressed numbers: all their first bytes, then all their second ones, and so on."""
    data = numbers.ravel().view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _restored(data: pa.Scalar, kind: type) -> np.ndarray:
    data = data.as_buffer()
    bytes_ = pa.decompress(data.slice(8), int.from_bytes(data.slice(0, 8).to_pybytes(), "little"), "zstd")
    return np.frombuffer(bytes_, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _squeezed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their distances, which are shorter."""
    return _squeezed(np.diff(keys, prepend=U64(0)))


def _restored_keys(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(_restored(data, U64), dtype=U64)


class _Block:
    """The tokens of one block, and the hashes of the n-grams (``g2``) and contexts (``c2``) at each."""

    def __init__(self, row: dict) -> None:
        self.id, self.ids, self.sizes = row["block"].as_py(), row["ids"].values, _restored(row["sizes"], np.int32)
        self.words, self.tokens = _restored_keys(row["words"]), _restored(row["tokens"], np.int32)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(len(self.tokens)) - np.repeat(self.starts, self.sizes)

    def before(self, n: int) -> np.ndarray:
        """The number of the word ``n`` places before each token; a text's end stands before every text."""
        return np.where(self.place >= n, np.roll(self.tokens, n), self.tokens[-1]) if n else self.tokens

    def hashes(self, field: str) -> np.ndarray:
        n, last = int(field[1:]), int(field[0] == "c")
        if field in WORDS:
            return self.words[self.before(last)]
        codes = hash_longs(self.words, np.full(len(self.words), 42, dtype=U64))[self.before(n - 1)]
        for k in range(n - 2, last - 1, -1):
            codes = hash_longs(self.words[self.before(k)], codes)
        return codes

    def distinct(self, field: str) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct hashes, and the number of each token's among them."""
        if field in WORDS:  # every word is the context of what follows it
            return self.words, self.before(int(field[0] == "c"))
        return np.unique(self.hashes(field), return_inverse=True)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield _Block({name: batch[name][i] for name in batch.schema.names})


def pack(spark: SparkSession, docs: DataFrame, part: Column | None = None) -> DataFrame:
    """Store the tokens of ``docs`` in blocks, which ``train`` and ``score`` take in place of documents.

    A block holds documents with the same boolean ``part`` only, so that parts can be chosen by it."""
    kind = docs.schema["doc_id"].dataType.simpleString() if "doc_id" in docs.columns else "long"
    ids = F.col("doc_id") if "doc_id" in docs.columns else F.lit(None).cast("long")
    schema = f"part boolean, block long, ids array<{kind}>, sizes binary, words binary, tokens binary, n_tokens long"

    def packed(part: bool, block: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, lists = (pa.chunked_array([b[name] for b in held]).combine_chunks() for name in ("doc_id", "tokens"))
        distinct, places = np.unique(lists.flatten().to_numpy().view(U64), return_inverse=True)
        sizes = lists.value_lengths().to_numpy().astype(np.int32)
        columns = (_squeezed(sizes), _squeezed_keys(distinct), _squeezed(places.astype(np.int32)), len(places))
        listed = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
        names = ["part", "block", "ids", "sizes", "words", "tokens", "n_tokens"]
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([block]), listed, *[pa.array([c]) for c in columns]], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        held, sizes = {False: [], True: []}, {False: 0, True: 0}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                few = batch.slice(at, 256)
                for part in held:
                    chosen = few.filter(few["part"] if part else pc.invert(few["part"]))
                    if chosen.num_rows:
                        held[part].append(chosen)
                        sizes[part] += len(chosen["tokens"].flatten())
                    if sizes[part] >= BLOCK:
                        yield packed(part, next(numbers), held[part])
                        held[part], sizes[part] = [], 0
        for part in held:
            if held[part]:
                yield packed(part, next(numbers), held[part])

    store = new_work_dir(spark, "katz-tokens")
    part = F.lit(False) if part is None else F.coalesce(part, F.lit(False))
    docs.select(ids.alias("doc_id"), part.alias("part"), _tokens(F.col("text")).alias("tokens")).mapInArrow(run, schema).write.parquet(store)
    return spark.read.schema(schema).parquet(store)


@contextmanager
def _removing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query when it ends."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def _row(field: str, bucket: int, block: int | None, keys: np.ndarray, vals: np.ndarray) -> pa.RecordBatch:
    values = (field, bucket, block, _squeezed_keys(keys), _squeezed(vals))
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, ROWS.types)], schema=ROWS)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> U64(32)) * U64(buckets)) >> U64(32)


def _by_bucket(field: str, block: int | None, keys: np.ndarray, vals: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of sorted ``keys`` and their ``vals`` (one line for each kind of value), cut at the ranges' bounds."""
    bucket = _bucket(keys, buckets)
    starts = np.flatnonzero(np.diff(bucket, prepend=U64(buckets)))
    for low, high in zip(starts, [*starts[1:], len(keys)]):
        yield _row(field, int(bucket[low]), block, keys[low:high], vals[:, low:high])


def _sent(blocks: DataFrame, field: str, buckets: int, turn: int = 0, turns: int = 1) -> DataFrame:
    """The distinct hashes of each block with their counts, for the ranges of one turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            if field in WORDS:
                keys, n = block.words, np.bincount(block.tokens, minlength=len(block.words))
            else:
                keys = block.hashes(field)
                keys, n = np.unique(keys if turns == 1 else keys[_bucket(keys, buckets) % U64(turns) == turn], return_counts=True)
            yield from _by_bucket(field, block.id, keys, n[None].astype(float), buckets)

    return blocks.mapInArrow(run, VALUES)


def _lists(table: pa.Table) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """Block, keys and values of each row."""
    for block, keys, vals in zip(table["block"], table["keys"], table["vals"]):
        keys = _restored_keys(keys)
        yield block.as_py(), keys, _restored(vals, float).reshape(-1, len(keys))


def _recut(tables: DataFrame, buckets: int, turn: int, turns: int) -> DataFrame:
    """The keys of stored tables by other ranges, for those of one turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for field, (_, keys, vals) in zip(batch["field"], _lists(pa.Table.from_batches([batch]))):
                chosen = _bucket(keys, buckets) % U64(turns) == turn
                yield from _by_bucket(field.as_py(), None, keys[chosen], vals[:, chosen], buckets)

    return tables.mapInArrow(run, VALUES)


def _added_up(sent: DataFrame, finish: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """One row for each range with its distinct keys and what ``finish`` makes of the sums of their values."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted(_lists(table), key=lambda row: row[0])  # sums do not depend on the order of arrival
        keys, places = np.unique(np.concatenate([k for _, k, _ in rows]), return_inverse=True)
        vals = np.concatenate([v for *_, v in rows], axis=1)
        sums = np.stack([np.bincount(places, weights=line, minlength=len(keys)) for line in vals])
        return pa.Table.from_batches([_row(key[0].as_py(), key[1].as_py(), None, keys, finish(sums))])

    return sent.groupBy("field", "bucket").applyInArrow(run, VALUES)


def _counted(sent: DataFrame) -> DataFrame:
    """One row for each range with its distinct keys and their counts, and one for each block that sent some:
    the counts of its keys, and a mark at each key in one of the blocks that hold it."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        field, bucket, rows = key[0].as_py(), key[1].as_py(), list(_lists(table))
        keys, places = np.unique(np.concatenate([k for _, k, _ in rows]), return_inverse=True)
        n = np.bincount(places, weights=np.concatenate([v[0] for *_, v in rows]), minlength=len(keys))
        holder = np.empty(len(keys), dtype=np.int64)
        holder[places] = np.arange(len(places))
        vals = np.stack([n[places], holder[places] == np.arange(len(places))])
        parts = np.split(vals, np.cumsum([len(k) for _, k, _ in rows])[:-1], axis=1)
        answers = [_row(field, bucket, block, keys[:0], part) for (block, *_), part in zip(rows, parts)]
        return pa.Table.from_batches([_row(field, bucket, None, keys, n), *answers])

    return sent.groupBy("field", "bucket").applyInArrow(run, VALUES)


def _found(sent: DataFrame, tables: DataFrame) -> DataFrame:
    """For each block the values of the keys it sent, zeros where there are none."""

    def run(key: tuple, sent: pa.Table, table: pa.Table) -> pa.Table:
        field, bucket, known = key[0].as_py(), key[1].as_py(), list(_lists(table))
        answers = []
        for block, keys, _ in _lists(sent):
            vals = np.zeros((KINDS[field[0]], len(keys)))
            for _, held, of in known:
                at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
                vals += np.where(held[at] == keys, of[:, at], 0.0)
            answers.append(_row(field, bucket, block, keys[:0], vals))
        return pa.Table.from_batches(answers, ROWS)

    by = ("field", "bucket")
    return sent.groupBy(*by).cogroup(tables.groupBy(*by)).applyInArrow(run, VALUES)


def discounts(counts: DataFrame) -> list[float]:
    """Good-Turing discount factors for the counts 1 to ``LARGEST_DISCOUNTED``.

    Where the counts of counts are too irregular for a factor between 0 and 1, as in small corpora,
    half a count is taken off instead.
    """
    top = LARGEST_DISCOUNTED
    seen = {r["n"]: r["types"] for r in counts.where(F.col("n") <= top + 1).groupBy("n").agg(F.count(F.lit(1)).alias("types")).collect()}
    have = [seen.get(n, 0) for n in range(top + 2)]
    rest = (top + 1) * have[top + 1] / have[1] if have[1] else 1.0
    factors = []
    for n in range(1, top + 1):
        raw = (n + 1) * have[n + 1] / (n * have[n]) if have[n] else 0.0
        factor = (raw - rest) / (1 - rest) if rest < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else (n - 0.5) / n)
    return factors

def _discounted(n: Column, factors: list[float]) -> Column:
    factor = F.lit(1.0)
    for count, value in enumerate(factors, 1):
        factor = F.when(n == count, F.lit(value)).otherwise(factor)
    return n * factor


def _less(n: np.ndarray, factors: list[float]) -> np.ndarray:
    """Discounted counts."""
    return n * np.array([1.0, *factors, 1.0])[np.minimum(n, LARGEST_DISCOUNTED + 1).astype(int)]


class _Rated:
    """A block with the values found for its n-grams."""

    def __init__(self, block: pa.Table, found: pa.Table, lines: int) -> None:
        self.lines = lines  # kinds of values of an n-gram: its count, and in training a mark
        self.block = _Block({name: block[name][0] for name in block.column_names})
        self.parts: dict[str, list] = {}
        for field, bucket, vals in zip(found["field"], found["bucket"], found["vals"]):
            self.parts.setdefault(field.as_py(), []).append((bucket.as_py(), _restored(vals, float)))

    def values(self, field: str, lines: int) -> np.ndarray:
        """``lines`` kinds of values of the distinct hashes, in their order."""
        return np.concatenate([vals.reshape(lines, -1) for _, vals in sorted(self.parts[field], key=lambda part: part[0])], axis=1)

    def log_probability(self, model: KatzModel, n: int) -> np.ndarray:
        """The log10 probability of every token after ``n - 1`` words."""
        seen = self.values("g1", self.lines)[0]
        known = np.log10(np.where(seen > 0, _less(seen, model.factors[1]), 1.0) / (model.tokens + 1))
        log_p = np.where(seen > 0, known, model.unknown)[self.block.tokens]
        for k in range(2, n + 1):
            seen, places = self.values(f"g{k}", self.lines)[0], self.block.distinct(f"g{k}")[1]
            kept = np.log10(np.where(seen >= model.min_count, _less(seen, model.factors[k]), np.nan))[places]
            of, weight = self.values(f"c{k}", KINDS["c"])
            places = self.block.distinct(f"c{k}")[1]
            log_p = np.where(np.isnan(kept), log_p + weight[places], kept - np.log10(np.maximum(of, 1))[places])
        return log_p


class KatzModel:
    """A trained model: the folder of its tables, its discount factors and the totals of its training tokens."""

    def __init__(self, spark: SparkSession, store: str, order: int, min_count: int) -> None:
        self.spark, self.store, self.order, self.min_count = spark, store, order, max(min_count, 1)
        self.factors: dict[int, list[float]] = {}
        self.tokens, self.types, self.unknown = 0, 0, 0.0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"spark": None}  # workers only need the numbers

    def table(self, field: str) -> DataFrame:
        return self.spark.read.schema(VALUES).parquet(f"{self.store}/{field}").where("block is null")

    def rows(self, field: str, *names: str) -> DataFrame:
        """A stored table with one row for each key."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, keys, vals in _lists(pa.Table.from_batches([batch])):
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, vals)], [field, *names])

        return self.table(field).mapInArrow(run, ", ".join([f"{field} long", *[f"{name} double" for name in names]]))

    def grams(self, n: int) -> DataFrame:
        """``g<n>`` and ``n<n>``, its count."""
        rows = self.rows(f"g{n}", f"n{n}").withColumn(f"n{n}", F.col(f"n{n}").cast("long"))
        return rows.where(F.col(f"n{n}") >= self.min_count) if n > 1 else rows

    def weights(self, n: int) -> DataFrame:
        """``c<n>``, ``of<n>`` (its count, and one for what never followed) and ``w<n>`` (log10 of its backoff weight)."""
        return self.rows(f"c{n}", f"of{n}", f"w{n}")

    def log_probability(self, rows: DataFrame, n: int) -> DataFrame:
        """Add ``log_p``, the log10 probability of each row's token after ``n - 1`` words, and
        ``n1``, the token's own count (null if unknown)."""
        seen = _discounted(F.col(f"n{n}"), self.factors[n])
        if n == 1:
            return rows.join(self.grams(1), "g1", "left").withColumn("log_p", F.coalesce(F.log10(seen / (self.tokens + 1)), F.lit(self.unknown)))
        found = self.log_probability(rows, n - 1).join(self.grams(n), f"g{n}", "left").join(self.weights(n), f"c{n}", "left")
        backed_off = F.col("log_p") + F.coalesce(f"w{n}", F.lit(0.0))
        return found.withColumn("log_p", F.coalesce(F.log10(seen / F.col(f"of{n}")), backed_off)).drop(f"n{n}", f"of{n}", f"w{n}")

    def look_up(self, blocks: DataFrame, fields: list[str], buckets: int) -> DataFrame:
        """Store and return what the model knows of the n-grams and contexts of each block."""
        store = new_work_dir(self.spark, "katz-found")
        for field in fields:
            turns = 1 if field in WORDS else min(TURNS, buckets)
            for turn in range(turns):
                found = _found(_sent(blocks, field, buckets, turn, turns), _recut(self.table(field), buckets, turn, turns))
                found.write.mode("append").parquet(store)
        return self.spark.read.schema(VALUES).parquet(store)


def _buckets(blocks: DataFrame) -> int:
    total = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    return max(1, math.ceil(total / BLOCK))


def _with_found(blocks: DataFrame, found: DataFrame, run: Callable[[_Rated], pa.Table], schema: str, lines: int = 1) -> DataFrame:
    """What ``run`` makes of each block and the values found for it."""
    both = blocks.groupBy("block").cogroup(found.select("block", "field", "bucket", "vals").groupBy("block"))
    return both.applyInArrow(lambda block, found: run(_Rated(block, found, lines)), schema)


def train(spark: SparkSession, docs: DataFrame, order: int = 2, min_count: int = 1, store: str | None = None) -> KatzModel:
    """Count the n-grams of ``docs`` (or of blocks made by ``pack``) and store them with backoff weights.

    Every n-gram counts, those seen once with their discount too. With a larger ``min_count``, longer
    n-grams seen fewer times are left out and leave their mass to the lower order. Without documents
    every token is unknown.
    """
    model = KatzModel(spark, store or new_work_dir(spark, "katz"), order, min_count)
    with _removing_shuffles(spark):
        blocks = docs if "tokens" in docs.columns else pack(spark, docs)
        buckets = _buckets(blocks)
        for n in range(1, order + 1):
            _counted(_sent(blocks, f"g{n}", buckets)).write.parquet(f"{model.store}/g{n}")
            counted = model.rows(f"g{n}", "n").select(F.col("n").cast("long"))
            model.factors[n] = discounts(counted)
            if n == 1:
                kept = F.sum(_discounted(F.col("n"), model.factors[1]))
                model.tokens, model.types, mass = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(kept, F.lit(0.0))).first()
                model.unknown = math.log10((model.tokens + 1 - mass) / (model.tokens + 1))
            else:
                _weigh(model, blocks, n, buckets)
    return model


def _weigh(model: KatzModel, blocks: DataFrame, n: int, buckets: int) -> None:
    """Store the totals and backoff weights of the contexts of ``n``-grams."""

    def sums(rated: _Rated) -> pa.Table:
        (seen, marked), places = rated.values(f"g{n}", 2), rated.block.distinct(f"g{n}")[1]
        at = np.empty(len(seen), dtype=np.int64)
        at[places] = np.arange(len(places))  # some place of each n-gram
        at, seen = at[marked > 0], seen[marked > 0]  # every n-gram in one block only
        stored = seen >= model.min_count
        lower = 10 ** rated.log_probability(model, n - 1)[at]
        keys, places = np.unique(rated.block.hashes(f"c{n}")[at], return_inverse=True)
        lines = (seen, _less(seen, model.factors[n]) * stored, lower * stored)
        vals = np.stack([np.bincount(places, weights=line, minlength=len(keys)) for line in lines])
        return pa.Table.from_batches(_by_bucket(f"c{n}", rated.block.id, keys, vals, buckets), ROWS)

    def weights(sums: np.ndarray) -> np.ndarray:
        of = sums[0] + 1  # one for what never followed
        return np.stack([of, np.log10((1 - sums[1] / of) / (1 - sums[2]))])

    counted = [f"{model.store}/g{k}" for k in range(1, n + 1)]
    found = model.spark.read.schema(VALUES).parquet(*counted).where("block is not null")
    if n > 2:
        found = found.unionByName(model.look_up(blocks, [f"c{k}" for k in range(2, n)], buckets))
    _added_up(_with_found(blocks, found, sums, VALUES, lines=2), weights).write.parquet(f"{model.store}/c{n}")


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (add-one unigrams) and ``score``, the log10
    probability of the text, for every document of ``docs`` (or of blocks made by ``pack``). Rows that
    share an id are added up."""
    spark, store = model.spark, new_work_dir(model.spark, "katz-scores")

    def sums(rated: _Rated) -> pa.Table:
        block, seen = rated.block, rated.values("g1", 1)[0]
        base = np.log10((seen + 1) / (model.tokens + model.types + 1))
        lines = ((seen > 0).astype(np.int64)[block.tokens], base[block.tokens], rated.log_probability(model, model.order))
        columns = [block.ids, pa.array(block.sizes.astype(np.int64)), *[pa.array(np.add.reduceat(line, block.starts)) for line in lines]]
        return pa.Table.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    with _removing_shuffles(spark):
        blocks = docs if "tokens" in docs.columns else pack(spark, docs)
        buckets = _buckets(blocks)
        fields = [f"g{k}" for k in range(1, model.order + 1)] + [f"c{k}" for k in range(2, model.order + 1)]
        found = model.look_up(blocks, fields, buckets)
        kind = blocks.schema["ids"].dataType.elementType.simpleString()
        schema = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
        for turn in range(TURNS):
            now = F.pmod(F.xxhash64("block"), F.lit(TURNS)) == turn
            _with_found(blocks.where(now), found.where(now), sums, schema).write.mode("append").parquet(store)
    lines = ("n_tokens", "n_known", "base_score", "score")
    return spark.read.schema(schema).parquet(store).groupBy("doc_id").agg(*[F.sum(line).alias(line) for line in lines])
