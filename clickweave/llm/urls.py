"""Allow and block rules for urls, looked up in exact Bloom filter cascades.

A rule is a host and the start of a path; it fits the host itself and its subdomains, and the
longest fitting rule decides. Every url offers the keys a rule could have (its host's endings with
its path's beginnings), and the listed keys are stored as a cascade: the first filter holds the
listed keys, the second those other keys of the corpus that the first lets through by mistake, the
third the listed keys that the second lets through, and so on until a level makes no mistake. For
every key of the corpus the first level that misses it tells exactly whether it is listed, so urls
are judged in place, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 64 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host after the first ``://`` and the path up to ``?`` or ``#``. A null url, or
    one without ``://``, has neither."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule key that would fit, longest host first and then longest path. ``path_lengths``
    are the lengths of the listed rules' paths; no other beginning of a path can be listed."""
    labels = F.split(host, r"\.")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(path_lengths, reverse=True)]),
        lambda p: p.isNotNull(),
    )
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    return F.when(host != "", keys).otherwise(F.array().cast("array<string>"))


@dataclass(frozen=True)
class Bloom:
    """A Bloom filter over 64-bit key hashes; ``salt`` gives each level its own bit places."""

    bits: np.ndarray
    hashes: int
    salt: int

    @staticmethod
    def places(keys: np.ndarray, size: int, hashes: int, salt: int) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(2 * salt + 0x9E3779B97F4A7C15 & (1 << 64) - 1 | 1)
        low, high = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
        return (low + np.arange(hashes, dtype=np.uint64)[:, None] * high) % np.uint64(size)

    @classmethod
    def build(cls, keys: DataFrame, count: int, error: float, salt: int) -> Bloom:
        """Each task fills its own bits; equal words of bits are combined in Spark."""
        size = 64 * max(1, math.ceil(count * math.log(1 / error) / math.log(2) ** 2 / 64))
        hashes = max(1, round(math.log2(1 / error)))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                at = cls.places(batch["key"].to_numpy(), size, hashes, salt).ravel()
                yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

        words = keys.mapInPandas(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
        bits = np.zeros(size // 64, dtype=np.int64)
        for word, value in words.collect():  # at most size / 64 rows, checked by the caller
            bits[word] = value
        return cls(bits.view(np.uint64), hashes, salt)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys, 64 * len(self.bits), self.hashes, self.salt)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=0)


class FilterTooLarge(ValueError):
    """The filters of a cascade would exceed the size that may be sent to every executor."""


@dataclass(frozen=True)
class Cascade:
    """Filters that alternate between listed keys and false positives."""

    levels: tuple[Bloom, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, error: float = 0.01, max_bytes: int = MAX_FILTER_BYTES) -> Cascade:
        """``listed`` and ``universe`` have distinct 64-bit key hashes in ``key``; the answer is exact
        for every key of either. Raises ``FilterTooLarge`` beyond ``max_bytes``."""
        inside, outside = listed, universe.join(listed, "key", "left_anti")
        levels: list[Bloom] = []
        count = inside.count()
        while count:
            if count * math.log(1 / error) / math.log(2) ** 2 / 8 + sum(b.bits.nbytes for b in levels) > max_bytes:
                raise FilterTooLarge(f"{count} keys at level {len(levels)} need more than {max_bytes} bytes")
            levels.append(Bloom.build(inside, count, error, len(levels)))
            inside, outside = passing(outside, levels[-1]), inside
            count = inside.count()
        return cls(tuple(levels))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed: it is when the first level that misses it has an odd index."""
        listed = np.full(len(keys), len(self.levels) % 2 == 1)
        undecided = np.ones(len(keys), dtype=bool)
        for n, level in enumerate(self.levels):
            missed = undecided & ~level.contains(keys)
            listed[missed] = n % 2 == 1
            undecided &= ~missed
        return listed


def passing(keys: DataFrame, level: Bloom) -> DataFrame:
    """The keys that a filter contains, rightly or by mistake."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[level.contains(batch["key"].to_numpy())]

    return keys.mapInPandas(run, "key long")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` and ``verdict`` added.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``; a list this job can use holds
    each host and path once. One cascade per verdict is built over the keys of all pages. A page
    that no rule fits gets ``default`` and a null rule.
    """
    listed = rules.select("verdict", F.concat("host", "path").alias("text"), F.length("path").alias("n"))
    lengths = [row["n"] for row in listed.select("n").distinct().collect()]  # path lengths: few values
    host, path = host_and_path(F.col(url))
    parsed = pages.withColumns({"host": host, "path": path}).withColumn(
        "__keys", F.explode(F.array(candidate_keys(F.col("host"), F.col("path"), lengths)))
    )
    universe = parsed.select(F.explode(F.array_distinct("__keys")).alias("text")).select(F.xxhash64("text").alias("key")).distinct()
    hashed = parsed.withColumn("__hashes", F.transform("__keys", lambda k: F.xxhash64(k)))
    for verdict in ("allow", "block"):
        keys = listed.where(F.col("verdict") == verdict).select(F.xxhash64("text").alias("key")).distinct()
        hashed = _mark(hashed, keys, universe, f"__{verdict}")
    hit = lambda name: F.coalesce(F.array_position(name, True), F.lit(0)).cast("int")
    hashed = hashed.withColumns({"__a": hit("__allow"), "__b": hit("__block")})
    first = F.when(F.col("__a") == 0, F.col("__b")).when(F.col("__b") == 0, F.col("__a")).otherwise(F.least("__a", "__b"))
    verdict = F.when(first == 0, F.lit(default)).when(first == F.col("__a"), "allow").otherwise("block")
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return hashed.select(*keep, "host", "path", F.get("__keys", first - 1).alias("rule"), verdict.alias("verdict"))


def _mark(pages: DataFrame, listed: DataFrame, universe: DataFrame, name: str) -> DataFrame:
    """Add an array that says for each of a page's keys whether it is listed."""
    try:
        cascade = Cascade.build(listed, universe)
    except FilterTooLarge:
        return _mark_by_join(pages, listed, name)

    @F.pandas_udf("array<boolean>")
    def contained(keys: pd.Series) -> pd.Series:
        sizes = keys.map(len).to_numpy()
        flat = np.concatenate([*keys, np.empty(0, dtype=np.int64)]).astype(np.int64)
        return pd.Series(np.split(cascade.contains(flat), np.cumsum(sizes)[:-1])) if len(keys) else keys

    return pages.withColumn(name, contained("__hashes"))


def _mark_by_join(pages: DataFrame, listed: DataFrame, name: str) -> DataFrame:
    """The same answer for lists too large to send to every executor: pages meet their listed keys
    in a join on the distinct sets of keys."""
    sets = pages.select("__hashes").distinct()
    found = (
        sets.select("__hashes", F.explode("__hashes").alias("key")).join(listed, "key", "left_semi")
        .groupBy("__hashes").agg(F.collect_set("key").alias("__found"))
    )
    marks = F.transform("__hashes", lambda k: F.coalesce(F.array_contains(F.col("__found"), k), F.lit(False)))
    return pages.join(found, "__hashes", "left").withColumn(name, marks).drop("__found")
