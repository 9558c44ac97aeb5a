"""Licence notices inside longer texts.

A text is cut into overlapping windows of words and every window gets a MinHash signature over its
five-word shingles. Bands of one value each retrieve the notice templates that share a value; with
the number of bands set from the smallest overlap that must be found, a window that holds a notice
misses it with a chance below one in a million. Each candidate is then verified exactly: the share
of the template's shingles that stand in the window must reach the wanted containment.

Windows follow the length of the templates, in classes of powers of two, so a short notice is not
lost in a long window. Templates are a short list that people maintain; every task gets all of them.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.notices import NOTICES

SHINGLE = 5
MAX_TEMPLATE_BYTES = 16 << 20
MISS = 1e-6
SEARCHED_TOGETHER = 50_000  # words

EDGES = re.compile(r"^[\W_]+|[\W_]+$")


class WordHashes:
    """64-bit hashes of a text's words in lower case (A-Z), without signs at their ends. What has no
    letter or digit, like the marks before commented lines, is no word. Words recur, so their hashes
    are remembered; the memory is emptied when full."""

    def __init__(self, size: int = 400_000) -> None:
        self.size, self.known = size, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(self.known) > self.size:
            self.known.clear()
        for word in set(words).difference(self.known):
            bare = EDGES.sub("", word.decode())
            self.known[word] = xxhash.xxh64_intdigest(bare) | 1 if bare else 0
        hashes = np.fromiter(map(self.known.__getitem__, words), dtype=np.uint64, count=len(words))
        return hashes[hashes != 0]


def shingle_hashes(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``SHINGLE`` words of each text, one after the other, and the number of
    runs of each text."""
    words = np.concatenate([*texts, np.zeros(SHINGLE - 1, dtype=np.uint64)])
    hashes = np.zeros(len(words) - SHINGLE + 1, dtype=np.uint64)
    for n in range(SHINGLE):
        hashes = (hashes ^ words[n:n + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    whole = np.ones(len(hashes), dtype=bool)
    for n in range(1, SHINGLE):  # the last runs of a text reach into the next one
        whole[(ends - n)[sizes >= n]] = False
    return hashes[whole], np.maximum(sizes - SHINGLE + 1, 0)


@dataclass(frozen=True)
class TemplateClass:
    """Templates of similar length with the step and the band tables that find them."""

    step: int
    bands: tuple[tuple[np.uint64, np.ndarray, dict[int, tuple[int, ...]]], ...]  # a multiplier, its smallest products, their templates


def template_classes(templates: list[tuple[str, str]], containment: float) -> tuple[list[TemplateClass], list[frozenset[int]]]:
    """Group templates by length. With windows of two steps, one of at most a step stands whole in
    some window, and shares at least ``low`` of the union of shingles with it."""
    hasher, rng = WordHashes(), np.random.default_rng(11)
    sets = [frozenset(shingle_hashes([hasher(text)])[0].tolist()) for _, text in templates]
    groups: dict[int, list[int]] = defaultdict(list)
    for n, shingles in enumerate(sets):
        if not shingles:
            raise ValueError(f"a template needs {SHINGLE} words or more: {templates[n]}")
        groups[1 << (len(shingles) - 1).bit_length()].append(n)
    classes = []
    for step, members in sorted(groups.items()):
        least = min(len(sets[n]) for n in members)
        low = containment * least / (2 * step + least * (1 - containment))
        bands = []
        for _ in range(math.ceil(math.log(MISS) / math.log(1 - low))):
            factor = np.uint64(int(rng.integers(1 << 62)) * 2 + 1)
            table: dict[int, tuple[int, ...]] = {}
            for n in members:
                key = int((np.array(list(sets[n]), dtype=np.uint64) * factor).min())
                table[key] = (*table.get(key, ()), n)
            bands.append((factor, np.array(list(table), dtype=np.uint64), table))
        classes.append(TemplateClass(step, tuple(bands)))
    return classes, sets


def find(
    texts: list[np.ndarray], classes: list[TemplateClass], sets: list[frozenset[int]], containment: float
) -> dict[tuple[int, int], tuple[float, int]]:
    """For each text and template found in it, the best containment and that window's first word.

    The texts are searched together, as arrays; windows end where their text does.
    """
    shingles, sizes = shingle_hashes(texts)
    found: dict[tuple[int, int], tuple[float, int]] = {}
    if not len(shingles):
        return found
    ends = np.cumsum(sizes)
    for c in classes:
        steps = -(-sizes // c.step)
        text = np.repeat(np.arange(len(texts)), steps)
        place = (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)) * c.step
        starts = place + (ends - sizes)[text]
        alone = np.append(text[1:] != text[:-1], True)
        candidates = set()
        for factor, keys, table in c.bands:
            least = shingles * factor
            if c.step > 1:
                least = np.minimum.reduceat(least, starts)
            marked = np.zeros(1 << 16, dtype=bool)  # most products already differ from all keys in the low bits
            marked[keys.astype(np.uint16)] = True
            hits = np.flatnonzero(marked[least.astype(np.uint16)])
            for n, key in zip(hits.tolist(), least[hits].tolist()):
                for t in table.get(key, ()):
                    candidates.add((n, t))
                    if n and not alone[n - 1]:  # a window is a step and the one after it in the same text
                        candidates.add((n - 1, t))
        for n, t in sorted(candidates):
            window = shingles[starts[n]:min(starts[n] + 2 * c.step, ends[text[n]])].tolist()
            share, key = len(sets[t].intersection(window)) / len(sets[t]), (int(text[n]), t)
            if share >= containment and share > found.get(key, (0.0, 0))[0]:
                found[key] = (share, int(place[n]))
    return found


def _together(sizes: list[int]) -> Iterator[slice]:
    """Cut a batch into runs of texts that fill the processor's cache but not much more."""
    start, held = 0, 0
    for n, size in enumerate(sizes):
        held += size
        if held >= SEARCHED_TOGETHER:
            yield slice(start, n + 1)
            start, held = n + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))


def scan(docs: DataFrame, templates: list[tuple[str, str]] = list(NOTICES), containment: float = 0.8) -> DataFrame:
    """One row for each document and licence found in it: ``doc_id``, ``license``, ``notices`` (its
    templates found), ``containment`` (the best) and ``first_word`` (where that window starts).

    Documents without a notice have no row. Repeated ids are judged row by row.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError("too many templates to send to every task; scan with parts of the list")
    classes, sets = template_classes(templates, containment)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHashes()
        for batch in batches:
            words, ids, rows = [hasher(text) for text in batch["text"]], batch["doc_id"].tolist(), []
            for part in _together([len(w) for w in words]):
                by_license: dict[tuple[int, str], list[tuple[float, int]]] = defaultdict(list)
                for (n, t), hit in find(words[part], classes, sets, containment).items():
                    by_license[n, templates[t][0]].append(hit)
                for (n, name), hits in by_license.items():
                    share, at = max(hits, key=lambda h: (h[0], -h[1]))
                    rows.append((ids[part.start + n], name, len(hits), share, at))
            yield pd.DataFrame(rows, columns=["doc_id", "license", "notices", "containment", "first_word"])

    # As text, ids stay whole numbers in pandas beside a null.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, "doc_id string, license string, notices int, containment double, first_word long")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
