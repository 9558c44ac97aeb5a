"""Hashes of words and word n-grams for whole batches of texts, by numpy prefix polynomials.

A polynomial in an odd base modulo 2^64 is summed up along the text, once over bytes and once over
words. The hash of any word or n-gram is then the difference of two sums, divided by the power of
the base at its start. So the time does not depend on the length of the n-grams, and no loop runs
over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

U64 = np.uint64
BYTE_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # one for each of two independent hashes
WORD_BASE = 0xD6E8FEB86659FD93
WHITE_SPACE = b" \t\n\x0b\f\r"
BLOCK = 1 << 18


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    codes = (codes ^ (codes >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> U64(27))) * U64(0x94D049BB133111EB)
    return codes ^ (codes >> U64(31))


@lru_cache(maxsize=4)
def _table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for factor in (base, pow(base, -1, 1 << 64)):
        factors = np.full(size, factor, dtype=U64)
        factors[0] = 1
        tables.append(np.cumprod(factors))
    return tables[0], tables[1]


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2^64, from 0 to ``size - 1`` at least."""
    return _table(base, max(BLOCK, 1 << (size - 2).bit_length()) + 1)


class Words(NamedTuple):
    """The words of several texts: their bytes, and for each word its text's row, its piece, and
    where it starts and ends."""

    data: np.ndarray
    row: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def text(self, first: int, count: int) -> str:
        """``count`` words in a row, joined with single spaces."""
        spans = zip(self.start[first:first + count], self.end[first:first + count])
        return b" ".join(self.data[a:b].tobytes() for a, b in spans).decode()


def split_words(texts: list[bytes], breaks: bytes = b"\n") -> Words:
    """The words of all texts with A-Z in lower case. White space and ``breaks``, which must hold the
    line feed, separate words; words on both sides of a break are in different pieces."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[list(WHITE_SPACE)] = 1
    kinds[list(breaks)] = 2
    data = np.frombuffer(b"\n".join(texts).lower(), dtype=np.uint8)
    kind = kinds[data]
    edges = np.flatnonzero(np.diff((kind == 0).astype(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return Words(data, np.searchsorted(bounds, start, side="right"), np.cumsum(kind == 2, dtype=np.int64)[start], start, end)


def word_codes(words: Words, base: int = BYTE_BASES[0]) -> np.ndarray:
    """A 64-bit hash of every word, taking a quarter of a megabyte of text at a time."""
    codes, at = np.empty(len(words.start), dtype=U64), 0
    while at < len(codes):
        stop = max(at + 1, int(np.searchsorted(words.end, words.start[at] + BLOCK, side="right")))
        low, high = words.start[at], words.end[stop - 1]
        up, down = powers(base, int(high - low) + 1)
        sums = np.concatenate((np.zeros(1, dtype=U64), np.cumsum((words.data[low:high].astype(U64) + U64(1)) * up[:high - low], dtype=U64)))
        first, last = words.start[at:stop] - low, words.end[at:stop] - low
        codes[at:stop] = (sums[last] - sums[first]) * down[first]
        at = stop
    return mix(codes)


def ngram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` words that start at each place, as far as ``n`` are left."""
    if len(codes) < n:
        return np.empty(0, dtype=U64)
    up, down = powers(WORD_BASE, len(codes) + 1)
    sums = np.concatenate((np.zeros(1, dtype=U64), np.cumsum(codes * up[:len(codes)], dtype=U64)))
    return mix((sums[n:] - sums[:-n]) * down[:len(codes) - n + 1] + U64(n))


def text_slices(texts: Iterable[str | None], size: int = 1 << 20, rows: int = 2048) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 bytes, a null as empty, in slices of at most ``rows`` texts and about
    ``size`` bytes, each with the row of its first text. A longer text is a slice of its own."""
    first, held, total = 0, [], 0
    for row, text in enumerate(texts):
        text = (text or "").encode()
        if held and (total + len(text) > size or len(held) == rows):
            yield first, held
            first, held, total = row, [], 0
        held.append(text)
        total += len(text)
    if held:
        yield first, held
