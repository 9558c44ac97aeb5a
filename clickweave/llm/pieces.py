"""Encoding texts to subword pieces with scores, and decoding them again.

A text becomes the sequence of vocabulary pieces whose scores add up highest. One pass finds it: an
Aho-Corasick automaton over all pieces reads the text, at each position its output links name every
piece that ends there, and the best score up to that position is the best over those pieces of the
score before the piece plus the piece's own (Viterbi). Characters outside the vocabulary become
their UTF-8 bytes as byte pieces.

This is how a unigram model encodes. A model file whose own type is byte-pair merging has scores as
well and decodes to the same text, but its library may cut a text into other pieces.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 200_000
CHUNK = 1 << 16
# No piece goes on from other characters to a space, so a text may be cut there.
SPACED = re.compile(f"{SPACE}+[^{SPACE}]*")


def packed(number: int) -> bytes:
    return number.to_bytes(4, sys.byteorder)


class Remembered(dict[str, bytes]):
    """The pieces of each word asked for so far."""

    def __init__(self, search: Callable[[str], bytes]) -> None:
        super().__init__()
        self.search, self.older = search, {}

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.older.get(word) or self.search(word)
        return found

    def trim(self) -> None:
        """Once half the memory is new, forget what was not asked for since the last time."""
        if 2 * len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()


class PieceCoder:
    """A piece vocabulary as an automaton. Words between spaces recur, so each is searched once
    and remembered for as long as it keeps coming."""

    def __init__(self, model: str) -> None:
        vocabulary = SentencePieceProcessor(model_file=model)
        self.automaton = ahocorasick.Automaton()
        self.bytes = [packed(vocabulary.piece_to_id(f"<0x{b:02X}>")) for b in range(256)]
        self.known = Remembered(lambda word: self.search(SPACE + word))
        spelled, scores = [], []
        for n in range(vocabulary.get_piece_size()):
            piece, score = vocabulary.id_to_piece(n), vocabulary.get_score(n)
            if vocabulary.is_byte(n):
                spelled.append(bytes([int(piece[3:-1], 16)]))
            elif vocabulary.is_control(n) or vocabulary.is_unknown(n) or vocabulary.is_unused(n):
                spelled.append(b"")
            elif SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} crosses a space")
            else:
                self.automaton.add_word(piece, (len(piece), score, packed(n)))
                spelled.append(piece.replace(SPACE, " ").encode())
                scores.append(score)
        self.automaton.make_automaton()
        self.unknown = min(scores) - UNKNOWN_PENALTY
        # All spellings in a row, with the size and the end of each.
        self.letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.sizes = np.array([len(s) for s in spelled])
        self.ends = self.sizes.cumsum()

    def search(self, word: str) -> bytes:
        """The best pieces of a word. Of equal sums the one with the longer last piece wins."""
        size, at, unknown = len(word), -1, self.unknown
        # By position of a piece's last character; the last entry, at -1, stands before the word.
        best = [0.0] * (size + 1)
        last: list[tuple[int, float, bytes] | None] = [None] * size
        for end, piece in self.automaton.iter(word):
            while at < end:  # until a piece ends here, the character stands as bytes
                at += 1
                best[at] = best[at - 1] + unknown
            length, score, _ = piece
            total = best[end - length] + score
            if total > best[end]:
                best[end], last[end] = total, piece
        found = []
        at = size - 1
        while at >= 0:
            if piece := last[at]:
                found.append(piece[2])
                at -= piece[0]
            else:
                found += [self.bytes[b] for b in reversed(word[at].encode())]
                at -= 1
        return b"".join(reversed(found))

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, dtype=np.int32)
        if SPACE in text or "  " in text or text[0] == " ":
            words = [run[1:] for run in SPACED.findall(SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        self.known.trim()
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The spellings of the pieces in a row, without the space that encoding puts in front."""
        return b"".join(self._letters(ids[n:n + CHUNK]) for n in range(0, len(ids), CHUNK)).decode(errors="replace")[1:]

    def _letters(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = sizes.cumsum()
        return self.letters[np.arange(ends[-1]) + np.repeat(self.ends[ids] - ends, sizes)].tobytes()


@lru_cache(maxsize=1)
def coder(model: str) -> PieceCoder:
    return PieceCoder(model)


def _slices(batches: Iterator[pd.Series], rows: int = 256) -> Iterator[pd.Series]:
    """Some hundred rows at a time, so that a worker holds results for no more than these."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]


def encode(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids``, an array of piece numbers, to every document.

    A null or empty text has no pieces. The character that stands for a space decodes to a space.
    """

    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in _slices(batches):
            yield texts.map(lambda t: coder(model).encode(t or ""))

    return docs.withColumn("piece_ids", F.pandas_udf(pieces, "array<int>")(text))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` stand for."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in _slices(batches):
            yield ids.map(lambda n: "" if n is None else coder(model).decode(n))

    return encoded.withColumn("decoded", F.pandas_udf(texts, "string")("piece_ids"))
