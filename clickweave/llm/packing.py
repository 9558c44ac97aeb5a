"""Filling fixed-length token sequences with whole documents.

Documents are tokenised and closed by an end token. Only a document longer than a sequence is cut:
its first piece takes the remainder and every other piece fills a sequence by itself. The rest is
vector bin packing: a sequence has three capacities (tokens, documents, and attention cost, the sum
of squared piece lengths), and each piece, longest first, goes to the open sequence where it leaves
the smallest weighted norm of unused capacity while fitting all three.

Pieces are dealt by hash into blocks of some thousand, packed independently in parallel; a block
wastes at most about one sequence, so the result is as tight as packing everything together.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary splits text before merging: contractions, then runs of letters,
# digits or other signs with one leading space, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
BLOCK_DOCS = 8192
PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def coder(ranks: str) -> tiktoken.Encoding:
    """The worker's tokenizer, from a file of base64 tokens and their ranks. The special token that
    closes such a vocabulary is recognised where a text spells it out."""
    with open(ranks, "rb") as file:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


def token_ids(vocabulary: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of a text. The vocabulary's own splitter gives up on white space that runs for hundreds
    of thousands of characters; such texts are split here and only their parts are encoded by it."""
    try:
        return vocabulary.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        ids: list[int] = []
        for n, part in enumerate(text.split(SPECIAL)):
            ids += [vocabulary.encode_single_token(SPECIAL)] * (n > 0)
            for match in regex.finditer(SPLIT, part):
                ids += vocabulary._encode_single_piece(match[0])
        return np.array(ids, dtype=np.uint32)


def token_pieces(docs: DataFrame, ranks: str, length: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Cut every document into pieces of at most ``length`` tokens of the vocabulary in ``ranks``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``
    and ``ids_crc32``; with ``with_ids`` also the token ``ids`` as binary. A null text is empty and
    has the end token alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = coder(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(vocabulary, text or "").astype("<u4").tobytes() + end
                total = len(ids) // 4
                first = total % length or length
                for n, stop in enumerate(range(first, total + 1, length)):
                    start = max(0, stop - length) if n else 0
                    part = ids[4 * start:4 * stop]
                    rows.append((doc_id, n, start, stop - start, zlib.crc32(part), *([part] if with_ids else [])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])

    schema = PIECES + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The bin of each piece, by vector best-fit over (tokens, documents, attention cost)."""
    bins = np.empty(len(lengths), dtype=np.int64)
    free = np.empty((len(lengths), 3))
    names = np.empty(len(lengths), dtype=np.int64)
    scale, used, made = weights / capacity**2, 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2], dtype=float)
        left = free[:used] - need
        norm = np.where((left >= 0).all(axis=1), left**2 @ scale, np.inf)
        at = int(norm.argmin()) if used else -1
        if at < 0 or norm[at] == np.inf:
            at, used, made = used, used + 1, made + 1
            free[at], names[at] = capacity, made - 1
        free[at] -= need
        bins[i] = names[at]
        if free[at].min() < 1:  # nothing fits any more: the last open bin takes its row
            used -= 1
            free[at], names[at] = free[used], names[used]
    return bins


def pack(
    pieces: DataFrame,
    blocks: int,
    length: int = 1024,
    max_docs: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the piece's first token there) to token pieces.

    ``max_docs`` and ``max_attention`` default to what ``length`` allows anyway. ``weights`` are
    those of unused tokens, documents and attention cost in the norm. Other columns pass through.
    """
    capacity = np.array([length, max_docs or length, max_attention or length**2], dtype=float)
    schema = ", ".join(f"`{f.name}` {'string' if f.name == 'doc_id' else f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"

    def run(block: pd.DataFrame) -> pd.DataFrame:
        base = int(block.pop("__block").iloc[0]) << 32
        block = block.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence = best_fit(block["length"].to_numpy(), capacity, np.array(weights))
        block["sequence_id"] = base + sequence
        ends = block.groupby("sequence_id")["length"].cumsum()
        return block.assign(offset=ends - block["length"])

    block = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(blocks))
    # Beside a null, pandas would turn whole numbers into fractions; as text they stay what they are.
    packed = pieces.withColumns({"__block": block, "doc_id": F.col("doc_id").cast("string")}).groupBy("__block").applyInPandas(run, schema)
    return packed.withColumn("doc_id", F.col("doc_id").cast(pieces.schema["doc_id"].dataType))


def blocks_for(docs: DataFrame) -> int:
    """Enough blocks for some thousand documents in each."""
    return docs.count() // BLOCK_DOCS + 1
