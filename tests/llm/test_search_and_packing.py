"""Vector search, url rules, subword pieces, packing and the whole pipeline."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from clickweave.llm import licenses, neighbours, packing, pieces, simhash, urls
from clickweave.llm.queries import URL_RULES
from tests.llm.rows import SCHEMA, documents, sentence

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def exact(ids, vectors, query, k=10):
    d = np.sqrt(((vectors - vectors[ids.index(query)]) ** 2).sum(axis=1))
    return [(ids[i], d[i]) for i in sorted(range(len(ids)), key=lambda i: (d[i], ids[i])) if ids[i] != query][:k]


def test_vector_search_recalls_nine_of_ten(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = table.collect()
    ids, vectors = [r["vec_id"] for r in rows], np.array([r["embedding"] for r in rows], dtype=float)
    hits = total = 0
    found = neighbours.search(table, F.col("vec_id") % 10 == 0).collect()
    for query in {r["query_id"] for r in found}:
        true = dict(exact(ids, vectors, query))
        own = [r for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(true[r["vec_id"]] - r["score"]) < 1e-12 for r in own if r["vec_id"] in true)
        hits, total = hits + sum(r["vec_id"] in true for r in own), total + 10
    assert total == 500 and hits / total >= 0.9


def test_vector_search_leaves_out_unusable_vectors_and_ranks_copies_by_id(spark):
    bad = [None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0], []]
    rows = [(n, [1.0, 1.0]) for n in range(30)] + [(30, [2.0, 1.0])] + [(100 + n, v) for n, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.search(table, F.col("vec_id").isin(0, 30, 100, 101)).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(0, n) for n in range(1, 11)] + [(30, n) for n in range(10)]
    assert neighbours.search(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [2, 5, 12, 20])
def test_small_tables_give_every_query_its_full_number_of_neighbours(spark, size):
    vectors = np.random.default_rng(size).standard_normal((size, 8))
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.search(table, F.lit(True)).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(range(size), min(10, size - 1))


def slow_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[1], max(fits)[2]) if fits else (host, path, None, "allow")


def test_urls_follow_the_longest_rule(spark):
    odd = [
        None, "", "no scheme/en/", "http://", "http://Example.COM/en/x?y", "https://www.example.com/en/a", "http://a.b.example.com/en/",
        "http://example.com/EN/", "http://notexample.com/en/", "http://x.net/es/1", "http://net/fr/", "http://x.net/fr", "http://x.com", "http://x.com?/",
        "x://a.net/es/://b.com/", "http://net.org/es/", "http://.com/", "http://a.com/\nb", "http://É.net/es/#a",
    ]
    pages = spark.createDataFrame([(n, u, "x", "y") for n, u in enumerate(odd + odd)], "page_id long, url string, rule string, key string")
    rules = spark.createDataFrame(list(URL_RULES), "verdict string, host string, path string")
    for r in urls.judge_urls(pages, rules).collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == slow_verdict(r["url"]), r
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_large_rule_lists_are_exact_with_filters_and_with_joins(spark, limit, monkeypatch):
    monkeypatch.setattr(urls.Cascade.build.__func__, "__defaults__", (0.2, limit))
    rules = spark.range(0, 3000, 3).select(F.lit("block").alias("verdict"), F.concat(F.lit("h"), "id", F.lit(".org")).alias("host"), F.lit("/").alias("path"))
    pages = spark.range(3000).select("id", F.concat(F.lit("http://www.h"), "id", F.lit(".org/a")).alias("url"))
    blocked = {r["id"] for r in urls.judge_urls(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == set(range(0, 3000, 3))


def test_pieces_equal_a_unigram_encoder_and_decode_to_the_text(spark, docs):
    proto = sentencepiece_model_pb2.ModelProto()
    with open(PIECES, "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1  # the same pieces and scores, searched as a unigram model
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    for r in pieces.decode(pieces.encode(docs, PIECES), PIECES).collect():
        text = r["text"] or ""
        assert r["decoded"] == text
        if len(text) < 2000:  # the library adds scores in single precision
            assert r["piece_ids"] == library.encode(text), text[:80]
    assert pieces.encode(docs.limit(0), PIECES).count() == 0


def test_packing_keeps_every_token_once_within_all_capacities(spark, docs):
    tokenizer = Tokenizer.from_file(BPE)
    cut = packing.token_pieces(docs, RANKS, length=64, with_ids=True)
    packed = packing.pack(cut, blocks=2, length=64, max_docs=3).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for doc_id, text in texts.items():
        own = sorted((r for r in packed if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        want = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        assert b"".join(r["ids"] for r in own) == want
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] * 4 == len(r["ids"]) for r in own)
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:n]) for n in range(len(own))]
        assert all(r["length"] == 64 for r in own[1:])
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert len(parts) <= 3 and sum(n for _, n in parts) <= 64
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    assert packing.pack(packing.token_pieces(docs.limit(0), RANKS), 1).count() == 0


def test_best_fit_respects_each_capacity_and_wastes_little():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1024, 3000)
    bins = packing.best_fit(lengths, np.array([1024, 1024, 1024**2], dtype=float), np.array([1, 0.01, 0.01]))
    assert np.bincount(bins, lengths).max() <= 1024
    assert bins.max() + 1 <= 1.02 * np.ceil(lengths.sum() / 1024)
    tight = packing.best_fit(np.full(100, 100), np.array([1024, 8, 50_000], dtype=float), np.ones(3))
    assert np.bincount(tight).max() == 5  # five squared lengths of 10,000 fill the attention capacity


def test_pipeline_keeps_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("kept", F.lit("own column"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns
        assert 0 < after.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf001).select("doc_id").distinct().count() > 500


def test_near_dedup_keeps_one_row_per_group_with_missing_and_repeated_ids(spark, sf001):
    rng = random.Random(5)
    a, b, c, d, e = (sentence(rng, 40) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (None, e), (9, e), (8, e), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_dedup(spark, docs, sf001).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (None, b), (7, c), (7, d), (8, e), (None, None)])


def test_ids_stay_exact_beside_a_null_and_long_runs_of_spaces_are_packed(spark):
    big = (1 << 60) + 1
    notice = "SPDX Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."
    spaces = "a" + " " * 600_000 + "b <|endoftext|> c"
    docs = spark.createDataFrame([(big, notice), (None, notice), (big + 2, spaces)], "doc_id long, text string").coalesce(1)
    packed = packing.pack(packing.token_pieces(docs, RANKS), packing.blocks_for(docs))
    assert {r["doc_id"] for r in packed.collect()} == {big, None, big + 2}
    expected = len(Tokenizer.from_file(BPE).encode(spaces, add_special_tokens=False).ids)
    assert sum(r["length"] for r in packed.where(f"doc_id = {big + 2}").collect()) == expected + 1
    assert {r["doc_id"] for r in licenses.scan(docs).collect()} == {big, None}
    assert {r["doc_id"] for r in simhash.near_duplicates(spark, docs).collect()} == {big, None, big + 2}
