"""Document operators against plain Python versions on small, odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import textwrap
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from clickweave.llm import katz, licenses, lines, quality, sharding, simhash
from tests.llm.rows import SCHEMA, documents

SPACE = " \t\n\x0b\f\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_measures_count_symbols_repeated_lines_and_phrases(docs, rows):
    got = {r["doc_id"]: r["__measures"] for r in quality.measure(docs).collect()}
    for doc_id, text, *_ in rows:
        w = words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
        filled = [x for x in (text or "").split("\n") if words(x)]
        assert tuple(got[doc_id]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(filled), len(filled) - len(set(filled)), len(covered)
        ), doc_id


def test_certified_error_counts_invert_the_binomial_tail(spark):
    frame = spark.createDataFrame([(n,) for n in (1, 50, 150, 400, 3000)], "n long")
    for n, k in frame.select("n", quality.most_errors(F.col("n"), 0.02, F.lit(0.01))).collect():
        tail = lambda k: sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        assert k == max([k for k in range(n // 20 + 2) if tail(k) <= 0.01], default=-1)


def test_cutoffs_need_labels_and_spare_good_documents(spark):
    clean, dirty = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}#" for i in range(60))
    some = " ".join(f"w{i}" for i in range(59)) + " " + "#" * 20
    texts = [("en", clean)] * 300 + [("de", clean)] * 20 + [("fr", some)] * 300 + [("en", dirty), ("de", dirty), ("fr", dirty), (None, dirty)]
    docs = spark.createDataFrame([(n, *t) for n, t in enumerate(texts)], "doc_id long, lang string, text string")
    measured = quality.measure(docs)
    cutoffs = quality.certify(measured.where("doc_id < 620"))
    kept = {r["doc_id"]: r["__verdict"]["kept"] for r in quality.judge(measured, cutoffs).collect()}
    assert all(kept[n] for n in range(620))
    assert [kept[n] for n in range(620, 624)] == [False, True, False, True]


def test_quality_takes_an_empty_table(empty):
    measured = quality.measure(empty)
    assert quality.judge(measured, quality.certify(measured)).count() == 0


def cleaned_lines(rows, min_docs=5):
    key = lambda line: lower(line.strip(SPACE))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text, *_ in rows:
        body = (text or "").split("\n")
        drop = lambda k: len(k) >= 40 and len(holders[k]) >= min_docs and max(holders[k]) != doc_id
        kept = [line for line in body if not drop(key(line))]
        out[doc_id] = ("\n".join(kept), len(body), len(body) - len(kept))
    return out


@pytest.mark.parametrize("batches", [1, 6])
def test_repeated_lines_stay_only_in_the_last_document(spark, docs, rows, batches):
    runs = lines.add_in_batches(docs, lines.LineRuns.new(spark), batches)
    assert len(runs.batches) == batches and len(runs.runs) <= lines.FAN_IN
    got = {r["doc_id"]: tuple(r["__cleaned"]) for r in lines.drop_repeated(docs, runs).collect()}
    assert got == cleaned_lines(rows)
    assert sum(n for _, _, n in got.values()) > 5


def test_each_batch_adds_only_lines_that_no_run_holds(spark):
    line = lambda n: f"a made-up line of more than forty characters, number {n}"
    first = spark.createDataFrame([(1, line(1) + "\n" + line(2)), (2, line(1))], "doc_id long, text string")
    second = spark.createDataFrame([(3, line(1) + "\n" + line(3)), (4, line(3))], "doc_id long, text string")
    runs = lines.LineRuns.new(spark, buckets=3).add(first).add(second)
    assert [spark.table(run).count() for _, run in runs.runs] == [2, 1]
    assert [tuple(r[1:]) for r in spark.read.parquet(*runs.repeats).collect()] == [(1, 3)]
    assert {r["last_doc"] for r in runs.common(spark, 2).collect()} == {3, 4}
    a, b = (spark.table(run) for _, run in runs.runs)
    assert "Exchange" not in a.join(b.hint("merge"), "line", "left_anti")._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_take_an_empty_table(spark, empty):
    runs = lines.add_in_batches(empty, lines.LineRuns.new(spark))
    assert lines.drop_repeated(empty, runs).count() == 0


def slow_fingerprint(text):
    w = words(lower(text or ""))
    shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_the_components_of_close_fingerprints(spark, docs, rows):
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(spark, docs).collect()}
    prints = {r[0]: slow_fingerprint(r[1]) for r in rows if len(r[1] or "") < 100_000}
    group = {d: d for d in got}
    for _ in range(10):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    for d, value in prints.items():
        assert got[d] == (f"{value:016x}", group[d])
    assert len(set(group.values())) < len(group)


def test_every_pair_within_four_bits_shares_a_key(spark):
    import random

    rng = random.Random(5)
    values = []
    for _ in range(400):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            b ^= 1 << bit
        values += [a, b]
    signed = [v - (v >> 63 << 64) for v in values]
    found = {frozenset(r) for r in simhash.links(spark.createDataFrame([(v, v) for v in signed], "fingerprint long, label long")).collect()}
    close = {frozenset((signed[i], signed[i + 1])) for i in range(0, 800, 2) if (values[i] ^ values[i + 1]).bit_count() <= 4}
    assert found == close


def test_fingerprint_keys_are_never_broadcast(spark):
    prints = spark.createDataFrame([(1, 1), (3, 3)], "fingerprint long, label long")
    found = simhash.links(prints)
    assert [tuple(r) for r in found.collect()] == [(1, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("search", [simhash.near_duplicates, simhash.drop_near_duplicates])
def test_documents_and_fingerprints_are_never_broadcast(spark, search):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "v w x y z")], "doc_id long, text string")
    found = search(spark, docs)
    assert found.select("doc_id").distinct().count() == (3 if search is simhash.near_duplicates else 2)
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line]
    assert any("SortMergeJoin" in line for line in joins)
    assert not [line for line in joins if "BroadcastHashJoin [" in line and "BroadcastHashJoin [node" not in line]  # nodes: only linked ones


def test_near_duplicates_take_an_empty_table(spark, empty):
    assert simhash.near_duplicates(spark, empty).count() == 0


def test_shards_are_balanced_and_numbered_without_gaps(spark, docs):
    sized = docs.withColumn("size", F.lit(10) + F.col("doc_id") % 5)
    loads = sharding.slot_bytes(sized, "doc_id", "size")
    first = sharding.rebalance(loads, 4)
    placed = sharding.number_within_shard(sharding.assign(sized, first, "doc_id"), "doc_id").collect()
    assert len(placed) == docs.count()
    by_shard = defaultdict(list)
    for r in placed:
        by_shard[r["shard"]].append(r)
    assert set(by_shard) == {0, 1, 2, 3}
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in by_shard.values())
    totals = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert max(totals) - min(totals) <= 30


def test_rebalancing_moves_few_bytes_and_keeps_versions(spark, scratch):
    loads = spark.range(sharding.SLOTS).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 7 + 1).alias("bytes"))
    store = f"{scratch}/slot-map"
    old = sharding.write_map(sharding.rebalance(loads, 4), store, 1)
    new = sharding.write_map(sharding.rebalance(loads, 5, old), store, 2)
    moves = old.alias("a").join(new.alias("b"), "virtual_slot").join(loads, "virtual_slot").select(F.col("a.shard"), F.col("b.shard"), "bytes").collect()
    assert len(moves) == sharding.SLOTS
    assert sum(size for a, b, size in moves if a != b) < 0.21 * sum(size for *_, size in moves)
    totals = [r[0] for r in new.join(loads, "virtual_slot").groupBy("shard").agg(F.sum("bytes")).select("sum(bytes)").collect()]
    assert len(totals) == 5 and max(totals) - min(totals) <= 7
    with pytest.raises(Exception):
        sharding.write_map(new, store, 2)


def test_license_notices_are_found_in_long_texts(spark, rows):
    long = max((r[1] for r in rows if r[1]), key=len)
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [notice, long + "\n" + notice + " " + long, long, None, "Released under the MIT license", "released under some other license here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["doc_id"], r["license"]) for r in licenses.scan(docs).collect()} == {(0, "GPL-3.0"), (1, "GPL-3.0"), (4, "MIT")}
    assert licenses.scan(docs.limit(0)).count() == 0


def test_license_notices_are_found_in_commented_code(spark):
    marks = ("# {}", " * {}", "// {}", "-- {}")
    texts = [(name, "\n".join(mark.format(line) for line in textwrap.wrap(text, 45, break_on_hyphens=False))) for name, text in licenses.NOTICES for mark in marks]
    docs = spark.createDataFrame([(n, t) for n, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = defaultdict(set)
    for r in licenses.scan(docs).collect():
        found[r["doc_id"]].add(r["license"])
    assert [(t, found[n]) for n, (name, t) in enumerate(texts) if found[n] != {name}] == []


@pytest.mark.parametrize("text, expected", [
    ("it under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of the License, or", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or", "LGPL-2.1"),
    ("GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\n Copyright", "AGPL-3.0"),
    ("made available under the terms of the Eclipse Public License v2.0 which", "EPL-2.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
    ("Text is available under CC BY 4.0.", "CC-BY-4.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
])
def test_common_licenses_are_told_apart_by_version(spark, text, expected):
    docs = spark.createDataFrame([(1, f"some words before it\n{text}\nand some after it")], "doc_id long, text string")
    assert [r["license"] for r in licenses.scan(docs).collect()] == [expected]


def test_backoff_probabilities_add_up_to_one(spark, docs):
    model = katz.train(spark, docs.where("doc_id % 3 > 0"), order=3)
    vocabulary = model.grams(1).select("g1").unionByName(spark.createDataFrame([(1,)], "g1 long"))
    tokens = katz.ngrams(docs.where("length(text) < 2000"), 3, ())
    contexts = tokens.select("c2", "c3", F.lit(0).alias("unused")).distinct().orderBy("c3").limit(12)
    last = katz.ngrams(docs, 3, ()).select("c2", "c3", "g1", "g2", "g3").distinct()
    # Every known word after a few contexts; words that never followed one have no stored n-gram.
    grid = contexts.join(vocabulary).join(last, ["c2", "c3", "g1"], "left")
    pairs = tokens.select("c2", "g1", F.col("g2").alias("seen")).distinct()
    grid = grid.join(pairs, ["c2", "g1"], "left").withColumn("g2", F.coalesce("g2", "seen")).drop("seen")
    trained = katz.ngrams(docs, 3, ()).select("c2", "g1", F.col("g2").alias("any2")).distinct()
    grid = grid.join(trained, ["c2", "g1"], "left").withColumn("g2", F.coalesce("g2", "any2")).drop("any2")
    sums = model.log_probability(grid, 3).groupBy("c3").agg(F.sum(F.pow(F.lit(10.0), "log_p")).alias("total")).collect()
    assert sums and all(abs(r["total"] - 1) < 1e-6 for r in sums)


def test_scores_count_tokens_and_beat_unigrams_on_unseen_text(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    train, held = docs.where("doc_id % 5 > 0"), docs.where("doc_id % 5 = 0")
    model = katz.train(spark, train)
    counts = Counter(w for (_, t) in train.collect() for w in [*words(lower(t)), "\n"])
    total, types = sum(counts.values()), len(counts)
    assert (model.tokens, model.types) == (total, types)
    got = katz.score(held, model).collect()
    texts = dict(held.collect())
    for r in got:
        w = [*words(lower(texts[r["doc_id"]])), "\n"]
        assert (r["n_tokens"], r["n_known"]) == (len(w), sum(x in counts for x in w))
        assert math.isclose(r["base_score"], sum(math.log10((counts[x] + 1) / (total + types + 1)) for x in w), rel_tol=1e-9)
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)


def test_word_pairs_seen_once_are_scored_by_their_own_count(spark):
    texts = ["a b c", "a b d", "a c"]
    model = katz.train(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    pairs = Counter(p for t in texts for p in zip(["\n", *t.split()], [*t.split(), "\n"]))
    assert sorted(r["n2"] for r in model.grams(2).collect()) == sorted(pairs.values())
    seen = spark.createDataFrame([(0, "a c")], "doc_id long, text string")
    got = {r["g1"]: r["log_p"] for r in model.log_probability(katz.ngrams(seen), 2).select("g1", "log_p").collect()}
    once = spark.range(1).select(F.xxhash64(F.lit("c"))).first()[0]
    assert math.isclose(got[once], math.log10(0.5 / 4))  # half of one count, of three after "a" and one spare


def test_word_pairs_travel_in_blocks_and_score_as_single_rows_do(spark, docs, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK", 10_000)  # several ranges of hashes
    parts = katz.pack(spark, docs, F.col("doc_id") % 3 == 0)
    assert katz._sent(parts, "g2", 1).count() == parts.count() < 40
    model = katz.train(spark, parts.where("not part"), order=3)
    rows = model.log_probability(katz.ngrams(docs, 3), 3).groupBy("doc_id").agg(F.sum("log_p"), F.count("n1")).collect()
    got = {r["doc_id"]: (r["score"], r["n_known"]) for r in katz.score(parts, model).collect()}
    assert len(got) == len(rows)
    assert all(math.isclose(got[i][0], log_p, rel_tol=1e-9) and got[i][1] == known for i, log_p, known in rows)


def test_scoring_takes_empty_tables_and_texts(spark, empty, docs):
    model = katz.train(spark, empty)
    assert katz.score(empty, model).count() == 0
    assert {r["n_tokens"] for r in katz.score(docs.where("text is null or text = ''"), model).collect()} == {1}
