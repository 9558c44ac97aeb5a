"""Filter audit, shingle overlaps and phrases against plain Python versions on small, odd rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickweave.llm import filter_audit, minhash, phrases
from tests.llm.rows import SCHEMA, documents, sentence


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented documents, with near copies in chains, rows without an id or a source, and a repeated row."""
    rng = random.Random(11)
    made = documents()
    text = sentence(rng, 200).split()
    for n in range(12):  # each one differs from the one before in one more word
        text[rng.randrange(200)] = f"word{n}"
        made.append((2000 - n, " ".join(text), "en", "chain", 0, None, "line", "word"))
    made += [made[12], (None, made[12][1], None, None, None, None, None, None), (None, "alone and without an id", "de", None, None, None, None, None)]
    made += [(3000 + n, "The Cat sat. on the mat, the cat sat\x0bon  the\tmat!", None if n % 2 else "en", "src1", 0, None, "", "") for n in range(70)]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


LABELS = "doc_id long, quality int, toxic int"


def test_every_order_of_the_filters_removes_what_a_replay_removes(spark, docs, rows):
    labels = [(row[0], n % 2, int(n % 5 == 0)) for n, row in enumerate(rows) if row[0] is not None and n % 3] + [(3001, None, 1), (3001, 1, 0)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    rank = lambda doc_id: (doc_id is None, doc_id or 0)
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", (True, 0)), rank(doc_id))
    parts = defaultdict(list)
    for doc_id, text, _, source, *_ in rows:
        w, body = words(text), text or ""
        failed = (
            len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", body)) > 5 * len(body),
            bool(re.search(r"[#$%&*|]", body)), first[body] < rank(doc_id),
        )
        parts[source or ""].append(({f for f, bad in zip("ABCDE", failed) if bad}, doc_id in good, doc_id in toxic))
    want, credit = {}, Counter()
    for part, held in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = held
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                credit[part, f] += len(gone)
                want[part, order, step] = (
                    len(left), len(gone), sum(f in d[0] for d in held) - len(gone), sum(d[0] == {f} for d in held),
                    sum(d[1] for d in gone), sum(d[2] for d in gone),
                )
    got = filter_audit.audit(spark, docs, spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == len(want)
    for part, order, step, *numbers, shapley in got:
        assert (*numbers, shapley) == (*want[part, order, step], credit[part, order[step - 1]])


def test_removal_ranges_cover_every_order_once():
    steps = Counter()
    for mask, _, first, end in filter_audit.removal_ranges():
        steps.update((mask, number) for number in range(first, end))
    assert steps == {(mask, number): 1 for mask in range(1, 32) for number in range(120)}


def test_overlapping_documents_form_the_groups_of_a_full_comparison(spark, docs, rows):
    sets = []
    for _, text, *_ in rows:
        w = words(lower(text))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    names = defaultdict(list)
    for g, (doc_id, *_) in zip(group, rows):
        names[g] += [doc_id] if doc_id is not None else []
    want = Counter()
    for g, s, (doc_id, *_) in zip(group, sets, rows):
        name = min(names[g], default=None)
        want[doc_id, len(s), name, doc_id == name] += 1
    got = Counter(map(tuple, minhash.near_duplicates(spark, docs).collect()))
    assert got == want
    assert sum(not r[3] for r in want.elements()) > 80


def test_copies_edited_in_places_of_their_own_form_no_pairs(spark):
    # Node 0 is the original; 1 to 21 changed ten of its hundred shingles to new ones of their own; 22 is 21 but for one.
    sets = {0: list(range(100))}
    for node in range(1, 22):
        at = node % 10 * 10
        sets[node] = [s + 1000 * node if at <= s < at + 10 else s for s in range(100)]
    sets[22] = [*sets[21][:-1], 99_999]
    sets = spark.createDataFrame(list(sets.items()), "node long, shingles array<long>")
    common = F.when(F.col("node") == 0, 100).when(F.col("node") == 22, 89).otherwise(90).cast("long")
    buckets = sets.select("node", F.lit(0).alias("hub"), F.lit(7).alias("key"), F.lit(100).alias("n"), F.col("node").alias("label"), common.alias("common"))
    found = minhash.possible_pairs(buckets, minhash.beyond_hubs(buckets, sets), 85)
    assert [tuple(r) for r in found.collect()] == [(22, 21)]


def test_the_hub_of_a_bucket_meets_most_others(spark):
    buckets = spark.createDataFrame([(1, 7), (5, 7), (5, 8), (9, 8), (5, 9), (2, 9), (3, 6)], "node long, key long")
    hubs = minhash.with_hubs(minhash.shared_buckets(buckets)).select("key", "hub").distinct().collect()
    assert {tuple(r) for r in hubs} == {(7, 5), (8, 5), (9, 5)}


def test_empty_bins_borrow_so_that_short_documents_still_agree():
    a, b = "one two three four five six seven", "ONE two\tthree four  five six seven"
    row, code = minhash.shingle_sets([a.encode(), b.encode(), b"one two"])
    assert Counter(row.tolist()) == {0: 3, 1: 3, 2: 1}
    found = minhash.signatures(row, code, 3)
    assert (found[0] == found[1]).all() and (found[2] == code[-1]).all()


def collocations(rows, longest=4, least=30, top=2000):
    f, total, ranked = Counter(), Counter(), defaultdict(list)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            f.update((lang or "und", " ".join(w[i:i + n])) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    frequent = [(lang, p.split(" "), a) for (lang, p), a in f.items() if " " in p and a >= least]
    for lang, w, a in frequent:
        inside = lambda other: any(other[i:i + len(w)] == w for i in range(len(other) - len(w) + 1))
        if not any(o == lang and len(x) > len(w) and inside(x) and 100 * b >= 80 * a for o, x, b in frequent):
            halves = [(f[lang, " ".join(w[:k])], f[lang, " ".join(w[k:])]) for k in range(1, len(w))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(halves))
            ranked[lang].append((-score, -a, " ".join(w).encode(), *halves[k]))
    return {
        (lang, n, p.decode(), -a, left, right, total[lang], -score)
        for lang, found in ranked.items() for n, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)
    }


@pytest.mark.parametrize("bits", [64, 6])
def test_phrases_match_a_full_count_even_when_fingerprints_collide(spark, docs, rows, bits):
    found = phrases.frequent_runs(spark, docs, bits=bits)
    got = phrases.collocations(found)
    assert {t for _, t in got.dtypes} == {"string", "bigint"}
    want = collocations(rows)
    assert set(map(tuple, got.collect())) == want and len(want) > 5
    assert len(phrases.collocations(found, top=2).where("lang = 'en'").collect()) == 2


def test_empty_tables_give_no_rows(spark, empty):
    assert filter_audit.audit(spark, empty, spark.createDataFrame([], LABELS)).collect() == []
    assert minhash.near_duplicates(spark, empty).collect() == []
    assert phrases.collocations(phrases.frequent_runs(spark, empty)).collect() == []
