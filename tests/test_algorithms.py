"""Custom Spark algorithms against brute-force Python versions on small generated inputs."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from clickweave.operators import graph
from clickweave.operators.ip import trailing_count
from clickweave.operators.ordering import running_count, with_previous
from clickweave.operators.sessions import gap_sessions

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def clicks_frame(spark, rows):
    return spark.createDataFrame(rows, "guid string, event_ts timestamp, event_id string, click_name string")


def random_clicks(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds about a third of the rows, as a shared kiosk would.
        guid = "hot" if rng.random() < 0.34 else rng.choice(["a", "b", "c", "", None])
        minutes = rng.choice([0, 1, 29, 30, 31, 59, 60, 61, 90, 600, 3000])
        ts = T0 + dt.timedelta(minutes=rng.randint(0, 20000) + minutes, microseconds=rng.choice([0, 1]))
        rows.append((guid, ts, f"e{i:04d}", rng.choice(["landing", "apply_submit", "search"])))
    # Ties on time within a key are broken by event id.
    rows.append(("hot", rows[0][1], "e9999", "landing"))
    return rows


def brute_gap_sessions(rows, gap_s=1800):
    out = {}
    by_key = {}
    for guid, ts, eid, name in rows:
        if guid:
            by_key.setdefault(guid, []).append((ts, eid, name))
    for guid, items in by_key.items():
        items.sort()
        n, prev = 0, None
        for ts, eid, name in items:
            if prev is None or (ts - prev).total_seconds() > gap_s:
                n += 1
                out[(guid, n)] = [ts, ts, 0, False]
            s = out[(guid, n)]
            s[1] = ts
            s[2] += 1
            s[3] = s[3] or name == "apply_submit"
            prev = ts
    return {k: tuple(v) for k, v in out.items()}


def test_gap_sessions_match_brute_force_with_a_hot_key(spark):
    for seed in (1, 2):
        rows = random_clicks(seed)
        for bucket in (600, 3600, 86400):
            got = {
                (r.guid, r.session_no): (r.start_ts, r.end_ts, r.clicks, r.converted)
                for r in gap_sessions(clicks_frame(spark, rows), 1800, bucket_seconds=bucket).collect()
            }
            want = {k: (v[0].replace(tzinfo=None), v[1].replace(tzinfo=None), v[2], v[3])
                    for k, v in brute_gap_sessions(rows).items()}
            assert got == want, f"seed {seed} bucket {bucket}"


def test_previous_row_and_running_count_across_buckets(spark):
    rows = random_clicks(3, 200)
    df = clicks_frame(spark, [r for r in rows if r[0]])
    prev = with_previous(df, "guid", "event_ts", "event_id", ["event_id"], bucket_seconds=3600)
    prev = running_count(prev.withColumn("flag", F.col("click_name") == "search"),
                         "guid", "event_ts", "event_id", "flag", "n_search")
    got = {r.event_id: (r.prev_event_id, r.n_search) for r in prev.collect()}
    by_key = {}
    for guid, ts, eid, name in rows:
        if guid:
            by_key.setdefault(guid, []).append((ts, eid, name))
    for items in by_key.values():
        items.sort()
        count = 0
        for i, (ts, eid, name) in enumerate(items):
            count += name == "search"
            assert got[eid] == (items[i - 1][1] if i else None, count)


def test_trailing_count_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        key = "gw" if rng.random() < 0.4 else rng.choice(["x", "y"])
        ts = T0 + dt.timedelta(seconds=rng.choice([0, 600, 1200]) + rng.randint(0, 5000))
        rows.append((key, f"s{i}", ts))
    df = spark.createDataFrame(rows, "ip string, session_id string, start_ts timestamp")
    got = {r.session_id: r.n for r in trailing_count(df, "ip", "start_ts", 600, "n").collect()}
    for key, sid, ts in rows:
        want = sum(1 for k, _, t in rows if k == key and ts - dt.timedelta(seconds=600) <= t <= ts)
        assert got[sid] == want


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_long_chain_and_hub(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    hub = [("hub", f"h{i:03d}") for i in range(200)]
    pairs = [("p1", "p2"), ("p3", "p3")]
    edges = chain + hub + pairs
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(spark, df).collect()}
    want = components(edges)
    assert got == {n: min(m for m in want if want[m] == want[n]) for n in want}


def test_similar_devices_matches_all_pairs(spark):
    rng = random.Random(11)
    fields = graph.SIMILARITY_FIELDS
    rows = []
    for i in range(60):
        rows.append((f"d{i:03d}", *[rng.choice(["a", "b", None]) for _ in fields]))
    df = spark.createDataFrame(rows, "device_id string, " + ", ".join(f"{f} string" for f in fields))
    got = {(r.device_a, r.device_b): r.shared for r in graph.similar_devices(df, 3).collect()}
    want = {}
    for x, y in itertools.combinations(sorted(rows), 2):
        shared = sum(1 for a, b in zip(x[1:], y[1:]) if a is not None and a == b)
        if shared >= 3:
            want[(x[0], y[0])] = shared
    assert got == want


def test_similar_devices_shuffles_no_pairs(spark):
    df = spark.createDataFrame([("d1", "a", "b", "c", "d", "e"), ("d2", "a", "b", "c", "d", "e")], "device_id string, " + ", ".join(f"{f} string" for f in graph.SIMILARITY_FIELDS))
    found = graph.similar_devices(df)
    assert [tuple(r) for r in found.collect()] == [("d1", "d2", 5)]
    above = found._jdf.queryExecution().sparkPlan().toString().split("Join")[0]
    assert "Aggregate" not in above


def test_session_links_cap_reports_common_values(spark):
    rows = [(f"s{i}", "dev", "", f"g{i % 2}") for i in range(5)] + [("s9", "solo", "1.2.3.4", "")]
    df = spark.createDataFrame(rows, "session_id string, device_id string, ip string, guid string")
    pairs, capped = graph.session_links(df, max_degree=3)
    assert {(r.attribute, r.value, r.sessions) for r in capped.collect()} == {("device", "dev", 5)}
    got = {(r.session_a, r.session_b, r.attribute) for r in pairs.collect()}
    assert got == {("s0", "s2", "guid"), ("s0", "s4", "guid"), ("s2", "s4", "guid"), ("s1", "s3", "guid")}
