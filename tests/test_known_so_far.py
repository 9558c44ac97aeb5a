"""Sums of earlier rows and values over time, with buckets small enough to be crossed often."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from clickweave.operators.ip import session_risk_facts
from clickweave.operators.ordering import sums_before
from clickweave.operators.state import value_periods

START = datetime(2026, 3, 1)


def test_sums_count_only_earlier_rows(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaab"), START + timedelta(minutes=rng.randrange(200)), rng.randrange(3)) for _ in range(300)]
    got = sums_before(spark.createDataFrame(rows, "k string, ts timestamp, n long"), ["k"], "ts", ["n"], bucket_seconds=600).collect()
    assert len(got) == len({(k, ts) for k, ts, _ in rows})
    for r in got:
        assert r["n"] == sum(n for k, ts, n in rows if k == r["k"] and ts < r["ts"])
        assert r["n_ever"] == sum(n for k, _, n in rows if k == r["k"])


def test_equal_starts_and_reports_at_the_start_are_not_known_before(spark):
    at = lambda hour: START + timedelta(hours=hour)
    sessions = spark.createDataFrame([
        ("a", at(1), "10.0.0.1", "d1", "g1"), ("b", at(1), "10.0.0.1", "d2", "g2"), ("c", at(40), "10.0.0.1", "d1", None),
        ("d", at(50), "10.0.0.1", "d1", "g1"), ("e", at(60), "not an address", "d1", "g3"), (None, at(0), "10.0.0.1", "d9", "g9"),
    ], "session_id string, start_ts timestamp, ip string, device_id string, guid string")
    incidents = spark.createDataFrame([(" 10.0.0.1 ", at(40)), ("10.0.0.1", at(2)), (None, at(0))], "ip string, reported_at timestamp")
    got = {r[0]: tuple(r[2:]) for r in session_risk_facts(sessions, incidents).collect()}
    assert got == {
        "a": (0, 0, 0, 0, True), "b": (0, 0, 0, 0, True), "c": (2, 2, 1, 1, True), "d": (3, 2, 2, 1, False),
        "e": (None, None, None, 1, None),
    }


def test_periods_begin_where_a_value_changes(spark):
    rng = random.Random(6)
    cells = {(rng.choice("xxy"), rng.randrange(400), rng.choice("fg")): rng.choice("12") for _ in range(300)}
    table = spark.createDataFrame([(k, t, q, v) for (k, t, q), v in cells.items()], "row_key string, cell_ts long, qualifier string, value string")
    want, last = [], {}
    for key, ts in sorted({(k, t) for k, t, _ in cells}):
        before = last.get(key, (None, None))
        now = tuple(cells.get((key, ts, q), old) for q, old in zip("fg", before))
        if now != before:
            if want and want[-1][0] == key:
                want[-1][2] = ts
            want.append([key, ts, None, *now])
        last[key] = now
    assert sorted(list(r) for r in value_periods(table, ["f", "g"], bucket_ms=20).collect()) == want
