"""Application steps, exact medians and JSON field profiles against plain Python versions."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics

from clickweave.operators.fields import field_profile
from clickweave.operators.ordering import exact_median
from clickweave.operators.sessions import application_funnel
from clickweave.plans.records import delivery_audit, topic_field_profile
from clickweave.sources import read_table

START = dt.datetime(2026, 3, 1)


def test_exact_medians_of_odd_and_even_numbers(spark):
    rng = random.Random(5)
    values = {k: [rng.choice([0, 1, rng.randrange(3_000_000), rng.randrange(10**10)]) for _ in range(k)] for k in range(1, 30)}
    rows = spark.createDataFrame([(k, v) for k, held in values.items() for v in held], "k int, v long")
    got = {r["k"]: r["m"] for r in exact_median(rows, "k", "v", "m").collect()}
    assert got == {k: statistics.median(held) / 1e6 for k, held in values.items()}


def test_steps_must_follow_each_other_within_a_session(spark):
    rng = random.Random(6)
    steps = ("a", "b", "a")
    rows = [(rng.choice(["s1", "s2", "s3", "s4", "s5", None]), START + dt.timedelta(seconds=rng.randrange(300)), f"e{n}", rng.choice("abc")) for n in range(60)]
    reached, waits = [0] * 3, [[], [], []]
    for session in ("s1", "s2", "s3", "s4", "s5"):
        step, last = 0, None
        for _, ts, _, name in sorted((r for r in rows if r[0] == session), key=lambda r: r[1:3]):
            if step < 3 and name == steps[step]:
                reached[step] += 1
                waits[step] += [] if last is None else [(ts - last).total_seconds()]
                step, last = step + 1, ts
    clicks = spark.createDataFrame(rows, "session_id string, event_ts timestamp, event_id string, click_name string")
    got = application_funnel(clicks, steps).orderBy("step_no").collect()
    assert [r["sessions"] for r in got] == reached and [r["click_name"] for r in got] == list(steps)
    assert [r["median_wait_s"] for r in got] == [None] + [statistics.median(w) for w in waits[1:]]
    assert [r["lost"] for r in got] == [reached[0] - reached[1], reached[1] - reached[2], None]
    none = application_funnel(clicks, ("x", "a")).orderBy("step_no").collect()
    assert [tuple(r) for r in none] == [(1, "x", 0, None, 0, None), (2, "a", 0, None, None, None)]


def test_no_field_is_commoner_than_its_parent(spark, sf0001):
    found = {(r["topic"], r["path"]): r["records"] for r in topic_field_profile(spark, sf0001).collect()}
    assert len(found) > 50
    for (topic, path), records in found.items():
        parent = path.rpartition(".")[0]
        assert not parent or records <= found[topic, parent]


def test_the_audit_accounts_for_every_logged_event(spark, sf0001):
    days = delivery_audit(spark, sf0001).collect()
    logged = read_table(spark, sf0001, "click_log").select("event_id").distinct().count()
    assert sum(r["in_both"] + r["only_log"] for r in days) == logged
