"""Publishing round trips, and the offer-gaming flags against a direct computation."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from clickweave.operators.audience import offer_gaming_suspects, rapid_sessions
from clickweave.operators.sessions import session_summary
from clickweave.plans import records
from clickweave.sources import read_table

DAY = dt.date(2026, 3, 15)


def row_as_json_dict(row) -> dict:
    out = {}
    for k, v in row.asDict().items():
        if v is None:
            continue
        if isinstance(v, dt.datetime):
            v = v.replace(tzinfo=dt.timezone.utc)
        out[k] = v
    return out


def parsed_value(text: str) -> dict:
    obj = json.loads(text)
    for k, v in obj.items():
        if k.endswith("_ts"):
            obj[k] = dt.datetime.fromisoformat(v)
        elif k == "partition_date":
            obj[k] = dt.date.fromisoformat(v)
    return obj


def as_key(d: dict):
    return tuple(sorted((k, str(v)) for k, v in d.items()))


def test_publish_keyed_round_trip_and_counts(spark, sf001):
    out, counts = records.publish_day(spark, sf001, DAY, True, tempfile.mkdtemp(prefix="keyed-") + "/t")
    day_rows = read_table(spark, sf001, "click_log").where(F.col("partition_date") == F.lit(DAY)).collect()
    keyed = [r for r in day_rows if r.guid is not None]
    published = out.collect()
    assert len(published) == len(keyed)
    assert Counter(as_key(parsed_value(r.value)) for r in published) == Counter(
        as_key(row_as_json_dict(r)) for r in keyed)
    assert all(r.key == json.loads(r.value)["guid"] for r in published)
    assert counts == {"rows_read": len(day_rows), "rows_keyed": len(keyed)}


def test_publish_random_keys_are_fresh_and_rows_whole(spark, sf001):
    out = records.publish_day_random_keys(spark, sf001, DAY, tempfile.mkdtemp(prefix="random-") + "/t")
    day_rows = read_table(spark, sf001, "click_log").where(F.col("partition_date") == F.lit(DAY)).collect()
    published = out.collect()
    keys = [r.key for r in published]
    assert len(keys) == len(set(keys)) == len(day_rows)
    assert all(len(k) == 36 and k == k.lower() for k in keys)
    assert Counter(as_key(parsed_value(r.value)) for r in published) == Counter(
        as_key(row_as_json_dict(r)) for r in day_rows)


def test_empty_day_publishes_nothing(spark, sf001):
    out = records.publish_day_keyed(spark, sf001, "1999-01-01", tempfile.mkdtemp(prefix="empty-") + "/t")
    assert out.count() == 0


def test_offer_gaming_flags_follow_their_definition(spark):
    t0 = dt.datetime(2026, 3, 1, 8, 0, tzinfo=dt.timezone.utc)
    rows = []

    def click(eid, session, guid, device, minutes, name):
        rows.append((eid, session, guid, device, t0 + dt.timedelta(minutes=minutes), name))

    # Made-up device "kiosk": two GUIDs both apply, the second session right after the first.
    click("a1", "s1", "g1", "kiosk", 0, "landing")
    click("a2", "s1", "g1", "kiosk", 5, "apply_submit")
    click("a3", "s2", "g2", "kiosk", 30, "landing")
    click("a4", "s2", "g2", "kiosk", 35, "apply_submit")
    # Device "home": two GUIDs, only one applies.
    click("b1", "s3", "g3", "home", 0, "apply_submit")
    click("b2", "s4", "g4", "home", 20, "landing")
    # Device "slow": two GUIDs both apply, but days apart.
    click("c1", "s5", "g5", "slow", 0, "apply_submit")
    click("c2", "s6", "g6", "slow", 60 * 48, "apply_submit")
    df = spark.createDataFrame(
        rows, "event_id string, session_id string, guid string, device_id string, event_ts timestamp, click_name string"
    ).withColumns({c: F.lit(None).cast("string") for c in ("event_type", "ip", "country", "region", "city")})
    sessions = session_summary(df)
    assert {r.session_id for r in rapid_sessions(sessions).collect()} == {"s2", "s4"}
    got = {r.device_id: (r.guids, r.applying_guids, r.rapid_switches) for r in offer_gaming_suspects(df, sessions).collect()}
    assert got == {"kiosk": (2, 2, 1)}


def test_written_session_table_feeds_the_operators(spark, sf001):
    from clickweave.operators.audience import compatibility_stats
    from clickweave.plans import audience, sessions as session_jobs

    def rows(df):
        return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    table = session_jobs.write_sessions(spark, sf001, tempfile.mkdtemp(prefix="sessions-") + "/t")
    assert rows(compatibility_stats(table.drop("start_day"))) == rows(audience.compatibility_stats(spark, sf001))
