"""The identity map over time, and the backlog of unresolved clicks before and after each refresh."""

from __future__ import annotations

import datetime as dt

from clickweave.operators import identity
from clickweave.plans.identity import unresolved_share_trend

DAY = dt.date(2026, 3, 1)
LINK = "guid string, customer_id long, updated_at timestamp"


def at(day, hour=12):
    return dt.datetime(2026, 3, day, hour)


def test_periods_follow_the_refreshes(spark):
    current = spark.createDataFrame([("a", 1, at(5)), ("b", 2, at(1))], LINK)
    updates = spark.createDataFrame([("a", 7, at(3)), ("a", 8, at(6)), ("a", 9, at(6)), ("a", 9, at(6)), ("c", 4, at(2))], LINK)
    periods = identity.mapping_periods(current, updates)
    held = {(r["guid"], r["customer_id"], r["since"].day, r["until"].day) for r in periods.where("guid != 'b'").collect()}
    # The update of day 3 is older than the current entry of 'a', so the customer stays the same.
    assert held == {("a", 1, 1, 3), ("a", 1, 3, 6), ("a", 9, 6, 31), ("c", 4, 2, 31)}


def test_backlogs_change_only_by_clicks_and_refreshes(spark, sf001):
    rows = unresolved_share_trend(spark, sf001).orderBy("day").collect()
    assert len(rows) == 3 * len({r["day"] for r in rows})
    last = dict.fromkeys(identity.REASONS, 0)
    for r in rows:
        assert r["backlog_before"] == last[r["reason"]] + r["events"]
        if r["reason"] == "null_guid" or not r["refreshed_guids"]:
            assert r["backlog_before"] == r["backlog_after"]
        last[r["reason"]] = r["backlog_after"]
    assert any(r["backlog_after"] < r["backlog_before"] for r in rows)


def test_days_without_clicks_and_repeated_updates(spark):
    counts = spark.createDataFrame([("a", DAY, 5), (None, DAY, 2), ("a", dt.date(2026, 3, 4), 1)], "guid string, day date, clicks long")
    updates = spark.createDataFrame([("a", 1, at(2)), ("a", 1, at(2)), ("a", 3, at(4))], LINK)
    accounts = spark.createDataFrame([(1,)], "customer_id long")
    periods = identity.mapping_periods(spark.createDataFrame([], LINK), updates)
    got = {(r["day"].day, r["reason"]): tuple(r)[2:] for r in identity.unresolved_trend(counts, periods, accounts, updates).collect()}
    assert got == {
        (1, "null_guid"): (2, 2 / 7, 0, 2, 2), (1, "unmapped"): (5, 5 / 7, 0, 5, 5), (1, "invalid"): (0, 0.0, 0, 0, 0),
        (2, "null_guid"): (0, None, 1, 2, 2), (2, "unmapped"): (0, None, 1, 5, 0), (2, "invalid"): (0, None, 1, 0, 0),
        (4, "null_guid"): (0, 0.0, 1, 2, 2), (4, "unmapped"): (0, 0.0, 1, 0, 0), (4, "invalid"): (0, 0.0, 1, 0, 6),
    }
