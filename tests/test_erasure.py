"""After an erasure, nothing under the new snapshots names an erased customer, GUID or event."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clickweave.operators import privacy
from clickweave.plans.identity import erase_subjects
from clickweave.sources import read_table


def test_no_trace_is_left_in_any_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="erasure-") + "/clean"
    erase_subjects(spark, sf0001, out)
    requests = {r["customer_id"] for r in read_table(spark, sf0001, "erasure_requests").collect()}
    maps = [read_table(spark, sf0001, name) for name in ("guid_customers", "guid_customer_updates")]
    guids = {r["guid"] for m in maps for r in m.collect() if r["customer_id"] in requests}
    assert requests and guids
    names = sorted(os.listdir(out))
    assert {"rejects", "triples", "field_state", "web_messages", "event_files"} <= set(names)
    log = read_table(spark, sf0001, "click_log")
    gone = log.where(F.col("guid").isin(guids) | F.col("user_id").isin([str(c) for c in requests]))
    events = {r["event_id"] for r in gone.select("event_id").collect()}
    traces = "|".join([*guids, *(rf'"user_?[iI]d" ?: ?"?{c}"' for c in requests)])
    assert gone.count() > 0
    for name in names:
        if name == "applied":
            continue
        table = spark.read.parquet(f"{out}/{name}")
        rows = table.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
        text = F.replace("row", F.lit('\\"'), F.lit('"'))
        assert rows.where(text.rlike(traces)).count() == 0, name
        if name != "click_log":  # a copy of a click under no person stays in the log
            assert rows.where(text.rlike("|".join(events))).count() == 0, name


def test_a_row_counts_once_for_each_customer_it_is_about(spark):
    # Made-up rows: customer 7 has two GUIDs and shares one of them with customer 8; 9 did not ask.
    maps = spark.createDataFrame([("g1", 7), ("g2", 7), ("g2", 8), ("g3", 9)], "guid string, customer_id long")
    names = privacy.erased_names([maps, maps], spark.createDataFrame([(7,), (7,), (8,)], "customer_id long"))
    rows = [("7", "g1"), (" 7 ", None), ("9", "g2"), ("9", "g3"), ("7.0", None), (None, None), ("8", "g1"), ("8", "g1"), ("x", "7")]
    table = spark.createDataFrame(rows, "user string, guid string")
    got = privacy.rows_about(table, names, [F.col("user")], [F.col("guid")])
    assert {r["customer_id"]: r["row_count"] for r in got.collect()} == {7: 5, 8: 3}


def test_message_text_is_parsed_once(spark):
    topic = spark.createDataFrame([("g1", '{"user_id": "7", "guid": "g2"}'), ("g2", "[1]")], "msg_key string, msg_value string")
    names = spark.createDataFrame([(7, "id 7"), (7, "guid g2")], "customer_id long, name string")
    parsed, ids, guids = privacy.with_message_names(topic)
    found = privacy.rows_about(parsed, names, ids, [F.col("msg_key"), *guids])
    assert [tuple(r) for r in found.collect()] == [(7, 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
