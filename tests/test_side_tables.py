"""Tables that jobs write beside their result, and topics in both layouts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickweave.operators.clicks import earliest_load
from clickweave.operators.records import is_json_object
from clickweave.plans import graph, identity, records, store


def test_hash_snapshot_keeps_every_stored_field(spark, sf001, scratch):
    target = os.path.join(scratch, "hash-snapshot")
    store.multi_level_hashes(spark, sf001, target)
    before, after = store.device_cells(spark, sf001), spark.read.parquet(target)
    extras = F.col("qualifier").startswith("extra_")
    assert after.where(extras).count() == before.where(extras).count() > 0
    assert after.where(F.col("qualifier") == "primary_hash").count() == before.select("row_key").distinct().count()


def test_reprocessing_carries_events_without_guid_over(spark, sf0001, scratch):
    out = os.path.join(scratch, "reprocessed")
    identity.reprocess_unresolved(spark, sf0001, out)
    left = spark.read.parquet(f"{out}/unresolved").groupBy("reason").count().collect()
    before = identity.unresolved_by_reason(spark, sf0001).groupBy("reason").agg(F.sum("events")).collect()
    assert dict(left)["null_guid"] == dict(before)["null_guid"] > 0


def test_erasure_reaches_messages_and_stored_rows(spark, sf001, scratch):
    out = os.path.join(scratch, "erased")
    identity.erase_subjects(spark, sf001, out)
    gone = {str(r[0]) for r in spark.read.parquet(f"{sf001}/erasure_requests.parquet").select("customer_id").collect()}
    ids = spark.read.parquet(f"{out}/event_messages").select(F.get_json_object("msg_value", "$.data.eventData.user.userId")).distinct()
    assert not gone & {r[0] for r in ids.collect()}
    rows = spark.read.parquet(f"{out}/store_cells").where("table_name = 'click_history'").select("row_key").distinct()
    assert not gone & {r[0] for r in rows.collect()}


@pytest.mark.parametrize("job", [
                                 records.ingest_latest_message])
def test_a_topic_stored_as_a_folder_gives_the_same_rows(spark, sf0001, scratch, job):
    base = os.path.join(scratch, f"folder-{job.__name__}")
    os.makedirs(base)
    for name in ("guid_customers", "customer_accounts", "threat_feed"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{base}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/event_messages.parquet").repartition(3, "topic_partition").write.parquet(f"{base}/event_messages.parquet")
    one, many = (sorted(map(str, job(spark, folder).collect())) for folder in (sf0001, base))
    assert one == many and one


def test_text_after_a_json_object_is_malformed(spark):
    good, bad = ['{}', ' {"a":1} ', '{"a":{"b":[1]}}'], ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}}', '{"a":1}]', "[]", "", None]
    frame = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in frame.select(is_json_object("t")).collect()] == [True] * len(good) + [False] * len(bad)


def test_every_job_picks_the_same_copy_of_an_event(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/click_log.parquet")
    whole = earliest_load(log)
    for columns in (["session_id"], ["ip", "event_ts"], ["city"], ["consent"]):
        assert earliest_load(log, columns).select("event_id", *columns).exceptAll(whole.select("event_id", *columns)).count() == 0


def test_shared_attributes_list_each_session_once_per_value(spark, sf0001):
    rows = graph.shared_attribute_sessions(spark, sf0001)
    counts = rows.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"), F.max("sessions").alias("sessions"))
    assert counts.count() > 0 and counts.where("n <> sessions or n < 2").count() == 0


def test_stored_rows_load_with_every_field(spark, sf0001):
    cells = store.device_cells(spark, sf0001).select("row_key", "family", "qualifier").distinct().count()
    assert store.load_stored_rows(spark, sf0001).agg(F.sum(F.size("fields"))).first()[0] == cells
