"""Identity resolution, customer timelines, consent, masking and erasure jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions import non_empty, utc_day
from clickweave.operators import identity as ops
from clickweave.operators import privacy, triples
from clickweave.operators.clicks import earliest_load
from clickweave.operators.messages import CLICK_COLUMNS, parse_click_messages as parse_messages
from clickweave.operators.records import distinct_records, json_to_cells, with_reject_reason
from clickweave.operators.state import upsert_fields
from clickweave.plans.common import clicks
from clickweave.sources import json_files, new_work_dir, read_table

RESOLVE_INPUT = ("guid", "event_ts", "session_id", "click_name")


def resolved_clicks(spark: SparkSession, base_dir: str, columns: Sequence[str] = RESOLVE_INPUT) -> DataFrame:
    """Clicks with ``customer_id`` and ``reason`` against the current identity map."""
    return ops.resolve(
        clicks(spark, base_dir, list(columns)),
        read_table(spark, base_dir, "guid_customers"),
        read_table(spark, base_dir, "customer_accounts"),
    )


def resolve_clicks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attach customers to clicks; write resolved events to the customer event store and
    unresolved ones, with their reason, to a separate table."""
    out_dir = out_dir or new_work_dir(spark, "resolve")
    resolved = resolved_clicks(spark, base_dir)
    resolved.write.partitionBy("reason").parquet(f"{out_dir}/all")
    stored = spark.read.schema(resolved.schema).parquet(f"{out_dir}/all")
    ops.cluster_timeline(ops.customer_timeline(stored)).write.parquet(f"{out_dir}/customer_events")
    stored.where(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/unresolved")
    return stored.select("event_id", "guid", "customer_id", "reason")


def timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.customer_timeline(resolved_clicks(spark, base_dir))


def customer_timeline(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each customer's resolved events newest first, stored clustered by customer and
    sorted by reverse time, then event id."""
    out_dir = out_dir or new_work_dir(spark, "timeline")
    ops.cluster_timeline(timeline(spark, base_dir)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def recent_events(spark: SparkSession, base_dir: str, n: int = 10, per_guid: bool = False) -> DataFrame:
    """The newest ``n`` events of each customer (or customer and GUID)."""
    return ops.recent_events(timeline(spark, base_dir), n, per_guid)


def events_by_guid(spark: SparkSession, base_dir: str, guids: Sequence[str] | None = None) -> DataFrame:
    """Each requested GUID's events within its customer's timeline."""
    identity = read_table(spark, base_dir, "guid_customers")
    wanted = identity.select("guid") if guids is None else spark.createDataFrame(
        [(g,) for g in guids], "guid string"
    )
    return ops.events_by_guid(timeline(spark, base_dir), identity, wanted)


def refresh_identity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the update batch into the identity map and write it as a new snapshot."""
    out_dir = out_dir or new_work_dir(spark, "identity")
    merged = ops.refresh_identity(
        read_table(spark, base_dir, "guid_customers"),
        read_table(spark, base_dir, "guid_customer_updates"),
    )
    merged.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def reprocess_unresolved(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve the unmapped and invalid events again against the refreshed map; move the
    ones that now resolve to the customer event store and rewrite the unresolved table."""
    out_dir = out_dir or new_work_dir(spark, "reprocess")
    refreshed = refresh_identity(spark, base_dir, f"{out_dir}/identity")
    unresolved = resolved_clicks(spark, base_dir).where(F.col("reason").isNotNull())
    retry = F.col("reason").isin(ops.UNMAPPED, ops.INVALID)
    before = unresolved.where(retry)
    again = ops.resolve(
        before.select("event_id", "guid", "event_ts", "session_id", "click_name",
                      F.col("reason").alias("old_reason")),
        refreshed,
        read_table(spark, base_dir, "customer_accounts"),
    )
    again.write.parquet(f"{out_dir}/reprocessed")
    stored = spark.read.parquet(f"{out_dir}/reprocessed")
    ops.customer_timeline(stored).write.parquet(f"{out_dir}/customer_events_added")
    still = stored.where(F.col("reason").isNotNull()).drop("old_reason")
    still.unionByName(unresolved.where(~retry).select(*still.columns)).write.parquet(f"{out_dir}/unresolved")
    return stored.select("event_id", "guid", "old_reason", "customer_id", "reason")


def unresolved_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unresolved events per UTC day and reason, with the distinct GUIDs among them."""
    rows = resolved_clicks(spark, base_dir).where(F.col("reason").isNotNull())
    return rows.groupBy(utc_day("event_ts").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(non_empty("guid")).alias("guids"),
    )


def unresolved_share_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unresolved events per day and reason, and what each day's refresh of the identity map did to the
    backlog of all clicks so far."""
    days = clicks(spark, base_dir, ["guid", "event_ts"]).groupBy(non_empty("guid").alias("guid"), utc_day("event_ts").alias("day"))
    updates = read_table(spark, base_dir, "guid_customer_updates")
    periods = ops.mapping_periods(read_table(spark, base_dir, "guid_customers"), updates)
    return ops.unresolved_trend(
        days.agg(F.count(F.lit(1)).alias("clicks")), periods, read_table(spark, base_dir, "customer_accounts"), updates
    )


def consent_filter(
    spark: SparkSession, base_dir: str, accepted: Sequence[str] = privacy.DEFAULT_ACCEPTED,
    out_dir: str | None = None,
) -> DataFrame:
    """Clicks of users whose latest consent is accepted, published for downstream use."""
    out_dir = out_dir or new_work_dir(spark, "consented_clicks")
    kept = privacy.consent_filter(clicks(spark, base_dir, ["guid", "event_ts", "consent"]), accepted)
    kept.select("event_id", "guid", "event_ts", "consent").write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def mask_ips(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the click table with addresses masked, in place of the raw one for readers."""
    out_dir = out_dir or new_work_dir(spark, "masked_clicks")
    log = read_table(spark, base_dir, "click_log")
    masked = privacy.mask_ips(log)
    masked.write.partitionBy("partition_date").parquet(out_dir)
    columns = ["ip_masked" if c == "ip" else c for c in log.columns]
    return spark.read.schema(masked.schema).parquet(out_dir).select(*columns)


def publish_compliant_clicks(
    spark: SparkSession, base_dir: str, accepted: Sequence[str] = privacy.DEFAULT_ACCEPTED, out_dir: str | None = None
) -> DataFrame:
    """Publish one click table that is safe to share, by load day: consenting users only, without customers
    who asked to be erased, and with masked addresses. Consent is judged on all clicks, before any go."""
    out_dir = out_dir or new_work_dir(spark, "compliant_clicks")
    requests = read_table(spark, base_dir, "erasure_requests")
    maps = [read_table(spark, base_dir, name) for name in ("guid_customers", "guid_customer_updates")]
    log = read_table(spark, base_dir, "click_log")
    consented = privacy.consent_filter(earliest_load(log), accepted)
    kept = privacy.mask_ips(privacy.erase_subjects(consented, requests, privacy.erased_guids(maps, requests)))
    kept.write.partitionBy("partition_date").parquet(out_dir)
    return spark.read.schema(kept.schema).parquet(out_dir).select(*["ip_masked" if c == "ip" else c for c in log.columns])


def erase_subjects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove everything about customers who asked to be erased, and record which requests were applied.

    Every table is written as a new snapshot under ``out_dir``, by its own name: the click table, both
    identity tables, both message topics, the wide-column store and the exported event documents. What
    other jobs made of them (rejected messages, the state per message key and the event graph) is made
    again from the cleaned tables, so that nothing of an older state is carried over. Delete the old
    snapshots once readers have switched.
    """
    out_dir = out_dir or new_work_dir(spark, "erasure")
    requests = read_table(spark, base_dir, "erasure_requests")
    maps = {name: read_table(spark, base_dir, name) for name in ("guid_customers", "guid_customer_updates")}
    guids = privacy.erased_guids(list(maps.values()), requests)

    def replace(name: str, kept: DataFrame) -> DataFrame:
        kept.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    log = read_table(spark, base_dir, "click_log")
    clean_log = replace("click_log", privacy.erase_subjects(log, requests, guids))
    for name, table in maps.items():
        replace(name, privacy.erase_subjects(table, requests, guids, "guid", "customer_id"))

    topics = {name: privacy.with_subject(read_table(spark, base_dir, name)) for name in ("event_messages", "web_messages")}
    named = log.select(F.col("event_id").alias("_event"), F.col("guid").alias("_guid"), F.col("user_id").alias("_customer"), F.col("guid").alias("msg_key"))
    erased = privacy.held_by_subjects(named, requests, guids).select(F.col("_event").alias("event_id"))
    for table in topics.values():
        erased = erased.unionByName(privacy.held_by_subjects(table, requests, guids).select(F.col("_event").alias("event_id")))
    erased = erased.distinct().persist()
    for name, table in topics.items():
        kept = privacy.erase_messages(table, requests, guids, erased)
        topics[name] = replace(name, kept)
    documents = read_table(spark, base_dir, "event_files")
    same = F.get_json_object("body", "$.id") == F.col("event_id")
    documents = replace("event_files", documents.join(erased, same, "left_anti"))
    erased.unpersist()

    cells = read_table(spark, base_dir, "store_cells").withColumn(
        "_customer", F.when(F.col("table_name") == "click_history", F.col("row_key")))
    replace("store_cells", privacy.erase_subjects(cells, requests, guids, "row_key", "_customer").drop("_customer"))

    messages = with_reject_reason(distinct_records(topics["event_messages"]))
    messages.where(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/rejects")
    upsert_fields(json_to_cells(messages.where(F.col("reason").isNull()))).write.parquet(f"{out_dir}/field_state")
    triples.documents_to_triples(triples.parse_documents(json_files(documents))).write.parquet(f"{out_dir}/triples")
    requests.withColumn("applied_at", F.current_timestamp()).write.parquet(f"{out_dir}/applied")
    return clean_log.select("event_id", "load_ts", "guid", "user_id")


def locate_subject_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where data about customers who asked to be erased still stands: rows per customer and table. Run it
    before an erasure to plan it, and on the rewritten tables to prove it complete."""
    read = {name: read_table(spark, base_dir, name) for name in (
        "guid_customers", "guid_customer_updates", "customer_accounts", "fraud_incidents", "click_log", "store_cells",
        "event_messages", "web_messages")}
    maps = [read["guid_customers"], read["guid_customer_updates"]]
    names = privacy.erased_names(maps, read_table(spark, base_dir, "erasure_requests"))
    customer, guid = F.col("customer_id"), F.col("guid")
    stored = lambda table: F.when(F.col("table_name") == table, F.col("row_key"))

    def in_messages(name: str) -> tuple[list[Column], list[Column]]:
        read[name], ids, guids = privacy.with_message_names(read[name])
        return ids, [F.col("msg_key"), *guids]

    places = {
        "guid_customers": ([customer], [guid]), "guid_customer_updates": ([customer], [guid]),
        "customer_accounts": ([customer], []), "fraud_incidents": ([customer], []),
        "click_log": ([F.col("user_id")], [guid]),
        "store_cells": ([stored("click_history")], [stored("device_state")]),
        "event_messages": in_messages("event_messages"), "web_messages": in_messages("web_messages"),
    }
    found = [privacy.rows_about(read[name], names, *at).withColumn("table_name", F.lit(name)) for name, at in places.items()]
    return reduce(DataFrame.unionByName, found).select("customer_id", "table_name", "row_count")


def parse_click_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten event envelopes into typed clicks; write the rejected records with reason."""
    out_dir = out_dir or new_work_dir(spark, "parsed_messages")
    parsed = parse_messages(distinct_records(read_table(spark, base_dir, "event_messages")))
    parsed.write.partitionBy("reason").parquet(out_dir)
    stored = spark.read.schema(parsed.schema).parquet(out_dir)
    return stored.where(F.col("reason").isNull()).select(*CLICK_COLUMNS)
