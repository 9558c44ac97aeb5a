"""Publishing table rows as keyed records, and ingesting the topic into keyed state."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators import delivery, fields, state
from clickweave.operators import fingerprint as fp
from clickweave.operators.records import distinct_records, with_reject_reason
from clickweave.sources import (
    encode_keyed,
    encode_random_key,
    new_work_dir,
    publish_records,
    read_records,
    read_table,
    row_json,
    scan_partition,
    table_path,
)
from clickweave.sources.records import RECORD_SCHEMA
from clickweave.streaming.ingest import (
    compact,
    read_field_state,
    read_raw_state,
    stream_ingest_fields,
    stream_ingest_raw,
)

log = logging.getLogger(__name__)

DEFAULT_DAY = dt.date(2026, 3, 15)

# How much of a landed topic one micro-batch takes in.
BATCH_BYTES = str(32 << 30)

# Layout of click rows published to a folder: key, JSON value, and the publication order.
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField(
            "seq",
            T.StructType(
                [T.StructField("load_ts", T.TimestampType()), T.StructField("event_id", T.StringType())]
            ),
        ),
        T.StructField("partition_date", T.DateType()),
    ]
)


def publish_day(
    spark: SparkSession,
    base_dir: str,
    day: dt.date | str = DEFAULT_DAY,
    keyed: bool = True,
    out_dir: str | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Publish one load day of clicks and return the published records and the counts.

    Only the requested ``partition_date`` is read (the filter reaches the scan). With
    ``keyed`` each row with a GUID becomes a record keyed by it; otherwise every row gets a
    fresh random UUID key. The rows read (and, keyed, the rows with a GUID) are counted by
    an observation on the same pass that writes the records. Errors propagate.
    """
    day_rows = scan_partition(read_table(spark, base_dir, "click_log"), "partition_date", day)
    counts = Observation("publish_counts")
    aggs = [F.count(F.lit(1)).alias("rows_read")]
    if keyed:
        aggs.append(F.count("guid").alias("rows_keyed"))
    observed = day_rows.observe(counts, *aggs)
    out = encode_keyed(observed, "guid") if keyed else encode_random_key(observed)
    out_dir = out_dir or new_work_dir(spark, "publish_keyed" if keyed else "publish_random")
    publish_records(out, "parquet", out_dir)
    report = counts.get
    log.info("published %s of %s: %s", "keyed records" if keyed else "records", day, report)
    return spark.read.parquet(out_dir), report


def publish_day_keyed(
    spark: SparkSession, base_dir: str, day: dt.date | str = DEFAULT_DAY, out_dir: str | None = None
) -> DataFrame:
    """Publish one load day of clicks as records keyed by GUID, one per row with a GUID."""
    return publish_day(spark, base_dir, day, True, out_dir)[0]


def publish_day_random_keys(
    spark: SparkSession, base_dir: str, day: dt.date | str = DEFAULT_DAY, out_dir: str | None = None
) -> DataFrame:
    """Publish one load day of clicks, each row under a fresh random UUID key."""
    return publish_day(spark, base_dir, day, False, out_dir)[0]


def message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered record the field ingest cannot store, with the reason."""
    records = distinct_records(read_table(spark, base_dir, "event_messages"))
    flagged = with_reject_reason(records)
    return flagged.where(F.col("reason").isNotNull()).select(
        "topic_partition", "msg_offset", "msg_key", "msg_value", "reason"
    )


def topic_field_profile(spark: SparkSession, base_dir: str, topics: Sequence[str] = ("event_messages", "web_messages")) -> DataFrame:
    """Presence, nulls, types and time span of every JSON field on the topics."""
    profiles = [fields.field_profile(read_table(spark, base_dir, name)).select(F.lit(name).alias("topic"), "*") for name in topics]
    return reduce(DataFrame.unionByName, profiles)


def delivery_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count per day which events the topic and the click table share and which one of them lacks; write the
    id, day and side of every event that is missing somewhere."""
    out_dir = out_dir or new_work_dir(spark, "delivery_audit")
    events = delivery.reconcile(read_table(spark, base_dir, "click_log"), delivery.topic_events(read_table(spark, base_dir, "event_messages")))
    events.write.partitionBy("side").parquet(out_dir)
    stored = spark.read.schema(events.schema).parquet(out_dir)
    return delivery.daily_audit(stored)


def topic(spark: SparkSession, base_dir: str, name: str = "event_messages") -> DataFrame:
    """Subscribe to a landed topic, stored as a folder of files or as a single file.

    A stream can only watch a folder; a single file is found through a name filter on its parent.
    A long backlog is read in several batches of about ``BATCH_BYTES``.
    """
    size = {"maxBytesPerTrigger": BATCH_BYTES}
    path = table_path(base_dir, name)
    files = spark.read.schema(RECORD_SCHEMA).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return read_records(spark, "parquet", base_dir, options={"pathGlobFilter": f"{name}.parquet", **size})
    return read_records(spark, "parquet", path, options=size)


def ingest_latest_message(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Stream the topic into a table of the last whole message per key and return its state.
    ``records`` may be any subscription of ``read_records``, Kafka included."""
    work_dir = work_dir or new_work_dir(spark, "ingest_raw")
    query = stream_ingest_raw(
        topic(spark, base_dir) if records is None else records,
        f"{work_dir}/state",
        f"{work_dir}/rejects",
        f"{work_dir}/checkpoint",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return read_raw_state(spark, f"{work_dir}/state")


def ingest_field_state(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Stream the topic into per-field cells and return the current value of each field.
    ``records`` may be any subscription of ``read_records``, Kafka included."""
    work_dir = work_dir or new_work_dir(spark, "ingest_fields")
    query = stream_ingest_fields(
        topic(spark, base_dir) if records is None else records,
        f"{work_dir}/state",
        f"{work_dir}/rejects",
        f"{work_dir}/checkpoint",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return read_field_state(spark, f"{work_dir}/state")


def compact_field_state(spark: SparkSession, base_dir: str, work_dir: str | None = None, slices: int = 3) -> DataFrame:
    """Ingest a long backlog slice by slice and compact the cells in between.

    Slices are ranges of message offsets that together cover the topic. After each slice but the
    last, the state is written as a snapshot on a new path and the next slice's cells go to a new
    folder, so a reader folds one snapshot and the cells since, however long the topic is.
    """
    work_dir = work_dir or new_work_dir(spark, "compact_fields")
    offset = F.col("msg_offset")
    shares = [n / slices for n in range(1, slices)]
    cuts = read_table(spark, base_dir, "event_messages").agg(F.percentile_approx(offset, shares)).first()[0] or []
    edges = sorted(set(cuts))
    place = sum((F.coalesce(offset > edge, F.lit(False)).cast("int") for edge in edges), F.lit(0))
    snapshot = None
    for n in range(len(edges) + 1):
        cells = f"{work_dir}/cells-{n}"
        query = stream_ingest_fields(
            topic(spark, base_dir).where(place == n),
            cells,
            f"{work_dir}/rejects-{n}",
            f"{work_dir}/checkpoint-{n}",
            trigger={"availableNow": True},
        )
        query.awaitTermination()
        state_now = read_field_state(spark, cells, snapshot)
        if n < len(edges):
            snapshot = f"{work_dir}/snapshot-{n}"
            compact(state_now, snapshot)
    return state_now


def publish_click_days(click_log: DataFrame, out_dir: str) -> None:
    """Publish click rows with a GUID as keyed records, one folder per load day, in the
    order they were loaded (load time, then event id)."""
    keyed = click_log.where(F.col("guid").isNotNull())
    keyed.select(
        F.col("guid").alias("key"),
        row_json(click_log).alias("value"),
        F.struct("load_ts", "event_id").alias("seq"),
        "partition_date",
    ).write.mode("append").partitionBy("partition_date").parquet(out_dir)


def guid_device_class_summary(
    spark: SparkSession, base_dir: str, work_dir: str | None = None
) -> DataFrame:
    """End to end: publish click rows keyed by GUID, ingest them into per-field state with
    a checkpointed stream, then summarise GUIDs per device class and fingerprint each class.
    The summary is written to a target table keyed by class."""
    work_dir = work_dir or new_work_dir(spark, "guid_device_summary")
    topic = f"{work_dir}/topic"
    publish_click_days(read_table(spark, base_dir, "click_log"), topic)
    stream = spark.readStream.schema(PUBLISHED_SCHEMA).parquet(topic)
    query = stream_ingest_fields(
        stream,
        f"{work_dir}/state",
        f"{work_dir}/rejects",
        f"{work_dir}/checkpoint",
        key="key",
        value="value",
        seq="seq",
        record_id=(),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    # One pass over the stored cells folds and pivots at once: every GUID with any cell gets
    # a row (so GUIDs that never had a class land in the null group), holding the newest
    # non-null value of each of the two fields.
    cells = spark.read.parquet(f"{work_dir}/state")
    devices = state.read_mapped(cells, ["device_class", "user_agent"], version="seq")
    stats = fp.device_class_stats(devices, "row_key", "device_class", "user_agent")
    fp.device_class_fingerprint(stats).write.parquet(f"{work_dir}/classes")
    result = spark.read.parquet(f"{work_dir}/classes")  # the table below and the caller both read it
    keyed = result.withColumn("row_key", F.coalesce("device_class", F.lit("__null__")))
    state.write_mapped(
        keyed, "row_key",
        ["device_class", "device_count", "avg_user_agent_length", "device_fingerprint"],
        f"{work_dir}/summary",
    )
    return result
