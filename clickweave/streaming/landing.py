"""Landing a message topic as a click table, in which the first record of every event counts.

Producers retry and brokers deliver again, so an event arrives in several records, and the one that
was appended first may come last, even weeks later. Each micro-batch therefore stores the first record
it has of each event, in a folder of its own that a replay overwrites. Which record is first over all
batches is settled when the table is read or published, so it depends neither on how records were
batched nor on restarts, and no event has to be held in memory or is ever too late.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.functions import utc_day
from clickweave.operators.messages import parse_click_messages

ARRIVAL = ("load_ts", "topic_partition", "msg_offset")

# The columns of the click table, in its order.
CLICK_TABLE = (
    "event_id", "partition_date", "load_ts", "guid", "event_ts", "event_type", "session_id", "user_id", "click_name",
    "page_name", "page_url", "locale", "user_agent", "device_class", "os_name", "os_version", "browser_name",
    "browser_version", "screen_resolution", "viewport", "ip", "continent", "country", "region", "city", "tz",
    "postal_code", "app_id", "data_source", "consent",
)


def first_records(clicks: DataFrame) -> DataFrame:
    """One row per event: its record with the earliest broker time, then the lowest position."""
    order = Window.partitionBy("event_id").orderBy(*ARRIVAL)
    return clicks.withColumn("_nth", F.row_number().over(order)).where("_nth = 1").drop("_nth")


def message_clicks(records: DataFrame) -> DataFrame:
    """Records as rows of the click table, with their position and ``reason`` (null for an event)."""
    parsed = parse_click_messages(records, details=True, keep=["msg_timestamp"])
    rows = parsed.withColumnsRenamed({"ts": "event_ts", "msg_timestamp": "load_ts"})
    return rows.withColumn("partition_date", utc_day("load_ts"))


def start_landing(records: DataFrame, store: str, rejects: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the clicks of a record stream under ``store``, and what is no event, with its reason and
    position, under ``rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = message_clicks(batch).persist(StorageLevel.MEMORY_AND_DISK)
        first_records(rows.where("reason IS NULL").drop("reason")).write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        rejected = rows.where("reason IS NOT NULL").select("topic_partition", "msg_offset", "reason")
        rejected.distinct().write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")
        rows.unpersist()

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).queryName("land_clicks").start()


def publish_clicks(clicks: DataFrame, path: str) -> None:
    """Write a click table by load day to a new path, for readers to switch to."""
    clicks.repartition("partition_date", F.pmod(F.xxhash64("event_id"), F.lit(16))).write.partitionBy("partition_date").parquet(path)
