"""Each customer's events, kept current from a message topic while the identity map changes.

Every micro-batch stores the first record it has of each event, under the customer that the map gives
at that time or, in a table of their own, unresolved with the reason. When the map is refreshed, stored
events of the GUIDs whose customer changed are resolved again, and their new places are added. Nothing
stored is altered: a place carries the number of refreshes it knows of, and readers take each event's
earliest record at its latest place. So neither late or repeated records, nor replayed batches, nor the
moment of a refresh change where an event ends up.

Refresh between two runs of the stream, which go on from the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.functions import non_empty
from clickweave.operators.identity import resolve
from clickweave.operators.messages import parse_click_messages
from clickweave.streaming.landing import ARRIVAL, first_records

RECORD = "event_id string, guid string, session_id string, event_ts timestamp, load_ts timestamp, topic_partition int, msg_offset bigint"
PLACE = f"{RECORD}, customer_id bigint, reason string, refreshes int"
RECORD_COLUMNS = [field.split()[0] for field in RECORD.split(", ")]
RESOLVED, UNRESOLVED = "resolved", "unresolved"


def _store_places(records: DataFrame, identity: DataFrame, accounts: DataFrame, refreshes: int, store: str, part: str) -> None:
    """Resolve records and store them by customer, newest first; unresolved ones go to their own table."""
    placed = resolve(records, identity, accounts).withColumn("refreshes", F.lit(refreshes)).persist()
    resolved = placed.where(F.col("reason").isNull()).repartitionByRange("customer_id", F.desc("event_ts"))
    newest_first = resolved.sortWithinPartitions("customer_id", F.desc("event_ts"), "event_id")
    newest_first.write.mode("overwrite").parquet(f"{store}/{RESOLVED}/part={part}")
    placed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{store}/{UNRESOLVED}/part={part}")
    placed.unpersist()


def start_timeline(
    records: DataFrame, identity: DataFrame, accounts: DataFrame, store: str, checkpoint: str, refreshes: int = 0, trigger: dict | None = None
) -> StreamingQuery:
    """Store the events of a record stream under ``store``. ``identity`` is the map after so many ``refreshes``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_click_messages(batch, keep=["msg_timestamp"]).where(F.col("reason").isNull())
        events = first_records(parsed.withColumnsRenamed({"ts": "event_ts", "msg_timestamp": "load_ts"}).select(*RECORD_COLUMNS))
        _store_places(events, identity, accounts, refreshes, store, f"batch-{refreshes}-{batch_id}")

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).queryName("customer_timeline").start()


def read_places(spark: SparkSession, store: str) -> DataFrame:
    """All places ever stored, resolved and unresolved."""
    return spark.read.schema(PLACE).parquet(f"{store}/{RESOLVED}/*", f"{store}/{UNRESOLVED}/*")


def move_events(spark: SparkSession, store: str, before: DataFrame, after: DataFrame, accounts: DataFrame, refreshes: int) -> None:
    """Give stored events new places where the map ``after`` this refresh names another customer for their GUID.
    Run again, it overwrites the places it added."""
    old = before.select("guid", F.col("customer_id").alias("_old"))
    changed = after.join(old, "guid", "left").where(~F.col("customer_id").eqNullSafe(F.col("_old"))).select("guid")
    stored = read_places(spark, store).where(non_empty("guid").isNotNull() & (F.col("refreshes") < refreshes))
    records = stored.join(changed, "guid", "left_semi").select(*RECORD_COLUMNS).distinct()
    _store_places(records, after, accounts, refreshes, store, f"refresh-{refreshes}")


def current_places(places: DataFrame) -> DataFrame:
    """Where each event stands now: its earliest record, at the latest place."""
    order = Window.partitionBy("event_id").orderBy(*ARRIVAL, F.desc("refreshes"))
    return places.withColumn("_nth", F.row_number().over(order)).where("_nth = 1").drop("_nth", "refreshes")
