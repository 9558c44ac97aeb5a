"""Continuous ingest of a message topic into keyed state.

Each micro-batch writes its output to its own ``batch_id=<n>`` folder with overwrite, so a
batch that is replayed after a failure rewrites the same folder instead of adding copies. The
state tables are append-only cells; the current state is folded on read (see
:mod:`clickweave.operators.state`), and compaction writes that fold to a new path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.operators.records import json_to_cells, with_reject_reason
from clickweave.operators.state import upsert_fields, upsert_raw

RECORD_ID = ("topic_partition", "msg_offset")
CELL = ("row_key", "family", "qualifier", "value", "seq")


def _start(stream: DataFrame, handle, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger)
    return writer.queryName(name).start()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def stream_ingest_raw(
    stream: DataFrame,
    target: str,
    rejects: str,
    checkpoint: str,
    key: str = "msg_key",
    seq: str = "msg_offset",
    record_id: Sequence[str] = RECORD_ID,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the last whole message per key current, in micro-batches (10 s by default).

    Keyless records go to ``rejects``. Each batch appends its newest message per key to
    ``target``; :func:`read_raw_state` folds the folder to one row per key.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if record_id:
            batch = batch.dropDuplicates(list(record_id))
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        batch.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key")).write.mode(
            "overwrite"
        ).parquet(_batch_path(rejects, batch_id))
        upsert_raw(batch, key=key, seq=seq).write.mode("overwrite").parquet(
            _batch_path(target, batch_id)
        )
        batch.unpersist()

    return _start(stream, handle, checkpoint, trigger or {"processingTime": "10 seconds"}, "ingest_raw")


def read_raw_state(spark: SparkSession, target: str) -> DataFrame:
    """The current state of a raw ingest: one row per key with its last message."""
    state = spark.read.parquet(target)
    return upsert_raw(state, key="row_key", value="data", seq="seq")


def stream_ingest_fields(
    stream: DataFrame,
    target: str,
    rejects: str,
    checkpoint: str,
    key: str = "msg_key",
    value: str = "msg_value",
    seq: str = "msg_offset",
    record_id: Sequence[str] = RECORD_ID,
    family: str = "cf",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Split every record into per-field cells and keep them, in micro-batches.

    Keyless records and values that are not JSON objects go to ``rejects`` with a reason.
    New fields may appear at any time; nothing declares them. :func:`read_field_state`
    gives the current value of every (key, field).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if record_id:
            batch = batch.dropDuplicates(list(record_id))
        # Validate each record once; the batch feeds two writes.
        flagged = with_reject_reason(batch, key, value).persist(StorageLevel.MEMORY_AND_DISK)
        flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            _batch_path(rejects, batch_id)
        )
        good = flagged.where(F.col("reason").isNull())
        json_to_cells(good, key, value, seq, family).write.mode("overwrite").parquet(
            _batch_path(target, batch_id)
        )
        flagged.unpersist()

    return _start(
        stream, handle, checkpoint, trigger or {"processingTime": "10 seconds"}, "ingest_fields"
    )


def read_field_state(spark: SparkSession, target: str, snapshot: str | None = None) -> DataFrame:
    """The current per-field state: the last non-null value of every (key, field).

    With a ``snapshot`` of earlier cells, ``target`` holds only what was ingested since; cells
    that are in both count once.
    """
    cells = spark.read.parquet(target).select(*CELL)
    return upsert_fields(cells if snapshot is None else cells.unionByName(spark.read.parquet(snapshot)))


def compact(state: DataFrame, new_path: str) -> None:
    """Write a folded state to a new path; readers switch to it once it is complete."""
    state.write.mode("errorifexists").parquet(new_path)
