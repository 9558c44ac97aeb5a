"""What fields the JSON messages of a topic have, at any depth and without a declared schema."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.records import distinct_records, is_json_object

KINDS = {bool: "boolean", int: "number", float: "number", str: "string", dict: "object", list: "array"}


def field_kinds(message: dict) -> dict[str, set[str]]:
    """The kinds of value found at each path of a message; a null adds no kind. Arrays are not opened."""
    found: dict[str, set[str]] = {}
    left = [("", message)]
    while left:
        prefix, fields = left.pop()
        for name, value in fields.items():
            path = prefix + name
            kinds = found.setdefault(path, set())
            if value is not None:
                kinds.add(KINDS[type(value)])
            if isinstance(value, dict):
                left.append((path + ".", value))
    return found


def field_profile(records: DataFrame, value: str = "msg_value", time: str = "msg_timestamp") -> DataFrame:
    """Per path, the ``records`` that have it, the ``nulls`` among them, the ``types`` of its values, and its
    first and last time.

    Redelivered records count once, and only values that are a JSON object count. Workers add up whole
    batches, so the shuffle carries paths rather than fields.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths: dict[str, list] = {}
            for text, time in zip(batch["value"].to_pylist(), batch["time"].to_pylist()):
                for path, kinds in field_kinds(json.loads(text)).items():
                    held = paths.setdefault(path, [0, 0, set(), time, time])
                    held[0] += 1
                    held[1] += not kinds
                    held[2] |= kinds
                    held[3], held[4] = min(held[3], time), max(held[4], time)
            rows = [(path, n, nulls, sorted(kinds), first, last) for path, (n, nulls, kinds, first, last) in paths.items()]
            names = ("path", "records", "nulls", "types", "first", "last")
            types = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    objects = distinct_records(records).where(is_json_object(value)).select(F.col(value).alias("value"), F.unix_micros(time).alias("time"))
    parts = objects.mapInArrow(run, "path string, records long, nulls long, types array<string>, first long, last long")
    return parts.groupBy("path").agg(
        F.sum("records").alias("records"), F.sum("nulls").alias("nulls"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
        F.timestamp_micros(F.min("first")).alias("first_ts"), F.timestamp_micros(F.max("last")).alias("last_ts"),
    )
