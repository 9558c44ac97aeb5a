"""The stored latest value of stores that keep times as bytes."""

from __future__ import annotations

from clickweave.operators.history import latest_value


def test_latest_value_reads_times_of_eight_bytes(spark):
    times = {"a": (1700000000123).to_bytes(8, "big"), "b": (-5).to_bytes(8, "big", signed=True), "c": b"1700"}
    rows = [(k, "cf1", q, bytearray(v), 1) for k, t in times.items() for q, v in (("latest_value", b"x"), ("latest_timestamp", t))]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value binary, cell_ts long")
    got = {r["row_key"]: r["latest_timestamp"] for r in latest_value(cells, ts_encoding="binary").collect()}
    assert got == {"a": 1700000000123, "b": -5}
