"""Keyed records, field state, fingerprints and history cells on small hand-built inputs."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from clickweave.operators import fingerprint as fp
from clickweave.operators import history as hist
from clickweave.operators import state
from clickweave.operators.records import json_to_cells, with_reject_reason

RECORD_SCHEMA = "topic_partition int, msg_offset bigint, msg_key string, msg_value string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_field_state_blends_messages_and_never_clears(spark):
    rows = [
        (0, 1, "g1", '{"a":"x","b":1}'),
        (0, 2, "g1", '{"a":null,"b":2,"c":{"d":true}}'),
        (0, 3, None, '{"a":"y"}'),
        (0, 4, "g2", "{bad"),
        (0, 5, "g3", '{"a":null}'),
        (0, 6, "", '{"e":"empty key is a key"}'),
        (0, 7, "g4", "[1,2]"),
        (0, 8, "g4", "null"),
        (0, 9, "g4", "{}"),
    ]
    flagged = with_reject_reason(records(spark, rows))
    reasons = {r.msg_offset: r.reason for r in flagged.collect()}
    assert reasons == {1: None, 2: None, 3: "null_key", 4: "bad_json", 5: None, 6: None,
                       7: "bad_json", 8: "bad_json", 9: None}
    cells = json_to_cells(flagged.where(F.col("reason").isNull()))
    current = {(r.row_key, r.qualifier): (r.value, r.seq) for r in state.upsert_fields(cells).collect()}
    assert current[("g1", "a")] == ("x", 1)
    assert current[("g1", "b")] == ("2", 2)
    assert json.loads(current[("g1", "c")][0]) == {"d": True}
    assert ("", "e") in current
    assert not any(k[0] in ("g3", "g4") for k in current)


def test_raw_state_keeps_last_message_unparsed(spark):
    rows = [(0, 1, "g1", '{"a":1}'), (0, 2, "g1", "{bad"), (0, 3, None, "x"), (0, 2, "g1", "{bad")]
    raw = {r.row_key: (r.data, r.seq) for r in state.upsert_raw(records(spark, rows)).collect()}
    assert raw == {"g1": ("{bad", 2)}


def test_field_state_does_not_depend_on_batch_split(spark):
    rows = [(0, i, f"k{i % 3}", json.dumps({"f": i, "g": None if i % 2 else i})) for i in range(40)]
    cells = json_to_cells(records(spark, rows))
    whole = sorted(state.upsert_fields(cells).collect())
    halves = json_to_cells(records(spark, rows[:17])).unionByName(json_to_cells(records(spark, rows[17:])))
    assert sorted(state.upsert_fields(halves).collect()) == whole
    assert sorted(state.upsert_fields(halves.unionByName(halves)).collect()) == whole


def test_read_mapped_takes_newest_version_and_keeps_bare_rows(spark):
    cells = spark.createDataFrame(
        [
            ("r1", "cf", "deviceClass", "Phone", 1),
            ("r1", "cf", "deviceClass", "Tablet", 5),
            ("r1", "cf", "userAgent", " padded ", 2),
            ("r2", "cf", "extra_1", "x", 1),
            ("r3", "other", "deviceClass", "Desktop", 9),
        ],
        "row_key string, family string, qualifier string, value string, cell_ts bigint",
    )
    got = {r.row_key: r.asDict() for r in state.read_mapped(cells, ["userAgent", "deviceClass"]).collect()}
    assert got["r1"]["deviceClass"] == "Tablet"
    assert got["r1"]["userAgent"] == " padded "
    assert got["r2"] == {"row_key": "r2", "userAgent": None, "deviceClass": None}
    assert got["r3"]["deviceClass"] is None


def test_fingerprint_skips_nulls_and_keeps_empty_strings(spark):
    df = spark.createDataFrame(
        [("a", None, "b", None), ("a", "b", None, None), (None, None, None, None), ("a", "", "b", None)],
        "userAgent string, deviceClass string, operatingSystemName string, screenResolution string",
    )
    prints = [r.device_fingerprint for r in fp.device_fingerprint(df).collect()]
    assert prints[0] == prints[1] == sha("a,b")
    assert prints[2] == sha("")
    assert prints[3] == sha("a,,b")


def test_geo_hash_of_bad_geo_is_hash_of_empty(spark):
    df = spark.createDataFrame(
        [("{bad", ), ('{"country":"NO","continent":"Europe"}',), (None,), ("[1]",)],
        "geoLocation string",
    )
    for c in fp.PRIMARY_FIELDS + fp.APP_CONTEXT_FIELDS:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = [r.geo_hash for r in fp.multi_level_hashes(df).collect()]
    assert got == [sha(""), sha("NO|Europe"), sha(""), sha("")]


def test_class_stats_mean_text_and_null_class(spark):
    devices = spark.createDataFrame(
        [("d1", "Phone", "abcd"), ("d2", "Phone", None), ("d3", None, "ab"), ("d4", "Phone", "ab")],
        "row_key string, deviceClass string, userAgent string",
    )
    stats = fp.device_class_fingerprint(fp.device_class_stats(devices, "row_key", "deviceClass", "userAgent"))
    got = {r.device_class: r for r in stats.collect()}
    assert got["Phone"].device_count == 3
    assert got["Phone"].avg_user_agent_length == 3.0
    assert got["Phone"].device_fingerprint == sha("Phone,3.0")
    assert got[None].device_fingerprint == sha("2.0")


HISTORY = [
    ("u1", "cf1", "value_999", "a", 1),
    ("u1", "cf1", "value_1000", "b", 1),
    ("u1", "cf1", "value_2000", "c", 1),
    ("u1", "cf1", "latest_value", "c", 1),
    ("u1", "cf1", "latest_timestamp", "2000", 1),
    ("u10", "cf1", "value_1000", "z", 1),
    ("u2", "cf1", "value_500", "p", 1),
    ("u2", "cf1", "value_oops", "q", 1),
    ("u2", "cf1", "value_ 12", "q", 1),
    ("u2", "cf1", "value_17e3", "q", 1),
    ("u3", "cf1", "latest_value", "v", 1),
    ("u3", "cf1", "latest_timestamp", "2000.0", 1),
    ("u4", "cf1", "latest_value", "old", 1),
    ("u4", "cf1", "latest_value", "new", 2),
    ("u4", "cf1", "latest_timestamp", "n/a", 1),
    ("u4", "cf1", "latest_timestamp", "-5", 2),
]


def history_cells(spark):
    return spark.createDataFrame(
        HISTORY, "row_key string, family string, qualifier string, value string, cell_ts bigint"
    )


def test_latest_value_exact_keys_and_bad_times(spark):
    cells = history_cells(spark)
    got = {(r.row_key, r.latest_value, r.latest_timestamp) for r in hist.latest_value(cells).collect()}
    assert got == {("u1", "c", 2000), ("u4", "new", -5)}
    ids = hist.ids_frame(spark, ["u1", "u9", "u"])
    assert [r.row_key for r in hist.latest_value(cells, ids).collect()] == ["u1"]


def test_history_points_range_map_and_report(spark):
    points, rejects = hist.history_points(history_cells(spark))
    assert sorted(r.qualifier for r in rejects.collect()) == ["value_ 12", "value_17e3", "value_oops"]
    ranged = [tuple(r) for r in hist.history_range(points, ["u1"], 1000, 2000).collect()]
    assert ranged == [("u1", 1000, "b"), ("u1", 2000, "c"), ("u10", 1000, "z")]
    exact = [tuple(r) for r in hist.history_range(points, ["u1"], 1000, 2000, "exact").collect()]
    assert exact == [("u1", 1000, "b"), ("u1", 2000, "c")]
    assert hist.history_range(points, ["u1"], 2000, 1000).count() == 0
    maps = {r.id: dict(r.history) for r in hist.history_map(points, hist.ids_frame(spark, ["u1", "u9"])).collect()}
    assert maps == {"u1": {999: "a", 1000: "z", 2000: "c"}}
    lines = [r.line for r in hist.history_report(hist.history_range(points, ["u1"], match="exact")).collect()]
    assert lines == ["Value at 999: a", "Value at 1000: b", "Value at 2000: c"]


def test_build_history_reads_back_through_lookups(spark):
    clicks = spark.createDataFrame(
        [
            ("7", "2026-03-01 00:00:00.001", "e1", "landing"),
            ("7", "2026-03-01 00:00:00.001", "e2", "search"),
            ("7", "2026-03-01 00:00:00.001", "e2", "search"),
            ("7", "2026-03-02 00:00:00", "e3", "apply_submit"),
            (None, "2026-03-02 00:00:00", "e4", "x"),
        ],
        "user_id string, event_ts string, event_id string, click_name string",
    ).withColumn("event_ts", F.col("event_ts").cast("timestamp"))
    cells = hist.build_history(clicks, "user_id", "event_ts", "click_name", "event_id")
    latest = hist.latest_value(cells).collect()
    assert [(r.row_key, r.latest_value, r.latest_timestamp) for r in latest] == [("7", "apply_submit", 1772409600000)]
    points, _ = hist.history_points(cells)
    assert {(r.ts, r.value) for r in points.collect()} == {(1772323200001, "search"), (1772409600000, "apply_submit")}


def test_long_id_lists_match_like_short_ones(spark):
    points, _ = hist.history_points(history_cells(spark))
    many = ["u1"] + [f"zz{i}" for i in range(100)]
    assert len(many) > hist.MAX_FILTER_IDS
    short = [tuple(r) for r in hist.history_range(points, ["u1"]).collect()]
    assert [tuple(r) for r in hist.history_range(points, many).collect()] == short
    exact = [tuple(r) for r in hist.history_range(points, many, match="exact").collect()]
    assert exact == [t for t in short if t[0] == "u1"]
    cells = history_cells(spark)
    assert sorted(hist.scan_prefix(cells, many).collect()) == sorted(hist.scan_prefix(cells, ["u1"]).collect())
    assert sorted(hist.scan_prefix(cells, ["u1", "u"] + many).collect()) == sorted(hist.scan_prefix(cells, ["u"]).collect())


def test_mapped_read_sorts_only_mapped_cells(spark):
    cells = spark.createDataFrame(
        [("r1", "cf", "a", "old", 1), ("r1", "cf", "a", "new", 2), ("r1", "cf", "b", "x", 3), ("r2", "cf", "b", "y", 1), ("r3", None, None, "z", 1)],
        "row_key string, family string, qualifier string, value string, cell_ts long",
    )
    read = state.read_mapped(cells, ["a"])
    assert {tuple(r) for r in read.collect()} == {("r1", "new"), ("r2", None), ("r3", None)}
    assert read._jdf.queryExecution().optimizedPlan().toString().count("Filter") == 2
