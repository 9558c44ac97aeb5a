"""Column rules, document triples, repairs, identity, consent and envelope parsing on
small hand-built rows, odd ones included."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from clickweave.functions import is_valid_ipv4, mask_ipv4, version_at_least
from clickweave.operators import identity, privacy
from clickweave.operators import triples as tr


def test_ipv4_rules(spark):
    cases = {
        "10.1.2.3": "10.1.2.X",
        "0.0.0.0": "0.0.0.X",
        "255.255.255.255": "255.255.255.X",
        "010.001.2.3": "010.001.2.X",
        "256.1.2.3": None,
        "999.1.1": None,
        " 10.20.30.40 ": None,
        "10.20.30.40\n": None,
        "2001:db8::17": None,
        "unknown": None,
        "": None,
        "1.2.3.4.5": None,
        "1.2.3.1234": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "ip string")
    got = {r.ip: (r.ok, r.masked) for r in df.select("ip", is_valid_ipv4("ip").alias("ok"),
                                                      mask_ipv4("ip").alias("masked")).collect()}
    for ip, masked in cases.items():
        assert got[ip] == (masked is not None, masked), ip
    assert got[None] == (False, None)


def test_version_rule(spark):
    cases = {"17": True, "17.5.1": True, "17.0": True, "9": False, "10": False, "16.9.9": False,
             "18": True, "17a": False, "": False, "17..1": False}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r.v: r.ok for r in df.select("v", version_at_least("v", "17").alias("ok")).collect()}
    assert got == {**cases, None: False}
    df2 = spark.createDataFrame([("10",), ("9.9",)], "v string")
    assert [r.ok for r in df2.select(version_at_least("v", "10").alias("ok")).collect()] == [True, False]


def node(kind, eid):
    return "_:" + kind + hashlib.sha256(f"{kind}:{eid}".encode()).hexdigest()[:32]


def doc_triples(spark, bodies):
    docs = spark.createDataFrame([(f"f{i}.json", b) for i, b in enumerate(bodies)], "file_path string, body string")
    parsed = tr.parse_documents(docs)
    return parsed, tr.documents_to_triples(parsed)


def test_triple_counts_per_document_shape(spark):
    full = {"id": "e1", "timestamp": "2026-03-01T00:00:00Z", "type": "CLICK",
            "data": {"eventData": {"datapointAppID": "a", "clickName": "go",
                                   "pageInfo": {"country": "NO", "city": "Oslo", "locale": "nb"}},
                     "userAgent": 'UA "quoted"\nline2\\end', "deviceClass": "Phone",
                     "geoLocation": {"country": "NO", "region": "R", "continent": "Europe"}}}
    shapes = {
        "e1": (full, 22),
        "e2": ({"id": "e2", "timestamp": "t", "type": "X"}, 8),
        "e3": ({"id": "e3", "timestamp": "t", "type": "X", "data": {"geoLocation": {}}}, 8),
        "e4": ({"id": "e4", "timestamp": "t", "type": "X", "data": {"geoLocation": {"other": 1}}}, 13),
        "e5": ({"id": "e5", "timestamp": "t", "type": "X", "data": {"eventData": {"clickName": "go"}}}, 12),
    }
    bodies = [json.dumps(b) for b, _ in shapes.values()]
    bodies += ['{"id": "e6", "type": "X"}', '{"id": "e7", "timestamp": "t", "type": null}', "{bad", "[]"]
    parsed, triples = doc_triples(spark, bodies)
    counts = {r.subject: r.n for r in triples.groupBy("subject").count().withColumnRenamed("count", "n").collect()}
    per_event = {}
    for eid in shapes:
        per_event[eid] = sum(n for s, n in counts.items() if s.endswith(
            tuple(hashlib.sha256(f"{k}:{eid}".encode()).hexdigest()[:32] for k in tr.KINDS)))
    assert per_event == {eid: n for eid, (_, n) in shapes.items()}
    reasons = sorted(r.reason for r in parsed.where(F.col("reason").isNotNull()).collect())
    assert reasons == ["missing timestamp", "missing type", "not a JSON object", "not a JSON object"]
    ua = triples.where((F.col("subject") == node("device", "e1")) & (F.col("predicate") == "userAgent"))
    line = tr.triple_lines(ua).first().value
    assert line == f'{node("device", "e1")} <userAgent> "UA \\"quoted\\"\\nline2\\\\end" .'
    geo = triples.where((F.col("subject") == node("geoLocation", "e4")) & (F.col("predicate") == "country"))
    assert geo.first().object == ""


def test_repair_only_where_parsing_fails(spark):
    rows = [
        (1, '{\\"id\\":\\"e1\\"}'),
        (2, '{\\n\\"id\\":\\"e2\\"}'),
        (3, '{"id":"a\\"b"}'),
        (4, "{bad"),
        (5, None),
        (6, '{"x":1}'),
        (7, "   "),
        (8, '{"id": 42}'),
    ]
    df = spark.createDataFrame(rows, "row_no bigint, json_column string")
    repaired = tr.repair_json(df, "json_column")
    status = {r.row_no: (r.status, r.json_text) for r in repaired.collect()}
    assert status[1] == ("repaired", '{"id":"e1"}')
    assert status[2] == ("repaired", '{"id":"e2"}')
    assert status[3] == ("valid", '{"id":"a\\"b"}')
    assert status[4] == status[5] == status[7] == ("rejected", None)
    triples, rejects = tr.id_triples(repaired)
    assert {(r.subject, r.predicate, r.object) for r in triples.collect()} == {
        (node("event", e), p, o) for e in ("e1", "e2", 'a"b', "42")
        for p, o in (("dgraph.type", "Event"), ("id", e))
    }
    assert sorted((r.row_no, r.reason) for r in rejects.collect()) == [
        (4, "unparsable"), (5, "unparsable"), (6, "missing id"), (7, "unparsable")]


def test_resolve_reasons_and_refresh(spark):
    clicks = spark.createDataFrame(
        [("e1", "g1"), ("e2", "g2"), ("e3", "g3"), ("e4", ""), ("e5", None)], "event_id string, guid string")
    ts = "2026-03-01 00:00:00"
    identity_map = spark.createDataFrame([("g1", 1, ts), ("g2", 99, ts), ("", 1, ts)],
                                         "guid string, customer_id bigint, updated_at string") \
        .withColumn("updated_at", F.col("updated_at").cast("timestamp"))
    accounts = spark.createDataFrame([(1,)], "customer_id bigint")
    got = {r.event_id: (r.customer_id, r.reason) for r in identity.resolve(clicks, identity_map, accounts).collect()}
    assert got == {"e1": (1, None), "e2": (99, "invalid"), "e3": (None, "unmapped"),
                   "e4": (None, "null_guid"), "e5": (None, "null_guid")}
    updates = spark.createDataFrame(
        [("g2", 1, ts, "crm"), ("g2", 5, ts, "crm"), ("g2", 5, ts, "crm"), ("g3", 1, "2026-02-01 00:00:00", "x")],
        "guid string, customer_id bigint, updated_at string, source_system string",
    ).withColumn("updated_at", F.col("updated_at").cast("timestamp"))
    merged = {r.guid: r.customer_id for r in identity.refresh_identity(identity_map, updates).collect()}
    assert merged == {"g1": 1, "g2": 5, "": 1, "g3": 1}


def test_consent_goes_by_latest_click(spark):
    rows = [
        ("e1", "u1", "2026-03-01 00:00:00", "NO"),
        ("e2", "u1", "2026-03-02 00:00:00", " yes"),
        ("e3", "u2", "2026-03-01 00:00:00", "YES"),
        ("e4", "u2", "2026-03-02 00:00:00", None),
        ("e5", "u3", "2026-03-02 00:00:00", "Y"),
        ("e6", "", "2026-03-02 00:00:00", "YES"),
        ("e7", "u4", "2026-03-02 00:00:00", "NA"),
        ("e8", "u4", "2026-03-02 00:00:00", "YES"),
    ]
    df = spark.createDataFrame(rows, "event_id string, guid string, event_ts string, consent string") \
        .withColumn("event_ts", F.col("event_ts").cast("timestamp"))
    kept = sorted(r.event_id for r in privacy.consent_filter(df).collect())
    assert kept == ["e1", "e2", "e7", "e8"]
