"""Laws of the keyed state, rejects and triples, checked on generated inputs."""

from __future__ import annotations

import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickweave.operators import history as hist
from clickweave.operators import triples as tr
from clickweave.operators.records import json_to_cells, with_reject_reason
from clickweave.operators.state import upsert_fields, upsert_raw
from clickweave.sources import preview, read_json_documents

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

values = st.one_of(st.none(), st.integers(-5, 5), st.text("ab\"\\", max_size=3), st.booleans())
payloads = st.one_of(
    st.dictionaries(st.sampled_from(["a", "b", "A"]), values, max_size=3).map(json.dumps),
    st.sampled_from(["{bad", "", "null", "[1]", "{}", '"s"', "7"]),
)
messages = st.lists(st.tuples(st.sampled_from(["k1", "k2", "", None]), payloads), min_size=1, max_size=12)


def frame(spark, msgs):
    rows = [(0, i, k, v) for i, (k, v) in enumerate(msgs)]
    return spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, msg_key string, msg_value string")


@SETTINGS
@given(msgs=messages, cut=st.integers(0, 12))
def test_state_ignores_batch_splits_and_every_record_is_kept_or_rejected(spark, msgs, cut):
    df = frame(spark, msgs)
    flagged = with_reject_reason(df)
    kept = flagged.where(F.col("reason").isNull()).count()
    rejected = flagged.where(F.col("reason").isNotNull()).count()
    assert kept + rejected == len(msgs)
    good = flagged.where(F.col("reason").isNull())
    whole = sorted(upsert_fields(json_to_cells(good)).collect())
    first = good.where(F.col("msg_offset") < cut)
    second = good.where(F.col("msg_offset") >= cut)
    split = json_to_cells(first).unionByName(json_to_cells(second))
    assert sorted(upsert_fields(split.unionByName(split)).collect()) == whole
    raw_whole = sorted(upsert_raw(df).collect())
    raw_split = upsert_raw(df.where(F.col("msg_offset") < cut)).select(
        F.col("row_key").alias("msg_key"), F.col("data").alias("msg_value"), F.col("seq").alias("msg_offset")
    ).unionByName(df.where(F.col("msg_offset") >= cut).select("msg_key", "msg_value", "msg_offset"))
    assert sorted(upsert_raw(raw_split).collect()) == raw_whole


@SETTINGS
@given(bodies=st.lists(st.one_of(
    st.fixed_dictionaries({"id": st.text("xy", min_size=1, max_size=2), "timestamp": st.just("t"),
                           "type": st.just("CLICK")},
                          optional={"data": st.fixed_dictionaries({}, optional={
                              "eventData": st.dictionaries(st.sampled_from(["clickName", "pageInfo"]),
                                                           st.just({"city": "c"}), max_size=2),
                              "geoLocation": st.dictionaries(st.sampled_from(["country", "other"]),
                                                             st.just("v"), max_size=2),
                              "userAgent": st.text('a"\\\n', max_size=3)})}).map(json.dumps),
    st.sampled_from(["{bad", "[]", '{"id": "z"}'])), min_size=1, max_size=6))
def test_every_edge_target_has_a_type_and_lines_round_trip(spark, bodies):
    docs = spark.createDataFrame([(f"f{i}.json", b) for i, b in enumerate(bodies)], "file_path string, body string")
    triples = tr.documents_to_triples(tr.parse_documents(docs))
    typed = {r.subject for r in triples.where(F.col("predicate") == tr.TYPE).collect()}
    targets = {r.object for r in triples.where(F.col("is_node")).collect()}
    assert targets <= typed
    for r in tr.triple_lines(triples).collect():
        assert "\n" not in r.value and r.value.endswith(" .")


def test_document_folder_reads_whole_json_files_only(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(folder, "dt=2026-03-01"))
    # Made-up exported documents: one pretty-printed, one temporary, one checksum file.
    with open(os.path.join(folder, "dt=2026-03-01", "a.json"), "w") as fh:
        fh.write('{\n  "id": "e1",\n  "timestamp": "2026-03-01T00:00:00Z",\n  "type": "CLICK"\n}\n')
    with open(os.path.join(folder, "b.json.tmp"), "w") as fh:
        fh.write('{"id": "tmp"}')
    with open(os.path.join(folder, ".a.json.crc"), "w") as fh:
        fh.write("crc")
    docs = read_json_documents(spark, folder)
    rows = docs.collect()
    assert len(rows) == 1 and rows[0].file_path.endswith("a.json")
    parsed = tr.parse_documents(docs)
    assert parsed.where(F.col("reason").isNull()).count() == 1


def test_latest_report_lines_and_preview(spark):
    cells = spark.createDataFrame(
        [("u1", "cf1", "latest_value", "c", 1), ("u1", "cf1", "latest_timestamp", "2000", 1)],
        "row_key string, family string, qualifier string, value string, cell_ts bigint",
    )
    lines = [r.line for r in hist.latest_report(hist.latest_value(cells)).collect()]
    assert lines == ["Latest value: c, Latest timestamp: 2000"]
    assert preview(cells, 1, ["qualifier"]).first().qualifier == "latest_timestamp"
