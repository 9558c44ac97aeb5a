"""Event documents as graph triples, and the lookups the graph's indexes provide for.

A triple is ``(subject, predicate, object, is_node)``. Nodes are blank nodes named
``_:<kind><32 hex digits>`` from a hash of the kind and the event id, so reruns agree and
the same event exported twice is one node. Triples are generated per document with array
expressions and ``inline`` (no shuffle); only the final de-duplication shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions import utc_hour
from clickweave.operators.records import is_json_object

TYPE = "dgraph.type"

# Node kinds and the type literal each carries.
KINDS = {
    "event": "Event",
    "eventData": "EventData",
    "pageInfo": "PageInfo",
    "device": "Device",
    "geoLocation": "GeoLocation",
}

# Edge predicates of the event graph: (predicate, from kind, to kind).
EDGES = (
    ("hasEventData", "event", "eventData"),
    ("hasPageInfo", "eventData", "pageInfo"),
    ("hasDevice", "event", "device"),
    ("hasGeoLocation", "event", "geoLocation"),
)

# Predicates whose literals have a term index.
TERM_PREDICATES = (
    "type",
    "datapointAppID",
    "clickName",
    "country",
    "city",
    "locale",
    "deviceClass",
    "region",
    "continent",
)

# Reasons a document is rejected.
NOT_OBJECT = "not a JSON object"
MISSING = "missing {}"


def node_id(kind: str, event_id: Column) -> Column:
    """The stable blank node of a kind for an event id."""
    digest = F.substring(F.sha2(F.concat(F.lit(kind + ":"), event_id), 256), 1, 32)
    return F.concat(F.lit("_:" + kind), digest)


def _literal(doc: Column, path: str) -> Column:
    """A field as raw text: strings as they are, other values as JSON text, null if absent."""
    return F.try_variant_get(doc, path, "variant").cast("string")


def _non_empty_object(doc: Column, path: str) -> Column:
    schema = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    return F.coalesce(schema.startswith("OBJECT<") & (schema != F.lit("OBJECT<>")), F.lit(False))


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Parse each body once and add ``reason``: null for a usable event document.

    A usable document is a JSON object whose ``id``, ``timestamp`` and ``type`` are present
    and not null. The parse sits behind a one-element ``explode`` so that filters on the
    parsed fields are not pushed below it, which would repeat the parse per predicate.
    """
    once = docs.select("*", F.explode(F.array(F.try_parse_json(F.col(body)))).alias("_doc"))
    parsed = once.withColumns(
        {
            "_id": _literal(F.col("_doc"), "$.id"),
            "_ts": _literal(F.col("_doc"), "$.timestamp"),
            "_type": _literal(F.col("_doc"), "$.type"),
        }
    )
    is_object = F.col("_doc").isNotNull() & is_json_object(body)
    reason = (
        F.when(~is_object, F.lit(NOT_OBJECT))
        .when(F.col("_id").isNull(), F.lit(MISSING.format("id")))
        .when(F.col("_ts").isNull(), F.lit(MISSING.format("timestamp")))
        .when(F.col("_type").isNull(), F.lit(MISSING.format("type")))
    )
    return parsed.withColumn("reason", reason)


def _triple(s: Column, p: str, o: Column, is_node: bool) -> Column:
    return F.struct(
        s.alias("subject"),
        F.lit(p).alias("predicate"),
        o.alias("object"),
        F.lit(is_node).alias("is_node"),
    )


def _node_block(doc: Column, eid: Column, kind: str, base: str,
                fields: Sequence[str]) -> list[tuple[str, Column]]:
    node = node_id(kind, eid)
    out = [(TYPE, _triple(node, TYPE, F.lit(KINDS[kind]), False))]
    for f in fields:
        out.append((f, _triple(node, f, F.coalesce(_literal(doc, f"{base}.{f}"), F.lit("")), False)))
    return out


def documents_to_triples(parsed: DataFrame, predicates: Sequence[str] | None = None) -> DataFrame:
    """Triples of every usable parsed document (see :func:`parse_documents`), de-duplicated.

    Per event: the Event node and its id, timestamp and type; the Device node (user agent and
    device class from ``data``) always; EventData, its PageInfo and GeoLocation only when the
    object is present and has at least one key. Missing literals are ``""``.

    A lookup that needs only some predicates passes them as ``predicates``; the other
    triples are then never generated, which Catalyst could not prune by itself once they
    sit in one generated array.
    """
    doc, eid = F.col("_doc"), F.col("_id")
    ev = node_id("event", eid)
    has_ed = _non_empty_object(doc, "$.data.eventData")
    has_pi = has_ed & _non_empty_object(doc, "$.data.eventData.pageInfo")
    has_geo = _non_empty_object(doc, "$.data.geoLocation")

    def when(cond: Column, items: list[tuple[str, Column]]) -> list[tuple[str, Column]]:
        return [(p, F.when(cond, t)) for p, t in items]

    def edge(cond: Column, src: Column, predicate: str, kind: str) -> list[tuple[str, Column]]:
        return when(cond, [(predicate, _triple(src, predicate, node_id(kind, eid), True))])

    items = [
        (TYPE, _triple(ev, TYPE, F.lit("Event"), False)),
        ("id", _triple(ev, "id", eid, False)),
        ("timestamp", _triple(ev, "timestamp", F.col("_ts"), False)),
        ("type", _triple(ev, "type", F.col("_type"), False)),
        *edge(has_ed, ev, "hasEventData", "eventData"),
        *when(has_ed, _node_block(doc, eid, "eventData", "$.data.eventData",
                                  ["datapointAppID", "clickName"])),
        *edge(has_pi, node_id("eventData", eid), "hasPageInfo", "pageInfo"),
        *when(has_pi, _node_block(doc, eid, "pageInfo", "$.data.eventData.pageInfo",
                                  ["country", "city", "locale"])),
        *edge(F.lit(True), ev, "hasDevice", "device"),
        *_node_block(doc, eid, "device", "$.data", ["userAgent", "deviceClass"]),
        *edge(has_geo, ev, "hasGeoLocation", "geoLocation"),
        *when(has_geo, _node_block(doc, eid, "geoLocation", "$.data.geoLocation",
                                   ["country", "region", "continent"])),
    ]
    if predicates is not None:
        items = [item for item in items if item[0] in set(predicates)]
    usable = parsed.where(F.col("reason").isNull())
    generated = F.filter(F.array(*[t for _, t in items]), lambda t: t.isNotNull())
    return usable.select(F.inline(generated)).dropDuplicates(["subject", "predicate", "object", "is_node"])


def escape_literal(c: Column) -> Column:
    """Escape backslashes, quotes and line breaks for a quoted N-Quads literal."""
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit('"'), F.lit('\\"'))
    c = F.replace(c, F.lit("\n"), F.lit("\\n"))
    return F.replace(c, F.lit("\r"), F.lit("\\r"))


def triple_lines(triples: DataFrame) -> DataFrame:
    """One text line per triple: ``_:s <p> "literal" .`` or ``_:s <p> _:o .``."""
    obj = F.when(F.col("is_node"), F.col("object")).otherwise(
        F.concat(F.lit('"'), escape_literal(F.col("object")), F.lit('"'))
    )
    return triples.select(
        F.concat_ws(" ", F.col("subject"), F.concat(F.lit("<"), F.col("predicate"), F.lit(">")), obj, F.lit("."))
        .alias("value")
    )


def write_triples(triples: DataFrame, path: str) -> None:
    """Write the triples as text lines under ``path``."""
    triple_lines(triples).write.mode("errorifexists").text(path)


def repair_json(df: DataFrame, column: str) -> DataFrame:
    """Repair a column of exported JSON only where it does not parse as an object.

    Adds ``json_text`` and ``status``: 'valid' (unchanged), 'repaired' (every ``\\"`` made a
    quote, then every literal ``\\n`` removed, and the result is an object) or 'rejected'
    (``json_text`` null). A valid value holding an escaped quote is never touched.
    """

    raw = F.col(column)
    fixed = F.replace(F.replace(raw, F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit(""))
    status = (
        F.when(is_json_object(raw), F.lit("valid"))
        .when(is_json_object(fixed), F.lit("repaired"))
        .otherwise(F.lit("rejected"))
    )
    return df.withColumn("status", status).withColumn(
        "json_text",
        F.when(F.col("status") == "valid", raw).when(F.col("status") == "repaired", fixed),
    )


def id_triples(repaired: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type and id triples of each repaired event row, and the rows without a usable id.

    Returns ``(triples, rejects)``. A non-string id is taken as its JSON text. The node is
    the same one :func:`documents_to_triples` gives that id.
    """
    usable = repaired.where(F.col("status").isin("valid", "repaired"))
    with_id = usable.withColumn("_id", _literal(F.try_parse_json(F.col("json_text")), "$.id"))
    rejects = repaired.where(F.col("status") == "rejected").select(
        "row_no", F.lit("unparsable").alias("reason")
    ).unionByName(
        with_id.where(F.col("_id").isNull()).select("row_no", F.lit("missing id").alias("reason"))
    )
    ev = node_id("event", F.col("_id"))
    triples = with_id.where(F.col("_id").isNotNull()).select(
        F.inline(F.array(_triple(ev, TYPE, F.lit("Event"), False), _triple(ev, "id", F.col("_id"), False)))
    ).dropDuplicates(["subject", "predicate", "object", "is_node"])
    return triples, rejects


# ISO-8601 with a 'Z' or numeric offset; seconds, their fraction and the offset's minutes may be missing.
ISO_WITH_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def parse_iso_instant(c: Column) -> Column:
    """The instant of an ISO-8601 text with a zone; null for anything else."""
    with_seconds = F.regexp_replace(c, r"^(.{10}T[0-9]{2}:[0-9]{2})(Z|[+-])", "$1:00$2")
    return F.when(c.rlike(ISO_WITH_ZONE), with_seconds.try_cast("timestamp"))


def find_event(triples: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Event nodes whose ``id`` literal equals a requested id, one row each with their id,
    timestamp and type (the smallest value when a node carries several)."""
    events = triples.where((F.col("predicate") == TYPE) & (F.col("object") == "Event")).select("subject")
    props = triples.where(F.col("predicate").isin("id", "timestamp", "type") & ~F.col("is_node"))
    rows = props.join(events, "subject", "left_semi").groupBy("subject").agg(
        F.min(F.when(F.col("predicate") == "id", F.col("object"))).alias("event_id"),
        F.min(F.when(F.col("predicate") == "timestamp", F.col("object"))).alias("timestamp"),
        F.min(F.when(F.col("predicate") == "type", F.col("object"))).alias("type"),
    )
    if ids is None:
        return rows
    matching = props.where(F.col("predicate") == "id").join(
        ids.select(F.col("id").alias("object")), "object", "left_semi"
    ).select("subject")
    return rows.join(matching.distinct(), "subject", "left_semi")


def find_by_time(triples: DataFrame, start: str, end: str) -> DataFrame:
    """Event nodes with a timestamp in ``[start, end]``, labelled with the UTC hour."""
    events = triples.where((F.col("predicate") == TYPE) & (F.col("object") == "Event")).select("subject")
    stamps = triples.where(F.col("predicate") == "timestamp").select(
        "subject", parse_iso_instant(F.col("object")).alias("ts")
    )
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    hits = stamps.join(events, "subject", "left_semi").where(F.col("ts").between(lo, hi)).distinct()
    ids = triples.where(F.col("predicate") == "id").groupBy("subject").agg(
        F.min("object").alias("event_id")
    )
    return hits.join(ids, "subject", "left").select(
        "subject", "event_id", "ts", utc_hour("ts").alias("hour")
    )


def words(c: Column) -> Column:
    """Lower-cased words: split at every character that is not a Unicode letter or digit."""
    return F.filter(F.split(F.lower(c), r"[^\p{L}\p{Nd}]+"), lambda w: w != F.lit(""))


def find_by_terms(triples: DataFrame, predicate: str, terms: Sequence[str], mode: str = "all") -> DataFrame:
    """Literals of an indexed predicate whose words contain any or all of the term words."""
    if predicate not in TERM_PREDICATES:
        raise ValueError(f"{predicate} has no term index")
    wanted = F.array_distinct(words(F.lit(" ".join(terms))))
    lits = triples.where((F.col("predicate") == predicate) & ~F.col("is_node"))
    have = words(F.col("object"))
    if mode == "any":
        cond = F.arrays_overlap(have, wanted)
    elif mode == "all":
        cond = (F.size(F.array_except(wanted, have)) == 0) & (F.size(wanted) > 0)
    else:
        raise ValueError("mode must be 'any' or 'all'")
    return lits.where(cond).select("subject", "predicate", "object").distinct()


def traverse(triples: DataFrame, start: DataFrame, path: Sequence[tuple[str, str]]) -> DataFrame:
    """Follow edges hop by hop from the start nodes; one row per (start, node reached).

    Each hop is an equi-join of the frontier with the edges of one predicate, forwards
    (subject to object) or in reverse; frontiers are de-duplicated between hops.
    """
    frontier = start.select(F.col("node").alias("start"), F.col("node"))
    edges = triples.where(F.col("is_node"))
    for predicate, direction in path:
        hop = edges.where(F.col("predicate") == predicate)
        if direction == "forward":
            hop = hop.select(F.col("subject").alias("node"), F.col("object").alias("next"))
        elif direction == "reverse":
            hop = hop.select(F.col("object").alias("node"), F.col("subject").alias("next"))
        else:
            raise ValueError("direction must be 'forward' or 'reverse'")
        frontier = frontier.join(hop, "node").select("start", F.col("next").alias("node")).distinct()
    return frontier
