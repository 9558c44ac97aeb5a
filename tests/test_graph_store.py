"""Lookups in the stored event graph: the same answers, without the documents."""

from __future__ import annotations

import tempfile

import pytest

from clickweave.plans import documents

NOWHERE = "/no/such/folder"


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return documents.store_graph(spark, sf001, tempfile.mkdtemp(prefix="graph-") + "/graph")


@pytest.mark.parametrize(("lookup", "arguments"), [
    (documents.find_event, {}),
    (documents.events_by_hour, {}),
    (documents.events_by_hour, {"start": "2026-03-05T10:00:00Z", "end": "2026-03-09T00:00:00Z"}),
    (documents.find_by_terms, {}),
    (documents.find_by_terms, {"predicate": "city", "terms": ["new", "Berlin", "são"], "mode": "any"}),
    (documents.find_by_terms, {"terms": [" "]}),
    (documents.traverse_graph, {}),
    (documents.traverse_graph, {"path": [("hasDevice", "forward"), ("hasDevice", "reverse")]}),
])
def test_lookups_answer_from_the_store_alone(spark, sf001, stored, lookup, arguments):
    from_documents = lookup(spark, sf001, **arguments)
    from_store = lookup(spark, NOWHERE, **arguments, graph_dir=stored)
    assert from_store.columns == from_documents.columns
    assert sorted(from_store.collect(), key=str) == sorted(from_documents.collect(), key=str)


def test_lookups_by_id_read_one_event(spark, sf001, stored):
    some = documents.find_event(spark, NOWHERE, graph_dir=stored).first()
    assert documents.find_event(spark, NOWHERE, [some["event_id"], "none"], graph_dir=stored).collect() == [some]
