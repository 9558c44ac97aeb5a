"""Compaction of the per-field state while records are still coming in."""

from __future__ import annotations

import pytest

from clickweave.plans.records import compact_field_state, ingest_field_state
from clickweave.streaming.ingest import compact, read_field_state


def rows(state):
    return sorted(tuple(r) for r in state.select("row_key", "family", "qualifier", "value", "seq").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compacted_ingest_ends_in_the_same_state(spark, data_root, scratch, folder):
    base, work = f"{data_root}/{folder}", f"{scratch}/compacted-{folder}"
    state = rows(compact_field_state(spark, base, work))
    assert state and state == rows(ingest_field_state(spark, base))

    # A second compaction, and cells from before the first one read again, change nothing.
    compact(read_field_state(spark, f"{work}/cells-2", f"{work}/snapshot-1"), f"{work}/again")
    assert rows(read_field_state(spark, f"{work}/again")) == state
    assert rows(read_field_state(spark, f"{work}/cells-0", f"{work}/again")) == state


def test_a_snapshot_holds_the_state_and_one_cell_per_field(spark, sf0001, scratch):
    work = f"{scratch}/snapshots"
    compact_field_state(spark, sf0001, work, slices=2)
    snapshot = spark.read.parquet(f"{work}/snapshot-0")
    assert rows(snapshot) == rows(read_field_state(spark, f"{work}/cells-0"))
    assert snapshot.count() == snapshot.select("row_key", "family", "qualifier").distinct().count()
