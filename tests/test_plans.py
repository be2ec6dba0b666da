"""The physical plans: pushdown, pruning, partial aggregation and no Python in the hot path."""

from __future__ import annotations

from hotgrid.functions.phrases import WatchList
from hotgrid.operators import cells as C
from hotgrid.operators.flagging import flagged_cells
from hotgrid.operators.matching import InlineMatcher
from hotgrid.plans import hotspots
from hotgrid.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_prune_columns_and_aggregate_before_the_exchange(spark, sf_small):
    plan = _plan(hotspots.hotspot_counts(spark, sf_small))
    assert "ReadSchema: struct<topic_partition:int,record_offset:bigint,payload:binary>" in plan
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pattern_does_not_grow_the_parse(spark, sf_small):
    records = read_table(spark, sf_small, "wire_records")
    few = InlineMatcher(WatchList.from_rows([(1, "fever")]))
    many = InlineMatcher(WatchList.from_rows([(i, f"phrase {i}") for i in range(200)]))
    a = _plan(C.cell_counts(flagged_cells(records, few)))
    b = _plan(C.cell_counts(flagged_cells(records, many)))
    assert a.count("substring_index") == b.count("substring_index")
    assert a.count("RLIKE") == b.count("RLIKE")


def test_markers_use_no_single_partition_window(spark, sf_small):
    plan = _plan(hotspots.message_markers(spark, sf_small))
    assert "Window" not in plan
