"""Physical plans: no Python, no nested loops, pushed filters, pruned scans, one scan of the hit log."""

from __future__ import annotations

import contextlib
import io

import pytest

from pushlens.plans.consumption import consumption_backfill_job, consumption_daily_job
from pushlens.plans.hit_views import attribute_hits_job


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [consumption_backfill_job, consumption_daily_job, attribute_hits_job])
def test_no_python_and_no_nested_loops(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_flagship_reads_hits_once_with_pushed_filters_and_pruned_columns(spark, sf01):
    plan = _plan(consumption_backfill_job(spark, sf01))
    hit_scans = [block for block in plan.split("\n\n") if "hits.parquet" in block and "Scan parquet" in block]
    assert len(hit_scans) == 1
    scan = hit_scans[0]
    assert "EqualTo(suite,scorelineglobal)" in scan
    assert "GreaterThanOrEqual(hit_date,2024-03-15)" in scan
    assert "LessThanOrEqual(hit_date,2024-06-30)" in scan
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    for unused in ("loaded_at", "raw_page_name", "country", "app_build", "hit_ts", "visit_page_num"):
        assert unused not in read_schema
    # Hits meet the alert keys in a broadcast semi-join before any parsing or shuffle.
    assert "BroadcastHashJoin LeftSemi" in plan
