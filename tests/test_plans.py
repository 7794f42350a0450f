"""Physical plans: pushed filters, pruned columns, broadcast lookups, no Python evaluation."""

from __future__ import annotations

import contextlib
import io

from farebox.plans import inputs as I
from farebox.plans import reports


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_pickup_window_reaches_the_parquet_scans(spark, sf001):
    plan = _plan(I.backfill_cleansed(spark, sf001))
    assert plan.count("PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime") == 2


def test_daily_summary_reads_only_its_columns(spark, sf001):
    plan = _plan(I.backfill_daily(spark, sf001))
    assert "store_and_fwd_flag" not in plan and "tip_amount" not in plan


def test_zone_lookups_are_broadcast(spark, sf001):
    plan = _plan(I.backfill_enriched(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_reports_run_without_python_evaluation(spark, sf001):
    for job in (reports.vendor_mix, reports.trip_quality_profile, reports.zone_revenue_rank):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
