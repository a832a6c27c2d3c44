"""Plan checks: no Python row-at-a-time UDFs, no pairwise joins, filters reach the scan."""

from __future__ import annotations

import inspect
import re

import pytest

from starload import jobs, spec
from starload.plans.facts import build_facts
from starload.plans.quality import validate_feed
from starload.sources.tables import Sources

READ_ONLY_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "starload.jobs" and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2]
    == ["spark", "root"] and name not in {
        "sources", "run_daily_batch", "backfill_warehouse", "fact_half_year_partitions",
        "validate_payment_feed", "validate_rental_feed", "check_nonempty"}]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_pairwise_join_or_python_udf(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_batch_filter_reaches_the_scan(spark, small_root):
    clean, _, _ = validate_feed(Sources(spark, small_root).payment_feed(),
                                spec.PAYMENT_REQUIRED, "2026-03-20")
    plan = _plan(clean)
    assert "PushedFilters: [IsNotNull(batch_date), EqualTo(batch_date,2026-03-20)" in plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(jobs.idle_inventory(spark, small_root))
    assert "ReadSchema: struct<inventory_id:bigint>" in plan


def test_rental_rows_are_shuffled_once_for_the_facts(spark, small_root):
    src = Sources(spark, small_root)
    plan = _plan(build_facts(src.payment_feed(), src.rental_feed(), src.inventory(), src.staff()))
    lines = plan.split("== Initial Plan ==")[-1].splitlines()
    at = next(i for i, line in enumerate(lines) if "rental_feed.parquet" in line)
    depth, above = lines[at].index("FileScan"), []  # the steps that the scanned rows go through
    for line in reversed(lines[:at]):
        start = re.search(r"\w", line)
        if start and start.start() < depth:
            depth = start.start()
            above.append(line[depth:].split(" ")[0])
    assert above[:above.index("Window")].count("Exchange") == 1
