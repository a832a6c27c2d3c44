"""Published versions of the mart, over the smallest extracts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starload import jobs
from starload.plans.mart import OPEN, SETTLED, SUMMARY, Mart, run_and_publish, sales_as_published
from starload.plans.warehouse import Warehouse
from starload.sources.tables import Sources

FIRST = dt.date(2026, 3, 1)


def _day(n):
    return FIRST + dt.timedelta(days=n)


def _rows(df):
    key = lambda row: tuple((x is None, x) for x in row)
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=key)


def test_publishing_in_steps_or_at_once_gives_the_same(spark, small_root, scratch):
    src = Sources(spark, small_root, dated_stores=True)
    wh = Warehouse(spark, f"{scratch}/wh")
    steps, once = Mart(spark, f"{scratch}/steps"), Mart(spark, f"{scratch}/once")
    shown = {}
    for first, last in ((0, 5), (6, 6), (7, 15)):  # extracts are dated on days 0, 7 and 14
        run_and_publish(wh, steps, src, _day(first), _day(last))
        shown[last] = _rows(steps.read())
    once.publish(wh, _day(15), FIRST)
    assert _rows(steps.sales_summary()) == _rows(once.sales_summary())
    assert _rows(sales_as_published(steps)) == _rows(sales_as_published(once))
    assert steps.read(OPEN).count() and steps.read(SETTLED).count()
    for last, rows in shown.items():  # later versions leave earlier ones as they were
        assert _rows(steps.read(version=_day(last))) == rows
        assert _rows(once.read(version=_day(last))) == rows
    summary = steps.sales_summary().agg(F.sum("n_sales"), F.sum("revenue")).first()
    assert tuple(summary) == tuple(wh.read("fact_sale").agg(F.count("*"), F.sum("sale_amount")).first())


def test_a_publication_copies_only_what_changed(spark, small_root, scratch):
    src = Sources(spark, small_root, dated_stores=True)
    wh, mart = Warehouse(spark, f"{scratch}/wh"), Mart(spark, f"{scratch}/mart")
    run_and_publish(wh, mart, src, FIRST, _day(3))
    before = set(os.listdir(f"{scratch}/mart"))
    run_and_publish(wh, mart, src, _day(4), _day(4))
    (new,) = set(os.listdir(f"{scratch}/mart")) - before
    days = {t: {d for d in os.listdir(f"{scratch}/mart/{new}/table_name={t}") if "=" in d}
            for t in ("fact_sale", SUMMARY)}
    assert days == {t: {f"insert_date={_day(4)}"} for t in days}


def test_jobs_bring_a_mart_up_to_date_once(spark, small_root, scratch):
    roots = (f"{scratch}/mart", f"{scratch}/wh")
    first = _rows(jobs.mart_sales_summary(spark, small_root, *roots))
    assert first == _rows(jobs.mart_sales_summary(spark, small_root, *roots)) and first
    assert Mart(spark, roots[0]).versions().count() == 42
