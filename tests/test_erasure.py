"""Erased customers stay erased, over the smallest extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starload import jobs
from starload.plans.erasure import departed_customers, erase_customers
from starload.plans.mart import Mart
from starload.plans.warehouse import PERSONAL, Warehouse, load_range
from starload.sources.tables import Sources

FIRST, LAST = dt.date(2026, 3, 1), dt.date(2026, 4, 11)


def test_no_stored_file_keeps_or_regains_erased_data(spark, small_root, scratch):
    renter = Sources(spark, small_root).renter()
    left = (F.col("customer_id") % 5 == 0) & (F.col("snapshot_date") == F.lit(dt.date(2026, 4, 5)))
    src = Sources(spark, small_root).with_table("renter", renter.where(~left))  # a fifth leave at the end
    wh, mart = Warehouse(spark, f"{scratch}/wh"), Mart(spark, f"{scratch}/mart")
    load_range(wh, src, FIRST, LAST, tables=["dim_customer"])
    mart.publish(wh, LAST, FIRST)
    key = lambda row: tuple((x is None, x) for x in row)
    rows = lambda df: sorted(map(tuple, df.collect()), key=key)
    whole = wh.read("dim_customer").drop(*PERSONAL)
    before = rows(whole)
    gone = departed_customers(src.renter())
    assert gone.count()
    erase_customers(wh, gone, (mart,))
    erased = rows(wh.read("dim_customer"))
    assert rows(wh.read("dim_customer").drop(*PERSONAL)) == before
    assert rows(mart.read("dim_customer")) == erased

    load_range(wh, src, dt.date(2026, 3, 10), LAST, tables=["dim_customer"])  # a replay
    assert rows(wh.read("dim_customer")) == erased
    for path in (wh.path("dim_customer"), *mart.stored_paths("dim_customer")):
        held = wh.read_path("dim_customer", path).join(gone, "customer_id").where(F.coalesce(*PERSONAL).isNotNull())
        assert held.count() == 0
    files = set(spark.read.parquet(wh.path("dim_customer")).inputFiles())
    erase_customers(wh, gone, (mart,))
    assert set(spark.read.parquet(wh.path("dim_customer")).inputFiles()) == files
    assert rows(jobs.erase_departed_customers(spark, small_root, wh.root)) == erased
