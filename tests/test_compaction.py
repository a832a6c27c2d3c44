"""Compacted tables hold the same rows, in files that lookups can skip."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starload import spec
from starload.plans.compaction import LOOKUPS, compact, interleaved, table_sizes
from starload.plans.erasure import erase_customers
from starload.plans.warehouse import COPIES, PERSONAL, Warehouse, load_range
from starload.sources.tables import Sources

FIRST, MIDDLE, LAST = dt.date(2026, 3, 1), dt.date(2026, 3, 12), dt.date(2026, 3, 16)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: tuple((x is None, x) for x in row))


def _stored(wh):
    return {t: _rows(wh.read(t)) for t in spec.WAREHOUSE_TABLES}


def test_tables_stay_the_same_through_compaction_loads_replays_and_erasure(spark, small_root, scratch, monkeypatch):
    src, wh, plain = Sources(spark, small_root), Warehouse(spark, f"{scratch}/wh"), Warehouse(spark, f"{scratch}/plain")
    for one in (wh, plain):
        load_range(one, src, FIRST, MIDDLE)
    before = _stored(wh)

    with monkeypatch.context() as stopped:  # before readers change over
        stopped.setattr(Warehouse, "use_copies", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            compact(wh)
    assert wh.layout() == {} and _stored(wh) == before

    compact(wh)
    layout = wh.layout()
    assert {t: upto for t, (_, upto) in layout.items()} == dict.fromkeys(spec.WAREHOUSE_TABLES, MIDDLE)
    assert _stored(wh) == before
    assert {r.table_name: r.n_rows for r in table_sizes(wh).collect()} == {t: len(rows) for t, rows in before.items()}
    compact(wh)
    assert wh.layout() == layout

    for one in (wh, plain):  # the next days, then a corrected day that is in the compacted copy
        load_range(one, src, MIDDLE + dt.timedelta(days=1), LAST)
    assert wh.layout() == layout and _stored(wh) == _stored(plain)
    day = dt.date(2026, 3, 5)
    fewer = src.with_table("payment_feed", src.payment_feed().where((F.col("batch_date") != day) | (F.col("payment_id") % 2 == 0)))
    for one in (wh, plain):
        load_range(one, fewer, day, LAST)
    assert _stored(wh) == _stored(plain) and _stored(wh)["fact_sale"] != before["fact_sale"]

    compact(wh)
    gone = src.renter().select("customer_id", F.lit(LAST).alias("erased_on")).where("customer_id % 5 = 0").distinct()
    for one in (wh, plain):
        erase_customers(one, gone)
    assert _stored(wh) == _stored(plain)
    copies = spark.read.parquet(f"{wh.path(COPIES)}/dim_customer").join(gone, "customer_id")
    assert copies.count() and copies.where(F.coalesce(*PERSONAL).isNotNull()).count() == 0


def test_a_lookup_by_any_column_skips_most_files(spark, scratch):
    draw = "floor(rand({}) * {})"
    sales = spark.range(40_000).select(
        F.expr(f"timestamp_ntz'2026-03-01' + make_dt_interval({draw.format(1, 40)})").alias("payment_date"),
        F.expr(f"if(rand(5) < 0.1, 7, {draw.format(2, 900)})").alias("customer_id"),
        F.expr(draw.format(3, 500)).alias("film_id"), F.expr(draw.format(4, 16)).alias("store_id"))
    columns = LOOKUPS["fact_sale"]
    interleaved(sales, columns, 625).write.parquet(f"{scratch}/sales")
    files = [pq.read_metadata(f).row_group(0) for f in Path(scratch, "sales").glob("*.parquet")]
    assert sum(f.num_rows for f in files) == 40_000 and 40 <= len(files) <= 80
    for at, value in enumerate((dt.datetime(2026, 3, 20), 450, 250, 9)):
        ranges = [f.column(at).statistics for f in files]
        assert sum(r.min <= value <= r.max for r in ranges) <= len(files) * 0.6, columns[at]


def test_text_missing_values_and_empty_tables(spark):
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(["Łódź", "a", None, "", "Aa" * 90, "a"])], "id long, city string")
    assert _rows(interleaved(rows, ["id", "city"], 2)) == _rows(rows)
    assert interleaved(rows.limit(0), ["city"], 2).count() == 0
