from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.operators.merge import MergeTable
from starload.plans import rentals, warehouse
from starload.plans.mart import Mart, run_and_publish
from starload.plans.warehouse import (Warehouse, backfill, load_range, read_fact_periods, replay,
                                      write_fact_periods)
from starload.sources.tables import Sources

FIRST, LAST = dt.date(2026, 3, 1), dt.date(2026, 4, 11)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _tables(wh):
    return {t: wh.read(t) for t in ("dim_date", "dim_film", "dim_store", "dim_customer",
                                    "fact_sale")}


def test_backfill_matches_set_based_rebuilds_and_resumes(spark, small_root, scratch):
    src = Sources(spark, small_root)
    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    warehouse.backfill(wh, src, FIRST, dt.date(2026, 3, 10), chunk_days=4)
    report = warehouse.backfill(wh, src, FIRST, LAST)
    assert report.count() == 42 * 5
    assert _same(wh.read("fact_sale"), jobs.rebuild_fact_sale(spark, small_root))
    assert _same(wh.read("dim_customer"), jobs.scd2_rebuild_from_snapshots(spark, small_root))
    totals = {r["table_name"]: r["n"] for r in
              report.groupBy("table_name").agg(F.sum("rows_written").alias("n")).collect()}
    assert totals["fact_sale"] == wh.read("fact_sale").count()


def test_rerun_of_a_day_changes_nothing(spark, small_root, scratch):
    src = Sources(spark, small_root)
    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    day = dt.date(2026, 3, 15)
    warehouse.backfill(wh, src, FIRST, day - dt.timedelta(days=1))
    first = warehouse.run_daily_batch(wh, src, day, f"{scratch}/stage")
    before = {t: df.collect() for t, df in _tables(wh).items()}
    second = warehouse.run_daily_batch(wh, src, day, f"{scratch}/stage")
    after = {t: df.collect() for t, df in _tables(wh).items()}
    assert sorted(first.collect()) == sorted(second.collect())
    for t in before:
        assert sorted(before[t]) == sorted(after[t])
    state = rentals.read_state_table(rentals.rental_state_table(spark, wh.path("rental_state")))
    upto = jobs.rental_latest_state(spark, small_root, day)
    assert _same(state, upto)
    exceptions = warehouse.read_exceptions(wh).where(F.col("batch_date") == F.lit(day))
    assert exceptions.where(F.col("report") == "unmatched_payment").count() == \
        jobs.unmatched_payments(spark, small_root).where(F.col("batch_date") == F.lit(day)).count()
    staged = warehouse.read_staged(spark, f"{scratch}/stage", "payment_feed", day)
    quarantined = warehouse.read_staged(spark, f"{scratch}/stage", "payment_feed", day,
                                        "quarantine")
    drop = src.payment_feed().where(F.col("batch_date") == F.lit(day))
    assert staged.count() + quarantined.count() == drop.count()


def test_corrected_empty_batch_loses_its_rows(spark, small_root, scratch):
    src = Sources(spark, small_root)
    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    day = dt.date(2026, 3, 5)
    warehouse.backfill(wh, src, FIRST, dt.date(2026, 3, 8))
    assert wh.read("fact_sale").where(F.col("insert_date") == F.lit(day)).count() > 0
    emptied = src.with_table("payment_feed",
                             src.payment_feed().where(F.col("batch_date") != F.lit(day)))
    warehouse.replay(wh, emptied, day, dt.date(2026, 3, 8))
    assert wh.read("fact_sale").where(F.col("insert_date") == F.lit(day)).count() == 0
    expected = jobs.facts.build_facts(emptied.payment_feed(), src.rental_feed(), src.inventory(),
                                      src.staff(), None, dt.date(2026, 3, 8))
    assert _same(wh.read("fact_sale"), expected)


def test_failed_publication_keeps_previous_mart(spark, small_root, scratch):
    src = Sources(spark, small_root)
    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    mart = Mart(spark, f"{scratch}/mart")
    run_and_publish(wh, mart, src, FIRST, dt.date(2026, 3, 3))
    shown = mart.read().count()

    class Broken(warehouse.Warehouse):
        def write_batches(self, table, rows, days=None):
            raise OSError("made-up write failure for the test")

    try:
        run_and_publish(Broken(spark, wh.root), mart, src, dt.date(2026, 3, 4),
                                  dt.date(2026, 3, 4))
    except OSError:
        pass
    assert mart.current_version() == dt.date(2026, 3, 3)
    assert mart.read().count() == shown


def test_period_layout_reads_back_one_period(spark, small_root, scratch):
    path = f"{scratch}/by_period"
    facts = jobs.rebuild_fact_sale(spark, small_root)
    warehouse.write_fact_periods(facts, path)
    warehouse.write_fact_periods(facts, path)
    back = warehouse.read_fact_periods(spark, path)
    assert back.count() == facts.count()
    one = warehouse.read_fact_periods(spark, path, "2026-H1")
    assert one.where(F.month("payment_date") > 6).count() == 0


def test_create_and_reset_tables(spark, small_root, scratch):
    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    wh.create_tables()
    assert all(wh.read(t).count() == 0 for t in ("dim_date", "fact_sale"))
    warehouse.backfill(wh, Sources(spark, small_root), FIRST, dt.date(2026, 3, 3))
    wh.create_tables()
    assert wh.read("fact_sale").count() > 0
    wh.register_views("wh_")
    assert spark.sql("SELECT count(*) FROM wh_fact_sale").first()[0] > 0
    wh.create_tables(reset=True)
    assert wh.read("fact_sale").count() == 0 and wh.completed_days() == []


def test_daily_report_agrees_with_single_table_jobs(spark, small_root, scratch):
    day = dt.date(2026, 3, 15)
    report = {r["table_name"]: r for r in jobs.run_daily_batch(
        spark, small_root, day, warehouse_root=f"{scratch}/wh").collect()}
    loads = {"dim_date": jobs.load_dim_date, "dim_film": jobs.load_dim_film,
             "dim_store": jobs.load_dim_store, "dim_customer": jobs.load_dim_customer,
             "fact_sale": jobs.load_fact_sale}
    for table, job in loads.items():
        assert report[table]["rows_written"] == job(spark, small_root, day).count(), table
    checks = {r["transform"]: r["n_rows"] for r in
              jobs.check_nonempty(spark, small_root, day).collect()}
    assert {t: report[t]["rows_in"] for t in checks} == checks
    rec = jobs.daily_reconciliation(spark, small_root).where(
        F.col("batch_date") == F.lit(day)).first()
    assert report["fact_sale"]["rows_rejected"] == rec["n_quarantined"] + rec["n_conflict"]
    assert report["fact_sale"]["rows_written"] == rec["n_loaded"]


def _small_feed(src, last):
    """The extracts' feeds up to a day, so that these runs stay short."""
    day = F.lit(dt.date.fromisoformat(last))
    for feed in ("payment_feed", "rental_feed"):
        src = src.with_table(feed, src.table(feed).where(F.col("batch_date") <= day))
    return src


def test_merge_table_keeps_its_bucket_count(spark, scratch):
    table = MergeTable(spark, f"{scratch}/merge", "id", "id bigint, n int", lambda: [F.max("n").alias("n")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (4, 6):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            table.upsert(spark.range(50).select("id", F.lit(parts).alias("n")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((r["id"], r["n"]) for r in table.read().collect()) == [(i, 6) for i in range(50)]


def test_facts_only_load_does_not_complete_a_day(spark, small_root, scratch):
    src, wh = _small_feed(Sources(spark, small_root), "2026-03-03"), Warehouse(spark, f"{scratch}/wh")
    load_range(wh, src, "2026-03-01", "2026-03-02", tables=["fact_sale"])
    assert wh.completed_days() == []
    backfill(wh, src, "2026-03-01", "2026-03-02")
    assert wh.read("dim_customer").count() > 0 and len(wh.completed_days()) == 2


def test_replay_runs_on_to_the_latest_day_and_rebuilds_rentals(spark, small_root, scratch):
    src, wh = _small_feed(Sources(spark, small_root), "2026-03-05"), Warehouse(spark, f"{scratch}/wh")
    whole = src.payment_feed()
    held_back = src.with_table("payment_feed", whole.where("not (batch_date = '2026-03-02' and payment_id % 2 = 0)"))
    load_range(wh, held_back, "2026-03-01", "2026-03-05", tables=["fact_sale"])
    replay(wh, src, "2026-03-02", "2026-03-03")
    ids = [r[0] for r in wh.read("fact_sale").select("payment_id").collect()]
    direct = Warehouse(spark, f"{scratch}/direct")
    load_range(direct, src, "2026-03-01", "2026-03-05", tables=["fact_sale"])
    assert sorted(ids) == sorted(r[0] for r in direct.read("fact_sale").select("payment_id").collect())
    empty = src.with_table("payment_feed", whole.limit(0)).with_table("rental_feed", src.rental_feed().limit(0))
    replay(wh, empty, "2026-03-01", "2026-03-05")
    assert wh.read("fact_sale").count() == 0
    assert rentals.rental_state_table(spark, f"{scratch}/wh/rental_state").read().count() == 0


def test_failed_republication_leaves_the_mart_as_it_was(spark, small_root, scratch):
    src, wh = _small_feed(Sources(spark, small_root), "2026-03-03"), Warehouse(spark, f"{scratch}/wh")
    load_range(wh, src, "2026-03-01", "2026-03-03", tables=["fact_sale"])
    mart = Mart(spark, f"{scratch}/mart")
    mart.publish(wh, "2026-03-03")
    before = mart.read().count()

    class Broken(Warehouse):
        def read(self, table, before=None, upto=None):
            return super().read(table, before, upto).withColumn("store_id", F.raise_error(F.lit("lost")))

    with pytest.raises(Exception, match="lost"):
        mart.publish(Broken(spark, wh.root), "2026-03-03")
    assert mart.read().count() == before > 0


def test_rewriting_one_batch_of_a_period_keeps_the_others(spark, small_root, scratch):
    src, wh = _small_feed(Sources(spark, small_root), "2026-03-03"), Warehouse(spark, f"{scratch}/wh")
    load_range(wh, src, "2026-03-01", "2026-03-03", tables=["fact_sale"])
    facts = wh.read("fact_sale")
    write_fact_periods(facts, f"{scratch}/periods")
    write_fact_periods(facts.where("insert_date = '2026-03-02'"), f"{scratch}/periods")
    assert read_fact_periods(spark, f"{scratch}/periods").count() == facts.count()
