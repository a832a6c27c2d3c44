from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starload.plans import payments

DDL = ("payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount string, "
       "payment_date timestamp_ntz, batch_date date")
T0 = dt.datetime(2026, 3, 1, 10, 0)
D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def test_quarantine_reasons_in_order(spark):
    rows = [(None, 1, 1, 1, "1.00", T0, D1), (1, None, 1, 1, "x", T0, D1),
            (2, 1, 1, None, "1.00", T0, D1), (3, 1, 1, 1, "None", T0, D1),
            (4, 1, 1, 1, "4,99", T0, D1), (5, 1, 1, 1, "100000000.00", T0, D1),
            (6, 1, 1, 1, " 4.99", T0, D1)]
    df = spark.createDataFrame(rows, DDL)
    got = {r["payment_id"]: r["reason"] for r in payments.quarantine_bad_payments(df).collect()}
    assert got == {None: "missing_payment_id", 1: "missing_customer_id",
                   2: "missing_rental_id", 3: "missing_amount", 4: "bad_amount",
                   5: "amount_overflow"}


def test_conform_and_quarantine_partition_the_feed(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "payment_feed.parquet"))
    kept = payments.conform_payment_types(feed).count()
    bad = payments.quarantine_bad_payments(feed).count()
    assert kept + bad == feed.count()


def test_dedup_verdicts(spark):
    rows = [(1, 1, 1, 1, "1.00", T0, D1),
            (2, 1, 1, 1, "1.00", T0, D1), (2, 1, 1, 1, " 1.0", T0, D2),
            (3, 1, 1, 1, "1.00", T0, D1), (3, 1, 1, 1, "2.00", T0, D2)]
    df = payments.conform_payment_types(spark.createDataFrame(rows, DDL))
    got = {r["payment_id"]: r for r in payments.dedup_payment_feed(df).collect()}
    assert got[1]["status"] == "single" and got[1]["n_batches"] == 1
    assert got[2]["status"] == "copies" and got[2]["n_rows"] == 2
    assert got[3]["status"] == "conflict" and str(got[3]["amount"]) == "1.00"
    assert got[3]["first_batch_date"] == D1


def test_batch_candidates_reject_conflicting_ids(spark):
    rows = [(1, 1, 1, 1, "1.00", T0, D1), (1, 1, 1, 1, "1.00", T0, D1),
            (2, 1, 1, 1, "1.00", T0, D1), (2, 1, 1, 1, "1.01", T0, D1)]
    cands = payments.batch_candidates(payments.conform_payment_types(
        spark.createDataFrame(rows, DDL)))
    got = {r["payment_id"]: (r["conflict"], r["n_clean"]) for r in cands.collect()}
    assert got == {1: (False, 2), 2: (True, 2)}
    assert cands.where(F.col("conflict")).select("amount").first()[0] is None


def test_payments_are_grouped_after_they_are_dealt_by_id(spark):
    rows = spark.createDataFrame([], "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
                                     "amount decimal(10,2), payment_date timestamp_ntz, batch_date date")
    for job in (payments.dedup_payment_feed, payments.batch_candidates):
        plan = job(rows)._jdf.queryExecution().sparkPlan().toString()
        above, _ = plan.split("Exchange hashpartitioning(payment_id")
        assert "SortAggregate" in above and "HashAggregate" not in plan
