from __future__ import annotations

import os

import pandas as pd
import pytest

from starload import jobs
from starload.plans import facts
from starload.sources.tables import Sources
from tests.brute_force import facts_day_by_day

FACT_COLS = ["payment_id", "customer_id", "film_id", "store_id", "payment_date", "sale_amount",
             "rental_date", "return_date", "insert_date"]


def _pandas(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet")).toPandas()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df[FACT_COLS].copy()
    df["sale_amount"] = df["sale_amount"].map(lambda v: str(v))
    df["return_date"] = df["return_date"].astype("datetime64[us]")
    df["insert_date"] = df["insert_date"].astype(str)
    for c in ("payment_id", "customer_id", "film_id", "store_id"):
        df[c] = df[c].astype("int64")
    return df.sort_values("payment_id").reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebuild_matches_day_by_day_loads(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = jobs.rebuild_fact_sale(spark, root).toPandas()
    want = facts_day_by_day(_pandas(spark, root, "payment_feed"),
                            _pandas(spark, root, "rental_feed"),
                            _pandas(spark, root, "inventory"), _pandas(spark, root, "staff"))
    assert len(got) == got["payment_id"].nunique()
    pd.testing.assert_frame_equal(_norm(got), _norm(want), check_dtype=False)


def test_same_day_rule_matches_day_by_day(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    src = Sources(spark, root)
    got = facts.build_facts(src.payment_feed(), src.rental_feed(), src.inventory(), src.staff(),
                            same_day_rentals=True).toPandas()
    want = facts_day_by_day(_pandas(spark, root, "payment_feed"),
                            _pandas(spark, root, "rental_feed"),
                            _pandas(spark, root, "inventory"), _pandas(spark, root, "staff"),
                            same_day=True)
    pd.testing.assert_frame_equal(_norm(got), _norm(want), check_dtype=False)


def test_reconciliation_accounts_for_every_row(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rec = jobs.daily_reconciliation(spark, root).toPandas()
    parts = rec[["n_quarantined", "n_conflict", "n_copy", "n_already", "n_unmatched",
                 "n_loaded"]].sum(axis=1)
    assert (parts == rec["n_rows"]).all()
    loaded = jobs.rebuild_fact_sale(spark, root).count()
    assert rec["n_loaded"].sum() == loaded


def test_unmatched_never_share_batch_and_id_with_loaded(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    um = jobs.unmatched_payments(spark, root)
    fa = jobs.rebuild_fact_sale(spark, root).withColumnRenamed("insert_date", "batch_date")
    assert um.join(fa, ["batch_date", "payment_id"]).count() == 0
