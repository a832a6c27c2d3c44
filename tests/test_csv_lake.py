"""Loading sales from CSV files, made up for the test, whose columns come in any order."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from starload import jobs
from starload.sources.csv_lake import csv_rows, read_staged_csv, stage_csv

DROPS = {
    "payment_feed/batch_date=2026-03-01/a.csv": """payment_id,customer_id,staff_id,rental_id,amount,payment_date
1,7.0,3.0,11.0, 4.99,2026-03-01 10:00:00.000001
9007199254740993,7,3,11,-0.50,2026-03-01 10:00:00
3,7.5,3,11,1.00,2026-03-01 10:00:00
4,7,3,11,"4,99",2026-03-01 10:00:00
5,7,3,11,4,99,2026-03-01 10:00:00
6,7,3,11,1.999,2026-03-01 10:00:00
""",
    "payment_feed/batch_date=2026-03-01/b.csv": """\ufeffamount,"note",payment_id,payment_date,rental_id,staff_id,customer_id
2.00,"said ""hi"", left",7,2026-03-01 11:00:00,11.0,3,8
,x,8,2026-03-01 11:00:00,11.0,3,8
""",
    "payment_feed/batch_date=2026-03-02/c.csv": """customer_id,payment_id,staff_id,rental_id,amount,payment_date
7,1,3,11,4.99,2026-03-01 10:00:00.000001
7,9,3,12,3.00,2026-03-02 10:00:00
""",
    "rental_feed/batch_date=2026-03-01/a.csv": """rental_id,rental_date,inventory_id,customer_id,return_date,staff_id,last_update
11,2026-03-01 09:00:00,5.0,7.0,,3.0,2026-03-01 09:00:00
""",
    "rental_feed/batch_date=2026-03-02/a.csv": """last_update,rental_id,rental_date,inventory_id,customer_id,return_date,staff_id
2026-03-02 09:00:00,12,2026-03-02 09:00:00,6.0,7.0,2026-03-02 10:00:00,3.0
""",
    "inventory/a.csv": "inventory_id,film_id,store_id,last_update\n5,50.0,2,2026-01-01 00:00:00\n",
    "inventory/b.csv": "film_id,inventory_id,store_id,last_update\n60.0,6,2,2026-01-01 00:00:00\n",
    "staff/a.csv": "staff_id,first_name,last_name,address_id,email,store_id,active,username,last_update\n"
                   "3,Ann,Lee,1,,1.0,true,ann,2026-01-01 00:00:00\n",
}


def _lake(root):
    for name, text in DROPS.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as f:
            f.write(text)
    return root


def test_sales_from_csv_files(spark, scratch):
    facts = jobs.load_sales_from_csv(spark, _lake(f"{scratch}/lake"), f"{scratch}/wh")
    found = {r["payment_id"]: (r["customer_id"], r["film_id"], r["store_id"], r["sale_amount"], r["insert_date"])
             for r in facts.collect()}
    one, two = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert found == {1: (7, 50, 1, Decimal("4.99"), one), 9007199254740993: (7, 50, 1, Decimal("-0.50"), one),
                     7: (8, 50, 1, Decimal("2.00"), one), 9: (7, 60, 1, Decimal("3.00"), two)}
    assert facts.where("payment_id = 1").first()["payment_date"].microsecond == 1
    bad = {r["raw_text"].split(",")[0]: r["reason"]
           for r in read_staged_csv(spark, f"{scratch}/wh/_staging", "payment_feed", "quarantine").collect()}
    assert bad == {"3": "bad_type", "4": "bad_amount", "5": "wrong_number_of_fields", "6": "bad_amount",
                   "": "missing_amount"}
    with open(f"{scratch}/lake/inventory/a.csv") as f:
        assert f.read() == DROPS["inventory/a.csv"]


def test_staging_again_replaces_and_extra_columns_are_ignored(spark, scratch):
    lake = _lake(f"{scratch}/lake")
    first = sorted(stage_csv(spark, lake, f"{scratch}/stage", "payment_feed").collect())
    assert first == sorted(stage_csv(spark, lake, f"{scratch}/stage", "payment_feed").collect())
    notes = csv_rows(spark, f"{lake}/payment_feed/batch_date=2026-03-01", ["payment_id", "note"]).collect()
    assert {r["note"] for r in notes} == {'said "hi", left', "x", None}


def test_lines_are_not_shuffled_to_meet_their_headers(spark, scratch):
    lake = _lake(f"{scratch}/lake")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = csv_rows(spark, f"{lake}/payment_feed", ["payment_id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
