"""Erase the personal data of customers who have left.

Names and street addresses become NULL in every stored version; versions, places and sales stay, so
totals by country or city don't change.  The warehouse keeps a list of erased customers, and loads and
replays leave out their data from extracts up to the day of the erasure (see ``customer_deltas``).
The list is written first: a stopped run has lost nothing and is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import spec
from starload.plans.customers import SCD2_REBUILD_FROM_SNAPSHOTS_SQL
from starload.plans.mart import Mart
from starload.plans.warehouse import COPIES, ERASED_TABLE, PERSONAL, Warehouse, without_personal_data
from starload.session import stored
from starload.sources.tables import read_or_empty


def departed_customers(renter: DataFrame) -> DataFrame:
    """Customers without a row in the newest extract, with its date: ``customer_id, erased_on``."""
    newest = renter.agg(F.max("snapshot_date").alias("erased_on"))
    last_seen = renter.groupBy("customer_id").agg(F.max("snapshot_date").alias("seen"))
    return (last_seen.join(F.broadcast(newest), F.col("seen") < F.col("erased_on"))  # a single row
            .select("customer_id", "erased_on"))


def erase_customers(wh: Warehouse, departed: DataFrame, marts: tuple[Mart, ...] = ()) -> None:
    """Erase customers from the stored dimension with its compacted copies, and from all versions of the marts.

    Only batches that still hold such data are rewritten, so a second run writes nothing.
    """
    departed = departed.select("customer_id", "erased_on")
    known = wh.erased().select("customer_id", "erased_on")
    new = stored(departed.join(known, ["customer_id", "erased_on"], "left_anti"), "erasures")
    if not new.isEmpty():
        new.write.mode("append").parquet(wh.path(ERASED_TABLE))
    folders = [wh.path("dim_customer"), *(path for mart in marts for path in mart.stored_paths("dim_customer"))]
    for path in folders:
        _erase_stored(wh, wh.read_path("dim_customer", path), path, "insert_date")
    copies = f"{wh.path(COPIES)}/dim_customer"
    ddl = f"{spec.WAREHOUSE_DDL['dim_customer']}, copy string"
    _erase_stored(wh, read_or_empty(wh.spark, copies, ddl), copies, "copy")


def _erase_stored(wh: Warehouse, rows: DataFrame, path: str, part: str) -> None:
    """Rewrite the partitions under ``path`` in which an erased customer still has personal data."""
    held = F.coalesce(*PERSONAL).isNotNull()
    last = wh.erased().groupBy("customer_id").agg(F.max("erased_on").alias("erased_on"))
    parts = (rows.where(held).join(last, "customer_id").where("insert_date <= erased_on")
             .select(part).distinct())
    changed = stored(without_personal_data(rows.join(parts, part, "left_semi"), wh.erased()), "erased-rows")
    (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(path))


# Reference SQL (DuckDB dialect): the whole history, without the personal data of customers who left.
ERASE_DEPARTED_CUSTOMERS_SQL = f"""
WITH here AS (SELECT customer_id FROM renter WHERE snapshot_date = (SELECT max(snapshot_date) FROM renter))
SELECT * REPLACE ({", ".join(f"CASE WHEN customer_id IN (FROM here) THEN {c} END AS {c}" for c in PERSONAL)})
FROM ({SCD2_REBUILD_FROM_SNAPSHOTS_SQL}) v
"""
