"""Store dimension: stores flattened with address, city and country.

The store, address and city extracts carry no date; they count as the
snapshot of every day, so a store gets a version on the first load and again
only when its flattened row changes.  Dated store extracts give the versions'
true dates (`store_history`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.text import clean_text
from starload.operators.scd2 import scd2_changes, version_history
from starload.sources.tables import as_date
from starload.spec import STORE_ATTRS

STORE_COLUMNS = ["store_id", *STORE_ATTRS, "insert_date"]


def built_stores(store: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Each store joined (inner) to its address and that address's city.

    A ``snapshot_date`` of the stores is kept.
    """
    keys = [c for c in ("store_id", "snapshot_date") if c in store.columns]
    s = store.select(*keys, "address_id").distinct()
    a = address.select("address_id", "address", "district", "postal_code", "city_id")
    c = city.select("city_id", F.col("city").alias("city_name"), "country")
    joined = s.join(a, "address_id").join(c, "city_id")
    return joined.select(
        *keys,
        clean_text(F.col("address")).alias("address"),
        clean_text(F.col("district")).alias("district"),
        clean_text(F.col("postal_code")).alias("postal_code"),
        clean_text(F.col("city_name")).alias("city"),
        clean_text(F.col("country")).alias("country"))


def load_dim_store(built: DataFrame, batch_date, stored: DataFrame | None = None) -> DataFrame:
    """Built rows that are new or differ from their latest stored version, dated B."""
    b = as_date(batch_date)
    rows = built.withColumn("insert_date", F.lit(b))
    seed = None
    if stored is not None:
        seed = stored.where(F.col("insert_date") < F.lit(b)).select(*STORE_COLUMNS)
    return scd2_changes(rows, ["store_id"], STORE_ATTRS, "insert_date", seed=seed)


def store_versions(built: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Versions of dated built rows, dated with their extract; ``seed`` holds those stored before."""
    if seed is not None:
        seed = seed.select("store_id", *STORE_ATTRS, F.col("insert_date").alias("snapshot_date"))
    changes = scd2_changes(built, ["store_id"], STORE_ATTRS, "snapshot_date", seed=seed)
    return changes.select("store_id", *STORE_ATTRS, F.col("snapshot_date").alias("insert_date"))


def store_history(built: DataFrame) -> DataFrame:
    """Versions of dated built rows as validity intervals with a current flag.

    A store that closed keeps its last version open, a move back is a version of
    its own, and a new manager alone is none.
    """
    versions = scd2_changes(built, ["store_id"], STORE_ATTRS, "snapshot_date")
    return version_history(versions, ["store_id"], "snapshot_date")


# Reference SQL (DuckDB dialect): the first load writes every built store.

LOAD_DIM_STORE_SQL = """
SELECT s.store_id, trim(a.address) AS address, trim(a.district) AS district,
       trim(a.postal_code) AS postal_code, trim(c.city) AS city, trim(c.country) AS country,
       DATE '2026-03-01' AS insert_date
FROM (SELECT DISTINCT store_id, address_id FROM store) s
JOIN address a ON a.address_id = s.address_id JOIN city c ON c.city_id = a.city_id
"""

_STORE_CHANGED = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in STORE_ATTRS)

# Versions are found among each store's dated rows, then closed by the next version.
DIM_STORE_HISTORY_SQL = f"""
SELECT store_id, {", ".join(STORE_ATTRS)}, snapshot_date AS valid_from,
       lead(snapshot_date) OVER v AS valid_to, lead(snapshot_date) OVER v IS NULL AS is_current
FROM (
  SELECT *, row_number() OVER w = 1 OR {_STORE_CHANGED} AS changed FROM (
    SELECT s.store_id, s.snapshot_date, trim(a.address) AS address, trim(a.district) AS district,
           trim(a.postal_code) AS postal_code, trim(c.city) AS city, trim(c.country) AS country
    FROM (SELECT DISTINCT store_id, address_id, snapshot_date FROM store_snapshot) s
    JOIN address a ON a.address_id = s.address_id JOIN city c ON c.city_id = a.city_id) b
  WINDOW w AS (PARTITION BY store_id ORDER BY snapshot_date)) x
WHERE changed
WINDOW v AS (PARTITION BY store_id ORDER BY snapshot_date)
"""
