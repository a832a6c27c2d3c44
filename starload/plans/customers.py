"""Customer dimension: dated renter snapshots flattened with address and city.

Versions are type 2 history: a customer gets a new row, dated with the
snapshot's day, whenever its flattened attributes differ from the previous
snapshot that had it.  Absent customers are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.text import clean_text
from starload.operators.asof import interval_join, version_intervals
from starload.operators.scd2 import scd2_changes, version_history
from starload.sources.tables import as_date, snapshot_in_force
from starload.spec import CUSTOMER_ATTRS

CUSTOMER_COLUMNS = ["customer_id", *CUSTOMER_ATTRS, "insert_date"]


def built_customers(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Flattened rows per snapshot: renter (copies once) joined to address and city.

    Inner joins, so renters whose address or city is missing drop out (see
    ``lost_customers``).  Text is trimmed; case and Unicode form are kept.
    """
    r = renter.select("customer_id", "first_name", "last_name", "active", "address_id",
                      "snapshot_date").distinct()
    a = address.select("address_id", "address", "district", "city_id")
    c = city.select("city_id", F.col("city").alias("city_name"), "country")
    joined = r.join(a, "address_id").join(c, "city_id")
    return joined.select(
        "customer_id",
        clean_text(F.col("first_name")).alias("first_name"),
        clean_text(F.col("last_name")).alias("last_name"),
        F.col("active").cast("smallint").alias("active"),
        clean_text(F.col("address")).alias("address"),
        clean_text(F.col("district")).alias("district"),
        clean_text(F.col("city_name")).alias("city"),
        clean_text(F.col("country")).alias("country"),
        "snapshot_date")


def lost_customers(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Renter rows that the address or city join drops, per snapshot."""
    r = renter.select("customer_id", "address_id", "snapshot_date").distinct()
    a = address.select("address_id", "city_id")
    with_addr = r.join(a, "address_id", "left")
    no_city = with_addr.join(city.select("city_id"), "city_id", "left_anti")
    return no_city.select(
        "snapshot_date", "customer_id", "address_id",
        F.when(F.col("city_id").isNull(), F.lit("no_address")).otherwise(F.lit("no_city"))
        .alias("reason"))


def customer_versions(built: DataFrame, seed: DataFrame | None = None, null_safe: bool = True,
                      against: str = "latest") -> DataFrame:
    """Versions written by loading every snapshot of ``built`` in date order.

    ``seed`` holds versions already stored (dated before ``built``).
    """
    seed_rows = None
    if seed is not None:
        seed_rows = seed.select("customer_id", *CUSTOMER_ATTRS,
                                F.col("insert_date").alias("snapshot_date"))
    changes = scd2_changes(built, ["customer_id"], CUSTOMER_ATTRS, "snapshot_date",
                           seed=seed_rows, null_safe=null_safe, against=against)
    return changes.select("customer_id", *CUSTOMER_ATTRS,
                          F.col("snapshot_date").alias("insert_date"))


def load_dim_customer(built: DataFrame, batch_date, null_safe: bool = True,
                      against: str = "latest") -> DataFrame:
    """Versions batch ``batch_date`` appends when every earlier day was loaded.

    Only a snapshot dated ``batch_date`` can change anything; on other days
    the snapshot in force was already loaded, so the delta is empty.
    """
    b = as_date(batch_date)
    upto = built.where(F.col("snapshot_date") <= F.lit(b))
    versions = customer_versions(upto, null_safe=null_safe, against=against)
    return versions.where(F.col("insert_date") == F.lit(b))


def changed_renters(renter: DataFrame, batch_date) -> DataFrame:
    """Customer ids whose renter row in the snapshot in force on ``batch_date`` is not
    identical to their row in the previous snapshot (new customers included)."""
    b = as_date(batch_date)
    cols = [c for c in renter.columns if c not in ("snapshot_date", "last_update")]
    current = renter.where(F.col("snapshot_date") == F.lit(b)).select(*cols).distinct()
    earlier = renter.where(F.col("snapshot_date") < F.lit(b))
    previous = snapshot_in_force(earlier, b).select(*cols).distinct()
    cond = None
    for c in cols:
        term = current[c].eqNullSafe(previous[c])
        cond = term if cond is None else cond & term
    return current.join(previous, cond, "left_anti").select("customer_id").distinct()


def dim_customer_changed_only(renter: DataFrame, address: DataFrame, city: DataFrame,
                              batch_date) -> DataFrame:
    """The same delta as ``load_dim_customer``, rebuilding only changed customers.

    Address and city are current extracts shared by every snapshot, so a
    customer's flattened row can only change when its own renter row does.
    Customers whose renter row is identical to the previous snapshot's are
    semi-joined away before the address and city joins and the comparison.
    """
    b = as_date(batch_date)
    todo = changed_renters(renter, b)
    narrowed = renter.join(todo, "customer_id", "left_semi")
    built = built_customers(narrowed, address, city)
    return load_dim_customer(built, b)


def customer_history(versions: DataFrame) -> DataFrame:
    """Versions as validity intervals with a current flag."""
    hist = version_history(versions, ["customer_id"], "insert_date")
    return hist.select("customer_id", *CUSTOMER_ATTRS, "valid_from", "valid_to", "is_current")


def facts_with_customer_version(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact with the customer version in force on the payment's day.

    A payment before the customer's first version takes that first version;
    a customer without versions gives NULL version columns.  The interval
    join matches at most one version per fact.
    """
    versions = history.select("customer_id", "valid_from", "city", "country",
                              F.col("valid_from").alias("insert_date"))
    iv = version_intervals(versions, ["customer_id"], "insert_date", open_past=True)
    iv = iv.select("customer_id", "_from", "_to", F.col("valid_from").alias("version_from"),
                   "city", "country")
    day = F.to_date(F.col("payment_date"))
    joined = interval_join(facts, iv, ["customer_id"], day, "left")
    return joined.select("payment_id", "customer_id", "payment_date", "sale_amount",
                         "version_from", "city", "country")


def renter_snapshot_diff(renter: DataFrame) -> DataFrame:
    """Column-level changes of each customer between consecutive snapshots.

    Snapshot dates are numbered once (a tiny aggregate), and each snapshot's
    rows are joined to the previous snapshot's by customer id with a full
    outer join, so no snapshot is compared with more than its predecessor.
    """
    compared = ["store_id", "first_name", "last_name", "email", "address_id", "activebool",
                "create_date", "active"]
    rows = renter.select("customer_id", *compared, "snapshot_date").distinct()
    order = Window.orderBy("snapshot_date")
    dates = (rows.select("snapshot_date").distinct()
             .select("snapshot_date", F.lag("snapshot_date").over(order).alias("prev_date"),
                     F.lead("snapshot_date").over(order).alias("next_date")))
    cur = rows.join(dates.where(F.col("prev_date").isNotNull()).select("snapshot_date"),
                    "snapshot_date")
    prev = rows.join(dates.where(F.col("next_date").isNotNull())
                     .select("snapshot_date", "next_date"), "snapshot_date")
    c = cur.select("customer_id", F.col("snapshot_date").alias("s_date"),
                   *[F.col(x).alias(f"n_{x}") for x in compared])
    p = prev.select(F.col("customer_id").alias("p_customer_id"),
                    F.col("next_date").alias("p_next"),
                    *[F.col(x).alias(f"o_{x}") for x in compared])
    both = c.join(p, (c["customer_id"] == p["p_customer_id"]) & (c["s_date"] == p["p_next"]),
                  "full_outer")
    snap = F.coalesce("s_date", "p_next")
    cust = F.coalesce("customer_id", "p_customer_id")
    text = {x: (lambda v: F.date_format(v, "yyyy-MM-dd")) if x == "create_date"
            else (lambda v: v.cast("string")) for x in compared}
    entries = [F.when(F.col("p_customer_id").isNull(), F.array(F.struct(
        F.lit("added").alias("change"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"))))
        .when(F.col("customer_id").isNull(), F.array(F.struct(
            F.lit("removed").alias("change"), F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("old_value"),
            F.lit(None).cast("string").alias("new_value"))))
        .otherwise(F.filter(F.array(*[
            F.struct(
                F.when(~F.col(f"n_{x}").eqNullSafe(F.col(f"o_{x}")), F.lit("changed"))
                .alias("change"),
                F.lit(x).alias("column_name"),
                text[x](F.col(f"o_{x}")).alias("old_value"),
                text[x](F.col(f"n_{x}")).alias("new_value"))
            for x in compared]), lambda e: e["change"].isNotNull()))]
    exploded = both.select(snap.alias("snapshot_date"), cust.alias("customer_id"),
                           F.explode(entries[0]).alias("e"))
    return exploded.select("snapshot_date", "customer_id", "e.change", "e.column_name",
                           "e.old_value", "e.new_value")


# Reference SQL (DuckDB dialect) for the customer dimension.

BUILT_CUSTOMERS_SQL = """
SELECT r.customer_id, trim(r.first_name) AS first_name, trim(r.last_name) AS last_name,
       CAST(r.active AS SMALLINT) AS active, trim(a.address) AS address,
       trim(a.district) AS district, trim(c.city) AS city, trim(c.country) AS country,
       r.snapshot_date
FROM (SELECT DISTINCT customer_id, first_name, last_name, active, address_id, snapshot_date
      FROM renter) r
JOIN address a ON a.address_id = r.address_id
JOIN city c ON c.city_id = a.city_id
"""

_ATTRS = ["first_name", "last_name", "active", "address", "district", "city", "country"]
_CHANGED = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in _ATTRS)

SCD2_REBUILD_FROM_SNAPSHOTS_SQL = f"""
SELECT customer_id, {", ".join(_ATTRS)}, snapshot_date AS insert_date FROM (
  SELECT *, row_number() OVER w = 1 OR {_CHANGED} AS changed
  FROM ({BUILT_CUSTOMERS_SQL}) b
  WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)) x
WHERE changed
"""

LOAD_DIM_CUSTOMER_SQL = f"""
SELECT * FROM ({SCD2_REBUILD_FROM_SNAPSHOTS_SQL}) v WHERE insert_date = DATE '2026-03-15'
"""

DIM_CUSTOMER_HISTORY_SQL = f"""
SELECT customer_id, {", ".join(_ATTRS)}, insert_date AS valid_from,
       lead(insert_date) OVER (PARTITION BY customer_id ORDER BY insert_date) AS valid_to,
       lead(insert_date) OVER (PARTITION BY customer_id ORDER BY insert_date) IS NULL
         AS is_current
FROM ({SCD2_REBUILD_FROM_SNAPSHOTS_SQL}) v
"""

SNAPSHOT_AS_OF_SQL = """
SELECT DISTINCT * FROM renter
WHERE snapshot_date = (SELECT max(snapshot_date) FROM renter
                       WHERE snapshot_date <= DATE '2026-03-20')
"""

_ANY_NULL = " OR ".join(f"{a} IS NULL" for a in _ATTRS)

LOAD_DIM_CUSTOMER_LEGACY_RULES_SQL = f"""
SELECT customer_id, {", ".join(_ATTRS)}, snapshot_date AS insert_date FROM (
  SELECT *, min(snapshot_date) OVER (PARTITION BY customer_id, {", ".join(_ATTRS)})
              AS first_seen
  FROM ({BUILT_CUSTOMERS_SQL}) b) x
WHERE snapshot_date = DATE '2026-03-15' AND ({_ANY_NULL} OR snapshot_date = first_seen)
"""

_DIFF_COLUMNS = ["store_id", "first_name", "last_name", "email", "address_id", "activebool",
                 "create_date", "active"]


def _as_text(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%d')" if col.endswith("create_date") else \
        f"CAST({col} AS VARCHAR)"


RENTER_SNAPSHOT_DIFF_SQL = f"""
WITH r AS (SELECT DISTINCT customer_id, {", ".join(_DIFF_COLUMNS)}, snapshot_date FROM renter),
d AS (SELECT snapshot_date AS s, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
      FROM (SELECT DISTINCT snapshot_date FROM r) x),
pairs AS (SELECT s, p FROM d WHERE p IS NOT NULL),
cur AS (SELECT r.* FROM r JOIN pairs ON r.snapshot_date = pairs.s),
prev AS (SELECT r.*, pairs.s AS next_s FROM r JOIN pairs ON r.snapshot_date = pairs.p)
SELECT c.snapshot_date, c.customer_id, 'added' AS change, CAST(NULL AS VARCHAR) AS column_name,
       CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
FROM cur c WHERE NOT EXISTS (SELECT 1 FROM prev x WHERE x.customer_id = c.customer_id
                             AND x.next_s = c.snapshot_date)
UNION ALL
SELECT x.next_s, x.customer_id, 'removed', NULL, NULL, NULL
FROM prev x WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.customer_id = x.customer_id
                              AND c.snapshot_date = x.next_s)
""" + "".join(f"""UNION ALL
SELECT c.snapshot_date, c.customer_id, 'changed', '{col}', {_as_text("x." + col)},
       {_as_text("c." + col)}
FROM cur c JOIN prev x ON x.customer_id = c.customer_id AND x.next_s = c.snapshot_date
WHERE c.{col} IS DISTINCT FROM x.{col}
""" for col in _DIFF_COLUMNS)
