"""Sales facts: payments joined to rentals, copies and staff, appended once per id.

Daily rule (batch B):

1. clean payment rows of B; copies of one id with equal values count once and
   an id whose rows differ in B is rejected for B;
2. ids loaded by an earlier batch are skipped;
3. each remaining payment joins its rental's latest row among rental drops up
   to B, that row's copy and the payment's own staff member (whose store is
   the fact's store); unmatched payments are reported and may load later.

Applying that rule day after day loads an id in the *first* batch where it is
a clean, unrejected candidate that matches.  So any range of days, or the
whole history, is one set-based job: build every (id, batch) attempt, as-of
join it to the rental state of its batch, and keep the earliest match per id.
The daily load is the same job over a one-day range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.asof import asof_running_max
from starload.plans.payments import (CLEAN_PAYMENTS_SQL, batch_candidates, conform_payment_types,
                                     quarantine_reason)
from starload.plans.rentals import rental_version
from starload.sources.tables import as_date, batches_between

# Stands for "loaded before the range" when no range start is given.
_EPOCH = dt.date(1970, 1, 1)


def fact_attempts(payments: DataFrame, rentals: DataFrame, inventory: DataFrame,
                  staff: DataFrame, first=None, last=None, loaded_before: DataFrame | None = None,
                  same_day_rentals: bool = False) -> DataFrame:
    """Every (payment_id, batch) candidate of the range with its join outcome.

    Columns: the payment's values, ``film_id``, ``store_id`` (the staff
    member's), ``inventory_store_id``, the rental's dates, ``reason`` (NULL
    when matched, else ``no_rental``, ``no_inventory`` or ``no_staff``) and
    ``load_batch``, the batch that loads the id (NULL if none does).

    ``loaded_before`` lists payment ids already in the fact table; their
    attempts count as already loaded.  With ``same_day_rentals`` a payment
    only sees rental rows of its own batch, the original job's join rule.
    """
    first, last = as_date(first), as_date(last)
    pay = batches_between(payments, first, last)
    cands = batch_candidates(conform_payment_types(pay)).where(~F.col("conflict"))
    # The as-of step runs over distinct (rental, batch) probe keys only, so a
    # rental with very many payments never sends them all through one window;
    # the candidates meet the result in a plain equi-join that adaptive
    # execution can split when one key is hot.  Rental rows go into its window as
    # they are: its running maximum needs no state per batch, and that would cost
    # a shuffle of its own.  Facts don't need the version's last tie-breakers.
    rental_rows = rentals if last is None else rentals.where(F.col("batch_date") <= F.lit(last))
    versions = (rental_rows.where(F.col("rental_id").isNotNull())
                .select("rental_id", "batch_date", rental_version().dropFields("customer_id", "staff_id").alias("v")))
    if same_day_rentals:
        state = versions.groupBy("rental_id", "batch_date").agg(F.max("v").alias("rv"))
    else:
        probes = cands.select("rental_id", "batch_date").distinct()
        state = asof_running_max(probes, versions, ["rental_id"], "batch_date", "v", "rv")
    state = state.where("rv is not null").select("rental_id", "batch_date", F.struct(
        "rv.inventory_id", "rv.rental_date", "rv.return_date").alias("rv"))
    matched = cands.join(state, ["rental_id", "batch_date"], "left")
    inv = inventory.select(F.col("inventory_id").alias("_inv_id"), "film_id",
                           F.col("store_id").alias("inventory_store_id"))
    stf = staff.select(F.col("staff_id").alias("_staff_id"), "store_id")
    joined = (matched
              .join(inv, F.col("rv.inventory_id") == F.col("_inv_id"), "left")
              .join(stf, F.col("staff_id") == F.col("_staff_id"), "left"))
    reason = (F.when(F.col("rv").isNull(), F.lit("no_rental"))
              .when(F.col("_inv_id").isNull(), F.lit("no_inventory"))
              .when(F.col("_staff_id").isNull(), F.lit("no_staff")))
    attempts = joined.select(
        "payment_id", "batch_date", "n_clean", "customer_id", "staff_id", "rental_id",
        "amount", "payment_date", "film_id", "store_id", "inventory_store_id",
        F.col("rv.rental_date").alias("rental_date"),
        F.col("rv.return_date").alias("return_date"),
        reason.alias("reason"))
    if loaded_before is not None:
        seen = loaded_before.select("payment_id").distinct().withColumn("_seen", F.lit(True))
        attempts = attempts.join(seen, "payment_id", "left")
        before = first - dt.timedelta(days=1) if first is not None else _EPOCH
        earlier = F.when(F.col("_seen"), F.lit(before))
    else:
        attempts = attempts.withColumn("_seen", F.lit(None).cast("boolean"))
        earlier = F.lit(None).cast("date")
    w = Window.partitionBy("payment_id")
    first_match = F.min(F.when(F.col("reason").isNull(), F.col("batch_date"))).over(w)
    return (attempts.withColumn("load_batch", F.coalesce(earlier, first_match))
            .drop("_seen"))


def facts_from_attempts(attempts: DataFrame) -> DataFrame:
    """The fact rows: each id's attempt in the batch that loads it."""
    loaded = attempts.where(F.col("batch_date") == F.col("load_batch"))
    return loaded.select(
        "payment_id", "customer_id", "film_id", "store_id", "payment_date",
        F.col("amount").alias("sale_amount"), "rental_date", "return_date",
        F.col("batch_date").alias("insert_date"))


def build_facts(payments: DataFrame, rentals: DataFrame, inventory: DataFrame,
                staff: DataFrame, first=None, last=None,
                loaded_before: DataFrame | None = None,
                same_day_rentals: bool = False) -> DataFrame:
    """Facts loaded by the batches from ``first`` to ``last``, in date order."""
    return facts_from_attempts(fact_attempts(payments, rentals, inventory, staff, first, last,
                                             loaded_before, same_day_rentals))


def load_fact_sale(payments: DataFrame, rentals: DataFrame, inventory: DataFrame,
                   staff: DataFrame, batch_date, same_day_rentals: bool = False) -> DataFrame:
    """Facts batch ``batch_date`` appends, given that every earlier day was loaded."""
    b = as_date(batch_date)
    facts = build_facts(payments, rentals, inventory, staff, None, b,
                        same_day_rentals=same_day_rentals)
    return facts.where(F.col("insert_date") == F.lit(b))


def unmatched_payments(attempts: DataFrame) -> DataFrame:
    """Clean, unrejected, not yet loaded payments of each batch that failed a join."""
    unmatched = attempts.where(
        F.col("reason").isNotNull()
        & (F.col("load_batch").isNull() | (F.col("batch_date") < F.col("load_batch"))))
    return unmatched.select("batch_date", "payment_id", "rental_id", "reason")


def staff_store_mismatch(attempts: DataFrame) -> DataFrame:
    """Loaded facts whose staff member's store differs from the copy's store."""
    loaded = attempts.where(F.col("batch_date") == F.col("load_batch"))
    return (loaded.where(F.col("store_id") != F.col("inventory_store_id"))
            .select("payment_id", F.col("store_id").alias("staff_store_id"),
                    "inventory_store_id", "film_id"))


def daily_reconciliation(payments: DataFrame, attempts: DataFrame) -> DataFrame:
    """Account for every payment feed row of every batch.

    quarantined + conflict + copy + already + unmatched + loaded = rows.
    """
    raw = payments.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(quarantine_reason().isNotNull()).alias("n_quarantined"))
    conflicts = (batch_candidates(conform_payment_types(payments))
                 .where(F.col("conflict"))
                 .groupBy("batch_date").agg(F.sum("n_clean").alias("n_conflict")))
    outcome = attempts.groupBy("batch_date").agg(
        F.sum(F.col("n_clean") - 1).alias("n_copy"),
        F.count_if(F.col("load_batch") < F.col("batch_date")).alias("n_already"),
        F.count_if(F.col("reason").isNotNull() & (
            F.col("load_batch").isNull() | (F.col("load_batch") > F.col("batch_date"))))
        .alias("n_unmatched"),
        F.count_if(F.col("load_batch") == F.col("batch_date")).alias("n_loaded"))
    out = raw.join(conflicts, "batch_date", "left").join(outcome, "batch_date", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "batch_date", "n_rows", "n_quarantined",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ["n_conflict", "n_copy", "n_already", "n_unmatched", "n_loaded"]])


# Reference SQL (DuckDB dialect) stating the fact load.  It looks up each
# candidate's rental row directly (a correlated lateral subquery), an
# independent formulation of the as-of join above.

def _fact_attempts_sql(rental_rows: str) -> str:
    """Attempts SQL; ``rental_rows`` says which rental rows a batch-B payment may see."""
    return f"""
WITH c AS ({CLEAN_PAYMENTS_SQL}),
cand AS (
  SELECT payment_id, batch_date, count(*) AS n_clean,
         count(DISTINCT row(customer_id, staff_id, rental_id, amount, payment_date)) AS n_tuples,
         min(customer_id) AS customer_id, min(staff_id) AS staff_id,
         min(rental_id) AS rental_id, min(amount) AS amount, min(payment_date) AS payment_date
  FROM c GROUP BY payment_id, batch_date),
looked AS (
  SELECT o.*, lr.found, lr.inventory_id, lr.rental_date, lr.return_date
  FROM cand o LEFT JOIN LATERAL (
    SELECT 1 AS found, inventory_id, rental_date, return_date FROM rental_feed r
    WHERE r.rental_id = o.rental_id AND {rental_rows}
    ORDER BY last_update DESC, (return_date IS NOT NULL) DESC, (inventory_id IS NOT NULL) DESC,
             return_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
             rental_date DESC NULLS LAST, customer_id DESC NULLS LAST, staff_id DESC NULLS LAST
    LIMIT 1) lr ON TRUE
  WHERE o.n_tuples = 1),
joined AS (
  SELECT l.*, i.film_id, i.store_id AS inventory_store_id, st.store_id,
    CASE WHEN l.found IS NULL THEN 'no_rental'
         WHEN i.inventory_id IS NULL THEN 'no_inventory'
         WHEN st.staff_id IS NULL THEN 'no_staff' END AS reason
  FROM looked l LEFT JOIN inventory i ON i.inventory_id = l.inventory_id
                LEFT JOIN staff st ON st.staff_id = l.staff_id)
SELECT *, min(CASE WHEN reason IS NULL THEN batch_date END) OVER (PARTITION BY payment_id)
            AS load_batch
FROM joined
"""


FACT_ATTEMPTS_SQL = _fact_attempts_sql("r.batch_date <= o.batch_date")

REBUILD_FACT_SALE_SQL = f"""
SELECT payment_id, customer_id, film_id, store_id, payment_date, amount AS sale_amount,
       rental_date, return_date, batch_date AS insert_date
FROM ({FACT_ATTEMPTS_SQL}) a WHERE batch_date = load_batch
"""

LOAD_FACT_SALE_SQL = f"""
SELECT * FROM ({REBUILD_FACT_SALE_SQL}) f WHERE insert_date = DATE '2026-03-20'
"""

LOAD_FACT_SALE_SAME_DAY_RENTALS_SQL = f"""
SELECT payment_id, customer_id, film_id, store_id, payment_date, amount AS sale_amount,
       rental_date, return_date, batch_date AS insert_date
FROM ({_fact_attempts_sql("r.batch_date = o.batch_date")}) a
WHERE batch_date = load_batch AND batch_date = DATE '2026-03-20'
"""

UNMATCHED_PAYMENTS_SQL = f"""
SELECT batch_date, payment_id, rental_id, reason FROM ({FACT_ATTEMPTS_SQL}) a
WHERE reason IS NOT NULL AND (load_batch IS NULL OR batch_date < load_batch)
"""

STAFF_STORE_MISMATCH_SQL = f"""
SELECT payment_id, store_id AS staff_store_id, inventory_store_id, film_id
FROM ({FACT_ATTEMPTS_SQL}) a WHERE batch_date = load_batch AND store_id <> inventory_store_id
"""

DAILY_RECONCILIATION_SQL = f"""
WITH a AS ({FACT_ATTEMPTS_SQL}),
c AS ({CLEAN_PAYMENTS_SQL}),
conflicts AS (
  SELECT batch_date, sum(n) AS n_conflict FROM (
    SELECT batch_date, payment_id, count(*) AS n FROM c GROUP BY batch_date, payment_id
    HAVING count(DISTINCT row(customer_id, staff_id, rental_id, amount, payment_date)) > 1) x
  GROUP BY batch_date),
raw AS (
  SELECT batch_date, count(*) AS n_rows, count(*) - (SELECT count(*) FROM c
         WHERE c.batch_date = p.batch_date) AS n_quarantined
  FROM payment_feed p GROUP BY batch_date),
outcome AS (
  SELECT batch_date, sum(n_clean - 1) AS n_copy,
         count(*) FILTER (WHERE load_batch < batch_date) AS n_already,
         count(*) FILTER (WHERE reason IS NOT NULL
                          AND (load_batch IS NULL OR load_batch > batch_date)) AS n_unmatched,
         count(*) FILTER (WHERE load_batch = batch_date) AS n_loaded
  FROM a GROUP BY batch_date)
SELECT r.batch_date, r.n_rows, r.n_quarantined, coalesce(n_conflict, 0) AS n_conflict,
       coalesce(n_copy, 0) AS n_copy, coalesce(n_already, 0) AS n_already,
       coalesce(n_unmatched, 0) AS n_unmatched, coalesce(n_loaded, 0) AS n_loaded
FROM raw r LEFT JOIN conflicts USING (batch_date) LEFT JOIN outcome USING (batch_date)
"""
