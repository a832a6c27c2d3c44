"""Payment feed: quarantine, type conformance and per-id verdicts.

Feed amounts arrive as text.  A row is *clean* when it carries a payment,
customer and rental id and an amount that is an optional minus, digits and at
most two decimals, below 10^8 in size.  Clean rows are conformed to warehouse
types; all others are quarantined with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import money
from starload.functions.missing import MISSING_MARKERS

PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount",
                   "payment_date", "batch_date"]
# Columns that must agree for two rows of one payment id to be copies.
PAYMENT_VALUES = ["customer_id", "staff_id", "rental_id", "amount", "payment_date"]


def quarantine_reason(amount_col: str = "amount") -> Column:
    """The first reason a payment row cannot be loaded, or NULL when it is clean.

    Written as one SQL expression so the whole rule is parsed in the JVM at once.
    """
    markers = ", ".join(f"'{m}'" for m in MISSING_MARKERS)
    wide = f"try_cast(trim({amount_col}) AS decimal(38,2))"
    return F.expr(f"""CASE
        WHEN payment_id IS NULL THEN 'missing_payment_id'
        WHEN customer_id IS NULL THEN 'missing_customer_id'
        WHEN rental_id IS NULL THEN 'missing_rental_id'
        WHEN {amount_col} IS NULL OR {amount_col} IN ({markers}) THEN 'missing_amount'
        WHEN NOT trim({amount_col}) RLIKE {money.AMOUNT_PATTERN_SQL} THEN 'bad_amount'
        WHEN {wide} IS NULL OR abs({wide}) >= {money.AMOUNT_LIMIT} THEN 'amount_overflow'
        END""")


def quarantine_bad_payments(payments: DataFrame) -> DataFrame:
    """Every feed row that cannot be loaded as it stands, raw values kept, with its reason."""
    out = payments.select(*PAYMENT_COLUMNS, quarantine_reason().alias("reason"))
    return out.where(F.col("reason").isNotNull())


def conform_payment_types(payments: DataFrame) -> DataFrame:
    """Clean feed rows with ``amount`` as the exact decimal(10,2) of its text.

    Together with ``quarantine_bad_payments`` this partitions the feed.
    """
    return (payments.where(quarantine_reason().isNull())
            .select("payment_id", "customer_id", "staff_id", "rental_id",
                    money.parse_amount("amount").alias("amount"),
                    "payment_date", "batch_date"))


def _per_batch(conformed: DataFrame) -> DataFrame:
    """One row per payment id and batch: ``n`` rows with values from ``lo`` to ``hi``, which agree if equal.

    Nearly every row has a key of its own, so rows are dealt by id before they are grouped: combining
    them at the scan would hold all keys of a file split and save nothing.  Least and greatest
    structs are found in sorted order, which holds one group at a time.
    """
    values = F.struct(*PAYMENT_VALUES)
    return (conformed.repartition("payment_id").groupBy("payment_id", "batch_date")
            .agg(F.count("*").alias("n"), F.min(values).alias("lo"), F.max(values).alias("hi")))


def batch_candidates(conformed: DataFrame) -> DataFrame:
    """One row per payment id and batch: its values when all the batch's rows agree.

    ``n_clean`` counts the id's clean rows in the batch and ``conflict`` marks
    ids whose rows differ there (the values are then NULL).
    """
    return _per_batch(conformed).select(
        "payment_id", "batch_date", F.col("n").alias("n_clean"), F.expr("lo <> hi").alias("conflict"),
        *[F.expr(f"CASE WHEN lo = hi THEN lo.{c} END").alias(c) for c in PAYMENT_VALUES])


def dedup_payment_feed(conformed: DataFrame) -> DataFrame:
    """One verdict per payment id over all batches: single, copies or conflict.

    The values reported are those of the id's first batch when its rows there
    agree.  Rows are grouped per batch, then per id, after one shuffle and sort by ``payment_id``.
    """
    per_id = _per_batch(conformed).groupBy("payment_id").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_batches"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.expr("min(CASE WHEN batch_date IS NOT NULL THEN struct(batch_date, lo, hi) END)").alias("first"))
    return per_id.selectExpr(
        "payment_id", "n_rows", "n_batches",
        "CASE WHEN n_rows = 1 THEN 'single' WHEN lo = hi THEN 'copies' ELSE 'conflict' END AS status",
        "first.batch_date AS first_batch_date",
        *[f"CASE WHEN first.lo = first.hi THEN first.lo.{c} END AS {c}" for c in PAYMENT_VALUES])


# Reference SQL (DuckDB dialect, over tables registered under their own names)
# stating what the payment jobs return; tests compare the jobs with it.

CLEAN_PAYMENTS_SQL = r"""
SELECT payment_id, customer_id, staff_id, rental_id,
       CAST(TRY_CAST(trim(amount) AS DECIMAL(38,2)) AS DECIMAL(10,2)) AS amount,
       payment_date, batch_date
FROM payment_feed
WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL AND rental_id IS NOT NULL
  AND amount IS NOT NULL AND amount NOT IN ('', 'NULL', 'None')
  AND regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]{1,2})?')
  AND abs(TRY_CAST(trim(amount) AS DECIMAL(38,2))) < 100000000
"""

QUARANTINE_BAD_PAYMENTS_SQL = r"""
SELECT * FROM (
  SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date, batch_date,
    CASE WHEN payment_id IS NULL THEN 'missing_payment_id'
         WHEN customer_id IS NULL THEN 'missing_customer_id'
         WHEN rental_id IS NULL THEN 'missing_rental_id'
         WHEN amount IS NULL OR amount IN ('', 'NULL', 'None') THEN 'missing_amount'
         WHEN NOT regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN 'bad_amount'
         WHEN TRY_CAST(trim(amount) AS DECIMAL(38,2)) IS NULL
              OR abs(TRY_CAST(trim(amount) AS DECIMAL(38,2))) >= 100000000
           THEN 'amount_overflow'
    END AS reason
  FROM payment_feed) q
WHERE reason IS NOT NULL
"""

DEDUP_PAYMENT_FEED_SQL = f"""
WITH c AS ({CLEAN_PAYMENTS_SQL}),
per_id AS (
  SELECT payment_id, count(*) AS n_rows, count(DISTINCT batch_date) AS n_batches,
         count(DISTINCT row(customer_id, staff_id, rental_id, amount, payment_date)) AS n_tuples,
         min(batch_date) AS first_batch_date
  FROM c GROUP BY payment_id),
firsts AS (
  SELECT c.payment_id,
         count(DISTINCT row(customer_id, staff_id, rental_id, amount, payment_date)) AS k,
         min(customer_id) AS customer_id, min(staff_id) AS staff_id, min(rental_id) AS rental_id,
         min(amount) AS amount, min(payment_date) AS payment_date
  FROM c JOIN per_id p ON p.payment_id = c.payment_id AND c.batch_date = p.first_batch_date
  GROUP BY c.payment_id)
SELECT p.payment_id, n_rows, n_batches,
       CASE WHEN n_rows = 1 THEN 'single' WHEN n_tuples = 1 THEN 'copies' ELSE 'conflict' END
         AS status,
       first_batch_date,
       CASE WHEN k = 1 THEN f.customer_id END AS customer_id,
       CASE WHEN k = 1 THEN f.staff_id END AS staff_id,
       CASE WHEN k = 1 THEN f.rental_id END AS rental_id,
       CASE WHEN k = 1 THEN f.amount END AS amount,
       CASE WHEN k = 1 THEN f.payment_date END AS payment_date
FROM per_id p JOIN firsts f ON f.payment_id = p.payment_id
"""
