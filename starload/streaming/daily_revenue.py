"""Daily payment totals kept current from the payment feed read as a stream.

Each payment id keeps a mergeable summary (its least and greatest value
tuple): an id counts once, under its payment day, while the two agree, and
drops out as soon as any drop sends it with other values.  Late rows simply
update their own day; nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.plans.payments import PAYMENT_VALUES, conform_payment_types
from starload.operators.merge import MergeTable
from starload.streaming.drops import read_drops_stream

TUPLE = ("struct<customer_id: bigint, staff_id: bigint, rental_id: bigint, "
         "amount: decimal(10,2), payment_date: timestamp_ntz>")
STATE_DDL = f"payment_id bigint, lo {TUPLE}, hi {TUPLE}"


def payment_state_table(spark: SparkSession, path: str, buckets: int | None = None
                        ) -> MergeTable:
    return MergeTable(spark, path, "payment_id", STATE_DDL,
                      lambda: [F.min("lo").alias("lo"), F.max("hi").alias("hi")], buckets)


def start_daily_revenue(spark: SparkSession, landing: str, state_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        buckets: int | None = None) -> StreamingQuery:
    table = payment_state_table(spark, state_path, buckets)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        tup = F.struct(*[F.col(c) for c in PAYMENT_VALUES])
        updates = conform_payment_types(batch).groupBy("payment_id").agg(
            F.min(tup).alias("lo"), F.max(tup).alias("hi"))
        table.upsert(updates)

    stream = read_drops_stream(spark, landing, "payment_feed", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_totals(state: DataFrame) -> DataFrame:
    """Counted payments and revenue per payment day from the per-id summaries."""
    agreed = state.where(F.col("lo") == F.col("hi"))
    return (agreed.groupBy(F.to_date("lo.payment_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.sum("lo.amount").cast("decimal(20,2)").alias("revenue")))


def read_daily_totals(spark: SparkSession, state_path: str) -> DataFrame:
    return daily_totals(payment_state_table(spark, state_path).read())
