"""Current state of every rental, maintained from the rental feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starload.plans.rentals import read_state_table, rental_state_table, state_updates
from starload.streaming.drops import read_drops_stream


def start_rental_upsert(spark: SparkSession, landing: str, state_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        buckets: int | None = None) -> StreamingQuery:
    table = rental_state_table(spark, state_path, buckets)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        table.upsert(state_updates(batch))

    stream = read_drops_stream(spark, landing, "rental_feed", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_rental_state(spark: SparkSession, state_path: str) -> DataFrame:
    return read_state_table(rental_state_table(spark, state_path))
