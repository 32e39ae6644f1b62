"""Crediting purchases to clicks while events stream in.

Event files are read in the order of their times.  Each micro-batch looks for
the clicks of its purchases among its own events and the clicks that the batch
before it left as still recent; older clicks can match nothing more and are
forgotten.  Every batch writes folders named by its id, so one repeated after a
failure replaces its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.credits import CLICK, click_before_purchase, usable_events
from tillroll.sources.versions import read_appended
from tillroll.streaming.ingest import start_with_partitions, write_batch

EVENT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
CREDITED_SCHEMA = "purchase_id long, user_id long, purchase_ts timestamp_ntz, click_id long, click_ts timestamp_ntz"
CREDITED = "credited"
RECENT = "recent_clicks"


def _recent_clicks(spark: SparkSession, output: str, batch_id: int, schema: StructType) -> DataFrame:
    """The clicks left by the batch before ``batch_id``; the read fails if they are missing."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(output, RECENT, f"batch_id={batch_id - 1}"))


def run_click_credits(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    within_minutes: int = 60,
    files_per_trigger: int = 1,
    shuffle_partitions: int | None = None,
) -> None:
    """Credit the purchases in the event files available now, going on where the checkpoint ended.

    Files must land in the order of their events' times.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = usable_events(batch)
        events = new.unionByName(_recent_clicks(batch.sparkSession, output, batch_id, new.schema)).distinct().persist()
        try:
            write_batch(click_before_purchase(events, within_minutes), os.path.join(output, CREDITED), batch_id)
            end = events.agg(F.max("ts").alias("_end"))
            recent = F.col("ts") + F.expr(f"INTERVAL {int(within_minutes)} MINUTE") >= F.col("_end")
            # One row, the latest time, goes to every task.
            kept = events.where(F.col("event_type") == CLICK).join(F.broadcast(end), recent).drop("_end")
            write_batch(kept, os.path.join(output, RECENT), batch_id)
        finally:
            events.unpersist()

    events = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = start_with_partitions(spark, writer, shuffle_partitions)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def credited_purchases(spark: SparkSession, output: str) -> DataFrame:
    """All purchases credited so far; one delivered again in a later file counts once."""
    return read_appended(spark, os.path.join(output, CREDITED), CREDITED_SCHEMA).drop("batch_id").distinct()
