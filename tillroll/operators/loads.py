"""The load log: which delivery files are loaded, pending or stalled.

The log holds one row per load attempt.  Questions about it are per-file
aggregations; the files themselves are joined on ``source_file``.  There are
far fewer files than rows, so adaptive execution broadcasts the per-file side
once its real size is known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.operators.warehouse import load_time_literal

SUCCESS = "SUCCESS"
FAILED = "FAILED"
RUNNING = "RUNNING"

LOG_COLUMNS = ["run_id", "source_file", "attempt", "started_at", "finished_at", "status", "message"]


def loaded_files(log: DataFrame) -> DataFrame:
    """Files with at least one successful attempt."""
    return log.where(F.col("status") == SUCCESS).select("source_file").distinct()


def pending_rows(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Feed rows of files without a successful attempt (names match exactly)."""
    return feed.join(loaded_files(log), "source_file", "left_anti")


def stalled_loads(log: DataFrame) -> DataFrame:
    """Files whose latest attempt (highest number, then latest start) failed or never finished."""
    latest = log.groupBy("source_file").agg(
        F.max(F.struct("attempt", "started_at", "status", "message")).alias("_last"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return latest.where(F.col("_last.status").isin(FAILED, RUNNING)).select(
        "source_file",
        F.col("_last.attempt").alias("attempt"),
        F.col("_last.status").alias("status"),
        F.col("_last.started_at").alias("started_at"),
        F.col("_last.message").alias("message"),
        "attempts",
    )


def attempt_entries(files: DataFrame, log: DataFrame, at: dt.datetime) -> DataFrame:
    """New log rows for ``files`` (source_file, status, message), all attempted ``at`` one time.

    Each file gets the attempt after its last logged one.  Run ids are
    unique and above every id in the log; they come from
    ``monotonically_increasing_id``, so numbering needs no single task.
    """
    previous = log.groupBy("source_file").agg(F.max("attempt").alias("_last_attempt"))
    top_run = log.agg(F.coalesce(F.max("run_id"), F.lit(0))).scalar()
    numbered = files.join(previous, "source_file", "left")
    return numbered.select(
        (top_run + 1 + F.monotonically_increasing_id()).cast("long").alias("run_id"),
        "source_file",
        (F.coalesce(F.col("_last_attempt"), F.lit(0)) + 1).cast("int").alias("attempt"),
        load_time_literal(at).alias("started_at"),
        load_time_literal(at).alias("finished_at"),
        "status",
        F.col("message").cast("string").alias("message"),
    )


def success_entries(files: DataFrame, log: DataFrame, at: dt.datetime) -> DataFrame:
    """New log rows marking ``files`` (one column ``source_file``) as loaded."""
    loaded = files.select("source_file", F.lit(SUCCESS).alias("status"), F.lit(None).alias("message"))
    return attempt_entries(loaded, log, at)


def concurrent_loads(log: DataFrame) -> DataFrame:
    """For each UTC day: the most attempts that ran at one moment, and the first such moment.

    An attempt counts from its start up to, not including, its end.  It is
    divided at midnight, so every day is worked out by itself from its own
    starts and ends.  Attempts without an end after their start are left out.
    """
    microsecond = F.expr("INTERVAL 1 MICROSECOND")
    ran = log.where(F.col("finished_at") > F.col("started_at")).select("started_at", "finished_at")
    day = F.explode(F.sequence(utc_date("started_at"), utc_date(F.col("finished_at") - microsecond)))
    each_day = ran.withColumn("day", day)
    midnight = F.timestamp_seconds(F.unix_date("day").cast("long") * 86_400)
    begins = each_day.select("day", F.greatest("started_at", midnight).alias("at"), F.lit(1).alias("change"))
    ends = each_day.where(utc_date("finished_at") == F.col("day")).select("day", F.col("finished_at").alias("at"), F.lit(-1).alias("change"))
    moments = begins.unionByName(ends).groupBy("day", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    return (
        moments.withColumn("running", running)
        .groupBy("day", "running").agg(F.min("at").alias("at"))
        .groupBy("day").agg(F.max("running").alias("peak_loads"), F.max_by("at", "running").alias("peak_start"))
    )
