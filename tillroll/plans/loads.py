"""Loading jobs that keep state between runs: incremental loads and quarantine."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import clean as C
from tillroll.operators import enrich as E
from tillroll.operators import loads as L
from tillroll.operators import quality as Q
from tillroll.operators.warehouse import load_micros
from tillroll.runtime import run_dir
from tillroll.schema import FACT_SCHEMA, FEED_COLUMNS
from tillroll.sources.tables import read_load_log, read_txn_feed
from tillroll.sources.versions import read_appended

LOG_FOLDER = "load_log"
FACT_FOLDER = "fact"
QUARANTINE_FOLDER = "quarantine"


def published_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The fact rows of all completed loads.

    A load counts once the kept log has its entries, which are written last.
    Rows of a load that stopped before that are passed over; its files are
    still pending and the next load brings their rows.
    """
    done = spark.read.parquet(os.path.join(state_dir, LOG_FOLDER)).select(F.unix_micros("started_at").alias("load")).distinct()
    rows = spark.read.schema(T.StructType([*FACT_SCHEMA, T.StructField("load", T.LongType())])).parquet(os.path.join(state_dir, FACT_FOLDER))
    return rows.join(done, "load", "left_semi").select(*FACT_SCHEMA.names)


def load_pending_files(
    spark: SparkSession,
    feed: DataFrame,
    log: DataFrame,
    state_dir: str,
    load_time: dt.datetime | None = None,
    gate: bool = False,
    min_records: int = 10,
    max_null_percentage: float = 5.0,
) -> DataFrame:
    """Load the feed rows of files that have no successful attempt yet.

    With ``gate`` only pending files that pass the file quality limits are
    loaded and logged; the others stay pending.

    ``log`` is the load log kept so far; entries this job appends live in
    ``state_dir/load_log`` and count as part of it, so a rerun after success
    finds nothing pending.  The loaded rows are appended to
    ``state_dir/fact`` under a folder of their own, and that folder's rows
    are returned.  A load that stops at any point can be started again:
    :func:`published_rows` has each transaction of a file once.
    """
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    log_path = os.path.join(state_dir, LOG_FOLDER)
    full_log = log.select(*L.LOG_COLUMNS).unionByName(read_appended(spark, log_path, log.select(*L.LOG_COLUMNS).schema))
    pending = L.pending_rows(feed, full_log)
    if gate:
        pending = Q.gate_files(pending, Q.file_quality(pending, min_records, max_null_percentage))
    pending = pending.persist()
    try:
        files = pending.select("source_file").distinct()
        out_path = os.path.join(state_dir, FACT_FOLDER, f"load={load_micros(load_time)}")
        loaded = E.enrich_sales(C.clean_sales(pending.select(*FEED_COLUMNS)))
        loaded.write.mode("overwrite").parquet(out_path)
        entries = L.success_entries(files, full_log, load_time)
        entries.write.mode("append").parquet(log_path)
    finally:
        pending.unpersist()
    return spark.read.schema(FACT_SCHEMA).parquet(out_path)


def incremental_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart loading: process only the files without a successful attempt."""
    feed = read_txn_feed(spark, tables_dir, with_delivery=True)
    return load_pending_files(spark, feed, read_load_log(spark, tables_dir), run_dir(spark, "incremental"))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected delivered row, with its reason, to a quarantine table and read it back."""
    path = os.path.join(run_dir(spark, "quarantine"), QUARANTINE_FOLDER)
    C.quarantine(read_txn_feed(spark, tables_dir, with_delivery=True)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

