"""The nightly load: new files into the stored fact, its summaries and its monthly copy.

The fact is stored by month, and beside it, per month, the unfinished sums of
every summary.  A night writes only the months that its files change; the
summaries are then combined from the sums of all months, without reading the
fact again.  One release folder lists the current months and holds the finished
summaries, and becomes current as a whole.  The load log is written last: a run
that stops earlier leaves its files pending, and the next run merges the same
rows again, which changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clean as C
from tillroll.operators import enrich as E
from tillroll.operators import loads as L
from tillroll.operators import quality as Q
from tillroll.operators import summaries as S
from tillroll.operators import warehouse as W
from tillroll.plans.batch import SUMMARY_FOLDER, side_by_side
from tillroll.plans.warehouse import MONTH_LIST, merge_months
from tillroll.runtime import run_dir
from tillroll.schema import FEED_COLUMNS
from tillroll.sources import months, versions
from tillroll.sources.sinks import write_parquet
from tillroll.sources.tables import read_fact_history, read_load_log, read_txn_feed

RELEASES = "releases"
LOG = "load_log"
FACT = "fact"
SUMS = "monthly_sums"


def stored_months(spark: SparkSession, state_dir: str) -> list[Row] | None:
    """Folder, year and month of each month of the current release; None before the first one."""
    current = versions.current_version(spark, os.path.join(state_dir, RELEASES))
    return None if current is None else spark.read.parquet(os.path.join(current[1], MONTH_LIST)).collect()


def stored_fact(spark: SparkSession, state_dir: str, history: DataFrame) -> DataFrame:
    """The fact of the current release; ``history`` before the first one."""
    listed = stored_months(spark, state_dir)
    return history if listed is None else months.read_listed(spark, os.path.join(state_dir, FACT), listed, history.schema)


def kept_log(spark: SparkSession, state_dir: str, log: DataFrame) -> DataFrame:
    """``log`` with the attempts that nightly runs added to it."""
    log = log.select(*L.LOG_COLUMNS)
    return log.unionByName(versions.read_appended(spark, os.path.join(state_dir, LOG), log.schema))


def load_night(
    spark: SparkSession,
    feed: DataFrame,
    log: DataFrame,
    history: DataFrame,
    state_dir: str,
    load_time: dt.datetime = W.DEFAULT_LOAD_TIME,
    min_records: int = 10,
    max_null_percentage: float = 5.0,
) -> DataFrame:
    """Merge the sales of files not loaded yet into the stored fact and return it.

    Files that fail the quality limits are logged as failed and stay pending.
    With nothing to merge, the current release stays.
    """
    full_log = kept_log(spark, state_dir, log)
    pending = L.pending_rows(feed, full_log)
    # One row per file, used by the gate and by the log.
    verdicts = Q.file_quality(pending, min_records, max_null_percentage).persist()
    try:
        sales = E.enrich_sales(C.clean_sales(Q.gate_files(pending, verdicts).select(*FEED_COLUMNS)))
        batch = versions.replace_table(W.batch_for_merge(sales, load_time), os.path.join(state_dir, "batch"))
        if not batch.isEmpty():
            _release(batch, history, state_dir)
        passed = F.col("passed")
        attempts = verdicts.select(
            "source_file",
            F.when(passed, L.SUCCESS).otherwise(L.FAILED).alias("status"),
            F.when(~passed, F.format_string("%d rows, %.2f%% null", "rows", "worst_null_pct")).alias("message"),
        )
        L.attempt_entries(attempts, full_log, load_time).write.mode("append").parquet(os.path.join(state_dir, LOG))
    finally:
        verdicts.unpersist()
    return stored_fact(spark, state_dir, history)


def _release(batch: DataFrame, history: DataFrame, state_dir: str) -> None:
    """Write the months that ``batch`` changes and all summaries, then make them current together."""
    spark = batch.sparkSession
    fact_path, releases = os.path.join(state_dir, FACT), os.path.join(state_dir, RELEASES)
    written, kept = merge_months(batch, history, stored_months(spark, state_dir), fact_path)
    release = versions.new_folder(releases)
    listed = spark.createDataFrame(written + kept, months.LISTED_SCHEMA)
    listed.coalesce(1).write.parquet(os.path.join(release, MONTH_LIST))
    write_summaries(months.read_listed(spark, fact_path, written, history.schema), written[0]["folder"], state_dir, release)
    versions.switch_to(spark, releases, release)


def write_summaries(changed: DataFrame, folder: str, state_dir: str, release: str) -> None:
    """Write the sums of the ``changed`` months to ``folder``, and every summary of all listed months to ``release``."""
    spark = changed.sparkSession
    listed = spark.read.parquet(os.path.join(release, MONTH_LIST))
    # As many as there are months at most.
    folders = [r["folder"] for r in listed.select("folder").distinct().collect()]
    listed = listed.select("folder", F.col("year").alias("_year"), F.col("month").alias("_month"))

    def write(name: str) -> str:
        summary, path = S.PUBLISHED_SUMMARIES[name], os.path.join(state_dir, SUMS, name)
        write_parquet(summary.monthly_parts(changed).withColumn("folder", F.lit(folder)), os.path.join(path, folder))
        parts = spark.read.parquet(*[os.path.join(path, f) for f in folders])
        # A month written again later is out of date in its older folders.
        current = (parts["folder"] == listed["folder"]) & F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
        parts = parts.join(listed, current, "left_semi").drop("folder")
        write_parquet(summary.combine(parts), os.path.join(release, SUMMARY_FOLDER, name))
        return name

    side_by_side(write, list(S.PUBLISHED_SUMMARIES))


def nightly_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the files that the log lists as not loaded, and return the stored fact."""
    feed = read_txn_feed(spark, tables_dir, with_delivery=True)
    history = read_fact_history(spark, tables_dir).select(*W.WAREHOUSE_COLUMNS)
    return load_night(spark, feed, read_load_log(spark, tables_dir), history, run_dir(spark, "nightly"))


def republish_months(before: DataFrame, after: DataFrame, path: str) -> DataFrame:
    """Bring the monthly copy at ``path`` from ``before`` to ``after``; report the restated months."""
    spark = before.sparkSession
    report = versions.replace_table(W.restated_months(before, after), os.path.join(path, "restated"))
    changed = report.select("year", "month", F.col("rows_after").alias("rows"))
    same_month = after["year"].eqNullSafe(changed["year"]) & after["month"].eqNullSafe(changed["month"])
    months.replace_months(after.join(changed, same_month, "left_semi"), changed, path)
    return report


def republish_changed_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact by month, run the nightly load, and replace only the months it changed."""
    path = os.path.join(run_dir(spark, "monthly"), FACT)
    before = read_fact_history(spark, tables_dir).select(*W.WAREHOUSE_COLUMNS)
    months.replace_months(before, before.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows")), path)
    return republish_months(before, nightly_warehouse_load(spark, tables_dir), path)
