"""The batch run: read the feed once, clean, enrich, publish, summarise, report.

Published layout under one output folder:

* ``transformed_sales/``          the fact, partitioned by ``year`` and ``month``
* ``aggregations/<summary name>/`` one folder per summary
* ``report/``                     the end-of-run report rows
* warehouse tables through JDBC, when a connection is given

The fact is written first and the summaries are computed from the written
files, not from a cache: the input is read once, and losing an executor
never forces a re-read of the input.  Row counts of the stages are taken
with ``observe`` during the fact write, so counting costs no extra pass; the
number of rows written comes from the published files.
"""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import clean as C
from tillroll.operators import enrich as E
from tillroll.operators import quality as Q
from tillroll.operators import ranking as R
from tillroll.operators import summaries as S
from tillroll.runtime import run_dir
from tillroll.schema import FACT_SCHEMA, FEED_COLUMNS
from tillroll.sources import sinks
from tillroll.sources.delivery_csv import read_delivery_lines
from tillroll.sources.jdbc import (
    FACT_TABLE,
    SUMMARY_TABLE_PREFIX,
    WarehouseConnection,
    table_row_counts,
    write_warehouse_tables,
)
from tillroll.sources.tables import read_feed_lines, read_txn_feed

FACT_FOLDER = "transformed_sales"
SUMMARY_FOLDER = "aggregations"
REPORT_FOLDER = "report"

RUN_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("aggregations_computed", T.ArrayType(T.StringType())),
    ]
)

STAGE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_deduplicated", T.LongType()),
        T.StructField("rows_cleaned", T.LongType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


@dataclass
class StageCounts:
    rows_extracted: int
    rows_deduplicated: int
    rows_cleaned: int
    rows_written: int


def observed_fact(raw: DataFrame) -> tuple[DataFrame, dict[str, Observation]]:
    """The fact plan with row counters after extraction, deduplication and cleaning.

    The counters are read only after an action has run the plan.
    """
    obs = {name: Observation(name) for name in ("extracted", "deduplicated", "cleaned")}

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.observe(obs[name], F.count(F.lit(1)).alias("rows"))

    extracted = counted(raw.select(*FEED_COLUMNS), "extracted")
    deduped = counted(C.dedupe_transactions(extracted), "deduplicated")
    cleaned = counted(C.filter_valid(C.standardize(deduped)).select(*FEED_COLUMNS), "cleaned")
    return E.enrich_sales(cleaned), obs


def write_fact(raw: DataFrame, path: str) -> StageCounts:
    """Clean, enrich and publish the fact partitioned by year and month; return the stage counts."""
    fact, obs = observed_fact(raw)
    sinks.write_partitioned(fact, path, ["year", "month"])
    written = read_fact(raw.sparkSession, path).count()
    if not written:
        # Spark cuts a plan short once it sees that no rows are left, and its counters with it.
        return StageCounts(raw.count(), C.dedupe_transactions(raw.select(*FEED_COLUMNS)).count(), 0, 0)
    counts = {k: o.get["rows"] for k, o in obs.items()}
    return StageCounts(counts["extracted"], counts["deduplicated"], counts["cleaned"], written)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_partitioned(spark, path, FACT_SCHEMA)


def published_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact of the whole feed, written once to a new run folder.

    Jobs that use the fact several times start from here, so that the feed is
    read and deduplicated once.
    """
    path = os.path.join(run_dir(spark, "fact"), FACT_FOLDER)
    sinks.write_partitioned(E.enrich_sales(C.clean_sales(read_txn_feed(spark, tables_dir))), path, ["year", "month"])
    return read_fact(spark, path)


def write_summaries(fact: DataFrame, base: str, enabled: Sequence[str] | None = None, parallel: bool = True) -> list[str]:
    """Write each enabled summary to ``base/<name>``, replacing earlier content.

    The summaries are independent jobs over the same fact; with ``parallel``
    they are submitted together from driver threads, so the cluster runs
    their stages side by side.  Any failure is raised.
    """
    names = list(S.PUBLISHED_SUMMARIES) if enabled is None else list(enabled)

    def write(name: str) -> str:
        # Files keep no row order, so the folder gets the groups without the global sort.
        sinks.write_parquet(S.PUBLISHED_SUMMARIES[name].aggregate(fact), os.path.join(base, name))
        return name

    return side_by_side(write, names) if parallel else [write(n) for n in names]


def side_by_side(write: Callable[[str], str], names: Sequence[str]) -> list[str]:
    """Call ``write`` for all ``names`` from driver threads, so that the cluster runs their stages together."""
    if len(names) < 2:
        return [write(n) for n in names]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return list(pool.map(write, names))


def summary_folder_totals(spark: SparkSession, base: str, names: Sequence[str]) -> DataFrame:
    """Read each summary folder back: its row count and the sum of its revenue column."""
    parts = []
    for name in names:
        revenue_col = S.PUBLISHED_SUMMARIES[name].revenue_column
        df = spark.read.parquet(os.path.join(base, name))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(revenue_col).alias("revenue_total")).select(
                F.lit(name).alias("summary_name"), "row_count", "revenue_total"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class QualityGateError(RuntimeError):
    """The input failed a quality gate; nothing was written."""


@dataclass(frozen=True)
class QualityGates:
    """Limits that must hold before a run may write anything."""

    min_records: int = 10
    max_null_percentage: float = 5.0


def enforce_gates(raw: DataFrame, gates: QualityGates) -> None:
    """Raise :class:`QualityGateError` when the input breaks a gate (one aggregation into one row)."""
    counts = Q.null_counts(raw, FEED_COLUMNS).first()
    rows = counts["rows"]
    failures = [f"{rows} rows, fewer than {gates.min_records}"] if rows < gates.min_records else []
    for i, column in enumerate(FEED_COLUMNS):
        null_pct = 100.0 * counts[f"_null_{i}"] / rows if rows else 0.0
        if null_pct > gates.max_null_percentage:
            failures.append(f"{column} is {null_pct:.2f}% null")
    if failures:
        raise QualityGateError("; ".join(failures))


def run_batch(
    spark: SparkSession,
    raw: DataFrame,
    output_base: str,
    warehouse: WarehouseConnection | None = None,
    enabled: Sequence[str] | None = None,
    gates: QualityGates | None = None,
) -> DataFrame:
    """Run the whole batch over ``raw`` feed rows and return the one-row run result.

    With ``gates`` the input is checked first and a failing input stops the
    run before anything is written (at the cost of one more pass over it).
    Each summary reads from the written fact only the columns it needs.  An
    input without valid rows publishes an empty fact and empty summaries.
    Any failure raises; no result row is produced for a failed run.
    """
    start = time.monotonic()
    if gates is not None:
        enforce_gates(raw.select(*FEED_COLUMNS), gates)
    fact_path = os.path.join(output_base, FACT_FOLDER)
    counts = write_fact(raw, fact_path)
    fact = read_fact(spark, fact_path)
    names = write_summaries(fact, os.path.join(output_base, SUMMARY_FOLDER), enabled)
    summaries = {n: spark.read.parquet(os.path.join(output_base, SUMMARY_FOLDER, n)) for n in names}
    sinks.write_parquet(R.summary_report(fact, summaries), os.path.join(output_base, REPORT_FOLDER))
    if warehouse is not None:
        write_warehouse_tables(fact, summaries, warehouse)
    duration = time.monotonic() - start
    return spark.createDataFrame(
        [("success", counts.rows_written, float(duration), names)], RUN_RESULT_SCHEMA
    )


# -- jobs over a table folder -------------------------------------------------------------


def batch_sales_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily batch over the whole store feed, published under a new run folder."""
    return run_batch(spark, read_txn_feed(spark, tables_dir), run_dir(spark, "batch"))


def csv_batch_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch over uploaded CSV files, given as their raw lines."""
    records = read_delivery_lines(read_feed_lines(spark, tables_dir))
    return run_batch(spark, records, run_dir(spark, "csv-batch"))


def write_partitioned_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact of the whole feed, published by year and month."""
    return published_fact(spark, tables_dir)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, deduplicated, cleaned and written by one fact write."""
    path = os.path.join(run_dir(spark, "fact"), FACT_FOLDER)
    c = write_fact(read_txn_feed(spark, tables_dir), path)
    return spark.createDataFrame(
        [(c.rows_extracted, c.rows_deduplicated, c.rows_cleaned, c.rows_written)], STAGE_COUNTS_SCHEMA
    )


def write_summary_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact once, summarise it into a folder per summary, and report each folder's totals."""
    base = os.path.join(run_dir(spark, "summaries"), SUMMARY_FOLDER)
    names = write_summaries(published_fact(spark, tables_dir), base)
    return summary_folder_totals(spark, base, names)


def month_slice(fact: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Rows whose (year, month) lies in ``[first, last]``; a filter on partition columns only."""
    (y1, m1), (y2, m2) = first, last
    y, m = F.col("year"), F.col("month")
    after = (y > y1) | ((y == y1) & (m >= m1))
    before = (y < y2) | ((y == y2) & (m <= m2))
    return fact.where(after & before)


def fact_month_slice(
    spark: SparkSession, tables_dir: str, first: tuple[int, int] = (2024, 3), last: tuple[int, int] = (2024, 5)
) -> DataFrame:
    """Publish the fact, then read back only the partitions of the month range."""
    return month_slice(published_fact(spark, tables_dir), first, last)


# Ad hoc SQL over the published outputs, by default monthly revenue from the fact.
DEFAULT_OUTPUT_SQL = """
SELECT year, month, count(*) AS transactions, sum(total_amount) AS revenue
FROM sales_transactions
GROUP BY year, month
ORDER BY year NULLS FIRST, month NULLS FIRST
"""


def register_outputs(spark: SparkSession, output_base: str, names: Sequence[str] | None = None) -> list[str]:
    """Register the published fact and summaries as temporary views by name."""
    read_fact(spark, os.path.join(output_base, FACT_FOLDER)).createOrReplaceTempView("sales_transactions")
    views = ["sales_transactions"]
    for name in names or list(S.PUBLISHED_SUMMARIES):
        path = os.path.join(output_base, SUMMARY_FOLDER, name)
        spark.read.parquet(path).createOrReplaceTempView(name)
        views.append(name)
    return views


def sql_over_outputs(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_OUTPUT_SQL) -> DataFrame:
    """Publish the batch, register its outputs and run ``sql`` against them."""
    base = run_dir(spark, "batch")
    run_batch(spark, read_txn_feed(spark, tables_dir), base)
    register_outputs(spark, base)
    return spark.sql(sql)


def load_warehouse_tables(spark: SparkSession, tables_dir: str, connection: WarehouseConnection) -> DataFrame:
    """Replace the warehouse fact and summary tables through ``connection``; row counts read back.

    The content is published to a run folder first, so the database receives
    the written files' rows and the input is read once.
    """
    base = run_dir(spark, "warehouse")
    run_batch(spark, read_txn_feed(spark, tables_dir), base, warehouse=connection)
    tables = [FACT_TABLE] + [f"{SUMMARY_TABLE_PREFIX}{n}" for n in S.PUBLISHED_SUMMARIES]
    return table_row_counts(spark, tables, connection)
