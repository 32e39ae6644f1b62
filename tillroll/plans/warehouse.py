"""Warehouse jobs: merge the batch into the stored fact, conform, repair, load state."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tillroll.operators import loads as L
from tillroll.operators import summaries as S
from tillroll.operators import warehouse as W
from tillroll.plans.sales import fact
from tillroll.runtime import run_dir
from tillroll.sources import months
from tillroll.sources.tables import read_fact_history, read_load_log
from tillroll.sources.versions import read_table, replace_table

# The folder that names the current months of a fact stored by month.
MONTH_LIST = "months"


def merged_fact(spark: SparkSession, tables_dir: str, load_time=W.DEFAULT_LOAD_TIME) -> DataFrame:
    """The stored fact with this batch merged in (lazy, not yet written)."""
    batch = W.batch_for_merge(fact(spark, tables_dir), load_time)
    return W.upsert(read_fact_history(spark, tables_dir), batch)


def merge_months(
    batch: DataFrame, history: DataFrame, stored: Sequence[Row] | None, path: str
) -> tuple[list[Row], list[Row]]:
    """Merge warehouse rows into the fact stored by month at ``path``: the months written and those left alone.

    ``stored`` lists the fact's months; None stands for a fact not stored yet,
    whose rows are ``history``.  Only months that get a row of the batch or lose
    one to it are written again.  To find the latter, just the ids of the other
    months are read.
    """
    if stored is None:
        return months.write_months(W.upsert(history, batch), path), []
    spark, schema = batch.sparkSession, W.upsert(history, batch).schema
    replaced = months.read_listed(spark, path, stored, schema).join(batch.select("transaction_id"), "transaction_id", "left_semi")
    changed = batch.select(*months.MONTHS).unionByName(replaced.select(*months.MONTHS)).distinct()
    # At most one row per calendar month.
    touched = {(r["year"], r["month"]) for r in changed.collect()}
    old = [m for m in stored if (m["year"], m["month"]) in touched]
    written = months.write_months(W.upsert(months.read_listed(spark, path, old, schema), batch), path)
    return written, [m for m in stored if (m["year"], m["month"]) not in touched]


def merge_into_stored(spark: SparkSession, batch: DataFrame, history: DataFrame, table_path: str) -> DataFrame:
    """Merge warehouse rows into the fact stored by month at ``table_path`` and read it back.

    ``history`` is the table's content before its first version.
    """
    current = read_table(spark, os.path.join(table_path, MONTH_LIST))
    stored = None if current is None else current.collect()
    written, kept = merge_months(batch, history, stored, table_path)
    if written:
        replace_table(spark.createDataFrame(written + kept, months.LISTED_SCHEMA).coalesce(1), os.path.join(table_path, MONTH_LIST))
    return months.read_listed(spark, table_path, written + kept, W.upsert(history, batch).schema)


def upsert_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored fact with this batch merged into it."""
    batch = W.batch_for_merge(fact(spark, tables_dir))
    return merge_into_stored(spark, batch, read_fact_history(spark, tables_dir), run_dir(spark, "fact_history"))


def category_sales_after_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category sales over the whole warehouse fact once this batch is merged in."""
    return S.SALES_BY_CATEGORY.compute(merged_fact(spark, tables_dir))


def merge_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = W.batch_for_merge(fact(spark, tables_dir))
    return W.merge_changes(read_fact_history(spark, tables_dir), batch)


def conform_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.conform_to_warehouse(fact(spark, tables_dir))


def legacy_category_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.repair_legacy_categories(read_fact_history(spark, tables_dir))


def stalled_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.stalled_loads(read_load_log(spark, tables_dir))
