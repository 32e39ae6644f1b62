"""Reading the input tables of a table folder.

A table folder holds one Parquet dataset per table (``<name>.parquet``).
Reads are lazy; Catalyst prunes the columns each plan needs and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import DELIVERY_COLUMNS, FEED_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_txn_feed(spark: SparkSession, tables_dir: str, with_delivery: bool = False) -> DataFrame:
    """The store feed; the eleven business columns, plus file and arrival time on request."""
    cols = FEED_COLUMNS + (DELIVERY_COLUMNS if with_delivery else [])
    return read_table(spark, tables_dir, "txn_feed").select(*cols)


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines").select("source_file", "line_no", "line_text")


def read_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fact_history")


def read_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_log")
