"""Jobs over uploaded CSV files, given as their raw lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import FEED_COLUMNS
from tillroll.runtime import run_dir
from tillroll.sources.delivery_csv import bad_records, read_delivery_lines
from tillroll.sources.tables import read_feed_lines, read_txn_feed


def read_delivery_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_delivery_lines(read_feed_lines(spark, tables_dir))


def parse_with_bad_records(spark: SparkSession, lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed rows to ``output_dir/records`` and bad records next to them in ``output_dir/bad_records``."""
    records_path = os.path.join(output_dir, "records")
    bad_path = os.path.join(output_dir, "bad_records")
    read_delivery_lines(lines).write.mode("overwrite").parquet(records_path)
    bad_records(lines).write.mode("overwrite").parquet(bad_path)
    return spark.read.parquet(records_path), spark.read.parquet(bad_path)


def csv_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, bad = parse_with_bad_records(spark, read_feed_lines(spark, tables_dir), run_dir(spark, "uploads"))
    return bad


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store feed and the parsed uploads as one raw batch, all copies kept."""
    columns = FEED_COLUMNS + ["source_file"]
    feed = read_txn_feed(spark, tables_dir, with_delivery=True).select(*columns)
    uploads = read_delivery_csv(spark, tables_dir).select(*columns)
    return feed.unionByName(uploads)
