"""Writers for the published outputs.

Partitioned writes ask adaptive execution to rebalance rows on the partition
columns first: each month lands in a few reasonably sized files, and a month
that holds most rows is split over several tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace (or append to) a Parquet folder."""
    df.hint("rebalance").write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "overwrite") -> None:
    """Write a Parquet folder partitioned by ``partition_cols``.

    ``overwrite`` replaces the whole folder (static overwrite), so partitions
    the new data lacks are removed; a null value goes to Hive's default
    partition.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned folder back with the columns and types of ``schema``.

    Partition columns come back at the end; selecting restores the order.  The
    given types hold for a folder without files or without a partition value too.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)
