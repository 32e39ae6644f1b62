"""A fact table stored by month, of which single months can be replaced.

Every write puts the months it brings into a folder of its own and then appends
one row per month to the table's index.  Readers follow the latest row of each
month, so months that a write does not name stay untouched, and a month whose
latest row says that nothing is left is gone.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.sinks import read_partitioned, write_partitioned
from tillroll.sources.versions import read_appended

MONTHS = ["year", "month"]
INDEX = "index"
LISTED_SCHEMA = "folder string, year int, month int"
INDEX_SCHEMA = "version long, folder string, year int, month int, rows long"
# What Spark calls the folder of a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _index(spark: SparkSession, path: str) -> DataFrame:
    return read_appended(spark, os.path.join(path, INDEX), INDEX_SCHEMA)


def replace_months(rows: DataFrame, months: DataFrame, path: str) -> None:
    """Replace ``months`` (year, month, rows: how many it now has) of the table at ``path`` with ``rows``."""
    spark = rows.sparkSession
    version = _index(spark, path).agg(F.coalesce(F.max("version") + 1, F.lit(0))).first()[0]
    folder = f"write={uuid.uuid4().hex[:12]}"
    write_partitioned(rows, os.path.join(path, folder), MONTHS)
    entries = months.select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"), *MONTHS, "rows")
    # One small file, so that all months switch together.
    entries.coalesce(1).write.mode("append").parquet(os.path.join(path, INDEX))


def read_months(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's current rows; only the folders of current months are listed and read."""
    latest = _index(spark, path).groupBy(*MONTHS).agg(F.max(F.struct("version", "folder", "rows")).alias("last"))
    # The index holds a row per calendar month, a few hundred for decades of sales.
    return read_listed(spark, path, latest.where("last.rows > 0").select("last.folder", *MONTHS).collect(), schema)


def write_months(rows: DataFrame, path: str) -> list[Row]:
    """Write ``rows`` by month to a new folder under ``path`` and list the months it holds (folder, year, month).

    Nothing refers to the folder until the caller publishes the list, together
    with the entries of the months that stay as they are.
    """
    folder = f"write={uuid.uuid4().hex[:12]}"
    write_partitioned(rows, os.path.join(path, folder), MONTHS)
    written = read_partitioned(rows.sparkSession, os.path.join(path, folder), rows.schema)
    return written.select(F.lit(folder).alias("folder"), *MONTHS).distinct().collect()


def read_listed(spark: SparkSession, path: str, listed: Sequence[Row], schema: StructType) -> DataFrame:
    """The rows of the ``listed`` months (folder, year, month) of the table at ``path``."""
    folders = [
        os.path.join(path, r["folder"], *[f"{m}={NULL_PARTITION if r[m] is None else r[m]}" for m in MONTHS])
        for r in listed
    ]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)
