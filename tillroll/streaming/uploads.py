"""Streaming pickup of uploaded CSV files.

Files are read whole as they land (one row per file), split into numbered
lines and parsed by the same rules as the batch reader.  Parsed records of
a micro-batch are written under its batch id, so a replay after a failure
rewrites the same folder; the streaming checkpoint remembers which files
were processed across restarts.  The schema is fixed; nothing is inferred.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.delivery_csv import lines_of_files, read_delivery_lines
from tillroll.streaming.ingest import listing_in_few_tasks, start_with_partitions

RAW = "raw"


def uploaded_files(spark: SparkSession, landing: str, files_per_trigger: int = 1, pattern: str = "*.csv") -> DataFrame:
    return (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(landing)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )


def start_csv_landing(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    source_name: Callable[[Column], Column] = lambda path: path,
    pattern: str = "*.csv",
    files_per_trigger: int = 1,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Parse files available now in ``landing`` and append their records to ``output/raw``.

    ``source_name`` maps a file's path to the name recorded as ``source_file``;
    only files whose names match ``pattern`` are picked up.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(source_name(F.col("path")).alias("source_file"), "value")
        records = read_delivery_lines(lines_of_files(files))
        records.write.mode("overwrite").parquet(os.path.join(output, RAW, f"batch_id={batch_id}"))

    writer = (
        uploaded_files(spark, landing, files_per_trigger, pattern)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return start_with_partitions(spark, writer, shuffle_partitions)


def run_csv_landing(spark: SparkSession, landing: str, output: str, checkpoint: str, **options) -> None:
    with listing_in_few_tasks(spark):
        query = start_csv_landing(spark, landing, output, checkpoint, **options)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def raw_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output, RAW)).drop("batch_id")
