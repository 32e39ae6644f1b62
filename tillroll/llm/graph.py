"""Connected components of a link table, by Spark joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.runtime import run_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, job: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the files instead of repeating the work, and a lost
    executor costs nothing but the reads it was doing.

    ``batch_rows`` is how many rows Python functions get at a time while ``df``
    is written, by default as many as the session says.  Every task holds such a
    batch twice, in Spark and in Python, so wide rows need small batches.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    previous = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, previous if batch_rows is None else str(batch_rows))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, previous)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Each linked node of ``links`` (a, b) with the smallest node it can reach.

    Returns (node, component).  Nodes are any one orderable type; rows with a
    null or with a = b link nothing; repeated links change nothing; no links
    give no rows.

    Every round first points all larger neighbours of a node at the smallest
    node next to it, then does the same for the smaller neighbours, which at
    least halves long chains.  Nodes with very many links are safe: their
    minimum is combined before the shuffle and the join back is an ordinary
    equality join that adaptive execution can split.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(links, "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _point_at_smallest(edges.select(F.col("b").alias("a"), F.col("a").alias("b")), both)
        edges = stored(_point_at_smallest(edges, edges), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _point_at_smallest(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link each end of ``edges`` and its start to the start's smallest neighbour."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = edges.join(smallest, "a")
    moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
