"""Merging spans of texts, and cutting them out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with ``cut``: its (start, end) rows as sorted spans that neither touch nor overlap."""
    before = Window.partitionBy(*keys).orderBy("start", "end")
    merged = (
        spans.withColumn("reached", F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("new", F.when(F.col("start") <= F.col("reached"), 0).otherwise(1))
        .withColumn("run", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return merged.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cut"))


def cut_spans(found: DataFrame, columns: list[str]) -> DataFrame:
    """``found`` with only ``columns``, its texts without the UTF-8 byte spans in ``cut``.

    ``n_chars``, if there, follows the text.  Rows without spans stay as they
    are; rows of whose text only white space is left are dropped.
    """
    pieces = F.expr(
        "transform(sequence(0, size(cut)), i -> decode(substring(_data, "
        "if(i = 0, 0, cut[i - 1].end) + 1, "
        "if(i = size(cut), length(_data), cut[i].start) - if(i = 0, 0, cut[i - 1].end)), 'UTF-8'))"
    )
    hit = F.coalesce(F.size("cut"), F.lit(0)) > 0
    rest = found.withColumn("_data", F.when(hit, F.encode("text", "UTF-8"))).withColumn(
        "_rest", F.when(hit, F.array_join(pieces, "")).otherwise(F.col("text"))
    )
    rest = rest.where(~hit | F.col("_rest").rlike(r"\S"))
    changed = {"text": F.col("_rest")}
    if "n_chars" in columns:
        changed["n_chars"] = F.when(hit, F.length("_rest").cast("long")).otherwise(F.col("n_chars"))
    return rest.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in columns])
