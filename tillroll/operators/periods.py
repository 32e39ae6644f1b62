"""Distinct customers of any period, from small summaries of each day and store.

A day's customers are stored as a HyperLogLog sketch.  Sketches of several days
and stores can be combined, and a customer who is in many of them counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^14 registers: a standard error of 0.8%, and at most 16 KB a day and store.
REGISTERS = 14


def customer_sketches(fact: DataFrame) -> DataFrame:
    """One sketch of the customers per store and day, and per day of all stores (with ``every_store``)."""
    known = fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    daily = known.groupBy("store_id", F.col("transaction_date").alias("day")).agg(F.hll_sketch_agg("customer_id", REGISTERS).alias("customers"))
    everywhere = daily.groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))
    return (
        daily.where(F.col("store_id").isNotNull()).withColumn("every_store", F.lit(False))
        .unionByName(everywhere.withColumn("store_id", F.lit(None).cast("string")).withColumn("every_store", F.lit(True)))
    )


def calendar_questions(sketches: DataFrame) -> DataFrame:
    """Every calendar month and year with sales, for each store and for all: store_id, first_day, last_day."""
    parts = []
    for unit, length in (("month", "INTERVAL 1 MONTH"), ("year", "INTERVAL 1 YEAR")):
        first = F.trunc("day", unit)
        last = F.date_sub((first + F.expr(length)).cast("date"), 1)
        parts.append(sketches.select("store_id", first.alias("first_day"), last.alias("last_day")))
    return parts[0].unionByName(parts[1]).distinct()


def customers_in_periods(sketches: DataFrame, questions: DataFrame) -> DataFrame:
    """Answer each question (store_id or null for all stores, first_day, last_day) from the sketches alone.

    A question is spread over its days, so that each finds its sketches by
    equality.  Questions about periods without sales have no row.
    """
    days = questions.where("first_day <= last_day").withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    asked = days.withColumn("every_store", F.col("store_id").isNull()).withColumn("_store", F.coalesce("store_id", F.lit("")))
    stored = sketches.select(F.coalesce("store_id", F.lit("")).alias("_store"), "every_store", "day", "customers")
    found = asked.join(stored, ["_store", "every_store", "day"])
    return found.groupBy("store_id", "first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers")
    )
