"""Store supervision: missing deliveries, unusual days, voided sales and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import strict_date, utc_date
from tillroll.functions.money import cents, exact_product


def delivery_gaps(delivered: DataFrame) -> DataFrame:
    """Stretches of days without any row of a store, from its first day to the last arrival.

    Every delivered row with a readable date counts, valid or not.  Only the
    distinct days of a store reach the window, whatever its number of rows.
    """
    last_day = delivered.agg(F.max(utc_date("received_at"))).scalar()
    days = delivered.select("store_id", strict_date("transaction_date").alias("day")).dropna().distinct()
    watched = days.withColumn("_last", last_day).where("day <= _last")
    following = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    gap_end = F.date_sub(F.coalesce(following, F.date_add("_last", 1)), 1)
    gaps = watched.withColumn("gap_end", gap_end).where("gap_end > day")
    return gaps.select(
        "store_id",
        F.date_add("day", 1).alias("gap_start"),
        "gap_end",
        F.datediff("gap_end", "day").alias("days"),
        (F.col("gap_end") == F.col("_last")).alias("still_open"),
    )


def voids_and_returns(feed: DataFrame) -> DataFrame:
    """Per store: sales, voided sales, returns, and what the last two took back.

    All rows of a store with one transaction id are one transaction: with
    units sold and taken back it is a void, with units only taken back a return.
    Delivering a row again changes nothing.  Null, negative and non-finite
    prices count as 0; amounts are summed exactly.
    """
    units = F.coalesce("quantity", F.lit(1)).cast("long")
    price = F.col("unit_price")
    price = F.when((price > 0) & (price < float("inf")), price).otherwise(0.0)
    taken_back = F.when(units < 0, exact_product(-units, price))
    transactions = (
        feed.where(F.col("transaction_id").isNotNull())
        .groupBy("store_id", "transaction_id")
        .agg(F.max(units > 0).alias("_sold"), F.max(units < 0).alias("_back"), F.max(taken_back).alias("_amount"))
        .where("_sold OR _back")
    )
    back = F.count_if("_back")
    fractions = F.sum("_amount.fraction").cast("decimal(38,27)")
    total = (F.sum("_amount.whole") + F.round(fractions, 2)).cast("double") + F.sum("_amount.large")
    return transactions.groupBy("store_id").agg(
        F.count_if(~F.col("_back")).alias("sales"),
        F.count_if(F.col("_back") & F.col("_sold")).alias("voids"),
        F.count_if(F.col("_back") & ~F.col("_sold")).alias("returns"),
        (back.cast("double") / F.count(F.lit(1))).alias("reversed_share"),
        F.coalesce(total, F.lit(0.0)).alias("reversed_amount"),
    )


def _middle_twice(values: Column) -> Column:
    """Twice the median of a sorted array that is not empty: whole numbers stay whole."""
    n = F.size(values)
    return values[F.floor((n - 1) / 2).cast("int")] + values[F.floor(n / 2).cast("int")]


def unusual_days(fact: DataFrame, days: int = 28, least: int = 7, times: float = 5) -> DataFrame:
    """Days whose revenue is more than ``times`` the usual spread away from what the store lately sold.

    A day is compared with the store's days with sales among the ``days``
    calendar days before it, if there are ``least`` of them: usual_revenue is
    the median of their revenues, spread the median distance from it.  The
    comparison is made in whole numbers, quarters of a cent.
    """
    sold = fact.where(F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull())
    daily = sold.groupBy("store_id", "transaction_date").agg(F.sum(cents("total_amount")).alias("_cents"))
    before = Window.partitionBy("store_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-days, -1)
    compared = (
        daily.withColumn("_earlier", F.collect_list("_cents").over(before)).where(F.size("_earlier") >= least)
        .withColumn("_usual", _middle_twice(F.array_sort("_earlier")))
        .withColumn("_spread", _middle_twice(F.array_sort(F.transform("_earlier", lambda c: F.abs(2 * c - F.col("_usual"))))))
    )
    return compared.where(2 * F.abs(2 * F.col("_cents") - F.col("_usual")) > times * F.col("_spread")).select(
        "store_id",
        "transaction_date",
        (F.col("_cents") / 100).cast("double").alias("revenue"),
        (F.col("_usual").cast("double") / 200).alias("usual_revenue"),
        (F.col("_spread").cast("double") / 400).alias("spread"),
    )
