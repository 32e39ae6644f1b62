"""Product prices over time.

Sales are first reduced to one row per product, day and price, then to one row
per product and day.  What comes next looks at a product's days in order, so
its work follows the calendar, not the number of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _days() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("transaction_date")


def _so_far(column: str) -> Column:
    """The last value of ``column`` that is not null, up to each of a product's days."""
    return F.last(column, ignorenulls=True).over(_days().rowsBetween(Window.unboundedPreceding, 0))


def price_before_sale(fact: DataFrame) -> DataFrame:
    """Beside each sale, the last different price of its product on an earlier day, and that day.

    Of several such prices on the day it is the highest.  Sales without
    product or date are left out.
    """
    sales = fact.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
    sales = sales.select("transaction_id", "product_id", "transaction_date", "unit_price")
    prices = sales.groupBy("product_id", "transaction_date").agg(F.sort_array(F.collect_set("unit_price"), asc=False).alias("_prices"))
    day = F.struct("transaction_date", F.col("_prices")[0].alias("high"), F.get("_prices", 1).alias("second"))
    before = F.lag("_day").over(_days())
    # Days in a row with one and the same price form a run; from within it, only the day before the run can differ.
    same = F.col("_day.second").isNull() & before["second"].isNull() & before["high"].eqNullSafe(F.col("_day.high"))
    days = (
        prices.select("product_id", "transaction_date", day.alias("_day"))
        .withColumn("_last", before)
        .withColumn("_change", F.when(~F.coalesce(same, F.lit(False)), before))
        .withColumn("_before_run", _so_far("_change"))
        .select("product_id", "transaction_date", "_last", F.lag("_before_run").over(_days()).alias("_earlier"))
    )

    def other(day: str) -> Column:
        """The day's date and highest price that is not the sale's; null if it has no other."""
        price = F.when(F.col(f"{day}.high") != F.col("unit_price"), F.col(f"{day}.high")).otherwise(F.col(f"{day}.second"))
        return F.when(price.isNotNull(), F.struct(price.alias("price"), F.col(f"{day}.transaction_date").alias("date")))

    found = sales.join(days, ["product_id", "transaction_date"]).withColumn("_found", F.coalesce(other("_last"), other("_earlier")))
    return found.select(
        "transaction_id",
        "product_id",
        "transaction_date",
        "unit_price",
        F.col("_found.price").alias("previous_price"),
        F.col("_found.date").alias("previous_date"),
    )


def price_periods(sales: DataFrame) -> DataFrame:
    """The periods during which each product sold at each price, without gaps from its first sale on.

    A day's price is the one on most of its rows, the highest if tied.
    ``valid_to`` is null for a product's latest period; ``sales`` counts all
    rows dated in the period.  Rows without product, date or price are left out.
    """
    known = sales.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("unit_price").isNotNull())
    daily = (
        known.groupBy("product_id", "transaction_date", "unit_price").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("product_id", "transaction_date")
        .agg(F.max(F.struct("_n", "unit_price")).getField("unit_price").alias("unit_price"), F.sum("_n").alias("sales"))
    )
    changed = F.coalesce(F.lag("unit_price").over(_days()) != F.col("unit_price"), F.lit(True))
    runs = (
        daily.withColumn("_start", F.when(changed, F.col("transaction_date")))
        .withColumn("valid_from", _so_far("_start"))
        .groupBy("product_id", "valid_from").agg(F.first("unit_price").alias("unit_price"), F.sum("sales").alias("sales"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return runs.select("product_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "unit_price", "sales")
