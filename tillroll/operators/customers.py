"""What customers buy, how well, and what goes together in their baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents
from tillroll.functions.text import trim_spaces
from tillroll.operators.summaries import CUSTOMER_SUMMARY

WALK_IN = "CUST-WALKIN"
RFM_SCORES = 5
_RFM_MEASURES = ("recency", "frequency", "monetary")


def _value_limits(values: DataFrame, parts: int) -> DataFrame:
    """One row: per measure, the values above which each next score starts.

    ``values`` has one (measure, value) row per customer, better values being
    higher.  A value earns ``s`` more points when at least ``s / parts`` of all
    customers have a lower one, so each limit is the highest value for which
    that does not hold.  Lower values are counted in bands as wide as their
    own number, ``floor(sqrt(value))``: that keeps both the bands and the
    values in one band few, and no task ever sorts all values.
    """
    value = F.col("value")
    band = F.floor(F.signum(value) * F.sqrt(F.abs(value)))
    counted = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("band", band)
    by_band = Window.partitionBy("measure").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = counted.groupBy("measure", "band").agg(F.sum("n").alias("in_band")).select(
        "measure",
        "band",
        F.coalesce(F.sum("in_band").over(by_band), F.lit(0)).alias("below_band"),
        F.sum("in_band").over(Window.partitionBy("measure")).alias("all"),
    )
    by_value = Window.partitionBy("measure", "band").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("below_band") + F.coalesce(F.sum("n").over(by_value), F.lit(0))
    ranked = counted.join(bands, ["measure", "band"]).withColumn("below", below)
    return ranked.agg(
        *[
            F.max(F.when((F.col("measure") == m) & (F.col("below") * parts < F.col("all") * s), value)).alias(f"{m}_{s}")
            for m in _RFM_MEASURES
            for s in range(1, parts)
        ]
    )


def rfm_scores(fact: DataFrame, parts: int = RFM_SCORES) -> DataFrame:
    """Each customer's recency, frequency and money spent, scored from 1 (worst) to ``parts`` (best).

    A score is 1 plus the whole number of ``parts``-ths of all customers that
    do strictly worse, so equal customers score equally.  ``fact`` is read
    three times and should be a written table.
    """
    last_day = fact.agg(F.max("transaction_date")).scalar()
    customers = CUSTOMER_SUMMARY.aggregate(fact).where("customer_id IS NOT NULL AND last_purchase IS NOT NULL")
    measures = {
        "recency": F.unix_date("last_purchase").cast("decimal(28,0)"),
        "frequency": F.col("total_purchases").cast("decimal(28,0)"),
        "monetary": cents("total_spent"),
    }
    values = customers.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()])).alias("_v")
    ).select("_v.*")
    limits = _value_limits(values, parts).select(F.struct("*")).scalar()

    def score(measure: str) -> Column:
        passed = [
            F.coalesce((measures[measure] > F.col("_limits")[f"{measure}_{s}"]).cast("int"), F.lit(0))
            for s in range(1, parts)
        ]
        return sum(passed, F.lit(1)).alias(f"{measure}_score")

    return customers.withColumn("_limits", limits).select(
        "customer_id",
        F.datediff(last_day, "last_purchase").alias("recency_days"),
        F.col("total_purchases").alias("frequency"),
        F.col("total_spent").alias("monetary"),
        *[score(m) for m in _RFM_MEASURES],
    )


def basket_items(fact: DataFrame, shared_account: str = WALK_IN) -> DataFrame:
    """The different products each customer bought on each day; the shared account is left out."""
    items = fact.select(trim_spaces("customer_id").alias("customer_id"), "transaction_date", "product_id")
    return items.dropna().where(F.col("customer_id") != shared_account).distinct()


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with their lift over chance.

    ``items`` comes from :func:`basket_items` and should be a written table,
    as it is read several times.  Baskets are joined with themselves on
    customer and day, so a large basket is a skewed join key that adaptive
    execution can split, not a list in one task's memory.
    """
    basket = ["customer_id", "transaction_date"]
    first = items.withColumnRenamed("product_id", "product_a")
    second = items.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, basket).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    single = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    all_baskets = items.select(*basket).distinct().agg(F.count(F.lit(1))).scalar()
    counted = pairs.join(single.toDF("product_a", "baskets_a"), "product_a").join(
        single.toDF("product_b", "baskets_b"), "product_b"
    )
    lift = (F.col("baskets").cast("double") * all_baskets) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
