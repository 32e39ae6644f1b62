"""One agreed name, category and region per product and store."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.clean import UNKNOWN_CATEGORY
from tillroll.operators.summaries import PRODUCT_PERFORMANCE, STORE_PERFORMANCE

# Attribute of the master, the entity it belongs to, and the sales columns it comes from.
_ATTRIBUTES = [
    ("name", "product", "product_id", "product_name"),
    ("category", "product", "product_id", "category"),
    ("region", "store", "store_id", "region"),
]


def product_store_master(sales: DataFrame) -> DataFrame:
    """Per product and per store, the value that most of its rows carry; ties go to the first by code point.

    Null, empty text and the unknown category are no values.  Rows are counted
    per value before values are compared, so a store with most of the sales
    costs no more than any other.
    """
    carried = F.array(
        *[
            F.struct(F.lit(attribute).alias("attribute"), F.lit(entity).alias("entity"), F.col(key).alias("id"),
                     F.col(column).alias("value"))
            for attribute, entity, key, column in _ATTRIBUTES
        ]
    )
    counted = (
        sales.select(F.explode(carried).alias("_c")).select("_c.*").where("id IS NOT NULL")
        .groupBy("entity", "id", "attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    is_value = (F.col("value") != "") & ~((F.col("attribute") == "category") & (F.col("value") == UNKNOWN_CATEGORY))

    def agreed(attribute: str) -> Column:
        votes = F.when((F.col("attribute") == attribute) & is_value, F.struct((-F.col("n")).alias("votes"), "value"))
        return F.min(votes)["value"].alias(attribute)

    return counted.groupBy("entity", "id").agg(
        *[agreed(a) for a, *_ in _ATTRIBUTES],
        # Every product row is counted once under its name and once under its category.
        F.sum(F.when(F.col("attribute") != "category", F.col("n"))).alias("rows"),
    )


def agreed_product_summary(fact: DataFrame, master: DataFrame) -> DataFrame:
    """The product summary with one row per product id, named as agreed."""
    names = master.where("entity = 'product'").select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category"
    )
    by_id = replace(PRODUCT_PERFORMANCE, keys=["product_id"]).aggregate(fact)
    return by_id.join(names, "product_id", "left").select(*PRODUCT_PERFORMANCE.columns)


def agreed_store_summary(fact: DataFrame, master: DataFrame) -> DataFrame:
    """The store summary with one row per store id, in its agreed region."""
    regions = master.where("entity = 'store'").select(F.col("id").alias("store_id"), "region")
    by_id = replace(STORE_PERFORMANCE, keys=["store_id"]).aggregate(fact)
    return by_id.join(regions, "store_id", "left").select(*STORE_PERFORMANCE.columns)
