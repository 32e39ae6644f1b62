"""Approximate profiles of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sketches as K
from tillroll.plans.sales import fact


def approx_distinct_customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct(fact(spark, tables_dir), "region")


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct(fact(spark, tables_dir), "transaction_date")


def approx_unit_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_quantiles(fact(spark, tables_dir))


def approx_top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.heavy_products(fact(spark, tables_dir))
