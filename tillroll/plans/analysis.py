"""Analyses for buyers, marketing, store supervision and planning."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, levels, loads, masters, names, periods, prices, stores, visits
from tillroll.operators import summaries as S
from tillroll.plans.batch import SUMMARY_FOLDER, published_fact
from tillroll.plans.sales import clean_sales, fact
from tillroll.plans.warehouse import merged_fact
from tillroll.runtime import run_dir
from tillroll.sources.sinks import write_parquet
from tillroll.sources.tables import read_load_log, read_table, read_txn_feed
from tillroll.sources.versions import replace_table


def basket_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and revenue per region and band of the amount, to compare basket sizes."""
    return S.BASKET_VALUE_BANDS.compute(fact(spark, tables_dir).withColumnRenamed("transaction_size", "value_band"))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How recently, how often and for how much each customer bought, to choose whom to address."""
    return customers.rfm_scores(published_fact(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought on the same day more often than by chance, to plan offers and shelves."""
    path = os.path.join(run_dir(spark, "baskets"), "items")
    write_parquet(customers.basket_items(fact(spark, tables_dir)), path)
    return customers.products_bought_together(spark.read.parquet(path))


def product_store_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agree on names, categories and regions, and publish product and store summaries that use them."""
    base = run_dir(spark, "masters")
    sales = published_fact(spark, tables_dir)
    write_parquet(masters.product_store_master(sales), os.path.join(base, "master"))
    master = spark.read.parquet(os.path.join(base, "master"))
    summaries = os.path.join(base, SUMMARY_FOLDER)
    write_parquet(masters.agreed_product_summary(sales, master), os.path.join(summaries, "product_performance"))
    write_parquet(masters.agreed_store_summary(sales, master), os.path.join(summaries, "store_performance"))
    return master


def store_delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days for which a store delivered nothing, so that missing files can be asked for again."""
    return stores.delivery_gaps(read_txn_feed(spark, tables_dir, with_delivery=True))


def voids_and_returns_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that stores voided or took back, and their value; cleaning drops these rows."""
    return stores.voids_and_returns(read_txn_feed(spark, tables_dir))


def price_before_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beside each sale the last different price of its product, to tell price cuts from price rises."""
    return prices.price_before_sale(published_fact(spark, tables_dir))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the periods of each product's prices over the whole warehouse, to look up the price of any day."""
    return replace_table(prices.price_periods(merged_fact(spark, tables_dir)), run_dir(spark, "price-history"))


def customers_in_any_period(spark: SparkSession, tables_dir: str, questions: DataFrame | None = None) -> DataFrame:
    """Store daily summaries of the customers, and answer each question from them: by default every month and year."""
    path = os.path.join(run_dir(spark, "customers"), "daily")
    write_parquet(periods.customer_sketches(fact(spark, tables_dir)), path)
    sketches = spark.read.parquet(path)
    return periods.customers_in_periods(sketches, periods.calendar_questions(sketches) if questions is None else questions)


def sales_at_every_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by region, store and category with all subtotals, for reports that drill down."""
    return levels.sales_at_every_level(fact(spark, tables_dir))


def similar_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names that are nearly the same, to catch misspelt names and products listed twice."""
    path = os.path.join(run_dir(spark, "names"), "sold")
    write_parquet(clean_sales(spark, tables_dir).select("product_name", "product_id").distinct(), path)
    return names.similar_names(spark.read.parquet(path))


def unusual_store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a store sold far more or less than it lately used to, so that errors are looked into."""
    return stores.unusual_days(fact(spark, tables_dir))


def visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' events in visits, and which of them led to a purchase."""
    return visits.visit_sessions(read_table(spark, tables_dir, "events"))


def concurrent_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most load attempts that ran at once on each day, to plan the capacity for loading."""
    return loads.concurrent_loads(read_load_log(spark, tables_dir))
