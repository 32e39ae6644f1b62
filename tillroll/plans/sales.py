"""Jobs over the store feed: cleaning views, the fact table and its summaries.

Each function reads ``txn_feed`` from the table folder and returns a
DataFrame.  Jobs that use the fact several times write it once first; for all
others nothing runs until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import strict_date
from tillroll.functions.text import capitalize_first, legacy_label, trim_spaces
from tillroll.operators import clean as C
from tillroll.operators import enrich as E
from tillroll.operators import ranking as R
from tillroll.operators import summaries as S
from tillroll.plans.batch import published_fact
from tillroll.schema import FEED_COLUMNS
from tillroll.sources.tables import read_txn_feed


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_txn_feed(spark, tables_dir)


def clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_sales(feed(spark, tables_dir))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched fact table built from the whole feed."""
    return E.enrich_sales(clean_feed(spark, tables_dir))


# -- cleaning steps -----------------------------------------------------------------


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One delivered row per transaction id, the first copy in column order."""
    return C.dedupe_transactions(feed(spark, tables_dir))


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.trim_text(feed(spark, tables_dir))


def _per_value(df: DataFrame, column: str, with_rows: bool) -> DataFrame:
    """One row per distinct value of ``column`` (null once), optionally with its row count."""
    if with_rows:
        return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return df.select(column).distinct()


def capitalize_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = _per_value(feed(spark, tables_dir), "category", False)
    return values.select("category", capitalize_first(trim_spaces("category")).alias("capitalized"))


def default_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = _per_value(feed(spark, tables_dir), "category", False)
    return values.select("category", F.coalesce("category", F.lit(C.UNKNOWN_CATEGORY)).alias("category_filled"))


def legacy_category_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels an earlier release wrote, kept for parity with tables it loaded."""
    values = _per_value(feed(spark, tables_dir), "category", False)
    label = F.coalesce(legacy_label(trim_spaces("category")), F.lit(C.UNKNOWN_CATEGORY))
    return values.select("category", label.alias("legacy_label"))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = _per_value(feed(spark, tables_dir), "transaction_date", True)
    return values.select("transaction_date", "rows", strict_date("transaction_date").alias("parsed"))


def default_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = _per_value(feed(spark, tables_dir), "quantity", True)
    return values.select("quantity", "rows", F.coalesce("quantity", F.lit(1)).alias("quantity_filled"))


def default_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spark groups all NaN values together, so NaN is one row."""
    values = _per_value(feed(spark, tables_dir), "unit_price", True)
    return values.select("unit_price", "rows", F.coalesce("unit_price", F.lit(0.0)).alias("price_filled"))


def filter_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row that makes a sale after defaults, duplicates kept."""
    return C.filter_valid(C.apply_defaults(feed(spark, tables_dir))).select(*FEED_COLUMNS)


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_feed(spark, tables_dir)


# -- derived columns ---------------------------------------------------------------


def total_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.add_total_amount(clean_feed(spark, tables_dir)).select(
        "transaction_id", "quantity", "unit_price", "total_amount"
    )


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.add_date_parts(clean_feed(spark, tables_dir)).select(
        "transaction_id", "transaction_date", "year", "month", "day_of_week", "day_name"
    )


def enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact(spark, tables_dir)


def price_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.PRICE_TIER_BANDS.compute(fact(spark, tables_dir))


def transaction_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.TRANSACTION_SIZE_BANDS.compute(fact(spark, tables_dir))


# -- summaries ---------------------------------------------------------------------


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.SALES_BY_CATEGORY.compute(fact(spark, tables_dir))


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.SALES_BY_REGION.compute(fact(spark, tables_dir))


def sales_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.SALES_BY_PAYMENT.compute(fact(spark, tables_dir))


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.DAILY_SALES.compute(fact(spark, tables_dir))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.CUSTOMER_SUMMARY.compute(fact(spark, tables_dir))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.PRODUCT_PERFORMANCE.compute(fact(spark, tables_dir))


def store_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.STORE_PERFORMANCE.compute(fact(spark, tables_dir))


def overall_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.overall_stats(fact(spark, tables_dir))


def summary_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.summary_row_counts(published_fact(spark, tables_dir))


def monthly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.MONTHLY_CATEGORY_SALES.compute(fact(spark, tables_dir))


def price_tier_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.PRICE_TIER_MIX.compute(fact(spark, tables_dir))


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.WEEKDAY_SALES.compute(fact(spark, tables_dir))


def category_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.category_share_by_region(fact(spark, tables_dir))


def monthly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.monthly_revenue_growth(fact(spark, tables_dir))


# -- rankings and report -----------------------------------------------------------


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_categories(fact(spark, tables_dir))


def regional_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.regional_ranking(fact(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_products(fact(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_customers(fact(spark, tables_dir))


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_revenue(fact(spark, tables_dir))


def daily_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_revenue_trend(fact(spark, tables_dir))


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.summary_report(published_fact(spark, tables_dir))


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per store and day, the grain store managers read."""
    return S.STORE_DAILY_SALES.compute(fact(spark, tables_dir))


def customer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-purchase month came back within 30 days."""
    return S.customer_repeat_rate(fact(spark, tables_dir))


def payment_mix_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each payment method is used: its share of each region's transactions and revenue."""
    return S.payment_mix_by_region(fact(spark, tables_dir))
