"""Top-k and report slices of the summaries.

Every ranking orders by its measure and then by the group keys with explicit
null placement, so top-k membership never depends on partitioning.  A sort
under a limit plans as ``TakeOrderedAndProject``: each partition keeps its
own top k and only those rows reach the final merge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.summaries import (
    CUSTOMER_SUMMARY,
    DAILY_SALES,
    PRODUCT_PERFORMANCE,
    SALES_BY_CATEGORY,
    SALES_BY_REGION,
    Summary,
    overall_stats,
)


def first_rows(summary: Summary, rows: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of a summary's ``rows`` in its own order."""
    return rows.orderBy(*[s.to_column() for s in summary.order]).limit(k)


def top_k(summary: Summary, fact: DataFrame, k: int, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` rows of ``summary`` over ``fact``."""
    ranked = first_rows(summary, summary.aggregate(fact), k)
    return ranked.select(*columns) if columns else ranked


def top_categories(fact: DataFrame, k: int = 5) -> DataFrame:
    return top_k(SALES_BY_CATEGORY, fact, k)


def regional_ranking(fact: DataFrame, k: int = 20) -> DataFrame:
    return top_k(SALES_BY_REGION, fact, k)


def top_products(fact: DataFrame, k: int = 5) -> DataFrame:
    return top_k(PRODUCT_PERFORMANCE, fact, k, ["product_name", "category", "total_units_sold", "total_revenue"])


def top_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    return top_k(CUSTOMER_SUMMARY, fact, k, ["customer_id", "total_spent"])


def category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per category, highest first."""
    return SALES_BY_CATEGORY.compute(fact).select("category", "total_revenue")


def daily_revenue_trend(fact: DataFrame) -> DataFrame:
    """Revenue per day in date order, the null date first; days without sales are absent."""
    return DAILY_SALES.compute(fact).select("transaction_date", "daily_revenue")


def summary_report(fact: DataFrame, published: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The end-of-run report as rows: overall totals, top categories, regions, top products.

    Summaries in ``published``, by name, are taken from there; the others are computed from ``fact``.

    Each section is a bounded result (one row, or a top-k), so the union is
    small whatever the fact's size.  ``rank`` counts from 1 within a section.
    """
    overall = overall_stats(fact).select(
        F.lit("overall").alias("section"),
        F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("detail"),
        F.col("total_transactions").alias("transactions"),
        F.lit(None).cast("long").alias("units"),
        F.col("total_revenue").alias("revenue"),
        F.col("avg_transaction_value").alias("average"),
    )

    def ranked(summary: Summary, k: int, section: str, label: str, detail: str | None,
               transactions: str | None, units: str | None, revenue: str, average: str | None) -> DataFrame:
        rows = (published or {}).get(summary.name)
        df = first_rows(summary, summary.aggregate(fact) if rows is None else rows, k)
        # The section holds at most k rows, so ranking them in one window is bounded.
        w = Window.orderBy(*[s.to_column() for s in summary.order])
        return df.select(
            F.lit(section).alias("section"),
            F.row_number().over(w).cast("int").alias("rank"),
            F.col(label).alias("label"),
            (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"),
            (F.col(transactions) if transactions else F.lit(None)).cast("long").alias("transactions"),
            (F.col(units) if units else F.lit(None)).cast("long").alias("units"),
            F.col(revenue).cast("double").alias("revenue"),
            (F.col(average) if average else F.lit(None)).cast("double").alias("average"),
        )

    cats = ranked(
        SALES_BY_CATEGORY, 5, "top_categories",
        "category", None, "total_transactions", "total_units_sold", "total_revenue", "avg_transaction_value",
    )
    regions = ranked(
        SALES_BY_REGION, 20, "regions",
        "region", None, "total_transactions", "total_units_sold", "total_revenue", "avg_transaction_value",
    )
    products = ranked(
        PRODUCT_PERFORMANCE, 5, "top_products",
        "product_name", "category", None, "total_units_sold", "total_revenue", None,
    )
    return overall.unionByName(cats).unionByName(regions).unionByName(products)
