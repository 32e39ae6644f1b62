"""Checks and profiles of the delivered feed and the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import cents
from tillroll.operators import quality as Q
from tillroll.operators import summaries as S
from tillroll.plans.batch import published_fact
from tillroll.plans.sales import clean_feed
from tillroll.sources.tables import read_fact_history, read_txn_feed


def check_min_records(spark: SparkSession, tables_dir: str, min_records: int = 10) -> DataFrame:
    return Q.check_min_records(read_txn_feed(spark, tables_dir), min_records)


def check_null_rate(spark: SparkSession, tables_dir: str, max_null_percentage: float = 5.0) -> DataFrame:
    return Q.check_null_rate(read_txn_feed(spark, tables_dir), max_null_percentage)


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_non_negative(read_txn_feed(spark, tables_dir))


def check_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_allowed_values(clean_feed(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.distinct_values(read_txn_feed(spark, tables_dir), "region")


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared keys of the fact, the stored fact and two summaries."""
    f = published_fact(spark, tables_dir)
    history = read_fact_history(spark, tables_dir)
    required = ["customer_id", "product_id"]
    parts = [
        Q.key_checks(f, "sales_transactions", "transaction_id", required),
        Q.key_checks(history, "fact_history", "transaction_id", required),
        Q.key_checks(S.PRODUCT_PERFORMANCE.aggregate(f), "product_performance", "product_id"),
        Q.key_checks(S.STORE_PERFORMANCE.aggregate(f), "store_performance", "store_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_id_conflicts(read_txn_feed(spark, tables_dir, with_delivery=True))


def attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.attribute_conflicts(clean_feed(spark, tables_dir))


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.arrival_lag_profile(read_txn_feed(spark, tables_dir, with_delivery=True))


def null_profile_by_column_and_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_profile_by_file(read_txn_feed(spark, tables_dir, with_delivery=True))


def file_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.file_quality(read_txn_feed(spark, tables_dir, with_delivery=True))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published summary's revenue total against the fact's, in exact cents."""
    f = published_fact(spark, tables_dir)
    overall = S.overall_stats(f).select(cents("total_revenue").alias("_overall")).scalar()
    parts = []
    for name, summary in S.PUBLISHED_SUMMARIES.items():
        total = summary.aggregate(f).agg(F.sum(cents(summary.revenue_column)).alias("_cents"))
        parts.append(total.select(F.lit(name).alias("summary_name"), "_cents"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "summary_name",
        (F.col("_cents") / F.lit(100)).cast("double").alias("summary_revenue"),
        (overall / F.lit(100)).cast("double").alias("overall_revenue"),
        ((F.col("_cents") - overall) / F.lit(100)).cast("double").alias("difference"),
    )


def late_rows_by_file(spark: SparkSession, tables_dir: str, max_lateness_days: int = 3) -> DataFrame:
    """Which delivery files carry sales that arrived late, to chase slow stores."""
    return Q.late_rows_by_file(read_txn_feed(spark, tables_dir, with_delivery=True), max_lateness_days)
