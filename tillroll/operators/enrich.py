"""Enrichment: the seven derived columns of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.bands import price_tier, transaction_size
from tillroll.functions.money import amount
from tillroll.schema import FACT_COLUMNS


def add_total_amount(df: DataFrame) -> DataFrame:
    return df.withColumn("total_amount", amount("quantity", "unit_price"))


def add_date_parts(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Year, month, weekday number (1 = Sunday) and English weekday name; null with the date."""
    d = F.col(column)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day_of_week": F.dayofweek(d),
            "day_name": F.date_format(d, "EEEE"),
        }
    )


def add_price_tier(df: DataFrame) -> DataFrame:
    return df.withColumn("price_tier", price_tier("unit_price"))


def add_transaction_size(df: DataFrame) -> DataFrame:
    return df.withColumn("transaction_size", transaction_size("total_amount"))


def enrich_sales(clean: DataFrame) -> DataFrame:
    """Clean transactions plus amount, calendar fields and bands: the fact table."""
    df = add_transaction_size(add_price_tier(add_date_parts(add_total_amount(clean))))
    return df.select(*FACT_COLUMNS)
