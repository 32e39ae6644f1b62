"""Column lists and types shared by every stage.

The feed arrives with eleven business columns; store files add the file path
and arrival time.  Enrichment appends seven derived columns, giving the
eighteen-column fact table.  The warehouse contract declares decimal money
and bounded text for the tables the batch publishes.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven business columns of a delivered transaction, in schema order.
FEED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "transaction_date",
    "store_id",
    "region",
    "payment_method",
]

# Fixed schema of the feed as the readers type it (dates are still text).
FEED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

# Columns that say where a delivered row came from.
DELIVERY_COLUMNS = ["source_file", "received_at"]

# The free-text columns whose surrounding spaces are stripped.
TRIMMED_COLUMNS = ["product_name", "category", "region", "payment_method"]

# Columns appended by enrichment, in order.
DERIVED_COLUMNS = [
    "total_amount",
    "year",
    "month",
    "day_of_week",
    "day_name",
    "price_tier",
    "transaction_size",
]

FACT_COLUMNS = FEED_COLUMNS + DERIVED_COLUMNS

# Types of the published fact, which hold even when it has no rows.
FACT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DateType()) if f.name == "transaction_date" else f for f in FEED_SCHEMA.fields]
    + [
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("price_tier", T.StringType()),
        T.StructField("transaction_size", T.StringType()),
    ]
)

# Warehouse contract of the fact table: money as decimals, bounded text.
WAREHOUSE_UNIT_PRICE = T.DecimalType(10, 2)
WAREHOUSE_TOTAL_AMOUNT = T.DecimalType(12, 2)

# Longest text, in characters, that each warehouse column accepts, in the order breaches are listed.
WAREHOUSE_TEXT_LIMITS = {
    "product_name": 255,
    "category": 100,
    "transaction_id": 50,
    "customer_id": 50,
    "product_id": 50,
    "store_id": 50,
    "region": 50,
    "payment_method": 50,
    "day_name": 20,
    "price_tier": 20,
    "transaction_size": 20,
}

# The regions a store may report by default.
DEFAULT_REGIONS = ["North", "South", "East", "West"]
