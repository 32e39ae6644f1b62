"""DuckDB SQL stating what the feed jobs in ``sales.py`` return.

The tests run each statement over the same Parquet tables, registered as
views under their table names, and compare the rows with the Spark job.
Money follows the same exact rules as the jobs: amounts multiply the price's
shortest decimal form, sums are integer cents and means are rounded half up
with integer division.
"""

from __future__ import annotations

_FEED = [
    "transaction_id", "customer_id", "product_id", "product_name", "category", "quantity",
    "unit_price", "transaction_date", "store_id", "region", "payment_method",
]


def _dedupe_order(columns: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in columns)


def clean_and_enrich_ctes(source: str = "txn_feed") -> str:
    """Clean transactions and the enriched fact over ``source``, as common table expressions."""
    return f"""
ranked_copies AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_dedupe_order(_FEED[1:])}) AS copy_rank
  FROM {source}
),
deduped AS (SELECT {", ".join(_FEED)} FROM ranked_copies WHERE copy_rank = 1),
standardized AS (
  SELECT transaction_id, customer_id, product_id,
    trim(product_name, ' ') AS product_name,
    CASE WHEN category IS NULL THEN 'Unknown'
         ELSE upper(substr(trim(category, ' '), 1, 1)) || substr(trim(category, ' '), 2) END AS category,
    coalesce(quantity, 1) AS quantity,
    coalesce(unit_price, 0.0::DOUBLE) AS unit_price,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE END AS transaction_date,
    store_id,
    trim(region, ' ') AS region,
    trim(payment_method, ' ') AS payment_method
  FROM deduped
),
clean_sales AS (
  SELECT * FROM standardized
  WHERE quantity > 0 AND unit_price >= 0 AND NOT isnan(unit_price) AND NOT isinf(unit_price)
),
with_amount AS (
  SELECT *, round(quantity::DECIMAL(10,0) * unit_price::VARCHAR::DECIMAL(20,8), 2)::DOUBLE AS total_amount
  FROM clean_sales
),
enrich_sales AS (
  SELECT {", ".join(_FEED)}, total_amount,
    year(transaction_date)::INTEGER AS year,
    month(transaction_date)::INTEGER AS month,
    (dayofweek(transaction_date) + 1)::INTEGER AS day_of_week,
    dayname(transaction_date) AS day_name,
    CASE WHEN unit_price < 50 THEN 'Budget' WHEN unit_price < 200 THEN 'Mid-Range'
         WHEN unit_price < 500 THEN 'Premium' ELSE 'Luxury' END AS price_tier,
    CASE WHEN total_amount < 100 THEN 'Small' WHEN total_amount < 500 THEN 'Medium'
         ELSE 'Large' END AS transaction_size,
    round(total_amount * 100)::BIGINT AS amount_cents
  FROM with_amount
)"""


CLEAN_AND_ENRICH_CTES = clean_and_enrich_ctes()


def _with(body: str, source: str = "txn_feed") -> str:
    return f"WITH {clean_and_enrich_ctes(source)}\n{body}"


def revenue(name: str) -> str:
    return f"(sum(amount_cents)::DOUBLE / 100) AS {name}"


def mean_amount(name: str) -> str:
    return (
        f"CASE WHEN count(amount_cents) = 0 THEN NULL ELSE "
        f"((2 * sum(amount_cents) + count(amount_cents)) // (2 * count(amount_cents)))::DOUBLE / 100 END AS {name}"
    )


def mean_price(name: str) -> str:
    units = "(unit_price::VARCHAR::DECIMAL(20,8) * 100000000)::HUGEINT"
    return (
        f"((2 * sum({units}) + count(unit_price) * 1000000) // (2 * count(unit_price) * 1000000))::DOUBLE / 100 "
        f"AS {name}"
    )


TXN = "count(transaction_id) AS total_transactions"
UNITS = "sum(quantity)::BIGINT AS total_units_sold"

DEDUPE_TRANSACTIONS = f"""
SELECT {", ".join(_FEED)} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_dedupe_order(_FEED[1:])}) AS copy_rank
  FROM txn_feed) WHERE copy_rank = 1
"""

TRIM_TEXT = """
SELECT transaction_id, customer_id, product_id, trim(product_name, ' ') AS product_name,
  trim(category, ' ') AS category, quantity, unit_price, transaction_date, store_id,
  trim(region, ' ') AS region, trim(payment_method, ' ') AS payment_method
FROM txn_feed
"""

CAPITALIZE_CATEGORY = """
SELECT category, upper(substr(trim(category, ' '), 1, 1)) || substr(trim(category, ' '), 2) AS capitalized
FROM (SELECT DISTINCT category FROM txn_feed)
"""

DEFAULT_CATEGORY = """
SELECT category, coalesce(category, 'Unknown') AS category_filled FROM (SELECT DISTINCT category FROM txn_feed)
"""

LEGACY_CATEGORY_STYLE = """
SELECT category,
  CASE WHEN category IS NULL THEN 'Unknown'
       ELSE upper(trim(category, ' ')) || substr(trim(category, ' '), 2) END AS legacy_label
FROM (SELECT DISTINCT category FROM txn_feed)
"""

PARSE_DATE = """
SELECT transaction_date, count(*) AS rows,
  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE END AS parsed
FROM txn_feed GROUP BY transaction_date
"""

DEFAULT_QUANTITY = """
SELECT quantity, count(*) AS rows, coalesce(quantity, 1) AS quantity_filled FROM txn_feed GROUP BY quantity
"""

DEFAULT_PRICE = """
SELECT unit_price, count(*) AS rows, coalesce(unit_price, 0.0::DOUBLE) AS price_filled FROM txn_feed GROUP BY unit_price
"""

FILTER_VALID = f"""
SELECT {", ".join(_FEED)} FROM (
  SELECT transaction_id, customer_id, product_id, product_name, category,
    coalesce(quantity, 1) AS quantity, coalesce(unit_price, 0.0::DOUBLE) AS unit_price,
    transaction_date, store_id, region, payment_method
  FROM txn_feed)
WHERE quantity > 0 AND unit_price >= 0 AND NOT isnan(unit_price) AND NOT isinf(unit_price)
"""

CLEAN_SALES = _with("SELECT * FROM clean_sales")

TOTAL_AMOUNT = _with("SELECT transaction_id, quantity, unit_price, total_amount FROM with_amount")

DATE_PARTS = _with(
    "SELECT transaction_id, transaction_date, year, month, day_of_week, day_name FROM enrich_sales"
)

ENRICH_SALES = _with(f"SELECT {', '.join(_FEED)}, total_amount, year, month, day_of_week, day_name, "
                     "price_tier, transaction_size FROM enrich_sales")

PRICE_TIER = _with(
    "SELECT price_tier, count(*) AS rows, min(unit_price) AS min_price, max(unit_price) AS max_price "
    "FROM enrich_sales GROUP BY price_tier ORDER BY price_tier"
)

TRANSACTION_SIZE = _with(
    "SELECT transaction_size, count(*) AS rows, min(total_amount) AS min_amount, max(total_amount) AS max_amount "
    "FROM enrich_sales GROUP BY transaction_size ORDER BY transaction_size"
)

SALES_BY_CATEGORY = _with(f"""
SELECT category, {TXN}, {UNITS}, {revenue("total_revenue")}, {mean_amount("avg_transaction_value")},
  {mean_price("avg_unit_price")}
FROM enrich_sales GROUP BY category ORDER BY total_revenue DESC, category ASC NULLS LAST""")

SALES_BY_REGION = _with(f"""
SELECT region, {TXN}, {UNITS}, {revenue("total_revenue")}, {mean_amount("avg_transaction_value")}
FROM enrich_sales GROUP BY region ORDER BY total_revenue DESC, region ASC NULLS LAST""")

SALES_BY_PAYMENT = _with(f"""
SELECT payment_method, {TXN}, {revenue("total_revenue")}, {mean_amount("avg_transaction_value")}
FROM enrich_sales GROUP BY payment_method ORDER BY total_transactions DESC, payment_method ASC NULLS LAST""")

def daily_sales_over(source: str = "txn_feed") -> str:
    """Daily sales over the feed rows that ``source`` selects."""
    return _with(f"""
SELECT transaction_date, day_name, {TXN}, {UNITS}, {revenue("daily_revenue")}, {mean_amount("avg_transaction_value")}
FROM enrich_sales GROUP BY transaction_date, day_name ORDER BY transaction_date ASC NULLS FIRST""", source)


DAILY_SALES = daily_sales_over()

CUSTOMER_SUMMARY = _with(f"""
SELECT customer_id, count(transaction_id) AS total_purchases, sum(quantity)::BIGINT AS total_items_bought,
  {revenue("total_spent")}, {mean_amount("avg_purchase_value")},
  min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
FROM enrich_sales GROUP BY customer_id ORDER BY total_spent DESC, customer_id ASC NULLS LAST""")

PRODUCT_PERFORMANCE = _with(f"""
SELECT product_id, product_name, category, count(transaction_id) AS times_purchased, {UNITS},
  {revenue("total_revenue")}, {mean_price("avg_selling_price")}
FROM enrich_sales GROUP BY product_id, product_name, category
ORDER BY total_revenue DESC, product_id ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST""")

STORE_PERFORMANCE = _with(f"""
SELECT store_id, region, {TXN}, {revenue("total_revenue")}, {mean_amount("avg_transaction_value")}
FROM enrich_sales GROUP BY store_id, region
ORDER BY total_revenue DESC, store_id ASC NULLS LAST, region ASC NULLS LAST""")

OVERALL_STATS = _with(f"""
SELECT count(*) AS total_transactions, {revenue("total_revenue")}, {mean_amount("avg_transaction_value")}
FROM enrich_sales""")

SUMMARY_SET = _with("""
SELECT 'sales_by_category' AS summary_name, (SELECT count(*) FROM (SELECT DISTINCT category FROM enrich_sales)) AS row_count
UNION ALL SELECT 'sales_by_region', (SELECT count(*) FROM (SELECT DISTINCT region FROM enrich_sales))
UNION ALL SELECT 'sales_by_payment', (SELECT count(*) FROM (SELECT DISTINCT payment_method FROM enrich_sales))
UNION ALL SELECT 'daily_sales', (SELECT count(*) FROM (SELECT DISTINCT transaction_date, day_name FROM enrich_sales))
UNION ALL SELECT 'customer_summary', (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM enrich_sales))
UNION ALL SELECT 'product_performance', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category FROM enrich_sales))
UNION ALL SELECT 'store_performance', (SELECT count(*) FROM (SELECT DISTINCT store_id, region FROM enrich_sales))""")

MONTHLY_CATEGORY_SALES = _with(f"""
SELECT year, month, category, {TXN}, {UNITS}, {revenue("total_revenue")}
FROM enrich_sales GROUP BY year, month, category
ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST, total_revenue DESC, category ASC NULLS LAST""")

PRICE_TIER_MIX = _with(f"""
SELECT price_tier, transaction_size, {TXN}, {UNITS}, {revenue("total_revenue")}
FROM enrich_sales GROUP BY price_tier, transaction_size ORDER BY price_tier, transaction_size""")

WEEKDAY_SALES = _with(f"""
SELECT day_of_week, day_name, {TXN}, {revenue("total_revenue")}, {mean_amount("avg_transaction_value")}
FROM enrich_sales GROUP BY day_of_week, day_name ORDER BY day_of_week ASC NULLS FIRST""")

CATEGORY_SHARE_BY_REGION = _with("""
SELECT region, category, cents::DOUBLE / 100 AS total_revenue,
  CASE WHEN sum(cents) OVER (PARTITION BY region) = 0 THEN NULL
       ELSE cents::DOUBLE / (sum(cents) OVER (PARTITION BY region))::DOUBLE END AS revenue_share
FROM (SELECT region, category, sum(amount_cents) AS cents FROM enrich_sales GROUP BY region, category)
ORDER BY region ASC NULLS LAST, total_revenue DESC, category ASC NULLS LAST""")

MONTHLY_REVENUE_GROWTH = _with("""
, monthly AS (
  SELECT year, month, year * 12 + month - 1 AS idx, sum(amount_cents) AS cents
  FROM enrich_sales WHERE transaction_date IS NOT NULL GROUP BY year, month)
SELECT m.year, m.month, m.cents::DOUBLE / 100 AS revenue, p.cents::DOUBLE / 100 AS prev_revenue,
  CASE WHEN p.cents IS NULL OR p.cents = 0 THEN NULL
       ELSE 100.0::DOUBLE * (m.cents - p.cents)::DOUBLE / p.cents::DOUBLE END AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.idx = m.idx - 1
ORDER BY m.year, m.month""")

TOP_CATEGORIES = SALES_BY_CATEGORY + "\nLIMIT 5"
REGIONAL_RANKING = SALES_BY_REGION + "\nLIMIT 20"
TOP_PRODUCTS = (
    "SELECT product_name, category, total_units_sold, total_revenue FROM (" + PRODUCT_PERFORMANCE + "\nLIMIT 5)"
)
TOP_CUSTOMERS = "SELECT customer_id, total_spent FROM (" + CUSTOMER_SUMMARY + "\nLIMIT 10)"
CATEGORY_REVENUE = "SELECT category, total_revenue FROM (" + SALES_BY_CATEGORY + ")"
DAILY_REVENUE_TREND = "SELECT transaction_date, daily_revenue FROM (" + DAILY_SALES + ")"

STORE_DAILY_SALES = _with(f"""
SELECT store_id, transaction_date, {TXN}, {UNITS}, {revenue("total_revenue")}, {mean_amount("avg_transaction_value")}
FROM enrich_sales GROUP BY store_id, transaction_date
ORDER BY store_id ASC NULLS LAST, transaction_date ASC NULLS FIRST""")

CUSTOMER_REPEAT_RATE = _with("""
, purchase_days AS (
  SELECT DISTINCT customer_id, transaction_date FROM enrich_sales
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
firsts AS (SELECT customer_id, min(transaction_date) AS first_day FROM purchase_days GROUP BY customer_id),
seconds AS (
  SELECT p.customer_id, min(p.transaction_date) AS second_day
  FROM purchase_days p JOIN firsts f USING (customer_id)
  WHERE p.transaction_date > f.first_day GROUP BY p.customer_id)
SELECT year(first_day)::INTEGER AS cohort_year, month(first_day)::INTEGER AS cohort_month,
  count(*) AS customers,
  count(*) FILTER (WHERE second_day IS NOT NULL AND second_day - first_day <= 30) AS repeat_customers,
  (count(*) FILTER (WHERE second_day IS NOT NULL AND second_day - first_day <= 30))::DOUBLE / count(*)::DOUBLE AS repeat_rate
FROM firsts LEFT JOIN seconds USING (customer_id)
GROUP BY cohort_year, cohort_month ORDER BY cohort_year, cohort_month""")

PAYMENT_MIX_BY_REGION = _with("""
SELECT region, payment_method, txn AS total_transactions, cents::DOUBLE / 100 AS total_revenue,
  CASE WHEN sum(txn) OVER (PARTITION BY region) = 0 THEN NULL
       ELSE txn::DOUBLE / (sum(txn) OVER (PARTITION BY region))::DOUBLE END AS transaction_share,
  CASE WHEN sum(cents) OVER (PARTITION BY region) = 0 THEN NULL
       ELSE cents::DOUBLE / (sum(cents) OVER (PARTITION BY region))::DOUBLE END AS revenue_share
FROM (SELECT region, payment_method, count(transaction_id) AS txn, sum(amount_cents) AS cents
      FROM enrich_sales GROUP BY region, payment_method)
ORDER BY region ASC NULLS LAST, total_transactions DESC, payment_method ASC NULLS LAST""")

SUMMARY_REPORT = f"""
SELECT 'overall' AS section, 1 AS rank, NULL::VARCHAR AS label, NULL::VARCHAR AS detail,
  total_transactions AS transactions, NULL::BIGINT AS units, total_revenue AS revenue, avg_transaction_value AS average
FROM ({OVERALL_STATS})
UNION ALL
SELECT 'top_categories', (row_number() OVER (ORDER BY total_revenue DESC, category ASC NULLS LAST))::INTEGER,
  category, NULL, total_transactions, total_units_sold, total_revenue, avg_transaction_value
FROM ({TOP_CATEGORIES})
UNION ALL
SELECT 'regions', (row_number() OVER (ORDER BY total_revenue DESC, region ASC NULLS LAST))::INTEGER,
  region, NULL, total_transactions, total_units_sold, total_revenue, avg_transaction_value
FROM ({REGIONAL_RANKING})
UNION ALL
SELECT 'top_products', (row_number() OVER (ORDER BY total_revenue DESC, product_id ASC NULLS LAST,
    product_name ASC NULLS LAST, category ASC NULLS LAST))::INTEGER,
  product_name, category, NULL, total_units_sold, total_revenue, NULL
FROM ({PRODUCT_PERFORMANCE}
LIMIT 5)
"""
