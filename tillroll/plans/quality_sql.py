"""DuckDB SQL stating what the checks and profiles in ``quality.py`` return."""

from __future__ import annotations

from tillroll.plans.sales_sql import _FEED, _with

CHECK_MIN_RECORDS = "SELECT count(*) AS rows, 10 AS min_records, count(*) >= 10 AS passed FROM txn_feed"

CHECK_NULL_RATE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"100.0::DOUBLE * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct, "
    f"100.0::DOUBLE * count(*) FILTER (WHERE {c} IS NULL) / count(*) <= 5 AS passed FROM txn_feed"
    for c in _FEED
)

CHECK_NON_NEGATIVE = """
SELECT 'quantity' AS column_name, count(*) FILTER (WHERE quantity < 0) AS negative_count,
  count(*) FILTER (WHERE quantity < 0) = 0 AS passed FROM txn_feed
UNION ALL
SELECT 'unit_price', count(*) FILTER (WHERE unit_price < 0), count(*) FILTER (WHERE unit_price < 0) = 0 FROM txn_feed
"""

CHECK_ALLOWED_VALUES = _with("""
SELECT region, count(*) AS rows FROM clean_sales
WHERE region IS NULL OR region NOT IN ('North', 'South', 'East', 'West')
GROUP BY region""")

DISTINCT_VALUES = "SELECT region, count(*) AS rows FROM txn_feed GROUP BY region"


def _key_checks(table: str, source: str, key: str, required: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'key_null' AS check_name, count(*) FILTER (WHERE {key} IS NULL) AS violations FROM {source}"]
    parts += [
        f"SELECT '{table}', '{c}_null', count(*) FILTER (WHERE {c} IS NULL) FROM {source}" for c in required
    ]
    parts.append(
        f"SELECT '{table}', 'key_repeated', count(*) FROM "
        f"(SELECT {key} FROM {source} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"
    )
    return "\nUNION ALL\n".join(parts)


CHECK_KEYS = _with(
    ", product_groups AS (SELECT DISTINCT product_id, product_name, category FROM enrich_sales)"
    ", store_groups AS (SELECT DISTINCT store_id, region FROM enrich_sales)\n"
    + "\nUNION ALL\n".join(
        [
            _key_checks("sales_transactions", "enrich_sales", "transaction_id", ["customer_id", "product_id"]),
            _key_checks("fact_history", "fact_history", "transaction_id", ["customer_id", "product_id"]),
            _key_checks("product_performance", "product_groups", "product_id", []),
            _key_checks("store_performance", "store_groups", "store_id", []),
        ]
    )
)

DUPLICATE_ID_CONFLICTS = f"""
WITH copies AS (
  SELECT transaction_id, count(*) AS copies, count(DISTINCT source_file) AS files
  FROM txn_feed WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2),
versions AS (
  SELECT transaction_id, count(*) AS versions
  FROM (SELECT DISTINCT {", ".join(_FEED)} FROM txn_feed WHERE transaction_id IS NOT NULL)
  GROUP BY transaction_id)
SELECT c.transaction_id, c.copies, v.versions, c.files, v.versions > 1 AS conflicting
FROM copies c JOIN versions v USING (transaction_id)
"""

ATTRIBUTE_CONFLICTS = _with("""
SELECT 'product' AS entity, v.product_id AS id, v.variants, r.rows
FROM (SELECT product_id, count(*) AS variants
      FROM (SELECT DISTINCT product_id, product_name, category FROM clean_sales) GROUP BY product_id) v
JOIN (SELECT product_id, count(*) AS rows FROM clean_sales GROUP BY product_id) r
  ON v.product_id IS NOT DISTINCT FROM r.product_id
WHERE v.variants > 1
UNION ALL
SELECT 'store', v.store_id, v.variants, r.rows
FROM (SELECT store_id, count(*) AS variants
      FROM (SELECT DISTINCT store_id, region FROM clean_sales) GROUP BY store_id) v
JOIN (SELECT store_id, count(*) AS rows FROM clean_sales GROUP BY store_id) r
  ON v.store_id IS NOT DISTINCT FROM r.store_id
WHERE v.variants > 1""")

ARRIVAL_LAG_PROFILE = """
SELECT lag_days, count(*) AS rows, count(DISTINCT source_file) AS files FROM (
  SELECT ((received_at AT TIME ZONE 'UTC')::DATE - try_strptime(transaction_date, '%Y-%m-%d')::DATE)::INTEGER AS lag_days,
    source_file
  FROM txn_feed
  WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL)
GROUP BY lag_days ORDER BY lag_days
"""

NULL_PROFILE_BY_COLUMN_AND_FILE = "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM txn_feed GROUP BY source_file"
    for c in _FEED
)

_WORST = "greatest(" + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _FEED) + ")"
FILE_QUALITY_GATE = f"""
SELECT source_file, count(*) AS rows, 100.0::DOUBLE * {_WORST} / count(*) AS worst_null_pct,
  count(*) >= 10 AND 100.0::DOUBLE * {_WORST} / count(*) <= 5 AS passed
FROM txn_feed GROUP BY source_file
"""

_SUMMARY_KEYS = {
    "sales_by_category": "category",
    "sales_by_region": "region",
    "sales_by_payment": "payment_method",
    "daily_sales": "transaction_date, day_name",
    "customer_summary": "customer_id",
    "product_performance": "product_id, product_name, category",
    "store_performance": "store_id, region",
}

REVENUE_RECONCILIATION = _with(
    ", overall AS (SELECT sum(amount_cents) AS cents FROM enrich_sales)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS summary_name, s.cents::DOUBLE / 100 AS summary_revenue, "
        f"o.cents::DOUBLE / 100 AS overall_revenue, (s.cents - o.cents)::DOUBLE / 100 AS difference "
        f"FROM (SELECT sum(c) AS cents FROM (SELECT sum(amount_cents) AS c FROM enrich_sales GROUP BY {keys})) s, overall o"
        for name, keys in _SUMMARY_KEYS.items()
    )
)

LATE_ROWS_BY_FILE = """
SELECT source_file, count(*) AS rows, count(lag) AS dated_rows, count(*) FILTER (WHERE lag > 3) AS late_rows,
  CASE WHEN count(lag) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE lag > 3) / count(lag) END AS late_pct
FROM (
  SELECT source_file,
    (received_at AT TIME ZONE 'UTC')::DATE -
      CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE END AS lag
  FROM txn_feed)
GROUP BY source_file
"""
