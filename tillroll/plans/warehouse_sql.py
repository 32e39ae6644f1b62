"""DuckDB SQL stating what the warehouse jobs in ``warehouse.py`` and ``loads.py`` return."""

from __future__ import annotations

from tillroll.plans.sales_sql import _FEED, _with

_FACT = _FEED + ["total_amount", "year", "month", "day_of_week", "day_name", "price_tier", "transaction_size"]
_LOAD_TIME = "TIMESTAMPTZ '2025-02-01 00:00:00+00'"

_PRICE_2 = "unit_price::VARCHAR::DECIMAL(20,8)::DECIMAL(10,2)"
_AMOUNT_2 = "total_amount::VARCHAR::DECIMAL(20,8)::DECIMAL(12,2)"


def _warehouse_row(prefix: str = "") -> str:
    cols = []
    for c in _FACT:
        if c == "unit_price":
            cols.append(f"{_PRICE_2} AS unit_price")
        elif c == "total_amount":
            cols.append(f"{_AMOUNT_2} AS total_amount")
        else:
            cols.append(c)
    return ", ".join(cols)


_BATCH_CTE = f", batch AS (SELECT {_warehouse_row()}, {_LOAD_TIME} AS created_at FROM enrich_sales WHERE transaction_id IS NOT NULL)\n"
MERGED_CTE = (
    _BATCH_CTE
    + ", merged AS (SELECT * FROM batch UNION ALL SELECT "
    + ", ".join(_FACT + ["created_at"])
    + " FROM fact_history WHERE transaction_id NOT IN (SELECT transaction_id FROM batch))\n"
)

UPSERT_FACT_HISTORY = _with(MERGED_CTE + "SELECT * FROM merged")

CATEGORY_SALES_AFTER_MERGE = _with(
    MERGED_CTE
    + """
SELECT category, count(transaction_id) AS total_transactions, sum(quantity)::BIGINT AS total_units_sold,
  sum(round(total_amount * 100)::BIGINT)::DOUBLE / 100 AS total_revenue,
  ((2 * sum(round(total_amount * 100)::BIGINT) + count(total_amount)) // (2 * count(total_amount)))::DOUBLE / 100 AS avg_transaction_value,
  ((2 * sum((unit_price * 100)::HUGEINT) + count(unit_price)) // (2 * count(unit_price)))::DOUBLE / 100 AS avg_unit_price
FROM merged GROUP BY category ORDER BY total_revenue DESC, category ASC NULLS LAST"""
)

_COMPARED = [c for c in _FACT if c != "transaction_id"]
MERGE_CHANGE_SUMMARY = _with(
    _BATCH_CTE
    + ", history AS (SELECT transaction_id, "
    + ", ".join(_COMPARED)
    + " FROM fact_history)\n"
    + ", classified AS (SELECT CASE WHEN h.transaction_id IS NULL THEN 'insert' WHEN b.transaction_id IS NULL THEN 'keep' "
    + "WHEN "
    + " AND ".join(f"b.{c} IS NOT DISTINCT FROM h.{c}" for c in _COMPARED)
    + " THEN 'unchanged' ELSE 'update' END AS change FROM batch b FULL OUTER JOIN history h ON b.transaction_id = h.transaction_id)\n"
    + "SELECT k.change, coalesce(c.ids, 0)::BIGINT AS ids FROM (VALUES ('insert'), ('update'), ('unchanged'), ('keep')) k(change) "
    + "LEFT JOIN (SELECT change, count(*) AS ids FROM classified GROUP BY change) c USING (change)"
)

_LIMITS = {
    "product_name": 255, "category": 100, "transaction_id": 50, "customer_id": 50, "product_id": 50,
    "store_id": 50, "region": 50, "payment_method": 50, "day_name": 20, "price_tier": 20, "transaction_size": 20,
}
_VIOLATIONS = (
    "list_filter(["
    + ", ".join(
        [f"CASE WHEN {c} IS NULL THEN '{c} null' END" for c in ("transaction_id", "customer_id", "product_id")]
        + [f"CASE WHEN length({c}) > {n} THEN '{c} too long' END" for c, n in _LIMITS.items()]
        + [
            "CASE WHEN unit_price IS NOT NULL AND abs(unit_price) >= 99999999.995 THEN 'unit_price overflow' END",
            "CASE WHEN total_amount IS NOT NULL AND abs(total_amount) >= 9999999999.995 THEN 'total_amount overflow' END",
        ]
    )
    + "], lambda x: x IS NOT NULL)"
)

CONFORM_TO_WAREHOUSE = _with(
    f"SELECT {_warehouse_row()}, {_LOAD_TIME} AS created_at, {_VIOLATIONS} AS violations FROM enrich_sales"
)

_N = "((length(category) + 1) // 2)"
_REPAIRED = f"(substr(category, 1, 1) || substr(category, {_N} + 1))"
LEGACY_CATEGORY_REPAIR = (
    "SELECT * REPLACE (CASE WHEN length(category) >= 3 AND length(category) % 2 = 1 "
    f"AND substr(category, 1, {_N}) = upper({_REPAIRED}) THEN {_REPAIRED} ELSE category END AS category) "
    "FROM fact_history"
)

STALLED_LOADS = """
SELECT source_file, attempt, status, started_at, message, attempts FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY attempt DESC, started_at DESC) AS pick,
    count(*) OVER (PARTITION BY source_file) AS attempts
  FROM load_log)
WHERE pick = 1 AND status IN ('FAILED', 'RUNNING')
"""

INCREMENTAL_FILE_LOAD = _with(
    "SELECT " + ", ".join(_FACT) + " FROM enrich_sales",
    source="(SELECT * FROM txn_feed WHERE source_file NOT IN "
    "(SELECT source_file FROM load_log WHERE status = 'SUCCESS'))",
)

_QUARANTINE_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _FEED[1:] + ["received_at", "source_file"])
_ALL = ", ".join(_FEED + ["source_file", "received_at"])
QUARANTINE_INVALID_ROWS = f"""
WITH survivors AS (
  SELECT {_ALL} FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_QUARANTINE_ORDER}) AS pick FROM txn_feed)
  WHERE pick = 1),
duplicates AS (SELECT {_ALL} FROM txn_feed EXCEPT ALL SELECT {_ALL} FROM survivors)
SELECT *, 'duplicate' AS reason FROM duplicates
UNION ALL
SELECT {_ALL}, CASE WHEN coalesce(quantity, 1) <= 0 THEN 'bad_quantity' ELSE 'bad_price' END
FROM survivors
WHERE NOT (coalesce(quantity, 1) > 0 AND coalesce(unit_price, 0.0::DOUBLE) >= 0
           AND NOT isnan(coalesce(unit_price, 0.0::DOUBLE)) AND NOT isinf(coalesce(unit_price, 0.0::DOUBLE)))
"""

# Pending files that pass the quality limits: ten rows or more, no column over 5% null.
_NULL_PCT = ", ".join(f"100.0 * count(*) FILTER ({c} IS NULL) / count(*)" for c in _FEED)
_FILES_TO_LOAD = f"""(SELECT * FROM txn_feed WHERE source_file IN (
  SELECT source_file FROM txn_feed
  WHERE source_file NOT IN (SELECT source_file FROM load_log WHERE status = 'SUCCESS')
  GROUP BY source_file HAVING count(*) >= 10 AND greatest({_NULL_PCT}) <= 5))"""
NIGHTLY_WAREHOUSE_LOAD = _with(MERGED_CTE + "SELECT * FROM merged", source=_FILES_TO_LOAD)

REPUBLISH_CHANGED_MONTHS = _with(
    MERGED_CTE
    + """, changed AS (
  SELECT o.year AS old_year, o.month AS old_month, o.transaction_id IS NOT NULL AS was, n.year, n.month
  FROM merged n LEFT JOIN fact_history o USING (transaction_id)
  WHERE o.transaction_id IS NULL OR """
    + " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in _COMPARED)
    + """),
months AS (SELECT year, month FROM changed UNION SELECT old_year, old_month FROM changed WHERE was),
old_months AS (SELECT year, month, count(*) AS n, sum(total_amount) AS revenue FROM fact_history GROUP BY ALL),
new_months AS (SELECT year, month, count(*) AS n, sum(total_amount) AS revenue FROM merged GROUP BY ALL)
SELECT m.year, m.month, coalesce(o.n, 0) AS rows_before, coalesce(n.n, 0) AS rows_after,
  coalesce(o.revenue, 0)::DECIMAL(22,2) AS revenue_before, coalesce(n.revenue, 0)::DECIMAL(22,2) AS revenue_after
FROM months m
LEFT JOIN old_months o ON m.year IS NOT DISTINCT FROM o.year AND m.month IS NOT DISTINCT FROM o.month
LEFT JOIN new_months n ON m.year IS NOT DISTINCT FROM n.year AND m.month IS NOT DISTINCT FROM n.month""",
    source=_FILES_TO_LOAD,
)
