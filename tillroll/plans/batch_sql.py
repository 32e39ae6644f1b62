"""DuckDB SQL stating what the publishing jobs in ``batch.py`` return."""

from __future__ import annotations

from tillroll.plans.quality_sql import _SUMMARY_KEYS
from tillroll.plans.sales_sql import ENRICH_SALES, _with

WRITE_PARTITIONED_FACT = ENRICH_SALES

FACT_MONTH_SLICE = (
    "SELECT * FROM (" + ENRICH_SALES + ") WHERE (year * 100 + month) BETWEEN 202403 AND 202405"
)

STAGE_COUNTS = _with("""
SELECT (SELECT count(*) FROM txn_feed) AS rows_extracted,
  (SELECT count(*) FROM deduped) AS rows_deduplicated,
  (SELECT count(*) FROM clean_sales) AS rows_cleaned,
  (SELECT count(*) FROM enrich_sales) AS rows_written""")

WRITE_SUMMARY_FOLDERS = _with(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS summary_name, count(*) AS row_count, sum(c)::DOUBLE / 100 AS revenue_total "
        f"FROM (SELECT sum(amount_cents) AS c FROM enrich_sales GROUP BY {keys})"
        for name, keys in _SUMMARY_KEYS.items()
    )
)

# The default ad hoc query over the published outputs: monthly revenue from the fact.
SQL_OVER_OUTPUTS = _with("""
SELECT year, month, count(*) AS transactions, sum(total_amount) AS revenue
FROM enrich_sales GROUP BY year, month ORDER BY year NULLS FIRST, month NULLS FIRST""")
