"""DuckDB SQL stating what the analyses in ``analysis.py`` return."""

from __future__ import annotations

from tillroll.plans.sales_sql import TXN, UNITS, _with, revenue
from tillroll.plans.warehouse_sql import MERGED_CTE

BASKET_VALUE_BANDS = _with(
    f"SELECT region, transaction_size AS value_band, count(*) AS rows, {revenue('total_revenue')} "
    "FROM enrich_sales GROUP BY ALL"
)

CUSTOMER_RFM_SCORES = _with(
    f""", customers AS (
  SELECT customer_id, max(transaction_date) AS last_purchase, count(transaction_id) AS frequency, {revenue('monetary')}
  FROM enrich_sales WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING last_purchase IS NOT NULL),
measured AS (
  SELECT customer_id, ((SELECT max(transaction_date) FROM enrich_sales) - last_purchase)::INTEGER AS recency_days,
    frequency, monetary FROM customers)
SELECT *,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM measured"""
)

PRODUCTS_BOUGHT_TOGETHER = _with(
    """, items AS (
  SELECT DISTINCT trim(customer_id, ' ') AS customer_id, transaction_date, product_id FROM enrich_sales
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND product_id IS NOT NULL
    AND trim(customer_id, ' ') <> 'CUST-WALKIN'),
single AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, transaction_date FROM items)),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.transaction_date = b.transaction_date
    AND a.product_id < b.product_id
  GROUP BY ALL)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
  baskets::DOUBLE * total.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON product_a = a.product_id JOIN single b ON product_b = b.product_id, total"""
)


def _agreed(key: str, column: str) -> str:
    """The commonest value of ``column`` per ``key``, the first by code point among equals."""
    where = "AND category <> 'Unknown'" if column == "category" else ""
    return (
        f"(SELECT {key} AS id, {column} AS value FROM clean_sales WHERE {column} <> '' "
        f"{where} GROUP BY {key}, {column} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) = 1)"
    )


PRODUCT_STORE_MASTER = _with(
    f"""
SELECT 'product' AS entity, p.id, n.value AS name, c.value AS category, NULL AS region, p.rows
FROM (SELECT product_id AS id, count(*) AS rows FROM clean_sales WHERE product_id IS NOT NULL GROUP BY ALL) p
LEFT JOIN {_agreed('product_id', 'product_name')} n ON n.id = p.id
LEFT JOIN {_agreed('product_id', 'category')} c ON c.id = p.id
UNION ALL
SELECT 'store', s.id, NULL, NULL, r.value, s.rows
FROM (SELECT store_id AS id, count(*) AS rows FROM clean_sales WHERE store_id IS NOT NULL GROUP BY ALL) s
LEFT JOIN {_agreed('store_id', 'region')} r ON r.id = s.id"""
)

STORE_DELIVERY_GAPS = """
WITH last AS (SELECT max((received_at AT TIME ZONE 'UTC')::DATE) AS day FROM txn_feed),
delivered AS (
  SELECT DISTINCT store_id, try_strptime(transaction_date, '%Y-%m-%d')::DATE AS day FROM txn_feed
  WHERE store_id IS NOT NULL AND regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
calendar AS (
  SELECT store_id, unnest(generate_series(min(delivered.day), any_value(last.day), INTERVAL 1 DAY))::DATE AS day
  FROM delivered, last GROUP BY store_id),
missing AS (
  SELECT *, day - row_number() OVER (PARTITION BY store_id ORDER BY day)::INTEGER AS stretch
  FROM calendar ANTI JOIN delivered USING (store_id, day))
SELECT store_id, min(missing.day) AS gap_start, max(missing.day) AS gap_end, count(*)::INTEGER AS days,
  max(missing.day) = any_value(last.day) AS still_open
FROM missing, last GROUP BY store_id, stretch
"""

VOIDS_AND_RETURNS_BY_STORE = """
WITH priced AS (
  SELECT store_id, transaction_id, coalesce(quantity, 1) AS units,
    CASE WHEN unit_price > 0 AND isfinite(unit_price) THEN unit_price::VARCHAR::DECIMAL(20,8) ELSE 0 END AS price
  FROM txn_feed WHERE transaction_id IS NOT NULL),
transactions AS (
  SELECT store_id, max(units) > 0 AS sold, min(units) < 0 AS back,
    max(-units::DECIMAL(10,0) * price) FILTER (units < 0) AS amount
  FROM priced GROUP BY store_id, transaction_id)
SELECT store_id, count(*) FILTER (NOT back) AS sales, count(*) FILTER (back AND sold) AS voids,
  count(*) FILTER (back AND NOT sold) AS returns, count(*) FILTER (back)::DOUBLE / count(*) AS reversed_share,
  coalesce(round(sum(amount), 2)::DOUBLE, 0) AS reversed_amount
FROM transactions WHERE sold OR back GROUP BY store_id
"""

PRICE_BEFORE_SALE = _with(
    """, days AS (SELECT DISTINCT product_id, transaction_date, unit_price FROM enrich_sales),
found AS (
  SELECT s.product_id, s.transaction_date, s.unit_price,
    max((d.transaction_date, d.unit_price)) AS last
  FROM days s JOIN days d ON s.product_id = d.product_id AND d.transaction_date < s.transaction_date AND d.unit_price <> s.unit_price
  GROUP BY ALL)
SELECT s.transaction_id, s.product_id, s.transaction_date, s.unit_price, last[2] AS previous_price, last[1] AS previous_date
FROM enrich_sales s LEFT JOIN found USING (product_id, transaction_date, unit_price)
WHERE s.product_id IS NOT NULL AND s.transaction_date IS NOT NULL"""
)

PRODUCT_PRICE_HISTORY = _with(
    MERGED_CTE
    + """, counted AS (
  SELECT product_id, transaction_date AS day, unit_price, count(*) AS n FROM merged
  WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
daily AS (SELECT product_id, day, max((n, unit_price))[2] AS price, sum(n) AS n FROM counted GROUP BY ALL),
marked AS (SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY day) AS new FROM daily),
runs AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY product_id ORDER BY day) AS run FROM marked),
held AS (SELECT product_id, min(day) AS valid_from, any_value(price) AS unit_price, sum(n)::BIGINT AS sales FROM runs GROUP BY product_id, run)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) - 1 AS valid_to, unit_price, sales
FROM held"""
)

SALES_AT_EVERY_LEVEL = _with(
    f"""
SELECT CASE WHEN grouping(region, store_id, category) = 7 THEN 'all' ELSE concat_ws('+',
    CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(store_id) = 0 THEN 'store_id' END,
    CASE WHEN grouping(category) = 0 THEN 'category' END) END AS level,
  region, store_id, category, {TXN}, {UNITS}, {revenue('total_revenue')}
FROM enrich_sales GROUP BY CUBE (region, store_id, category)"""
)

SIMILAR_PRODUCT_NAMES = _with(
    """, sold AS (SELECT DISTINCT lower(product_name) AS name, product_id FROM clean_sales WHERE product_name <> ''),
pieces AS (
  SELECT DISTINCT name, unnest(list_transform(range(1, greatest(length(name) - 2, 1) + 1), lambda i: substr(name, i, 3))) AS piece
  FROM (SELECT DISTINCT name FROM sold)),
sizes AS (SELECT name, count(*) AS n FROM pieces GROUP BY name),
common AS (
  SELECT a.name AS name_a, b.name AS name_b, count(*) AS n FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.name < b.name GROUP BY ALL),
pairs AS (
  SELECT name_a, name_b, c.n::DOUBLE / (a.n + b.n - c.n) AS similarity
  FROM common c JOIN sizes a ON a.name = name_a JOIN sizes b ON b.name = name_b)
SELECT name_a, name_b, similarity, count(b.product_id) AS shared_products
FROM pairs LEFT JOIN sold a ON a.name = name_a LEFT JOIN sold b ON b.name = name_b AND b.product_id = a.product_id
WHERE similarity >= 0.6 GROUP BY ALL"""
)

UNUSUAL_STORE_DAYS = _with(
    """, daily AS (
  SELECT store_id, transaction_date, sum(amount_cents) AS cents FROM enrich_sales
  WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT d.*, list(e.cents) AS earlier FROM daily d JOIN daily e
    ON e.store_id = d.store_id AND e.transaction_date BETWEEN d.transaction_date - 28 AND d.transaction_date - 1
  GROUP BY ALL HAVING count(*) >= 7),
usual AS (SELECT *, list_median(earlier) AS middle FROM compared),
spread AS (SELECT *, list_median(list_transform(earlier, lambda c: abs(c - middle))) AS spread FROM usual)
SELECT store_id, transaction_date, cents::DOUBLE / 100 AS revenue, middle / 100 AS usual_revenue, spread / 100 AS spread
FROM spread WHERE abs(cents - middle) > 5 * spread"""
)

VISIT_SESSIONS = """
WITH known AS (SELECT DISTINCT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES, true) AS new FROM known),
numbered AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events,
  coalesce(bool_or(event_type = 'purchase'), false) AS purchased
FROM numbered GROUP BY user_id, visit
"""

CONCURRENT_LOADS = """
WITH ran AS (
  SELECT started_at AT TIME ZONE 'UTC' AS begins, finished_at AT TIME ZONE 'UTC' AS ends FROM load_log WHERE finished_at > started_at),
days AS (SELECT DISTINCT unnest(generate_series(begins::DATE, (ends - INTERVAL 1 MICROSECOND)::DATE, INTERVAL 1 DAY))::DATE AS day FROM ran),
moments AS (
  SELECT day, greatest(begins, day::TIMESTAMP) AS moment FROM days JOIN ran ON begins < day::TIMESTAMP + INTERVAL 1 DAY AND ends > day::TIMESTAMP
  GROUP BY ALL),
running AS (SELECT day, moment, count(*) AS n FROM moments JOIN ran ON begins <= moment AND ends > moment GROUP BY ALL)
SELECT day, max(n) AS peak_loads, arg_max(moment, (n, -epoch_us(moment))) AT TIME ZONE 'UTC' AS peak_start FROM running GROUP BY day
"""
