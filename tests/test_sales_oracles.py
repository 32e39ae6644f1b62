"""Each feed job against its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck
from tillroll.plans import sales, sales_sql

CASES = {
    "dedupe_transactions": (sales.dedupe_transactions, sales_sql.DEDUPE_TRANSACTIONS),
    "trim_text": (sales.trim_text, sales_sql.TRIM_TEXT),
    "capitalize_category": (sales.capitalize_category, sales_sql.CAPITALIZE_CATEGORY),
    "default_category": (sales.default_category, sales_sql.DEFAULT_CATEGORY),
    "legacy_category_style": (sales.legacy_category_style, sales_sql.LEGACY_CATEGORY_STYLE),
    "parse_date": (sales.parse_date, sales_sql.PARSE_DATE),
    "default_quantity": (sales.default_quantity, sales_sql.DEFAULT_QUANTITY),
    "default_price": (sales.default_price, sales_sql.DEFAULT_PRICE),
    "filter_valid": (sales.filter_valid, sales_sql.FILTER_VALID),
    "clean_sales": (sales.clean_sales, sales_sql.CLEAN_SALES),
    "total_amount": (sales.total_amount, sales_sql.TOTAL_AMOUNT),
    "date_parts": (sales.date_parts, sales_sql.DATE_PARTS),
    "enrich_sales": (sales.enrich_sales, sales_sql.ENRICH_SALES),
    "price_tier": (sales.price_tier, sales_sql.PRICE_TIER),
    "transaction_size": (sales.transaction_size, sales_sql.TRANSACTION_SIZE),
    "sales_by_category": (sales.sales_by_category, sales_sql.SALES_BY_CATEGORY),
    "sales_by_region": (sales.sales_by_region, sales_sql.SALES_BY_REGION),
    "sales_by_payment": (sales.sales_by_payment, sales_sql.SALES_BY_PAYMENT),
    "daily_sales": (sales.daily_sales, sales_sql.DAILY_SALES),
    "customer_summary": (sales.customer_summary, sales_sql.CUSTOMER_SUMMARY),
    "product_performance": (sales.product_performance, sales_sql.PRODUCT_PERFORMANCE),
    "store_performance": (sales.store_performance, sales_sql.STORE_PERFORMANCE),
    "overall_stats": (sales.overall_stats, sales_sql.OVERALL_STATS),
    "summary_set": (sales.summary_set, sales_sql.SUMMARY_SET),
    "monthly_category_sales": (sales.monthly_category_sales, sales_sql.MONTHLY_CATEGORY_SALES),
    "price_tier_mix": (sales.price_tier_mix, sales_sql.PRICE_TIER_MIX),
    "weekday_sales": (sales.weekday_sales, sales_sql.WEEKDAY_SALES),
    "category_share_by_region": (sales.category_share_by_region, sales_sql.CATEGORY_SHARE_BY_REGION),
    "monthly_revenue_growth": (sales.monthly_revenue_growth, sales_sql.MONTHLY_REVENUE_GROWTH),
    "top_categories": (sales.top_categories, sales_sql.TOP_CATEGORIES),
    "regional_ranking": (sales.regional_ranking, sales_sql.REGIONAL_RANKING),
    "top_products": (sales.top_products, sales_sql.TOP_PRODUCTS),
    "top_customers": (sales.top_customers, sales_sql.TOP_CUSTOMERS),
    "category_revenue": (sales.category_revenue, sales_sql.CATEGORY_REVENUE),
    "daily_revenue_trend": (sales.daily_revenue_trend, sales_sql.DAILY_REVENUE_TREND),
    "store_daily_sales": (sales.store_daily_sales, sales_sql.STORE_DAILY_SALES),
    "customer_repeat_rate": (sales.customer_repeat_rate, sales_sql.CUSTOMER_REPEAT_RATE),
    "payment_mix_by_region": (sales.payment_mix_by_region, sales_sql.PAYMENT_MIX_BY_REGION),
    "summary_report": (sales.summary_report, sales_sql.SUMMARY_REPORT),
}

ORDERED = {
    "sales_by_category", "sales_by_region", "sales_by_payment", "daily_sales", "customer_summary",
    "product_performance", "store_performance", "monthly_category_sales", "weekday_sales",
    "monthly_revenue_growth", "top_categories", "regional_ranking", "top_products", "top_customers",
    "category_revenue", "daily_revenue_trend", "store_daily_sales", "customer_repeat_rate",
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_duckdb(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = job(spark, tables_dir).collect()
    want = duck(tables_dir).execute(sql).fetchall()
    assert_same_rows(got, want, f"{name} on {which}")
    if name in ORDERED:
        # Ties are broken by the group keys, so the order is fully determined.
        from tests.compare import _norm

        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
