"""Checks, warehouse and publishing jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck
from tillroll.plans import (
    analysis,
    analysis_sql,
    batch,
    batch_sql,
    loads,
    nightly,
    quality,
    quality_sql,
    uploads,
    uploads_sql,
    warehouse,
    warehouse_sql,
)

CASES = {
    "price_before_sale": (analysis.price_before_sale, analysis_sql.PRICE_BEFORE_SALE),
    "product_price_history": (analysis.product_price_history, analysis_sql.PRODUCT_PRICE_HISTORY),
    "sales_at_every_level": (analysis.sales_at_every_level, analysis_sql.SALES_AT_EVERY_LEVEL),
    "similar_product_names": (analysis.similar_product_names, analysis_sql.SIMILAR_PRODUCT_NAMES),
    "unusual_store_days": (analysis.unusual_store_days, analysis_sql.UNUSUAL_STORE_DAYS),
    "visit_sessions": (analysis.visit_sessions, analysis_sql.VISIT_SESSIONS),
    "concurrent_loads": (analysis.concurrent_loads, analysis_sql.CONCURRENT_LOADS),
    "nightly_warehouse_load": (nightly.nightly_warehouse_load, warehouse_sql.NIGHTLY_WAREHOUSE_LOAD),
    "republish_changed_months": (nightly.republish_changed_months, warehouse_sql.REPUBLISH_CHANGED_MONTHS),
    "basket_value_bands": (analysis.basket_value_bands, analysis_sql.BASKET_VALUE_BANDS),
    "customer_rfm_scores": (analysis.customer_rfm_scores, analysis_sql.CUSTOMER_RFM_SCORES),
    "product_store_master": (analysis.product_store_master, analysis_sql.PRODUCT_STORE_MASTER),
    "products_bought_together": (analysis.products_bought_together, analysis_sql.PRODUCTS_BOUGHT_TOGETHER),
    "store_delivery_gaps": (analysis.store_delivery_gaps, analysis_sql.STORE_DELIVERY_GAPS),
    "voids_and_returns_by_store": (analysis.voids_and_returns_by_store, analysis_sql.VOIDS_AND_RETURNS_BY_STORE),
    "check_min_records": (quality.check_min_records, quality_sql.CHECK_MIN_RECORDS),
    "check_null_rate": (quality.check_null_rate, quality_sql.CHECK_NULL_RATE),
    "check_non_negative": (quality.check_non_negative, quality_sql.CHECK_NON_NEGATIVE),
    "check_allowed_values": (quality.check_allowed_values, quality_sql.CHECK_ALLOWED_VALUES),
    "distinct_values": (quality.distinct_values, quality_sql.DISTINCT_VALUES),
    "check_keys": (quality.check_keys, quality_sql.CHECK_KEYS),
    "duplicate_id_conflicts": (quality.duplicate_id_conflicts, quality_sql.DUPLICATE_ID_CONFLICTS),
    "attribute_conflicts": (quality.attribute_conflicts, quality_sql.ATTRIBUTE_CONFLICTS),
    "arrival_lag_profile": (quality.arrival_lag_profile, quality_sql.ARRIVAL_LAG_PROFILE),
    "null_profile_by_column_and_file": (quality.null_profile_by_column_and_file, quality_sql.NULL_PROFILE_BY_COLUMN_AND_FILE),
    "file_quality_gate": (quality.file_quality_gate, quality_sql.FILE_QUALITY_GATE),
    "revenue_reconciliation": (quality.revenue_reconciliation, quality_sql.REVENUE_RECONCILIATION),
    "late_rows_by_file": (quality.late_rows_by_file, quality_sql.LATE_ROWS_BY_FILE),
    "upsert_fact_history": (warehouse.upsert_fact_history, warehouse_sql.UPSERT_FACT_HISTORY),
    "category_sales_after_merge": (warehouse.category_sales_after_merge, warehouse_sql.CATEGORY_SALES_AFTER_MERGE),
    "merge_change_summary": (warehouse.merge_change_summary, warehouse_sql.MERGE_CHANGE_SUMMARY),
    "conform_to_warehouse": (warehouse.conform_to_warehouse, warehouse_sql.CONFORM_TO_WAREHOUSE),
    "legacy_category_repair": (warehouse.legacy_category_repair, warehouse_sql.LEGACY_CATEGORY_REPAIR),
    "stalled_loads": (warehouse.stalled_loads, warehouse_sql.STALLED_LOADS),
    "incremental_file_load": (loads.incremental_file_load, warehouse_sql.INCREMENTAL_FILE_LOAD),
    "quarantine_invalid_rows": (loads.quarantine_invalid_rows, warehouse_sql.QUARANTINE_INVALID_ROWS),
    "write_partitioned_fact": (batch.write_partitioned_fact, batch_sql.WRITE_PARTITIONED_FACT),
    "fact_month_slice": (batch.fact_month_slice, batch_sql.FACT_MONTH_SLICE),
    "stage_counts": (batch.stage_counts, batch_sql.STAGE_COUNTS),
    "write_summary_folders": (batch.write_summary_folders, batch_sql.WRITE_SUMMARY_FOLDERS),
    "sql_over_outputs": (batch.sql_over_outputs, batch_sql.SQL_OVER_OUTPUTS),
    "read_delivery_csv": (uploads.read_delivery_csv, uploads_sql.READ_DELIVERY_CSV),
    "csv_bad_records": (uploads.csv_bad_records, uploads_sql.CSV_BAD_RECORDS),
    "union_batches": (uploads.union_batches, uploads_sql.UNION_BATCHES),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_duckdb(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = job(spark, tables_dir).collect()
    want = duck(tables_dir).execute(sql).fetchall()
    assert_same_rows(got, want, f"{name} on {which}")
