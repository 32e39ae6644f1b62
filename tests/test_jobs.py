"""Laws and effects of the end-to-end jobs: reruns, overwrites, pruning, bounds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.operators import clean as C
from tillroll.operators import enrich as E
from tillroll.plans import approximate, batch, loads, sales, uploads
from tillroll.sources.tables import read_load_log, read_txn_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, small_dir):
    for job in (sales.sales_by_category, sales.customer_summary, sales.summary_report, uploads.read_delivery_csv):
        text = _plan(job(spark, small_dir))
        assert "Python" not in text and "ArrowEval" not in text


def test_top_k_plans_as_take_ordered(spark, small_dir):
    df = sales.top_customers(spark, small_dir)
    assert "TakeOrderedAndProject" in _plan(df)
    assert len(df.collect()) == 10


def test_quarantine_law(spark, medium_dir):
    feed = read_txn_feed(spark, medium_dir, with_delivery=True)
    quarantined = loads.quarantine_invalid_rows(spark, medium_dir)
    assert quarantined.count() + sales.clean_sales(spark, medium_dir).count() == feed.count()


def test_union_batches_law(spark, small_dir):
    total = sales.feed(spark, small_dir).count() + uploads.read_delivery_csv(spark, small_dir).count()
    assert uploads.union_batches(spark, small_dir).count() == total


def test_incremental_rerun_loads_nothing(spark, small_dir):
    feed = read_txn_feed(spark, small_dir, with_delivery=True)
    log = read_load_log(spark, small_dir)
    state = tempfile.mkdtemp(prefix="incremental-")
    first = loads.load_pending_files(spark, feed, log, state, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    assert first.count() > 0
    second = loads.load_pending_files(spark, feed, log, state, dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc))
    assert second.count() == 0
    entries = spark.read.parquet(os.path.join(state, "load_log"))
    assert entries.where(F.col("status") != "SUCCESS").count() == 0
    assert entries.select("source_file").distinct().count() == entries.count()


def test_batch_rerun_publishes_same_content(spark, small_dir):
    out = tempfile.mkdtemp(prefix="batch-")
    raw = read_txn_feed(spark, small_dir)
    r1 = batch.run_batch(spark, raw, out).collect()[0]
    first = {n: spark.read.parquet(os.path.join(out, "aggregations", n)).collect() for n in r1["aggregations_computed"]}
    fact1 = batch.read_fact(spark, os.path.join(out, "transformed_sales")).collect()
    r2 = batch.run_batch(spark, raw, out).collect()[0]
    assert r1["records_processed"] == r2["records_processed"] == len(fact1)
    for n, rows in first.items():
        assert_same_rows(spark.read.parquet(os.path.join(out, "aggregations", n)).collect(), rows, n)
    assert_same_rows(batch.read_fact(spark, os.path.join(out, "transformed_sales")).collect(), fact1, "fact")
    assert r1["status"] == "success"
    assert r1["aggregations_computed"] == [
        "sales_by_category", "sales_by_region", "sales_by_payment", "daily_sales",
        "customer_summary", "product_performance", "store_performance",
    ]


def test_partitioned_overwrite_removes_stale_partitions(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="fact-"), "fact")
    raw = read_txn_feed(spark, small_dir)
    batch.write_fact(raw, out)
    batch.write_fact(raw.where(F.col("transaction_date").startswith("2023")), out)
    years = {r[0] for r in spark.read.parquet(out).select("year").distinct().collect()}
    assert years <= {2023, None}


def test_month_slice_prunes_partitions(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="fact-"), "fact")
    batch.write_fact(read_txn_feed(spark, small_dir), out)
    sliced = batch.month_slice(batch.read_fact(spark, out), (2024, 3), (2024, 5))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(sliced)
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "year" in partition_filters and "month" in partition_filters
    months = {(r[0], r[1]) for r in sliced.select("year", "month").distinct().collect()}
    assert months <= {(2024, 3), (2024, 4), (2024, 5)}


def test_stage_counts_match_counts(spark, small_dir):
    c = batch.stage_counts(spark, small_dir).collect()[0]
    raw = read_txn_feed(spark, small_dir)
    assert c["rows_extracted"] == raw.count()
    assert c["rows_deduplicated"] == C.dedupe_transactions(raw).count()
    assert c["rows_cleaned"] == c["rows_written"] == C.clean_sales(raw).count()


def test_csv_batch_counts_clean_records(spark, small_dir):
    result = batch.csv_batch_etl(spark, small_dir).collect()[0]
    records = uploads.read_delivery_csv(spark, small_dir)
    assert result["records_processed"] == C.clean_sales(records).count()


def test_summary_report_sections(spark, small_dir):
    rows = sales.summary_report(spark, small_dir).collect()
    sections = [r["section"] for r in rows]
    assert sections.count("overall") == 1
    assert sections.count("top_categories") == 5 and sections.count("top_products") == 5
    assert 1 <= sections.count("regions") <= 20
    ranks = [r["rank"] for r in rows if r["section"] == "regions"]
    assert ranks == list(range(1, len(ranks) + 1))


def test_approximations_within_bounds(spark, medium_dir):
    fact = sales.fact(spark, medium_dir)
    exact = {r[0]: r[1] for r in fact.groupBy("region").agg(F.count_distinct("customer_id")).collect()}
    for r in approximate.approx_distinct_customers_by_region(spark, medium_dir).collect():
        assert abs(r["approx_customers"] - exact[r["region"]]) <= 0.05 * exact[r["region"]]
    daily = {r[0]: r[1] for r in fact.groupBy("transaction_date").agg(F.count_distinct("customer_id")).collect()}
    for r in approximate.approx_daily_distinct_customers(spark, medium_dir).collect():
        e = daily[r["transaction_date"]]
        assert abs(r["approx_customers"] - e) <= (1 if e < 20 else 0.05 * e)
    units = {r[0]: r[1] for r in fact.groupBy("product_id").agg(F.sum("quantity")).collect()}
    total = sum(units.values())
    got = {r["product_id"]: r["approx_units"] for r in approximate.approx_top_products_by_units(spark, medium_dir).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[p] >= 0.005 * total and abs(u - units[p]) <= 0.001 * total for p, u in got.items())
    prices = {}
    for r in fact.select("category", "unit_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in approximate.approx_unit_price_quantiles(spark, medium_dir).collect():
        values = sorted(prices[r["category"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_enrich_matches_clean_then_enrich(spark, small_dir):
    raw = read_txn_feed(spark, small_dir)
    assert_same_rows(sales.enrich_sales(spark, small_dir).collect(), E.enrich_sales(C.clean_sales(raw)).collect())


def test_sql_over_published_outputs(spark, small_dir):
    out = tempfile.mkdtemp(prefix="outputs-")
    batch.run_batch(spark, read_txn_feed(spark, small_dir), out)
    views = batch.register_outputs(spark, out)
    assert views[0] == "sales_transactions" and "customer_summary" in views
    monthly = spark.sql(batch.DEFAULT_OUTPUT_SQL).collect()
    assert sum(r["transactions"] for r in monthly) == spark.table("sales_transactions").count()
    top = spark.sql("SELECT customer_id, total_spent FROM customer_summary ORDER BY total_spent DESC, customer_id LIMIT 10")
    assert_same_rows(top.collect(), sales.top_customers(spark, small_dir).collect(), "top customers")


def test_gated_load_skips_failing_files(spark, small_dir):
    from tillroll.operators import quality as Q

    feed = read_txn_feed(spark, small_dir, with_delivery=True)
    log = read_load_log(spark, small_dir)
    state = tempfile.mkdtemp(prefix="gated-")
    verdicts = {r["source_file"]: r["passed"] for r in Q.file_quality(feed, 10_000).collect()}
    assert not any(verdicts.values())  # no file holds 10,000 rows at this scale
    loaded = loads.load_pending_files(spark, feed, log, state, gate=True, min_records=10_000)
    assert loaded.count() == 0


def test_quality_gate_stops_before_writing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="gated-batch-")
    raw = read_txn_feed(spark, small_dir)
    try:
        batch.run_batch(spark, raw, out, gates=batch.QualityGates(min_records=10**9))
        raise AssertionError("the gate should have failed")
    except batch.QualityGateError as e:
        assert "fewer than" in str(e)
    assert os.listdir(out) == []
