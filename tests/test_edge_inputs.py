"""Inputs at the edges: extreme prices, batches without usable rows, loads that stop midway, stray quotes."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import clean
from tillroll.operators import enrich as E
from tillroll.operators import loads as L
from tillroll.operators import quality as Q
from tillroll.operators import summaries as S
from tillroll.operators.warehouse import conform_to_warehouse
from tillroll.plans import batch, loads
from tillroll.schema import FACT_SCHEMA, FEED_SCHEMA
from tillroll.sources.delivery_csv import split_fields
from tillroll.sources.tables import read_load_log, read_txn_feed

PRICES = [1e-9, 0.005, 0.0049999999999999996, 1.005, 1.0049999999, 0.335, 12345.675, 99999999.995, 1e12, 123456789012.345, 1e15, 2.5e14 + 0.25]


def sale(i, quantity=1, price=1.0, date="2024-03-01", **changed):
    values = dict(zip(FEED_SCHEMA.names, (f"T{i}", "c1", "p1", "Lamp", "decor", quantity, price, date, "s1", "North", "Cash")))
    return tuple((values | changed).values())


def exact(quantity, price):
    return (decimal.Decimal(repr(price)) * quantity).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)


def test_amounts_and_sums_of_extreme_prices(spark):
    decimal.getcontext().prec = 60
    cases = [(q, p) for p in PRICES for q in (1, 3, 2_000_000_000)]
    fact = E.enrich_sales(spark.createDataFrame([sale(i, q, p) for i, (q, p) in enumerate(cases)], FEED_SCHEMA))
    amounts = {r.transaction_id: r.total_amount for r in fact.collect()}
    for i, (q, p) in enumerate(cases):
        assert amounts[f"T{i}"] == float(exact(q, p)), (q, p)
    total = sum(decimal.Decimal(repr(a)) for a in amounts.values())
    assert S.SALES_BY_CATEGORY.compute(fact).first()["total_revenue"] == float(total)


def test_a_huge_amount_does_not_stop_the_summaries(spark):
    rows = spark.createDataFrame([sale(1, 7, 1e22), sale(2, 7, 1e17), sale(3)], FEED_SCHEMA)
    fact = E.enrich_sales(rows)
    assert {r.total_amount for r in fact.collect()} == {7e22, 7e17, 1.0}
    for summary in S.PUBLISHED_SUMMARIES.values():
        assert summary.compute(fact).count() > 0


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([], 0), ([sale(1, quantity=-1), sale(2, price=-5.0)], 0), ([sale(1, date="soon"), sale(2, date=None)], 2)],
    ids=["no rows", "no valid rows", "no dates"],
)
def test_batch_without_usable_rows(spark, rows, kept):
    out = tempfile.mkdtemp(prefix="edge-batch-")
    result = batch.run_batch(spark, spark.createDataFrame(rows, FEED_SCHEMA), out).first()
    assert (result.status, result.records_processed, len(result.aggregations_computed)) == ("success", kept, 7)
    fact = batch.read_fact(spark, os.path.join(out, batch.FACT_FOLDER))
    assert fact.dtypes == [(f.name, f.dataType.simpleString()) for f in FACT_SCHEMA] and fact.count() == kept
    totals = batch.summary_folder_totals(spark, os.path.join(out, batch.SUMMARY_FOLDER), result.aggregations_computed)
    assert totals.count() == 7
    assert spark.read.parquet(os.path.join(out, batch.REPORT_FOLDER)).count() > 0


@pytest.mark.parametrize("stop_at", ["rows", "log"])
def test_an_interrupted_load_publishes_each_row_once(spark, small_dir, monkeypatch, stop_at):
    feed, log = read_txn_feed(spark, small_dir, with_delivery=True), read_load_log(spark, small_dir)
    state = tempfile.mkdtemp(prefix="restart-")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(*((loads.E, "enrich_sales", stop) if stop_at == "rows" else (loads.L, "success_entries", stop)))
        with pytest.raises(RuntimeError):
            loads.load_pending_files(spark, feed, log, state, dt.datetime(2025, 1, 1))
    loaded = loads.load_pending_files(spark, feed, log, state, dt.datetime(2025, 1, 2))
    assert loads.load_pending_files(spark, feed, log, state, dt.datetime(2025, 1, 3)).count() == 0
    published = loads.published_rows(spark, state)
    assert published.count() == loaded.count() > 0
    assert published.exceptAll(loaded).count() == 0


def test_an_unreadable_log_is_an_error(spark, small_dir):
    state = tempfile.mkdtemp(prefix="bad-log-")
    os.makedirs(os.path.join(state, loads.LOG_FOLDER))
    with open(os.path.join(state, loads.LOG_FOLDER, "part-0.parquet"), "w") as f:
        f.write("not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        loads.load_pending_files(spark, read_txn_feed(spark, small_dir, with_delivery=True), read_load_log(spark, small_dir), state)


def test_a_gated_load_takes_only_the_files_that_pass(spark, small_dir):
    feed, log = read_txn_feed(spark, small_dir, with_delivery=True), read_load_log(spark, small_dir).limit(0)
    sizes = sorted(r["count"] for r in L.pending_rows(feed, log).groupBy("source_file").count().collect())
    limit = sizes[len(sizes) // 2]
    verdicts = Q.file_quality(L.pending_rows(feed, log), limit, 100.0)
    passing = {r.source_file for r in verdicts.where("passed").collect()}
    assert 0 < len(passing) < len(sizes)
    state = tempfile.mkdtemp(prefix="some-pass-")
    loads.load_pending_files(spark, feed, log, state, gate=True, min_records=limit, max_null_percentage=100.0)
    logged = spark.read.parquet(os.path.join(state, loads.LOG_FOLDER))
    assert {r.source_file for r in logged.collect()} == passing


def test_lines_with_many_and_stray_quotes(spark):
    lines = ['U1,c1,p1,5" pipe', 'a,"b,c",d', 'x,"' + '""' * 50_000 + ',",y', "", ",", '"']
    rows = spark.createDataFrame(list(enumerate(lines)), "i int, line string").select("i", split_fields(F.col("line")).alias("f")).orderBy("i").collect()
    assert [r.f for r in rows][:2] == [["U1", "c1", "p1", '5" pipe'], ["a", '"b,c"', "d"]]
    assert len(rows[2].f) == 3 and [r.f for r in rows][3:] == [[""], ["", ""], ['"']]


def test_breaches_are_listed_in_order(spark):
    row = sale(1, 2_000_000_000, 1e9, transaction_id="T" * 51, product_name="é" * 256, category="x" * 101)
    fact = E.enrich_sales(spark.createDataFrame([row, sale(2, customer_id=None)], FEED_SCHEMA))
    assert [r.violations for r in conform_to_warehouse(fact).orderBy(F.desc("quantity")).collect()] == [
        ["product_name too long", "category too long", "transaction_id too long", "unit_price overflow", "total_amount overflow"],
        ["customer_id null"],
    ]


def test_quarantine_of_a_hot_id(spark):
    rows = [(*sale(1, quantity=i % 50 - 5), f"f{i % 7}", dt.datetime(2024, 3, 1)) for i in range(3000)]
    rows += [(*sale(2), "f1", dt.datetime(2024, 3, 1))] * 3 + [(*sale(3, price=-1.0), "f1", dt.datetime(2024, 3, 1)), (*sale(4), "f1", dt.datetime(2024, 3, 1))]
    feed = spark.createDataFrame(rows, T.StructType([*FEED_SCHEMA, T.StructField("source_file", T.StringType()), T.StructField("received_at", T.TimestampType())]))
    found = clean.quarantine(feed.repartition(4))
    reasons = {(r.transaction_id, r.reason): r.n for r in found.groupBy("transaction_id", "reason").agg(F.count("*").alias("n")).collect()}
    assert reasons == {("T1", "duplicate"): 2999, ("T1", "bad_quantity"): 1, ("T2", "duplicate"): 2, ("T3", "bad_price"): 1}
    assert found.where("reason = 'bad_quantity'").first().quantity == -5
