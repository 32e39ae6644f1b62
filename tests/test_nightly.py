"""The nightly load on made-up files: stops at each write, repeats, and the monthly copy."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.operators import loads as L
from tillroll.operators import summaries as S
from tillroll.operators import warehouse as W
from tillroll.plans import nightly
from tillroll.plans.warehouse import merge_into_stored
from tillroll.schema import FEED_SCHEMA
from tillroll.sources import months

AT = dt.datetime(2024, 3, 2, 6)
FEED = FEED_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ").replace(",", ", ") + ", source_file string, received_at timestamp"


def _row(tid, day, price, file):
    return (tid, "c1", "p1", "Lamp", "decor", 1, price, day, "s1", "North", "Cash", file, AT)


# Made-up sales: "a" is loaded already, "b" passes the gate, "c" has too few rows.
OLD = [_row("T1", "2024-01-05", 10.0, "a"), _row("T2", "2024-02-05", 20.0, "a"), _row("T3", "2024-03-05", 30.0, "a")]
NEW = [_row("T1", "2024-04-05", 11.0, "b"), _row("T4", "2024-04-06", 40.0, "b")]
REJECTED = [_row("T2", "2024-02-05", 99.0, "c")]


def _tables(spark):
    from tillroll.operators import clean as C
    from tillroll.operators import enrich as E

    feed = spark.createDataFrame(OLD + NEW + REJECTED, FEED)
    old = E.enrich_sales(C.clean_sales(spark.createDataFrame(OLD, FEED)))
    log = spark.createDataFrame(
        [(7, "a", 1, AT, AT, L.SUCCESS, None)],
        "run_id long, source_file string, attempt int, started_at timestamp, finished_at timestamp, status string, message string",
    )
    return feed, log, W.batch_for_merge(old, "2024-01-31")


def _prices(fact):
    return {r["transaction_id"]: float(r["unit_price"]) for r in fact.collect()}


MERGED = {"T1": 11.0, "T2": 20.0, "T3": 30.0, "T4": 40.0}


def test_merging_again_rewrites_only_the_changed_months(spark):
    _, _, history = _tables(spark)
    path = tempfile.mkdtemp(prefix="merge-months-")
    merge_into_stored(spark, history.where("transaction_id = 'T1'"), history, path)
    dearer = history.where("transaction_id = 'T2'").withColumn("unit_price", F.lit(21).cast("decimal(10,2)"))
    merged = merge_into_stored(spark, dearer, history, path)
    assert _prices(merged) == {"T1": 10.0, "T2": 21.0, "T3": 30.0}
    files = {r["transaction_id"]: r["f"].split("write=")[1][:12] for r in merged.select("transaction_id", F.input_file_name().alias("f")).collect()}
    assert files["T1"] == files["T3"] != files["T2"]


def test_only_changed_months_are_replaced(spark):
    feed, log, before = _tables(spark)
    work = tempfile.mkdtemp(prefix="monthly-")
    path = os.path.join(work, "fact")
    months.replace_months(before, before.groupBy("year", "month").agg(F.count("*").alias("rows")), path)
    after = nightly.load_night(spark, feed, log, before, os.path.join(work, "state"), min_records=2)
    report = nightly.republish_months(before, after, path)
    # T1 moved from January, which is left empty, to April.
    got = [(r["month"], r["rows_before"], r["rows_after"], float(r["revenue_after"])) for r in report.collect()]
    assert sorted(got) == [(1, 1, 0, 0.0), (4, 0, 2, 51.0)]
    stored = months.read_months(spark, path, after.schema)
    assert_same_rows(stored.collect(), after.collect())
    files = {r["month"]: r["f"] for r in stored.select("month", F.input_file_name().alias("f")).collect()}
    assert files[2].split("write=")[1][:12] == files[3].split("write=")[1][:12] != files[4].split("write=")[1][:12]
