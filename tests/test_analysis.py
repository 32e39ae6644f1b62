"""Analyses on small hand-made rows and, where results are estimates, within their bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from tillroll.operators import loads, names, periods, prices, stores, visits
from tillroll.plans import analysis
from tillroll.plans.sales_sql import _with


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def moment(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-{text}+00:00")


def test_last_different_price(spark):
    rows = [("a", 1, 5.0), ("b", 2, 7.0), ("c", 2, 9.0), ("d", 4, 9.0), ("e", 5, 9.0), ("f", 6, 9.0), ("g", 6, 7.0), ("h", 8, 0.0)]
    fact = spark.createDataFrame([(i, "p", day(d), price) for i, d, price in rows], "transaction_id string, product_id string, transaction_date date, unit_price double")
    found = {r.transaction_id: (r.previous_price, r.previous_date and r.previous_date.day) for r in prices.price_before_sale(fact).collect()}
    assert found == {
        "a": (None, None), "b": (5.0, 1), "c": (5.0, 1), "d": (7.0, 2), "e": (7.0, 2), "f": (7.0, 2), "g": (9.0, 5), "h": (9.0, 6),
    }


def test_price_periods(spark):
    rows = [(1, 5), (1, 5), (1, 6), (3, 5), (4, 6), (4, 7), (7, 7), (9, 5)]
    fact = spark.createDataFrame([("p", day(d), price) for d, price in rows], "product_id string, transaction_date date, unit_price int")
    found = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.unit_price, r.sales) for r in prices.price_periods(fact).collect())
    assert found == [(1, 3, 5, 4), (4, 8, 7, 3), (9, None, 5, 1)]


def test_visits_cross_midnight_and_count_events_once(spark):
    rows = [(1, "01T23:50:00", 1, "view"), (1, "02T00:20:00", 2, "purchase"), (1, "02T00:20:00", 2, "purchase"), (1, "02T00:50:01", 3, None),
            (2, "01T10:00:00", 4, None), (None, "01T10:00:00", 5, "view"), (2, None, 6, "view")]
    events = spark.createDataFrame([(u, t and moment(t).replace(tzinfo=None), i, k) for u, t, i, k in rows], "user_id long, ts timestamp_ntz, event_id long, event_type string")
    found = sorted((r.user_id, f"{r.visit_start:%dT%H:%M}", f"{r.visit_end:%dT%H:%M}", r.events, r.purchased) for r in visits.visit_sessions(events).collect())
    assert found == [(1, "01T23:50", "02T00:20", 2, True), (1, "02T00:50", "02T00:50", 1, False), (2, "01T10:00", "01T10:00", 1, False)]


def test_loads_at_once(spark):
    rows = [("01T22:00:00", "03T01:00:00"), ("01T23:00:00", "01T23:30:00"), ("01T23:30:00", "01T23:40:00"), ("03T00:00:00", "03T00:30:00"),
            ("05T01:00:00", None), ("05T01:00:00", "05T01:00:00"), ("06T01:00:00", "07T00:00:00")]
    log = spark.createDataFrame([(moment(a), b and moment(b)) for a, b in rows], "started_at timestamp, finished_at timestamp")
    found = loads.concurrent_loads(log).select("day", "peak_loads", F.date_format(F.to_utc_timestamp("peak_start", F.current_timezone()), "dd HH:mm").alias("at"))
    assert sorted((r.day.day, r.peak_loads, r["at"]) for r in found.collect()) == [(1, 2, "01 23:00"), (2, 1, "02 00:00"), (3, 2, "03 00:00"), (6, 1, "06 01:00")]


def test_unusual_days(spark):
    sold = {d: 100.0 + d % 3 for d in range(1, 20)} | {20: 500.0, 21: 101.0}
    fact = spark.createDataFrame([("s", day(d), a / 2) for d, a in sold.items() for _ in range(2)], "store_id string, transaction_date date, total_amount double")
    assert [(r.transaction_date.day, r.revenue, r.usual_revenue, r.spread) for r in stores.unusual_days(fact).collect()] == [(20, 500.0, 101.0, 1.0)]


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_similar_names_equal_comparing_all_pairs(spark, least):
    words = ["Desk Lamp", "desk lamp", "Desk Lamp XL", "Desc Lamp", "Lamp", "La", "LA", "Läm", "Office chair", "Office chairs", "Offices chair", "", None]
    table = spark.createDataFrame([(w, f"p{i // 2}") for i, w in enumerate(words)], "product_name string, product_id string")

    def pieces(name):
        return {name[i : i + 3] for i in range(max(1, len(name) - 2))}

    distinct, expected = sorted({w.lower() for w in words if w}), {}
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            similarity = len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b))
            if similarity >= least:
                expected[a, b] = similarity
    assert {(r.name_a, r.name_b): r.similarity for r in names.similar_names(table, least).collect()} == expected


def test_customers_of_any_period(spark, medium_dir):
    found = {}
    for r in analysis.customers_in_any_period(spark, medium_dir).collect():
        found.setdefault((r.first_day, r.last_day), {})[r.store_id] = r.approx_customers
    assert (dt.date(2024, 2, 1), dt.date(2024, 2, 29)) in found and (dt.date(2023, 1, 1), dt.date(2023, 12, 31)) in found
    con = duck(medium_dir)
    for (first, last), answers in list(found.items())[::5]:
        sold = f"FROM enrich_sales WHERE transaction_date BETWEEN DATE '{first}' AND DATE '{last}' AND customer_id IS NOT NULL"
        counts = dict(con.execute(_with(f"SELECT store_id, count(DISTINCT customer_id) {sold} AND store_id IS NOT NULL GROUP BY store_id")).fetchall())
        counts[None] = con.execute(_with(f"SELECT count(DISTINCT customer_id) {sold}")).fetchone()[0]
        assert set(counts) == set(answers)
        assert all(abs(answers[s] - n) <= (1 if n < 20 else 0.05 * n) for s, n in counts.items())


def test_own_questions(spark):
    fact = spark.createDataFrame([("c1", "s1", day(1)), ("c1", "s2", day(2)), ("c2", None, day(3)), (None, "s1", day(3))], "customer_id string, store_id string, transaction_date date")
    questions = spark.createDataFrame([(None, day(1), day(3)), ("s1", day(1), day(9)), ("s1", day(3), day(3)), ("s2", day(2), day(2))], "store_id string, first_day date, last_day date")
    found = periods.customers_in_periods(periods.customer_sketches(fact), questions).collect()
    assert {(r.store_id, r.first_day.day, r.last_day.day): r.approx_customers for r in found} == {(None, 1, 3): 2, ("s1", 1, 9): 1, ("s2", 2, 2): 1}
