"""Totals and means of money against exact fractions."""

from fractions import Fraction
from math import isclose

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators import stores
from tillroll.operators import summaries as S

FACT = "grp int, transaction_id string, unit_price double, total_amount double"
SUMMARY = S.Summary("by_group", ["grp"], [S.transactions(), S.revenue(), S.mean_amount(), S.mean_price()])


def half_up(value: Fraction) -> float:
    return float(Fraction((value * 200 + 1) // 2, 100))


def expected(values):
    values = [Fraction(repr(v)) for v in values if v is not None]
    return (sum(values), half_up(sum(values) / len(values))) if values else (None, None)


def check(rows, found, exact=True):
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    assert set(groups) == {r.grp for r in found}
    for r in found:
        revenue, mean_amount = expected([row[3] for row in groups[r.grp]])
        _, mean_price = expected([row[2] for row in groups[r.grp]])
        pairs = [(r.total_revenue, revenue and float(revenue)), (r.avg_transaction_value, mean_amount), (r.avg_unit_price, mean_price)]
        for got, wanted in pairs:
            if wanted is None or (exact and abs(wanted) < 1e13):
                assert got == wanted
            else:
                assert isclose(got, wanted, rel_tol=1e-15 if exact else 1e-12)


def running(spark, rows):
    """The same summary after adding all rows, and other rows that are withdrawn again."""
    added = spark.createDataFrame([(*r, 1) for r in rows], f"{FACT}, sign int")
    passing = spark.createDataFrame([(r[0], "x", 7.77 + i, 1e27, s) for i, r in enumerate(rows) for s in (1, -1)], f"{FACT}, sign int")
    first = S.signed_partials(SUMMARY, added.unionByName(passing.where("sign = 1")))
    state = S.add_partials(SUMMARY, first.limit(0), first)
    state = S.add_partials(SUMMARY, state, S.signed_partials(SUMMARY, passing.where("sign = -1")))
    return S.finish_partials(SUMMARY, state).collect()


def rows_of(prices):
    amounts = [None if p is None else round(p, 2) for p in prices]
    return [(i % 3, f"t{i}", p, a) for i, (p, a) in enumerate(zip(prices, amounts))]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(0, 1e24), st.floats(0, 1), st.floats(0, 1000), st.sampled_from([0.005, 1.005, 2.675])), min_size=3, max_size=60))
def test_exact_for_prices_of_any_size(spark, prices):
    rows = rows_of(prices)
    check(rows, SUMMARY.compute(spark.createDataFrame(rows, FACT).repartition(4)).collect())
    check(rows, running(spark, rows))


def test_known_means(spark):
    def mean(*prices):
        table = spark.createDataFrame([(1, "t", p, p) for p in prices], FACT)
        return SUMMARY.compute(table).first()

    assert mean(1e19, 10.0).avg_unit_price == 5e18
    assert mean(0.0049999999).avg_unit_price == 0.0
    assert mean(0.005).avg_unit_price == 0.01
    assert mean(0.01, 0.0).avg_unit_price == 0.01
    assert mean(1e27, 10.0).total_revenue == 1e27


@pytest.mark.parametrize("large", [1e26, 3e40, 1e300])
def test_values_beyond_decimals_are_not_lost(spark, large):
    rows = rows_of([large, 5.0, 1.0, large / 2, 3.0, 2.0])
    check(rows, SUMMARY.compute(spark.createDataFrame(rows, FACT)).collect(), exact=False)


def test_amounts_taken_back(spark):
    rows = [("a", "t1", -2, 1e18), ("a", "t2", -1, 0.0049999999), ("a", "t2", -3, 0.001), ("b", "t3", -1, 1e30), ("c", "t4", -1, float("nan")),
            ("c", "t5", -1, -4.0), ("c", "t6", None, None), ("d", "t7", -3, 0.335), ("d", "t8", -1, 0.12345678901234567), ("d", "t8", 1, 5.0)]
    table = spark.createDataFrame(rows, "store_id string, transaction_id string, quantity int, unit_price double")
    found = {r.store_id: r.reversed_amount for r in stores.voids_and_returns(table).select("store_id", F.col("reversed_amount")).collect()}
    assert found == {"a": 2e18, "b": 1e30, "c": 0.0, "d": 1.13}
