"""The cleaning, money and text rules on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.text import legacy_label, repair_legacy_label
from tillroll.operators import clean as C
from tillroll.operators import enrich as E
from tillroll.operators import summaries as S
from tillroll.schema import FEED_SCHEMA

NAN = float("nan")

# Made-up feed rows covering each rule: exact duplicates, padding, nulls,
# bounds of the bands, invalid quantities and prices, an impossible date,
# conflicting copies of one id and two rows without an id.
EDGE_ROWS = [
    ("E01", "c1", "p1", "Kettle", "kitchen", 2, 49.99, "2023-03-05", "s1", "North", "Cash"),
    ("E01", "c1", "p1", "Kettle", "kitchen", 2, 49.99, "2023-03-05", "s1", "North", "Cash"),
    ("E02", "c1", "p2", " Toaster ", " kitchen ", 2, 50.00, "2023-03-11", "s1", "North ", "Card"),
    ("E03", "c2", "p3", "Rug", "home decor", None, 199.99, "2023-03-31", "s2", "South", "Card"),
    ("E04", "c2", "p4", "Mirror", None, 1, 200.00, "2023-04-01", "s2", "South", "Card"),
    ("E05", "c3", "p5", "Radio", "hi-Fi", 1, 499.99, "2023-12-31", "s1", "North", "Cash"),
    ("E06", "c3", "p6", "Amp", "hi-Fi", 1, 500.00, "2024-02-29", "s1", "North", "Cash"),
    ("E07", "c4", "p7", "Sponge", "kitchen", 3, None, "2023-03-05", "s2", "South", None),
    ("E08", "c4", "p1", "Kettle", "kitchen", 0, 49.99, "2023-03-05", "s2", "South", "Cash"),
    ("E09", "c4", "p1", "Kettle", "kitchen", -1, 49.99, "2023-03-05", "s2", "South", "Cash"),
    ("E10", "c4", "p1", "Kettle", "kitchen", 1, -0.01, "2023-03-05", "s2", "South", "Cash"),
    ("E11", "c4", "p8", "Whisk", "Kitchen", None, 10.00, "2023-02-30", "s2", "South", "Cash"),
    ("E12", "c5", "p8", "Whisk", "kitchen", 4, 10.00, "2023-03-06", "s1", "North", "Card"),
    ("E12", "c5", "p8", "Whisk", "kitchen", -1, 10.00, "2023-03-06", "s1", "North", "Card"),
    (None, "c5", "p9", "Pan", "kitchen", 1, 20.00, "2023-03-07", "s1", "North", "Card"),
    (None, "c6", "p9", "Pan", "kitchen", 1, 30.00, "2023-03-07", "s1", "North", "Card"),
    ("E13", "c6", "p9", "Pan", "kitchen", 1, NAN, "2023-03-07", "s1", "North", "Card"),
]


@pytest.fixture(scope="module")
def edge_feed(spark):
    return spark.createDataFrame(EDGE_ROWS, FEED_SCHEMA)


def test_dedupe_counts_and_survivors(edge_feed):
    deduped = C.dedupe_transactions(edge_feed)
    assert deduped.count() == 14
    by_id = {r["transaction_id"]: r for r in deduped.collect()}
    assert by_id["E12"]["quantity"] == -1  # the invalid copy sorts first and wins
    assert by_id[None]["customer_id"] == "c5"


def test_clean_and_enrich_edge_rows(edge_feed):
    fact = E.enrich_sales(C.clean_sales(edge_feed))
    rows = {r["transaction_id"]: r for r in fact.collect()}
    assert set(rows) == {"E01", "E02", "E03", "E04", "E05", "E06", "E07", "E11", None}
    expect = {
        "E01": ("Kitchen", 2, 99.98, 1, "Budget", "Small"),
        "E02": ("Kitchen", 2, 100.00, 7, "Mid-Range", "Medium"),
        "E03": ("Home decor", 1, 199.99, 6, "Mid-Range", "Medium"),
        "E04": ("Unknown", 1, 200.00, 7, "Premium", "Medium"),
        "E05": ("Hi-Fi", 1, 499.99, 1, "Premium", "Medium"),
        "E06": ("Hi-Fi", 1, 500.00, 5, "Luxury", "Large"),
        "E07": ("Kitchen", 3, 0.00, 1, "Budget", "Small"),
        "E11": ("Kitchen", 1, 10.00, None, "Budget", "Small"),
        None: ("Kitchen", 1, 20.00, 3, "Budget", "Small"),
    }
    for tid, (cat, qty, amount, dow, tier, size) in expect.items():
        r = rows[tid]
        assert (r["category"], r["quantity"], r["total_amount"], r["day_of_week"], r["price_tier"], r["transaction_size"]) == (
            cat, qty, amount, dow, tier, size
        ), tid
    assert rows["E02"]["product_name"] == "Toaster" and rows["E02"]["region"] == "North"
    assert rows["E06"]["day_name"] == "Thursday" and rows["E06"]["transaction_date"] == dt.date(2024, 2, 29)
    assert rows["E11"]["transaction_date"] is None and rows["E11"]["year"] is None


def test_sales_by_category_edge_rows(edge_feed):
    fact = E.enrich_sales(C.clean_sales(edge_feed))
    got = [tuple(r) for r in S.SALES_BY_CATEGORY.compute(fact).collect()]
    assert got == [
        ("Hi-Fi", 2, 2, 999.99, 500.00, 500.00),
        ("Kitchen", 4, 9, 229.98, 46.00, 26.00),
        ("Unknown", 1, 1, 200.00, 200.00, 200.00),
        ("Home decor", 1, 1, 199.99, 199.99, 199.99),
    ]
    overall = S.overall_stats(fact).collect()[0]
    assert tuple(overall) == (9, 1629.96, 181.11)


def test_overall_stats_on_empty_input(spark):
    empty = spark.createDataFrame([], FEED_SCHEMA)
    assert tuple(S.overall_stats(E.enrich_sales(C.clean_sales(empty))).collect()[0]) == (0, None, None)


def test_amount_uses_shortest_decimal_form(spark):
    df = spark.createDataFrame([(3, 0.335), (1, 1.005), (2, 49.99), (7, 0.1 + 0.2)], "quantity int, unit_price double")
    got = [r["total_amount"] for r in E.add_total_amount(df).collect()]
    assert got == [1.01, 1.01, 99.98, 2.1]


def test_dedupe_ignores_partitioning(spark, edge_feed):
    a = sorted(map(tuple, C.clean_sales(edge_feed.repartition(1)).collect()), key=repr)
    b = sorted(map(tuple, C.clean_sales(edge_feed.repartition(7, "category").sortWithinPartitions(F.rand(3))).collect()), key=repr)
    assert a == b


def test_legacy_label_and_repair(spark):
    df = spark.createDataFrame([("Furniture",), ("x",), ("",), ("Hi-Fi",), ("Office Supplies",), (None,)], "category string")
    out = df.select("category", legacy_label("category").alias("legacy")).collect()
    assert [r["legacy"] for r in out] == ["FURNITUREurniture", "X", "", "HI-FIi-Fi", "OFFICE SUPPLIESffice Supplies", None]
    legacy = df.select(legacy_label("category").alias("category"))
    once = legacy.select(repair_legacy_label("category").alias("category"))
    twice = once.select(repair_legacy_label("category").alias("category"))
    assert [r[0] for r in once.collect()] == ["Furniture", "X", "", "Hi-Fi", "Office Supplies", None]
    assert once.collect() == twice.collect()


def test_capitalize_keeps_rest(spark):
    from tillroll.functions.text import capitalize_first, trim_spaces

    df = spark.createDataFrame([(" hi-Fi ",), ("home decor",), ("\tDecor",), ("",), (None,)], "c string")
    got = [r[0] for r in df.select(capitalize_first(trim_spaces("c"))).collect()]
    assert got == ["Hi-Fi", "Home decor", "\tDecor", "", None]


def test_strict_dates(spark):
    from tillroll.functions.dates import strict_date

    texts = ["2024-02-29", "2023-02-30", "2024-3-7", " 2024-03-07", "03/07/2024", "2024-03-07T10:15:00", "N/A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(strict_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 8


def test_legacy_category_style_in_pipeline(edge_feed):
    cats = {r["category"] for r in C.clean_sales(edge_feed, category_style="legacy").collect()}
    assert cats == {"KITCHENitchen", "HOME DECORome decor", "Unknown", "HI-FIi-Fi"}
    with pytest.raises(ValueError):
        C.clean_sales(edge_feed, category_style="title")
