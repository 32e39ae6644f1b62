"""Properties against brute force: hot keys, exact amounts, the CSV rules."""

from __future__ import annotations

import decimal
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators import clean as C
from tillroll.operators import enrich as E
from tillroll.operators import summaries as S
from tillroll.schema import FEED_COLUMNS, FEED_SCHEMA
from tillroll.sources.delivery_csv import read_delivery_lines


def test_hot_id_dedupes_with_map_side_limit(spark):
    rng = random.Random(7)
    # Made-up rows: a third of them share one id, many share no id at all.
    rows = []
    for i in range(3000):
        tid = "HOT" if i % 3 == 0 else (None if i % 7 == 0 else f"T{i}")
        rows.append((tid, f"c{rng.randrange(50)}", "p1", "Lamp", "decor", rng.randrange(-2, 5), 10.0 + i % 13,
                     "2024-03-01", "s1", "North", "Cash"))
    feed = spark.createDataFrame(rows, FEED_SCHEMA).repartition(6)
    deduped = C.dedupe_transactions(feed)
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2
    got = {r["transaction_id"]: tuple(r) for r in deduped.collect()}

    def first(copies):
        def key(r):
            return tuple((v is None, v) for v in r[1:])
        return min(copies, key=key)

    by_id: dict = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(r)
    assert len(got) == len(by_id)
    for tid, copies in by_id.items():
        assert got[tid] == first(copies)


def test_hot_customer_summary_matches_brute_force(spark):
    rows = [(f"T{i}", "CUST-WALKIN" if i % 3 else f"C{i % 11}", "p1", "Lamp", "decor", 1 + i % 4, 1.25 * (1 + i % 9),
             "2024-03-01", "s1", "North", "Cash") for i in range(3000)]
    fact = E.enrich_sales(C.clean_sales(spark.createDataFrame(rows, FEED_SCHEMA).repartition(5)))
    got = {r["customer_id"]: r for r in S.CUSTOMER_SUMMARY.compute(fact).collect()}
    cents: dict = {}
    for r in rows:
        amount = decimal.Decimal(repr(r[6])) * r[5]
        cents[r[1]] = cents.get(r[1], 0) + int((amount * 100).to_integral_value(decimal.ROUND_HALF_UP))
    for customer, total in cents.items():
        assert round(got[customer]["total_spent"] * 100) == total


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=1, max_value=50),
            st.integers(min_value=0, max_value=99_999),
            st.sampled_from([1, 10, 100, 1000]),
        ),
        min_size=50,
        max_size=200,
    )
)
def test_amounts_match_decimal_arithmetic(spark, cases):
    rows = [(q, units / scale) for q, units, scale in cases]
    df = spark.createDataFrame(rows, "quantity int, unit_price double")
    got = [r["total_amount"] for r in E.add_total_amount(df).collect()]
    for (q, p), amount in zip(rows, got):
        exact = (decimal.Decimal(repr(p)) * q).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
        assert amount == float(exact), (q, p)


def _brute_force_fields(line: str) -> list[str]:
    """Split at commas outside double quotes, by walking the characters."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def _brute_force_value(field: str):
    if len(field) >= 2 and field.startswith('"') and field.endswith('"'):
        field = field[1:-1].replace('""', '"')
    return field if field != "" else None


_plain = st.text(alphabet="abcXYZ 01-.é", min_size=0, max_size=6)
_quoted = st.text(alphabet='ab, "é', min_size=0, max_size=6).map(lambda s: '"' + s.replace('"', '""') + '"')
_field = st.one_of(_plain, _quoted)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.lists(_field, min_size=9, max_size=13), min_size=1, max_size=25))
def test_csv_parser_matches_brute_force(spark, records):
    header = ",".join(FEED_COLUMNS)
    lines = [("f.csv", 1, header)] + [("f.csv", i + 2, ",".join(r)) for i, r in enumerate(records)]
    got = {r["line_no"]: r for r in read_delivery_lines(
        spark.createDataFrame(lines, "source_file string, line_no int, line_text string")).collect()}
    for _, no, text in lines[1:]:
        if text.strip(" ") == "" or text == header:
            assert no not in got
            continue
        values = [_brute_force_value(f) for f in _brute_force_fields(text)]
        values = (values + [None] * 11)[:11]
        row = got[no]
        for c, v in zip(FEED_COLUMNS, values):
            if c == "quantity":
                expect = int(v) if v is not None and v.lstrip("+-").isdigit() and v[0] not in " " else None
                assert row[c] == expect, (text, c)
            elif c == "unit_price":
                continue
            else:
                assert row[c] == v, (text, c)


def test_filter_keeps_zero_price_and_drops_nan(spark):
    rows = [("A", "c", "p", "n", "k", 1, 0.0, "2024-01-01", "s", "North", "Cash"),
            ("B", "c", "p", "n", "k", 1, float("nan"), "2024-01-01", "s", "North", "Cash"),
            ("C", "c", "p", "n", "k", 1, float("inf"), "2024-01-01", "s", "North", "Cash")]
    kept = C.filter_valid(spark.createDataFrame(rows, FEED_SCHEMA)).select("transaction_id").collect()
    assert [r[0] for r in kept] == ["A"]


@settings(max_examples=2, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ-é ß", min_size=0, max_size=8), min_size=1, max_size=40))
def test_legacy_repair_restores_labels(spark, labels):
    from tillroll.functions.text import legacy_label, repair_legacy_label

    df = spark.createDataFrame([(s,) for s in labels], "s string")
    out = df.select(
        "s",
        repair_legacy_label(legacy_label("s")).alias("once"),
    ).collect()
    for r in out:
        s = r["s"]
        if len(s) >= 2 and len(s.upper()) == len(s) and s[0].upper() == s[0]:
            # A label starting with a capital, whose upper-case form keeps its
            # length, comes back exactly.
            assert r["once"] == s
