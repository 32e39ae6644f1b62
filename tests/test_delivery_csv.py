"""The uploaded-CSV parser on made-up lines."""

from __future__ import annotations

from tillroll.sources.delivery_csv import bad_records, read_delivery_lines

HEADER = "transaction_id,customer_id,product_id,product_name,category,quantity,unit_price,transaction_date,store_id,region,payment_method"

# Made-up upload files: a byte-order mark and carriage returns, a blank line,
# a repeated header, quoting, short and long rows, malformed numbers.
LINES = [
    ("a.csv", 1, "\ufeff" + HEADER + "\r"),
    ("a.csv", 2, 'U1,c1,p1,"Desk, oak",Furniture,2,10.50,2024-01-02,s1,North,Cash\r'),
    ("a.csv", 3, "\r"),
    ("a.csv", 4, HEADER + "\r"),
    ("a.csv", 5, 'U2,c2,p2,"Lamp ""Lux""",Decor, 4,$12.50,2024-01-02,s1, North ,Card\r'),
    ("a.csv", 6, "U3,c3,p3,Pen,Office,two,NaN,2024-01-02,s1,North\r"),
    ("a.csv", 7, "U4,c4,p4,Ink,Office,1e3, 1e3 ,bad,s1,North,Cash,extra\r"),
    ("b.csv", 1, HEADER + ",notes"),
    ("b.csv", 2, "U5,,p5,,,-7,Infinity,,s2,South,,"),
    ("b.csv", 3, "TOTAL,,,,,,,,,,"),
    ("b.csv", 4, "U6,c6,p6,Cup,Kitchen,99999999999,-Infinity,2024-01-03,s2,South,Cash"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no int, line_text string")


def test_parsed_records(spark):
    rows = {(r["source_file"], r["line_no"]): r for r in read_delivery_lines(_lines(spark)).collect()}
    assert sorted(rows) == [("a.csv", 2), ("a.csv", 5), ("a.csv", 6), ("a.csv", 7), ("b.csv", 2), ("b.csv", 3), ("b.csv", 4)]
    r = rows[("a.csv", 2)]
    assert (r["product_name"], r["quantity"], r["unit_price"], r["payment_method"]) == ("Desk, oak", 2, 10.5, "Cash")
    r = rows[("a.csv", 5)]
    assert (r["product_name"], r["quantity"], r["unit_price"], r["region"]) == ('Lamp "Lux"', None, None, " North ")
    r = rows[("a.csv", 6)]
    assert r["quantity"] is None and r["unit_price"] != r["unit_price"] and r["payment_method"] is None
    r = rows[("a.csv", 7)]
    assert (r["quantity"], r["unit_price"], r["payment_method"]) == (None, 1000.0, "Cash")
    r = rows[("b.csv", 2)]
    assert (r["customer_id"], r["quantity"], r["unit_price"], r["transaction_date"]) == (None, -7, float("inf"), None)
    assert rows[("b.csv", 3)]["transaction_id"] == "TOTAL"
    r = rows[("b.csv", 4)]
    assert (r["quantity"], r["unit_price"]) == (None, float("-inf"))


def test_bad_records(spark):
    got = {(r["source_file"], r["line_no"]): r["problem"] for r in bad_records(_lines(spark)).collect()}
    assert got == {
        ("a.csv", 5): "quantity",
        ("a.csv", 6): "field_count",
        ("a.csv", 7): "field_count",
        ("b.csv", 2): "field_count",
        ("b.csv", 4): "quantity",
    }
    kept = bad_records(_lines(spark)).where("line_no = 5").collect()[0]
    assert kept["line_text"].endswith("\r")
