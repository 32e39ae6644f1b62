"""Digests tell rows apart exactly where grouping does."""

from __future__ import annotations

from tillroll.functions.digests import row_digest

ROWS = [
    ("a", "b", 1.0), ("ab", "", 1.0), ("", "ab", 1.0), (None, "ab", 1.0), ("ab", None, 1.0), ("-", "ab", 1.0), ("a1:b", "b", 1.0),
    ("a", "b", 0.0), ("a", "b", -0.0), ("a", "b", float("nan")), ("a", "b", float("nan")), ("a", "b", None), ("a", "b", 1.0), ("é", "b", 1.0),
]


def test_digests_are_equal_where_rows_group_together(spark):
    df = spark.createDataFrame(ROWS, "x string, y string, z double")
    digests = df.select(row_digest(df, df.columns).alias("d"), *df.columns)
    assert digests.select("d").distinct().count() == df.distinct().count() == digests.distinct().count() == 11
