"""Reading delivery files from a folder, whole or split, against the line parser."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.schema import FEED_COLUMNS
from tillroll.sources.delivery_csv import read_csv_folder, read_delivery_files, read_delivery_lines

HEADER = ",".join(FEED_COLUMNS)

# Made-up files: quoting, a repeated header, a blank line, malformed numbers.
FILES = {
    "store1.csv": [
        HEADER,
        'V1,c1,p1,"Desk, oak",Furniture,2,10.50,2024-01-02,s1,North,Cash',
        "",
        HEADER,
        'V2,c2,p2,"Lamp ""Lux""",Decor,two,$3,2024-01-02,s1,North,Card',
    ],
    "store2.csv": [
        HEADER,
        "V3,c3,p3,Pen,Office,3, 4.25 ,2024-01-03,s2,South,Cash",
        "V4,,p4,,,-1,NaN,,s2,South,",
    ],
}


def _write_files() -> str:
    folder = tempfile.mkdtemp(prefix="delivery-files-")
    for name, lines in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return folder


def _as_lines(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line_text string")


def _basename(df):
    return df.withColumn("source_file", F.element_at(F.split("source_file", "/"), -1))


def test_whole_files_equal_line_parse(spark):
    folder = _write_files()
    got = _basename(read_delivery_files(spark, folder)).collect()
    assert_same_rows(got, read_delivery_lines(_as_lines(spark)).collect(), "whole files")


def test_split_reader_equals_line_parse(spark):
    folder = _write_files()
    got = _basename(read_csv_folder(spark, folder)).collect()
    want = read_delivery_lines(_as_lines(spark)).drop("line_no").collect()
    assert_same_rows(got, want, "split reader")
