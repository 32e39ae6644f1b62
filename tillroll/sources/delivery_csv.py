"""Uploaded CSV delivery files.

Uploaded files are parsed from their lines, so the same rules apply whether
the lines come from a table of raw text (one row per line), from files read
whole as they land in an upload folder, or from a batch folder of files.
All parsing is Spark expressions: splitting at commas outside quotes,
unquoting, and strict typing of the two numeric fields.

Rules: one trailing carriage return per line and a leading byte-order mark
are dropped; a file's first line is its header; blank lines and copies of
the header are skipped; every other line is a record.  Fields bind by
position to the eleven feed columns (missing ones null, extra ones dropped,
empty ones null).  A quantity is an optional sign and digits within int
range; a price is a decimal number with optional sign and exponent, or NaN,
Infinity or -Infinity, with surrounding spaces allowed.  Anything else is
null, and the record is reported by :func:`bad_records`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import FEED_COLUMNS

# Stands for a comma outside double quotes while a line is split; text files do not hold it.
FIELD_MARK = "\x00"
QUANTITY_PATTERN = r"^[+-]?[0-9]+$"
PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PRICE_WORDS = ["NaN", "Infinity", "-Infinity"]
BYTE_ORDER_MARK = "\ufeff"


def _strip_line_end(c: Column) -> Column:
    return F.when(c.endswith("\r"), F.substr(c, F.lit(1), F.char_length(c) - 1)).otherwise(c)


def _unquote(field: Column) -> Column:
    quoted = (F.char_length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(F.substr(field, F.lit(2), F.char_length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def typed_quantity(text: Column) -> Column:
    return F.when(text.rlike(QUANTITY_PATTERN), text.try_cast("int"))


def typed_price(text: Column) -> Column:
    t = F.trim(text)
    ok = t.rlike(PRICE_PATTERN) | t.isin(PRICE_WORDS)
    return F.when(ok, t.try_cast("double"))


def record_lines(lines: DataFrame) -> DataFrame:
    """Record lines of each file: (source_file, line_no, line_text, line), header and blanks removed.

    ``line`` is the text after dropping the carriage return (and, on the
    first line, the byte-order mark).  The header of each file is its first
    line; one row per file is joined back, which adaptive execution
    broadcasts when the files are few.
    """
    stripped = lines.withColumn("_line", _strip_line_end(F.col("line_text")))
    headers = stripped.groupBy("source_file").agg(
        F.min_by("_line", "line_no").alias("_header_raw"), F.min("line_no").alias("_first_no")
    ).select(
        "source_file",
        "_first_no",
        F.when(F.col("_header_raw").startswith(BYTE_ORDER_MARK), F.substr("_header_raw", F.lit(2)))
        .otherwise(F.col("_header_raw"))
        .alias("_header"),
    )
    joined = stripped.join(headers, "source_file")
    keep = (
        (F.col("line_no") != F.col("_first_no"))
        & (F.trim(F.col("_line")) != "")
        & (F.col("_line") != F.col("_header"))
    )
    return joined.where(keep).select("source_file", "line_no", "line_text", F.col("_line").alias("line"))


def split_fields(line: Column) -> Column:
    """Fields between the commas that an even number of quotes precedes, in one pass over the line."""
    pieces = F.transform(
        F.split(line, '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(FIELD_MARK))).otherwise(piece),
    )
    return F.split(F.array_join(pieces, '"'), FIELD_MARK, -1)


def parse_records(records: DataFrame) -> DataFrame:
    """Typed raw rows from record lines, plus the field count and the raw numeric texts."""
    fields = records.withColumn("_f", split_fields(F.col("line")))
    raw = {c: _unquote(F.get(F.col("_f"), i)) for i, c in enumerate(FEED_COLUMNS)}
    typed = {**raw, "quantity": typed_quantity(raw["quantity"]), "unit_price": typed_price(raw["unit_price"])}
    return fields.select(
        *[typed[c].alias(c) for c in FEED_COLUMNS],
        "source_file",
        F.col("line_no").cast("int").alias("line_no"),
        "line_text",
        F.size("_f").alias("field_count"),
        raw["quantity"].alias("_quantity_text"),
        raw["unit_price"].alias("_price_text"),
    )


def read_delivery_lines(lines: DataFrame) -> DataFrame:
    """Parse uploaded files given as lines into typed raw rows with file and line."""
    return parse_records(record_lines(lines)).select(*FEED_COLUMNS, "source_file", "line_no")


def bad_records(lines: DataFrame) -> DataFrame:
    """Records that did not fit: wrong field count, else an unreadable quantity, else price."""
    parsed = parse_records(record_lines(lines))
    problem = (
        F.when(F.col("field_count") != len(FEED_COLUMNS), "field_count")
        .when(F.col("_quantity_text").isNotNull() & F.col("quantity").isNull(), "quantity")
        .when(F.col("_price_text").isNotNull() & F.col("unit_price").isNull(), "unit_price")
    )
    return parsed.select("source_file", "line_no", "line_text", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def lines_of_files(files: DataFrame, path_column: str = "source_file") -> DataFrame:
    """Whole-file text rows (``path_column``, ``value``) to one row per line with 1-based numbers.

    Each file is one row, read whole by one task, as files are when they land.
    """
    return files.select(
        path_column, F.posexplode(F.split(F.col("value"), "\n", -1)).alias("_pos", "line_text")
    ).select(
        F.col(path_column).alias("source_file"),
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "line_text",
    )


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse every CSV file under ``path`` by the same rules, with file and line.

    Each file is read whole by one task, which suits uploaded files; for large
    files use :func:`read_csv_folder`, which splits them.
    """
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .load(path)
        .select(F.col("_metadata.file_path").alias("source_file"), "value")
    )
    # The empty piece after a final newline is a blank line, which parsing skips.
    return read_delivery_lines(lines_of_files(files))


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Large delivery files under ``path``, split across tasks, with ``source_file``.

    Spark's CSV reader splits files by byte range, so one huge file is read by
    many tasks; it skips each file's header and blank lines, binds fields by
    position to the fixed eleven text columns (never inferring a schema),
    drops extra fields and reads empty fields as null.  Header lines repeated
    inside a file are removed, and the two numeric fields are typed by the
    same strict rules as :func:`read_delivery_lines`.  Line numbers are not
    known to a split reader and are not returned.
    """
    text_schema = ", ".join(f"`{c}` STRING" for c in FEED_COLUMNS)
    raw = (
        spark.read.schema(text_schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    repeated_header = F.lit(True)
    for c in FEED_COLUMNS:
        repeated_header = repeated_header & F.col(c).eqNullSafe(F.lit(c))
    rows = raw.where(~repeated_header)
    typed = {c: F.col(c) for c in FEED_COLUMNS}
    typed["quantity"] = typed_quantity(F.col("quantity"))
    typed["unit_price"] = typed_price(F.col("unit_price"))
    return rows.select(*[typed[c].alias(c) for c in FEED_COLUMNS], F.col("_metadata.file_path").alias("source_file"))
