"""Data-quality checks and profiles.

Every check is one distributed aggregation whose output is small (a row per
column, file, value or violating key), so checks can run before a load
without collecting data.  Checks report; callers decide whether a failed
check stops the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import strict_date, utc_date
from tillroll.functions.digests import row_digest
from tillroll.schema import DEFAULT_REGIONS, FEED_COLUMNS


def _pct(part: str, whole: str):
    return F.when(F.col(whole) > 0, F.lit(100.0) * F.col(part) / F.col(whole))


def check_min_records(df: DataFrame, min_records: int = 10) -> DataFrame:
    """One row: the row count, the minimum and whether it is met."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(min_records).cast("int").alias("min_records"),
        (F.col("rows") >= min_records).alias("passed"),
    )


def null_counts(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Per group of ``keys`` (or overall): the row count and one null count per column.

    Empty strings and NaN are values, not nulls.
    """
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def _unpivot_nulls(counts: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row per (keys, column) with its null count and the column's schema position."""
    per_column = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
                for i, c in enumerate(columns)
            ]
        )
    ).alias("_c")
    return counts.select(*keys, "rows", per_column).select(*keys, "rows", "_c.*")


def check_null_rate(df: DataFrame, max_null_percentage: float = 5.0, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Each column's null count and percentage against the limit, in schema order."""
    long = _unpivot_nulls(null_counts(df, columns), columns, [])
    return long.select(
        "column_name",
        "null_count",
        _pct("null_count", "rows").alias("null_pct"),
        (F.coalesce(_pct("null_count", "rows"), F.lit(0.0)) <= max_null_percentage).alias("passed"),
        "position",
    ).orderBy("position").drop("position")


def null_profile_by_file(df: DataFrame, columns: Sequence[str] = FEED_COLUMNS, file_column: str = "source_file") -> DataFrame:
    """One row per (file, column): the file's rows and that column's nulls among them."""
    long = _unpivot_nulls(null_counts(df, columns, [file_column]), columns, [file_column])
    return long.select(file_column, "column_name", "rows", "null_count")


def file_quality(
    df: DataFrame,
    min_records: int = 10,
    max_null_percentage: float = 5.0,
    columns: Sequence[str] = FEED_COLUMNS,
    file_column: str = "source_file",
) -> DataFrame:
    """Per delivery file: rows, the worst column null percentage and the verdict."""
    counts = null_counts(df, columns, [file_column])
    worst = F.greatest(*[F.col(f"_null_{i}") for i in range(len(columns))])
    out = counts.select(file_column, "rows", worst.alias("_worst"))
    return out.select(
        file_column,
        "rows",
        _pct("_worst", "rows").alias("worst_null_pct"),
        ((F.col("rows") >= min_records) & (_pct("_worst", "rows") <= max_null_percentage)).alias("passed"),
    )


def gate_files(df: DataFrame, verdicts: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Only the rows of files that passed :func:`file_quality`.

    The verdicts hold one row per file, far fewer than rows; adaptive
    execution broadcasts them once their real size is known to be small.
    """
    passed = verdicts.where(F.col("passed")).select(file_column)
    return df.join(passed, file_column, "left_semi")


def check_non_negative(df: DataFrame, columns: Sequence[str] = ("quantity", "unit_price")) -> DataFrame:
    """Per column: how many values are below zero (nulls, zeros and NaN are not)."""
    counts = df.agg(*[F.count_if(F.col(c) < 0).alias(f"_neg_{i}") for i, c in enumerate(columns)])
    rows = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_neg_{i}").alias("negative_count")) for i, c in enumerate(columns)]
        )
    ).alias("_c")
    return counts.select(rows).select("_c.*").withColumn("passed", F.col("negative_count") == 0)


def check_allowed_values(df: DataFrame, column: str = "region", allowed: Sequence[str] = DEFAULT_REGIONS) -> DataFrame:
    """Values of ``column`` that are null or outside ``allowed`` (exact match), with row counts."""
    c = F.col(column)
    bad = df.where(c.isNull() | ~c.isin(list(allowed)))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(df: DataFrame, column: str = "region") -> DataFrame:
    """Each distinct value exactly as delivered (null once) with its row count."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def key_checks(df: DataFrame, table_name: str, key: str, required: Sequence[str] = ()) -> DataFrame:
    """Null and repeated keys, and nulls in required columns, as (table_name, check_name, violations)."""
    totals = df.agg(
        F.count_if(F.col(key).isNull()).alias("key_null"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_null") for c in required],
    )
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("key_repeated"))
    )
    names = ["key_null"] + [f"{c}_null" for c in required]
    rows = F.explode(
        F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in names])
    ).alias("_c")
    null_rows = totals.select(rows).select("_c.*")
    repeated_row = repeated.select(F.lit("key_repeated").alias("check_name"), F.col("key_repeated").cast("long").alias("violations"))
    return null_rows.unionByName(repeated_row).select(F.lit(table_name).alias("table_name"), "check_name", "violations")


def duplicate_id_conflicts(df: DataFrame, key: str = "transaction_id", file_column: str = "source_file") -> DataFrame:
    """Ids delivered more than once: copies, distinct versions of the other columns, files.

    Versions compare the ten other feed columns with null equal to null and
    NaN equal to NaN (Spark's grouping semantics).  Repeated ids are found by
    a count of ids alone; only their rows are compared, by a digest of their
    columns, which is all that moves between tasks.
    """
    version = row_digest(df, [c for c in FEED_COLUMNS if c != key])
    rows = df.where(F.col(key).isNotNull()).select(key, file_column, version.alias("_version"))
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")
    out = (
        rows.join(repeated, key)
        .groupBy(key, "copies")
        .agg(F.count_distinct("_version").alias("versions"), F.count_distinct(file_column).alias("files"))
    )
    return out.withColumn("conflicting", F.col("versions") > 1)


def attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Products with several (name, category) pairs and stores in several regions.

    Wrapping the values in a struct makes a null count as a value of its own.
    """
    products = (
        clean.groupBy("product_id")
        .agg(
            F.count_distinct(F.struct("product_name", "category")).alias("variants"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("variants") > 1)
        .select(F.lit("product").alias("entity"), F.col("product_id").alias("id"), "variants", "rows")
    )
    stores = (
        clean.groupBy("store_id")
        .agg(F.count_distinct(F.struct("region")).alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("variants") > 1)
        .select(F.lit("store").alias("entity"), F.col("store_id").alias("id"), "variants", "rows")
    )
    return products.unionByName(stores)


def arrival_lag_profile(df: DataFrame) -> DataFrame:
    """Days from sale date to the file's UTC arrival day: rows and files per lag."""
    parsed = strict_date("transaction_date")
    lagged = df.select(
        F.datediff(utc_date("received_at"), parsed).alias("lag_days"), "source_file"
    ).where(F.col("lag_days").isNotNull())
    return lagged.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files")
    ).orderBy("lag_days")


def late_rows_by_file(df: DataFrame, max_lateness_days: int = 3) -> DataFrame:
    """Per delivery file: rows, rows with a readable date, and rows dated more than
    ``max_lateness_days`` before the file's UTC arrival day, with that share."""
    lag = F.datediff(utc_date("received_at"), strict_date("transaction_date"))
    per_file = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(lag).alias("dated_rows"),
        F.count_if(lag > max_lateness_days).alias("late_rows"),
    )
    return per_file.withColumn(
        "late_pct", F.when(F.col("dated_rows") > 0, F.lit(100.0) * F.col("late_rows") / F.col("dated_rows"))
    )
