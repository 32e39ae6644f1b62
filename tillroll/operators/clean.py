"""Cleaning of delivered transactions.

The steps run in a fixed order, because the order changes the result:
deduplicate, trim, standardise the category, parse the date, default the
missing quantity and price, then keep only rows that make a sale.

Deduplication keeps, per transaction id, the copy that sorts first on the
other columns; Spark limits each id to its first copy on the map side, before
the shuffle, so no task ever holds all copies of a hot id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import strict_date
from tillroll.functions.text import capitalize_first, legacy_label, trim_spaces
from tillroll.schema import FEED_COLUMNS, TRIMMED_COLUMNS

UNKNOWN_CATEGORY = "Unknown"
#: Parts in which the copies of one id are ranked side by side.
COPY_PARTS = 256


def dedupe_transactions(
    df: DataFrame,
    key: str | Sequence[str] = "transaction_id",
    order: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key`` (a column or several); all null keys count as one key.

    The kept row is the copy that sorts first on ``order`` (by default every
    other column in schema order), ascending with nulls last; doubles order
    NaN above every number and strings by code point.  Columns not in
    ``order`` break remaining ties, so the result never depends on the input
    order or partitioning.

    ``row_number() = 1`` plans as a ``WindowGroupLimit`` on both sides of the
    shuffle: each map task keeps only its first copy per id, so a hot id (or
    the single group of null ids) sends one row per map task, never all its
    copies, to the task that finishes it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else others
    rest = [c for c in others if c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order + rest])
    return df.withColumn("_copy_rank", F.row_number().over(w)).where(F.col("_copy_rank") == 1).drop("_copy_rank")


def trim_text(df: DataFrame, columns: Sequence[str] = TRIMMED_COLUMNS) -> DataFrame:
    """Strip U+0020 from both ends of the free-text columns."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


CATEGORY_STYLES = ("capitalized", "legacy")


def standardize_category(
    df: DataFrame, column: str = "category", unknown: str = UNKNOWN_CATEGORY, style: str = "capitalized"
) -> DataFrame:
    """A null category becomes ``unknown``; otherwise its first character is upper-cased.

    ``style="legacy"`` writes the labels an earlier release produced
    (``FURNITUREurniture``), for parity with tables it loaded.
    """
    if style not in CATEGORY_STYLES:
        raise ValueError(f"unknown category style {style!r}")
    label = capitalize_first(column) if style == "capitalized" else legacy_label(column)
    return df.withColumn(column, F.coalesce(label, F.lit(unknown)))


def default_category(df: DataFrame, column: str = "category", unknown: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Only the null-to-``unknown`` rule; empty strings stay empty."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(unknown)))


def parse_dates(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Delivered date text to a date; unreadable dates become null, rows stay."""
    return df.withColumn(column, strict_date(column))


def default_quantity(df: DataFrame, column: str = "quantity", value: int = 1) -> DataFrame:
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def default_price(df: DataFrame, column: str = "unit_price", value: float = 0.0) -> DataFrame:
    """Null becomes ``value``; NaN is kept (``fillna`` would replace it too)."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(float(value))))


def is_valid_sale(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """A sale needs a positive quantity and a finite, non-negative price."""
    p = F.col(unit_price)
    return (F.col(quantity) > 0) & (p >= 0) & ~F.isnan(p) & (p < float("inf"))


def filter_valid(df: DataFrame) -> DataFrame:
    return df.where(is_valid_sale())


def apply_defaults(df: DataFrame) -> DataFrame:
    return default_price(default_quantity(df))


def standardize(df: DataFrame, category_style: str = "capitalized") -> DataFrame:
    """Trimming, category, date and defaults, applied row by row to deduplicated rows."""
    return apply_defaults(parse_dates(standardize_category(trim_text(df), style=category_style)))


def clean_sales(df: DataFrame, category_style: str = "capitalized") -> DataFrame:
    """Deduplicate, trim, standardise, default and validate; eleven columns out."""
    deduped = dedupe_transactions(df.select(*FEED_COLUMNS))
    return filter_valid(standardize(deduped, category_style)).select(*FEED_COLUMNS)


def quarantine(feed: DataFrame) -> DataFrame:
    """Every delivered row that does not become a clean transaction, with the reason.

    Survivors are chosen as in :func:`clean_sales`; among copies equal on the
    compared columns the earliest arrival, then the smallest file name, wins.
    Rows that are not survivors are ``duplicate``; survivors that fail
    validation are ``bad_quantity`` or ``bad_price``.  Rows keep all their
    delivered values.  Quarantined rows plus clean rows equal delivered rows.

    An id's copies are ranked in up to ``COPY_PARTS`` parts first, and only the
    first of each part against the others, so the copies of a hot id are spread
    over tasks and the feed is read once.
    """
    order = [c for c in FEED_COLUMNS if c != "transaction_id"] + ["received_at", "source_file"]
    columns = FEED_COLUMNS + ["source_file", "received_at"]
    in_order = [F.col(c).asc_nulls_last() for c in order]
    part = F.pmod(F.xxhash64(*order), F.lit(COPY_PARTS))
    in_part = F.row_number().over(Window.partitionBy("transaction_id", "_part").orderBy(*in_order))
    # Later copies of a part are settled; each is a group of its own in the second ranking.
    settled = F.when(F.col("_in_part") > 1, F.struct("_part", "_in_part"))
    of_all = F.row_number().over(Window.partitionBy("transaction_id", "_settled").orderBy(*in_order))
    ranked = (
        feed.select(*columns).withColumn("_part", part).withColumn("_in_part", in_part)
        .withColumn("_settled", settled).withColumn("_of_all", of_all)
    )
    delivered = ranked.select(
        F.struct(*columns).alias("_row"), *columns, ((F.col("_in_part") > 1) | (F.col("_of_all") > 1)).alias("_duplicate")
    )
    reason = (
        F.when(F.col("_duplicate"), "duplicate").when(~(F.col("quantity") > 0), "bad_quantity").when(~is_valid_sale(), "bad_price")
    )
    return apply_defaults(delivered).select("_row.*", reason.alias("reason")).where(F.col("reason").isNotNull())
