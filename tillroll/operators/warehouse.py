"""Warehouse-side operators: contract conformance, merges and label repair.

The warehouse fact keeps one row per transaction id with decimal money and a
load timestamp.  Merging a batch is a key-based upsert expressed with joins
on ``transaction_id``; both sides are partitioned on that key, and adaptive
execution switches to a broadcast when the batch turns out small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.digests import row_digest
from tillroll.functions.text import repair_legacy_label
from tillroll.schema import FACT_COLUMNS, WAREHOUSE_TEXT_LIMITS, WAREHOUSE_TOTAL_AMOUNT, WAREHOUSE_UNIT_PRICE

DEFAULT_LOAD_TIME = dt.datetime(2025, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

WAREHOUSE_COLUMNS = FACT_COLUMNS + ["created_at"]

# Columns whose null breaks the contract, in report order.
REQUIRED_COLUMNS = ["transaction_id", "customer_id", "product_id"]


def load_micros(load_time: dt.datetime | str) -> int:
    """A load time in microseconds since 1970; naive values are taken as UTC."""
    if isinstance(load_time, str):
        load_time = dt.datetime.fromisoformat(load_time)
    if load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=dt.timezone.utc)
    return (load_time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def load_time_literal(load_time: dt.datetime | str = DEFAULT_LOAD_TIME) -> Column:
    """A load time as a timestamp literal."""
    return F.timestamp_micros(F.lit(load_micros(load_time)))


def to_warehouse_money(df: DataFrame) -> DataFrame:
    """unit_price as decimal(10,2) and total_amount as decimal(12,2), rounded half up; null if too large."""
    return df.withColumns(
        {
            "unit_price": F.col("unit_price").try_cast(WAREHOUSE_UNIT_PRICE),
            "total_amount": F.col("total_amount").try_cast(WAREHOUSE_TOTAL_AMOUNT),
        }
    )


def contract_violations(df: DataFrame) -> Column:
    """The list of contract breaches of a fact row, in a fixed order; empty when none."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c} null")) for c in REQUIRED_COLUMNS]
    checks += [
        F.when(F.char_length(c) > limit, F.lit(f"{c} too long"))
        for c, limit in WAREHOUSE_TEXT_LIMITS.items()
        if c in df.columns
    ]
    for c, t in (("unit_price", WAREHOUSE_UNIT_PRICE), ("total_amount", WAREHOUSE_TOTAL_AMOUNT)):
        overflow = F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()
        checks.append(F.when(overflow, F.lit(f"{c} overflow")))
    return F.array_compact(F.array(*checks))


def conform_to_warehouse(fact: DataFrame, load_time: dt.datetime | str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Fact rows shaped to the warehouse contract, with breaches listed per row (rows are kept)."""
    flagged = fact.withColumn("violations", contract_violations(fact))
    conformed = to_warehouse_money(flagged).withColumn("created_at", load_time_literal(load_time))
    return conformed.select(*WAREHOUSE_COLUMNS, "violations")


def batch_for_merge(fact: DataFrame, load_time: dt.datetime | str = DEFAULT_LOAD_TIME) -> DataFrame:
    """This batch's fact rows in warehouse form: non-null ids, decimal money, load time."""
    rows = fact.where(F.col("transaction_id").isNotNull())
    return to_warehouse_money(rows).withColumn("created_at", load_time_literal(load_time)).select(*WAREHOUSE_COLUMNS)


def upsert(history: DataFrame, batch: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Batch rows replace stored rows with the same key; other stored rows stay as they are.

    ``batch`` must hold one row per key (the cleaned fact does).  Keys match
    exactly, without trimming or case folding.
    """
    kept = history.select(*WAREHOUSE_COLUMNS).join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*WAREHOUSE_COLUMNS))


def merge_changes(history: DataFrame, batch: DataFrame, key: str = "transaction_id") -> DataFrame:
    """What an upsert would do, as counts of ids per change kind (zeros included).

    Values compare null-safely over the eighteen fact columns, money at two
    decimals.
    """
    compared = [c for c in FACT_COLUMNS if c != key]
    new = batch.select(key, F.struct(*[F.col(c) for c in compared]).alias("_new"))
    old = history.select(
        key,
        F.struct(
            *[
                F.col(c).try_cast(WAREHOUSE_UNIT_PRICE).alias(c) if c == "unit_price"
                else F.col(c).try_cast(WAREHOUSE_TOTAL_AMOUNT).alias(c) if c == "total_amount"
                else F.col(c)
                for c in compared
            ]
        ).alias("_old"),
    )
    joined = new.join(old, key, "full_outer")
    change = (
        F.when(F.col("_old").isNull(), "insert")
        .when(F.col("_new").isNull(), "keep")
        .when(F.col("_new").eqNullSafe(F.col("_old")), "unchanged")
        .otherwise("update")
    )
    counts = joined.groupBy(change.alias("change")).agg(F.count(F.lit(1)).alias("ids"))
    kinds = counts.sparkSession.createDataFrame(
        [(k,) for k in ("insert", "update", "unchanged", "keep")], "change string"
    )
    return kinds.join(counts, "change", "left").select("change", F.coalesce("ids", F.lit(0)).cast("long").alias("ids"))


def restated_months(before: DataFrame, after: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Months whose rows differ between two states of the stored fact, with rows and revenue of each.

    A row differs when any column but its load time does.  It restates the
    month it was in and the month it is in now; rows without a date form a
    month of their own.  Rows are compared by digest, so only their month, amount
    and digest move between tasks.
    """

    def compared(df: DataFrame) -> Column:
        return F.struct("year", "month", "total_amount", row_digest(df, [c for c in FACT_COLUMNS if c != key]).alias("digest"))

    joined = before.select(key, compared(before).alias("_old")).join(after.select(key, compared(after).alias("_new")), key, "full_outer")
    changed = ~F.col("_old").eqNullSafe(F.col("_new"))

    def side(row: str, is_after: bool) -> Column:
        return F.when(
            F.col(row).isNotNull(),
            F.struct(
                F.col(row)["year"].alias("year"), F.col(row)["month"].alias("month"),
                F.col(row)["total_amount"].alias("amount"), F.lit(is_after).alias("is_after"), changed.alias("changed"),
            ),
        )

    sides = joined.select(F.explode(F.array_compact(F.array(side("_old", False), side("_new", True)))).alias("_s")).select("_s.*")

    def revenue(is_after: Column) -> Column:
        return F.coalesce(F.sum(F.when(is_after, F.col("amount"))), F.lit(0)).cast("decimal(22,2)")

    is_after = F.col("is_after")
    months = sides.groupBy("year", "month").agg(
        F.count_if(~is_after).alias("rows_before"),
        F.count_if(is_after).alias("rows_after"),
        revenue(~is_after).alias("revenue_before"),
        revenue(is_after).alias("revenue_after"),
        F.max("changed").alias("_changed"),
    )
    return months.where("_changed").drop("_changed")


def repair_legacy_categories(history: DataFrame, column: str = "category") -> DataFrame:
    """Stored rows with legacy category labels restored to the intended label."""
    return history.withColumn(column, repair_legacy_label(column))
