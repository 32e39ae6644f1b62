"""Sales summaries over the enriched fact table.

Each summary is a spec: group keys, measures and a sort order.  Measures are
computed in two steps, mirroring Spark's own partial/final aggregation: the
aggregate keeps exact whole cents, counts and decimal sums, which Spark
combines map-side before the shuffle; the final projection turns them into
rounded money.  Money is never summed as a double, so every published
revenue adds up to the fact table's total to the cent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.functions.money import cents, exact_mean, exact_total, summable


#: Kinds of measure that add up money, and the column each reads by default.
MONEY = {"revenue": "total_amount", "mean_amount": "total_amount", "mean_price": "unit_price"}


@dataclass(frozen=True)
class Measure:
    """One output column: the aggregates it needs and how to finish them."""

    name: str
    kind: str  # transactions | units | revenue | mean_amount | mean_price | rows | first | last | min | max
    column: str | None = None

    def aggregates(self) -> list[Column]:
        n = self.name
        if self.kind == "transactions":
            return [F.count("transaction_id").alias(n)]
        if self.kind == "rows":
            return [F.count(F.lit(1)).alias(n)]
        if self.kind == "units":
            return [F.sum(F.col("quantity").cast("long")).alias(n)]
        if self.kind in MONEY:
            return [F.sum(part).alias(f"_{n}_{name}") for name, part in self.parts().items()]
        if self.kind in ("first", "min"):
            return [F.min(self.column).alias(n)]
        if self.kind in ("last", "max"):
            return [F.max(self.column).alias(n)]
        raise ValueError(f"unknown measure kind {self.kind!r}")

    def parts(self) -> dict[str, Column]:
        """For money: what to add up for an exact total or mean."""
        return summable(self.column or MONEY[self.kind], below_cents=self.kind == "mean_price")

    def final(self) -> Column:
        n = self.name
        if self.kind == "revenue":
            return exact_total(n).alias(n)
        if self.kind in MONEY:
            return exact_mean(n, below_cents=self.kind == "mean_price").alias(n)
        return F.col(n)


def transactions(name: str = "total_transactions") -> Measure:
    """Count of non-null transaction ids."""
    return Measure(name, "transactions")


def units(name: str = "total_units_sold") -> Measure:
    return Measure(name, "units")


def revenue(name: str = "total_revenue", column: str = "total_amount") -> Measure:
    """Sum of amounts, exact to the cent."""
    return Measure(name, "revenue", column)


def mean_amount(name: str = "avg_transaction_value", column: str = "total_amount") -> Measure:
    """Exact mean of amounts, rounded half up to cents."""
    return Measure(name, "mean_amount", column)


def mean_price(name: str = "avg_unit_price", column: str = "unit_price") -> Measure:
    """Exact mean of unit prices (not weighted by quantity), rounded half up to cents."""
    return Measure(name, "mean_price", column)


@dataclass(frozen=True)
class SortKey:
    column: str
    descending: bool = False
    nulls_first: bool = False

    def to_column(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def desc(column: str) -> SortKey:
    return SortKey(column, descending=True)


def asc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, nulls_first=nulls_first)


@dataclass(frozen=True)
class Summary:
    """A grouped summary of the fact table."""

    name: str
    keys: Sequence[str]
    measures: Sequence[Measure]
    order: Sequence[SortKey] = field(default_factory=tuple)
    revenue_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.keys) + [m.name for m in self.measures]

    def aggregate(self, fact: DataFrame) -> DataFrame:
        """The summary without its sort: one row per group."""
        aggs = [a for m in self.measures for a in m.aggregates()]
        grouped = fact.groupBy(*self.keys).agg(*aggs) if self.keys else fact.agg(*aggs)
        return grouped.select(*[F.col(k) for k in self.keys], *[m.final() for m in self.measures])

    def monthly_parts(self, fact: DataFrame) -> DataFrame:
        """The summary's unfinished counts, sums and extremes per group and calendar month."""
        aggs = [a for m in self.measures for a in m.aggregates()]
        return fact.groupBy(*dict.fromkeys(["year", "month", *self.keys])).agg(*aggs)

    def combine(self, parts: DataFrame) -> DataFrame:
        """The summary, without its sort, from the :meth:`monthly_parts` of all its months."""
        types = dict(parts.dtypes)
        how = {m.name: {"first": F.min, "min": F.min, "last": F.max, "max": F.max}.get(m.kind, F.sum) for m in self.measures}
        unfinished = [c for c in parts.columns if c not in {"year", "month", *self.keys}]
        aggs = [how.get(c, F.sum)(c).cast(types[c]).alias(c) for c in unfinished]
        return parts.groupBy(*self.keys).agg(*aggs).select(*self.keys, *[m.final() for m in self.measures])

    def compute(self, fact: DataFrame) -> DataFrame:
        out = self.aggregate(fact)
        return out.orderBy(*[k.to_column() for k in self.order]) if self.order else out


# The seven summaries the batch publishes, in publication order.
SALES_BY_CATEGORY = Summary(
    "sales_by_category",
    ["category"],
    [transactions(), units(), revenue(), mean_amount(), mean_price()],
    [desc("total_revenue"), asc("category")],
    "total_revenue",
)
SALES_BY_REGION = Summary(
    "sales_by_region",
    ["region"],
    [transactions(), units(), revenue(), mean_amount()],
    [desc("total_revenue"), asc("region")],
    "total_revenue",
)
SALES_BY_PAYMENT = Summary(
    "sales_by_payment",
    ["payment_method"],
    [transactions(), revenue(), mean_amount()],
    [desc("total_transactions"), asc("payment_method")],
    "total_revenue",
)
DAILY_SALES = Summary(
    "daily_sales",
    ["transaction_date", "day_name"],
    [transactions(), units(), revenue("daily_revenue"), mean_amount()],
    [asc("transaction_date", nulls_first=True), asc("day_name", nulls_first=True)],
    "daily_revenue",
)
CUSTOMER_SUMMARY = Summary(
    "customer_summary",
    ["customer_id"],
    [
        transactions("total_purchases"),
        units("total_items_bought"),
        revenue("total_spent"),
        mean_amount("avg_purchase_value"),
        Measure("first_purchase", "first", "transaction_date"),
        Measure("last_purchase", "last", "transaction_date"),
    ],
    [desc("total_spent"), asc("customer_id")],
    "total_spent",
)
PRODUCT_PERFORMANCE = Summary(
    "product_performance",
    ["product_id", "product_name", "category"],
    [transactions("times_purchased"), units(), revenue(), mean_price("avg_selling_price")],
    [desc("total_revenue"), asc("product_id"), asc("product_name"), asc("category")],
    "total_revenue",
)
STORE_PERFORMANCE = Summary(
    "store_performance",
    ["store_id", "region"],
    [transactions(), revenue(), mean_amount()],
    [desc("total_revenue"), asc("store_id"), asc("region")],
    "total_revenue",
)

PUBLISHED_SUMMARIES: dict[str, Summary] = {
    s.name: s
    for s in (
        SALES_BY_CATEGORY,
        SALES_BY_REGION,
        SALES_BY_PAYMENT,
        DAILY_SALES,
        CUSTOMER_SUMMARY,
        PRODUCT_PERFORMANCE,
        STORE_PERFORMANCE,
    )
}

# Further views of the same fact.
MONTHLY_CATEGORY_SALES = Summary(
    "monthly_category_sales",
    ["year", "month", "category"],
    [transactions(), units(), revenue()],
    [asc("year", True), asc("month", True), desc("total_revenue"), asc("category")],
    "total_revenue",
)
PRICE_TIER_MIX = Summary(
    "price_tier_mix",
    ["price_tier", "transaction_size"],
    [transactions(), units(), revenue()],
    [asc("price_tier"), asc("transaction_size")],
    "total_revenue",
)
WEEKDAY_SALES = Summary(
    "weekday_sales",
    ["day_of_week", "day_name"],
    [transactions(), revenue(), mean_amount()],
    [asc("day_of_week", nulls_first=True)],
    "total_revenue",
)
STORE_DAILY_SALES = Summary(
    "store_daily_sales",
    ["store_id", "transaction_date"],
    [transactions(), units(), revenue(), mean_amount()],
    [asc("store_id"), asc("transaction_date", nulls_first=True)],
    "total_revenue",
)
BASKET_VALUE_BANDS = Summary(
    "basket_value_bands",
    ["region", "value_band"],
    [Measure("rows", "rows"), revenue()],
    [asc("region"), asc("value_band")],
    "total_revenue",
)
PRICE_TIER_BANDS = Summary(
    "price_tier",
    ["price_tier"],
    [Measure("rows", "rows"), Measure("min_price", "min", "unit_price"), Measure("max_price", "max", "unit_price")],
    [asc("price_tier")],
)
TRANSACTION_SIZE_BANDS = Summary(
    "transaction_size",
    ["transaction_size"],
    [Measure("rows", "rows"), Measure("min_amount", "min", "total_amount"), Measure("max_amount", "max", "total_amount")],
    [asc("transaction_size")],
)


def summary_row_counts(fact: DataFrame, enabled: Sequence[str] | None = None) -> DataFrame:
    """(summary_name, row_count) per enabled summary, as one plan.

    Only the group keys are needed to count groups, so Catalyst prunes every
    measure; each branch reads only its keys from a written fact.
    """
    names = list(PUBLISHED_SUMMARIES) if enabled is None else list(enabled)
    parts = [
        PUBLISHED_SUMMARIES[n].aggregate(fact).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("summary_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overall_stats(fact: DataFrame) -> DataFrame:
    """Rows (null ids included), total revenue and mean amount; ``0, null, null`` when empty."""
    return Summary("overall_stats", [], [Measure("total_transactions", "rows"), revenue(), mean_amount()]).aggregate(fact)


def category_share_by_region(fact: DataFrame) -> DataFrame:
    """Each (region, category)'s revenue and its share of the region's revenue.

    The share divides exact cent totals; the region total is a window over
    the already aggregated groups, which are few per region.
    """
    grouped = fact.groupBy("region", "category").agg(F.sum(cents("total_amount")).alias("_cents"))
    region_total = F.sum("_cents").over(Window.partitionBy("region"))
    return grouped.select(
        "region",
        "category",
        (F.col("_cents") / F.lit(100)).cast("double").alias("total_revenue"),
        F.when(region_total != 0, F.col("_cents").cast("double") / region_total.cast("double")).alias(
            "revenue_share"
        ),
    ).orderBy(F.col("region").asc_nulls_last(), F.col("total_revenue").desc(), F.col("category").asc_nulls_last())


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Each month's revenue against the calendar month just before it.

    The previous month is found by an equi-join on a month number, so a month
    without sales is a gap (null), never skipped over.
    """
    monthly = (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum(cents("total_amount")).alias("_cents"))
        .withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)
    )
    prev = monthly.select((F.col("_idx") + 1).alias("_idx"), F.col("_cents").alias("_prev_cents"))
    joined = monthly.join(prev, "_idx", "left")
    growth = F.lit(100.0) * (F.col("_cents") - F.col("_prev_cents")).cast("double") / F.col("_prev_cents").cast("double")
    return joined.select(
        "year",
        "month",
        (F.col("_cents") / F.lit(100)).cast("double").alias("revenue"),
        (F.col("_prev_cents") / F.lit(100)).cast("double").alias("prev_revenue"),
        F.when(F.col("_prev_cents") != 0, growth).alias("growth_pct"),
    ).orderBy("year", "month")


# -- running summaries from signed rows -------------------------------------------------
#
# A streaming summary is kept as partial sums per group.  Rows carry a sign
# (+1 added, -1 withdrawn); every invertible measure (counts, sums, exact
# means) is a signed sum, so adding a batch's signed partials to the running
# partials gives the partials of the new state.  Minimum and maximum are not
# invertible and are not supported here.

# Types of running sums of money: ten digits more than one value has.
PARTIAL_SUMS = {"cents": "decimal(38,0)", "rest": "decimal(38,25)", "large": "double", "n_large": "long", "n": "long"}


def _signed_values(m: Measure, sign: Column) -> list[Column]:
    """One row's signed contribution to each partial sum of ``m``."""
    n = m.name

    def present(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), sign).otherwise(0).cast("long")

    if m.kind == "transactions":
        return [present("transaction_id").alias(n)]
    if m.kind == "rows":
        return [sign.cast("long").alias(n)]
    if m.kind == "units":
        return [(sign * F.col("quantity").cast("long")).cast("long").alias(n)]
    if m.kind in MONEY:
        return [(sign * part).cast(PARTIAL_SUMS[name]).alias(f"_{n}_{name}") for name, part in m.parts().items()]
    raise ValueError(f"measure {m.name} ({m.kind}) cannot be maintained from signed rows")


def signed_partials(summary: Summary, rows: DataFrame, sign: str = "sign", also: Sequence[str] = ()) -> DataFrame:
    """Each row's signed contributions to the partial sums, with the signed row count ``_rows`` and the columns ``also``."""
    s = F.col(sign)
    values = [s.cast("long").alias("_rows")] + [v for m in summary.measures for v in _signed_values(m, s)]
    return rows.select(*summary.keys, *values, *also)


def partials_after_each(summary: Summary, running: DataFrame, delta: DataFrame, steps: Sequence[str]) -> DataFrame:
    """The running partials of each group after each of the ``steps`` that changed it.

    ``steps`` are columns of ``delta``, in whose order the contributions count.
    A group left with no rows is listed with ``_rows`` 0.
    """
    values = [c for c in running.columns if c not in summary.keys]
    types = dict(running.dtypes)
    per_step = delta.groupBy(*summary.keys, *steps).agg(*[F.sum(c).cast(types[c]).alias(c) for c in values])
    before = Window.partitionBy(*summary.keys).orderBy(*[F.col(s).asc_nulls_first() for s in steps])
    before = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = per_step.unionByName(running, allowMissingColumns=True)
    summed = both.select(*summary.keys, *steps, *[F.sum(c).over(before).cast(types[c]).alias(c) for c in values])
    return summed.where(F.col(steps[0]).isNotNull())


def add_partials(summary: Summary, running: DataFrame, delta: DataFrame) -> DataFrame:
    """Running partials plus signed contributions, in one aggregation; groups left with no rows drop out."""
    value_cols = [c for c in delta.columns if c not in summary.keys]
    both = running.select(*summary.keys, *value_cols).unionByName(delta.select(*summary.keys, *value_cols))
    types = dict(delta.dtypes)
    summed = both.groupBy(*summary.keys).agg(*[F.sum(c).cast(types[c]).alias(c) for c in value_cols])
    return summed.where(F.col("_rows") > 0)


def finish_partials(summary: Summary, partials: DataFrame) -> DataFrame:
    """The summary's columns from its partial sums, in its order."""
    out = partials.select(*[F.col(k) for k in summary.keys], *[m.final() for m in summary.measures])
    return out.orderBy(*[k.to_column() for k in summary.order]) if summary.order else out


def customer_repeat_rate(fact: DataFrame, window_days: int = 30) -> DataFrame:
    """Per month of first purchase: customers, those who bought again within ``window_days``, and the rate.

    Buying again means on a later day; several purchases on the first day are one visit.
    A customer's purchase days are collected as a set: it holds at most one
    entry per calendar day in the data, whatever the customer's row count,
    so the shared walk-in account costs no more than any other customer.
    """
    days = (
        fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("transaction_date")).alias("_days"))
    )
    first = F.col("_days")[0]
    second = F.get(F.col("_days"), 1)
    per_customer = days.select(
        F.year(first).alias("cohort_year"),
        F.month(first).alias("cohort_month"),
        (second.isNotNull() & (F.datediff(second, first) <= window_days)).alias("_repeat"),
    )
    return (
        per_customer.groupBy("cohort_year", "cohort_month")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("_repeat").alias("repeat_customers"))
        .withColumn("repeat_rate", F.col("repeat_customers").cast("double") / F.col("customers").cast("double"))
        .orderBy("cohort_year", "cohort_month")
    )


def payment_mix_by_region(fact: DataFrame) -> DataFrame:
    """Per region, each payment method's transactions and revenue and their shares of the region.

    Shares divide exact counts and cents; the region totals are windows over
    the aggregated groups, a handful of payment methods per region.
    """
    grouped = fact.groupBy("region", "payment_method").agg(
        F.count("transaction_id").alias("total_transactions"), F.sum(cents("total_amount")).alias("_cents")
    )
    region = Window.partitionBy("region")
    txn_total = F.sum("total_transactions").over(region)
    cents_total = F.sum("_cents").over(region)
    return grouped.select(
        "region",
        "payment_method",
        "total_transactions",
        (F.col("_cents") / F.lit(100)).cast("double").alias("total_revenue"),
        F.when(txn_total != 0, F.col("total_transactions").cast("double") / txn_total.cast("double")).alias(
            "transaction_share"
        ),
        F.when(cents_total != 0, F.col("_cents").cast("double") / cents_total.cast("double")).alias("revenue_share"),
    ).orderBy(F.col("region").asc_nulls_last(), F.col("total_transactions").desc(), F.col("payment_method").asc_nulls_last())
