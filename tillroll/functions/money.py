"""Exact money arithmetic.

Prices arrive as doubles.  A price is taken at its shortest decimal form
(Spark's double-to-decimal cast goes through that form), multiplied exactly
as a decimal and rounded half up to cents.  Sums are carried as whole cents
in wide decimals, with what is left of a cent beside them, and means are
rounded half up with integer division, so results do not depend on summation
order, partitioning or engine.  Values too large for these decimals are summed
as doubles beside them, so that none is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cents that are summed: sums have ten digits more.
SUMMED_AMOUNT = T.DecimalType(28, 2)
# Amounts from here on do not fit, and are summed as doubles.
LARGE = 1e26


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_and_fraction(price: Column) -> tuple[Column, Column]:
    """A double's whole part and fraction, exact to 27 decimal places; null from 1e20 on."""
    exact = price.try_cast(T.DecimalType(38, 18))
    whole = F.when(price >= 0, F.floor(exact)).otherwise(F.ceil(exact)).cast(T.DecimalType(21, 0))
    fraction = F.when(whole == 0, price.try_cast(T.DecimalType(27, 27))).otherwise((exact - whole).cast(T.DecimalType(27, 27)))
    return whole, fraction


def amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """``quantity * unit_price`` computed exactly, rounded half up to cents, as double.

    ``3 x 0.335`` gives ``1.01`` and ``1 x 1.005`` gives ``1.01``, where
    double arithmetic would give ``1.0`` for the second.  Whole part and
    fraction of the price are multiplied separately, so each product fits a
    decimal and only the fraction's is rounded.  A price too large for that
    has no fraction as a double, and is multiplied as one.
    """
    price, units = _col(unit_price), _col(quantity).cast(T.DecimalType(10, 0))
    whole, fraction = _whole_and_fraction(price)
    total = units * whole + F.round(units * fraction, 2)
    return F.coalesce(total.cast(T.DoubleType()), _col(quantity) * price)


def exact_product(units: Column, price: Column | str) -> Column:
    """``units`` (not negative) times a price as (large, whole, fraction), which sorts by value and sums part by part.

    ``large`` is 0 unless the price is too large for decimals; then it is all there is.
    """
    price = _col(price)
    whole, fraction = _whole_and_fraction(price)
    whole = F.coalesce(whole, price.try_cast(T.DecimalType(26, 0)))
    part = units.cast(T.DecimalType(10, 0)) * F.coalesce(fraction, F.lit(0)).cast(T.DecimalType(27, 27))
    carried = F.floor(part)
    return F.struct(
        F.when(whole.isNull(), units * price).otherwise(0.0).alias("large"),
        F.coalesce(units.cast(T.DecimalType(10, 0)) * whole + carried, F.lit(0)).cast(T.DecimalType(38, 0)).alias("whole"),
        F.when(whole.isNull(), 0).otherwise(part - carried).cast(T.DecimalType(27, 27)).alias("fraction"),
    )


def cents(c: Column | str) -> Column:
    """A two-decimal money value (double or decimal) as a whole number of cents."""
    return (_col(c).try_cast(SUMMED_AMOUNT) * 100).cast(T.DecimalType(28, 0))


def summable(c: Column | str, below_cents: bool = False) -> dict[str, Column]:
    """What to add up, column by column, for an exact total or mean of money values.

    ``cents`` holds whole cents, ``rest`` the fraction of a cent (only with
    ``below_cents``, for prices), ``large`` values beyond ``LARGE``, and
    ``n_large`` and ``n`` count large and all values.  All are 0 for a null.
    """
    value = _col(c)
    is_large = F.coalesce(F.abs(value) >= LARGE, F.lit(False))
    found = {"cents": cents(value)}
    if below_cents:
        whole, fraction = _whole_and_fraction(value.cast(T.DoubleType()))
        part = F.floor(fraction * 100).cast(T.DecimalType(3, 0))
        found["cents"] = F.coalesce((whole * 100 + part).cast(T.DecimalType(28, 0)), cents(value))
        found["rest"] = (fraction * 100 - part).cast(T.DecimalType(28, 25))
    # Most values are whole cents, which doubles show without the slower decimals.
    double = value.cast(T.DoubleType())
    nearest = F.rint(double * 100)
    is_cents = (F.abs(double) < 1e13) & (nearest / 100 == double)
    quick = {"cents": nearest.cast("long"), "rest": F.lit(0)}
    found = {
        name: F.when(is_cents, quick[name].cast(SUMS[name])).when(is_large, F.lit(0).cast(SUMS[name]))
        .otherwise(F.coalesce(part, F.lit(0)).cast(SUMS[name]))
        for name, part in found.items()
    }
    return found | {
        "large": F.when(is_large, double).otherwise(0.0),
        "n_large": F.when(is_large, 1).otherwise(0).cast("long"),
        "n": F.when(value.isNotNull(), 1).otherwise(0).cast("long"),
    }


#: Types of the exact parts of ``summable``.
SUMS = {"cents": "decimal(28,0)", "rest": "decimal(28,25)"}


def exact_total(name: str) -> Column:
    """The total of money values, as a double, from the sums ``_name_cents``, ``_name_large`` and so on; null without values."""
    exact = (F.col(f"_{name}_cents") / F.lit(100)).cast("double")
    return F.when(F.col(f"_{name}_n") == 0, None).when(F.col(f"_{name}_n_large") == 0, exact).otherwise(exact + F.col(f"_{name}_large"))


def exact_mean(name: str, below_cents: bool = False) -> Column:
    """The mean of money values, rounded half up to cents, from the same sums; null without values."""
    sums = f"`_{name}_cents`"
    if below_cents:
        # Whole half cents are all that the fractions of a cent can add to a mean rounded to cents.
        sums = f"(2 * {sums} + CAST(floor(2 * `_{name}_rest`) AS DECIMAL(20,0)))"
    else:
        sums = f"(2 * {sums})"
    n, large = f"`_{name}_n`", f"`_{name}_n_large`"
    return F.expr(
        f"CASE WHEN {n} = 0 THEN NULL "
        f"WHEN {large} <> 0 THEN (CAST({sums} AS DOUBLE) / 200 + `_{name}_large`) / {n} "
        # Beyond 64 bits a double holds no cents, so only the quotient counts.
        f"WHEN abs(CAST({sums} AS DOUBLE)) / {n} > 1e18 THEN CAST({sums} / (200 * CAST({n} AS DECIMAL(16,0))) AS DOUBLE) "
        f"WHEN {sums} >= 0 THEN CAST(({sums} + {n}) div (2 * {n}) AS DOUBLE) / 100 "
        f"ELSE -CAST((-{sums} + {n}) div (2 * {n}) AS DOUBLE) / 100 END"
    )
