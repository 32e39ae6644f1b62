"""Banding of a numeric column into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tiers on unit_price: (exclusive upper bound, label), then the top label.
PRICE_TIERS = [(50, "Budget"), (200, "Mid-Range"), (500, "Premium")]
PRICE_TIER_TOP = "Luxury"

# Transaction sizes on the rounded total_amount, same layout.
SIZE_BANDS = [(100, "Small"), (500, "Medium")]
SIZE_BAND_TOP = "Large"


def band(c: Column | str, bounds: Sequence[tuple[float, str]], top: str) -> Column:
    """Label ``c`` with the first band whose exclusive upper bound it is under.

    Lower bounds are inclusive, so a value exactly on a bound falls in the
    higher band; values at or above the last bound get ``top``.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for upper, label in bounds:
        expr = F.when(c < upper, label) if expr is None else expr.when(c < upper, label)
    return F.lit(top) if expr is None else expr.otherwise(top)


def price_tier(c: Column | str = "unit_price") -> Column:
    return band(c, PRICE_TIERS, PRICE_TIER_TOP)


def transaction_size(c: Column | str = "total_amount") -> Column:
    return band(c, SIZE_BANDS, SIZE_BAND_TOP)
