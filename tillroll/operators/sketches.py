"""Approximate answers with stated error bounds.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summary (``percentile_approx``); both merge
partial sketches map-side, so a huge group costs one small sketch per
partition.  Heavy hitters need no sketch: units per product combine map-side
to one row per product and partition, which is exact and small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 5% error is five deviations.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(fact: DataFrame, key: str, column: str = "customer_id", name: str = "approx_customers") -> DataFrame:
    """Estimated distinct non-null ``column`` values per ``key`` (null key included)."""
    return fact.groupBy(key).agg(F.approx_count_distinct(column, DISTINCT_RSD).cast("long").alias(name))


def approx_quantiles(
    fact: DataFrame,
    key: str = "category",
    column: str = "unit_price",
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
) -> DataFrame:
    """Per ``key``: values of ``column`` at the given ranks, each an actual value of the group."""
    q = F.percentile_approx(column, list(probabilities), QUANTILE_ACCURACY).alias("_q")
    return fact.groupBy(key).agg(q).select(key, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_products(fact: DataFrame, share: float = 0.01, key: str = "product_id", column: str = "quantity") -> DataFrame:
    """Products whose units reach ``share`` of all units, with their units.

    The total is a scalar subquery over the same fact; the per-product sums
    are exact, which is within any stated error.
    """
    per_product = fact.groupBy(key).agg(F.sum(F.col(column).cast("long")).alias("approx_units"))
    total = fact.agg(F.sum(F.col(column).cast("long"))).scalar()
    return per_product.where(F.col("approx_units") >= total * F.lit(share))
