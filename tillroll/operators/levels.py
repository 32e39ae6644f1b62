"""Sales at all levels of several columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import summaries as S

LEVELS = ("region", "store_id", "category")
_MEASURES = [S.transactions(), S.units(), S.revenue()]


def sales_at_every_level(fact: DataFrame, columns: Sequence[str] = LEVELS) -> DataFrame:
    """Transactions, units and revenue for every selection of ``columns``, from all of them to none.

    ``level`` names the selected columns; the others are null.  Sales are first
    summed per combination of all columns, and only these sums are added up
    for the other levels.
    """
    finest = fact.groupBy(*columns).agg(*(a for m in _MEASURES for a in m.aggregates()))
    sums = [F.sum(c).alias(c) for c in finest.columns if c not in columns]
    selected = [F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]
    grouped = finest.cube(*columns).agg(F.concat_ws("+", *selected).alias("level"), *sums)
    level = F.when(F.col("level") == "", "all").otherwise(F.col("level"))
    # Without any sales there is no level at all, not even the total.
    return grouped.where(F.col(f"_{S.revenue().name}_n").isNotNull()).select(
        level.alias("level"), *columns, *(m.final() for m in _MEASURES)
    )
