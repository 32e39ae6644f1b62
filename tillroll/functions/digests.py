"""Digests that stand for whole rows where only equality matters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of the values of ``columns``, equal for rows that Spark groups together.

    Null equals only null, NaN equals NaN and the two zeros are equal.  Each
    value is preceded by its length, so no two rows read the same.
    """
    types = dict(df.dtypes)
    parts = []
    for c in columns:
        # Adding zero turns the negative zero into the positive one.
        value = F.col(c) + F.lit(0.0) if types[c] in ("double", "float") else F.col(c)
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))
