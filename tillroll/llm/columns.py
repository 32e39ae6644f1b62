"""Keeping a table's other columns out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def carrying_other_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators that return the columns they get: any column beyond those of documents may have any name."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        names = docs.columns
        inner = [c if c in DOCUMENT else f"_other_{i}" for i, c in enumerate(names)]
        return operator(docs.toDF(*inner), *args, **options).select(*inner).toDF(*names)

    return run
