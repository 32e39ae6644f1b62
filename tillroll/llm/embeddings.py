"""Reading vectors inside tasks, and adding up matrices over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components have to stay below this, so that sums of squared differences are exact.
LARGEST = 1 << 28
#: Rows worked on at once.
BLOCK = 4096


def is_finite(vector: str) -> Column:
    """Whether an array column is not null and all its entries are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


def dimension(table: DataFrame, vector: str = "embedding") -> int:
    """The length that most finite vectors have (of equally frequent ones the greatest); 0 without any."""
    lengths = table.where(is_finite(vector)).groupBy(F.size(vector).alias("length")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def scaled(column: pa.Array, length: int, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and floor(scale * x) of the finite vectors of ``length`` entries, ``BLOCK`` rows at a time."""
    for start in range(0, len(column), BLOCK):
        part = column.slice(start, BLOCK)
        rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(part), length), False).to_numpy(zero_copy_only=False))
        values = part.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), length)
        finite = np.isfinite(values).all(axis=1)
        values = np.floor(values[finite] * scale)
        if values.size and np.abs(values).max() >= LARGEST:
            raise ValueError(f"vector components have to be below {LARGEST // scale}")
        yield rows[finite] + start, values.astype(np.int64)


def summed(table: DataFrame, partial: Callable[[pa.RecordBatch], Iterator[np.ndarray]], rows: int, width: int) -> np.ndarray:
    """The sum of all matrices of ``rows`` x ``width`` that ``partial`` yields for the table's batches.

    Each task adds up its own, Spark adds up the tasks' matrices row by row,
    and only the result reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, width))
        for batch in batches:
            for matrix in partial(batch):
                total += matrix
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(rows, dtype=np.int32)), *(pa.array(c) for c in total.T.copy())], names)

    names = ["row", *(f"c{i}" for i in range(width))]
    parts = table.mapInArrow(run, "row int, " + ", ".join(f"{c} double" for c in names[1:]))
    found = parts.groupBy("row").agg(*(F.sum(c).alias(c) for c in names[1:])).toArrow()
    result = np.zeros((rows, width))
    if found.num_rows:
        result[found["row"].to_numpy()] = np.stack([found[c].to_numpy() for c in names[1:]], axis=1)
    return result
