"""Short codes for vectors: one codebook entry per part of the vector.

The nearest entries are found with a geometric near-neighbour access tree over
each codebook.  A node holds a few split points; every other entry belongs to
its nearest split point, and the node knows how near to and how far from each
split point every such group of entries lies.  Once a vector's distance to the
split points is known, groups that cannot hold a nearer entry are passed over.
All arithmetic that decides anything is done in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.embeddings import dimension, is_finite, scaled

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Split points of a tree node.
SPLITS = 6
#: Allowance for rounding in distances, relative to their size.
_SLACK = 1e-12


def _squared(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return ((points[:, None] - to[None]) ** 2).sum(axis=2)


class EntryTree:
    """Finds the nearest of some integer vectors; of equally near ones, the first."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(entries)) if members is None else members
        splits = members[:1]
        apart = _squared(entries[members], entries[splits])
        while len(splits) < min(SPLITS, len(members)):
            # The entry farthest from the split points so far becomes the next one.
            far = np.where(np.isin(members, splits), -1, apart.min(axis=1)).argmax()
            splits = np.append(splits, members[far])
            apart = np.concatenate([apart, _squared(entries[members], entries[members[far : far + 1]])], axis=1)
        self.splits, self.points = splits, entries[splits]
        rest = ~np.isin(members, splits)
        group, distance = apart.argmin(axis=1), np.sqrt(apart.astype(np.float64))
        self.groups = []
        for j in np.unique(group[rest]):
            inside = rest & (group == j)
            self.groups.append((distance[inside].min(axis=0), distance[inside].max(axis=0), EntryTree(entries, members[inside])))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each query's nearest entry, and the squared distance."""
        index = np.full(len(queries), np.iinfo(np.int64).max)
        best = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), index, best)
        return index, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, index: np.ndarray, best: np.ndarray) -> None:
        squared = _squared(queries[rows], self.points)
        for i, entry in enumerate(self.splits):
            here = squared[:, i]
            nearer = (here < best[rows]) | ((here == best[rows]) & (entry < index[rows]))
            best[rows[nearer]], index[rows[nearer]] = here[nearer], entry
        distance = np.sqrt(squared.astype(np.float64))
        for low, high, tree in self.groups:
            reach = np.sqrt(best[rows].astype(np.float64))[:, None]
            slack = _SLACK * (distance + reach + high)
            # Strictly too far, so that an equally near entry of lower index is still found.
            out = ((distance + reach + slack < low) | (distance - reach - slack > high)).any(axis=1)
            if not out.all():
                tree._search(queries, rows[~out], index, best)


def part_bounds(length: int, parts: int = PARTS) -> list[slice]:
    """``parts`` consecutive stretches of a vector, as equal as its length allows."""
    ends = [i * length // parts for i in range(parts + 1)]
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def _assigned(trees: list[EntryTree], parts: list[slice], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the vectors, one column per part, and their summed squared distances."""
    found = [tree.nearest(vectors[:, part]) for tree, part in zip(trees, parts)]
    return np.stack([index for index, _ in found], axis=1), sum(error for _, error in found)


def fit_codebooks(table: DataFrame, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook of up to ``ENTRIES`` integer vectors per part.

    They start as the parts of the vectors with the smallest vec_id.  In each
    round all vectors are assigned to their nearest entries, and every entry
    becomes the mean of its parts, rounded down; entries without any stay.
    Without finite vectors the codebooks are empty.
    """
    length = dimension(table)
    parts = part_bounds(length)
    usable = table.where(is_finite("embedding") & (F.size("embedding") == length)).select("vec_id", "embedding")
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).select("embedding").toArrow()
    start = [x for _, x in scaled(first["embedding"].combine_chunks(), length, SCALE)] if first.num_rows else []
    if not start:
        return [np.empty((0, part.stop - part.start), np.int64) for part in parts]
    books = [start[0][:, part] for part in parts]
    for _ in range(rounds):
        trees = [EntryTree(book) for book in books]

        def sums(batches: Iterator[pa.RecordBatch], trees: list[EntryTree] = trees) -> Iterator[pa.RecordBatch]:
            count = np.zeros((PARTS, ENTRIES), np.int64)
            total = np.zeros((ENTRIES, length), np.int64)
            for batch in batches:
                for _, vectors in scaled(batch.column(0), length, SCALE):
                    codes, _ = _assigned(trees, parts, vectors)
                    for i, part in enumerate(parts):
                        count[i] += np.bincount(codes[:, i], minlength=ENTRIES)
                        np.add.at(total[:, part], codes[:, i], vectors[:, part])
            for i, part in enumerate(parts):
                entry, at = np.divmod(np.arange(ENTRIES * (part.stop - part.start)), max(1, part.stop - part.start))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), i, np.int32)), pa.array(entry.astype(np.int32)), pa.array(at.astype(np.int32)),
                     pa.array(count[i][entry]), pa.array(total[:, part].ravel())],
                    ["part", "entry", "at", "n", "total"],
                )

        found = (
            usable.select("embedding").mapInArrow(sums, "part int, entry int, at int, n long, total long")
            .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0")
        ).toArrow()
        books = [book.copy() for book in books]
        part, entry, at, n, total = (found[c].to_numpy() for c in ("part", "entry", "at", "n", "total"))
        for i, book in enumerate(books):
            own = part == i
            book[entry[own], at[own]] = total[own] // n[own]
    return books


def encode_vectors(table: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Every finite vector's codes: vec_id, label, code (one byte per part), error.

    ``error`` is the squared distance between the scaled vector and the entries
    that stand for it.  Vectors that are null, hold null or non-finite entries
    or differ in length from the codebooks have no row; repeated rows have one
    each; null ids and labels stay null.
    """
    parts = part_bounds(length := sum(book.shape[1] for book in books))
    trees = [EntryTree(book) for book in books if len(book)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in scaled(batch.column("embedding"), length, SCALE) if trees else ():
                codes, error = _assigned(trees, parts, vectors)
                code = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(len(parts)), len(rows), [None, pa.py_buffer(codes.astype(np.uint8).tobytes())]
                )
                kept = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(kept), batch.column("label").take(kept), code.cast(pa.binary()), pa.array(error)],
                    ["vec_id", "label", "code", "error"],
                )

    kinds = {f.name: f.dataType.simpleString() for f in table.schema}
    return table.select("vec_id", "label", "embedding").mapInArrow(
        run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"
    )
