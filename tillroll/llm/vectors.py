"""Near-duplicate embeddings by product quantisation.

Vectors are put into inverted lists by their nearest coarse centroid, and what
remains of them is stored as one small code per subspace.  A vector is looked
up in every list that can hold a partner: how far a partner may be away is
known from the similarity asked for, and so is how far a list's vectors reach.
Table look-ups give each listed vector's distance up to its known coding error;
those that may be close enough are compared exactly.  So coding and probing
only save work: no pair above the threshold is lost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import components, stored

#: Vectors that centroids and codes are fitted on; all vectors are listed.
FITTED_ON = 20_000
MAX_CENTROIDS = 4096
#: Vectors of one label in one list, about, and at most so many are compared in one group.
LISTED = 256
GROUP = 2048
SUBSPACES = 8
CODES = 64
_SLACK = 1e-6


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * points @ centroids.T, axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``points``, started from evenly spaced ones."""
    centroids = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = _nearest(points, centroids)
        sums, n = np.zeros_like(centroids), np.bincount(near, minlength=len(centroids))
        np.add.at(sums, near, points)
        centroids[n > 0] = sums[n > 0] / n[n > 0, None]
    return centroids


@dataclass
class Quantiser:
    centroids: np.ndarray
    parts: list[slice]
    codes: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centroids = k_means(sample, lists)
        rest = sample - centroids[_nearest(sample, centroids)]
        ends = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        parts = [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]
        return cls(centroids, parts, [k_means(rest[:, p], CODES) for p in parts])

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's list and subspace codes."""
        lists = _nearest(vectors, self.centroids)
        rest = vectors - self.centroids[lists]
        return lists, np.stack([_nearest(rest[:, p], c) for p, c in zip(self.parts, self.codes)], 1).astype(np.uint8)

    def errors(self, vectors: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        decoded = np.concatenate([c[codes[:, i]] for i, c in enumerate(self.codes)], 1)
        return np.linalg.norm(vectors - self.centroids[cell] - decoded, axis=1)

    def probes(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, list) such that the list can hold a vector within ``reach``."""
        distance = (self.centroids**2).sum(1) - 2 * vectors @ self.centroids.T
        near = np.argmin(distance, axis=1)
        best = distance[np.arange(len(vectors)), near]
        apart = np.linalg.norm(self.centroids[:, None] - self.centroids[None], axis=2) if len(self.centroids) <= 512 else None
        between = apart[near] if apart is not None else np.sqrt(
            np.maximum(0, (self.centroids**2).sum(1) + (self.centroids[near] ** 2).sum(1)[:, None] - 2 * self.centroids[near] @ self.centroids.T)
        )
        return np.nonzero(distance - best[:, None] <= 2 * reach * between + _SLACK)

    def close(self, queries: np.ndarray, cell: int, codes: np.ndarray, errors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, listed vector) whose looked-up distance allows for ``reach``."""
        rest = queries - self.centroids[cell]
        distance = np.zeros((len(queries), len(codes)), np.float32)
        for i, (p, c) in enumerate(zip(self.parts, self.codes)):
            table = (rest[:, p] ** 2).sum(1)[:, None] + (c**2).sum(1) - 2 * rest[:, p] @ c.T
            distance += table.astype(np.float32)[:, codes[:, i]]
        return np.nonzero(distance <= (reach + errors + 1e-3) ** 2)


def _vectors(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    # Scaled first, so that squares of very large or small components stay finite.
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 linked by pairs (a, b): the smallest node each can reach."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if np.array_equal(low, before):
            return low


def close_vectors(distinct: DataFrame, dimension: int, similarity: float) -> DataFrame:
    """Links among distinct vectors (key, label, vector, n) of one dimension.

    Returns rows (key, links, other): ``links`` adds up, over a key's rows, to
    the number of rows its partners stand for; ``other`` connects every group
    of linked keys without listing all of its pairs.
    """
    reach = math.sqrt(2 - 2 * similarity) + _SLACK
    size, labels = distinct.agg(F.count("*"), F.approx_count_distinct("label")).first()
    share = min(1.0, FITTED_ON / max(1, size))
    sample = distinct.where(F.pmod("key", F.lit(1 << 20)) < share * (1 << 20)).select("vector").limit(2 * FITTED_ON).toArrow()
    if not sample.num_rows:
        sample = distinct.select("vector").limit(1).toArrow()
    lists = min(MAX_CENTROIDS, 1 + size // (LISTED * max(1, labels)))
    quantiser = Quantiser.fit(_vectors(sample.column(0), dimension), lists)

    def place(batches):
        for batch in batches:
            vectors = _vectors(batch.column("vector"), dimension)
            cells, codes = quantiser.encode(vectors)
            query, probed = quantiser.probes(vectors, reach)
            rows = np.concatenate([np.arange(len(vectors)), query])
            taken = batch.take(pa.array(rows))
            listed = np.arange(len(rows)) < len(vectors)
            code = pa.array([c.tobytes() for c in codes] + [None] * len(query), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [taken.column("label"), pa.array(np.concatenate([cells, probed]).astype(np.int32)), pa.array(listed), taken.column("key"),
                 taken.column("n"), code, taken.column("vector")],
                ["label", "cell", "listed", "key", "n", "code", "vector"],
            )

    kind = distinct.schema["label"].dataType.simpleString()
    vector = distinct.schema["vector"].dataType.simpleString()
    placed = stored(
        distinct.select("label", "key", "n", "vector").mapInArrow(
            place, f"label {kind}, cell int, listed boolean, key long, n long, code binary, vector {vector}"
        ),
        "vector-lists",
    )
    # A list or its look-ups may be of any size: both are cut into parts, and every part meets every other.
    sizes = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("listed") / GROUP).cast("int").alias("list_parts"), F.ceil(F.count_if(~F.col("listed")) / GROUP).cast("int").alias("query_parts")
    ).where("list_parts > 0 and query_parts > 0")
    parted = placed.join(sizes, ["label", "cell"]).withColumn(
        "own", F.expr("pmod(xxhash64(key), if(listed, list_parts, query_parts))")
    ).withColumn("other", F.explode(F.expr("sequence(0, if(listed, query_parts, list_parts) - 1)")))
    parted = parted.select(
        "label", "cell", "listed", "key", "n", "code", "vector",
        F.expr("if(listed, own, other)").alias("list_part"), F.expr("if(listed, other, own)").alias("query_part"),
    )

    def compare(group: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        listed = table.column("listed").to_numpy()
        vectors, keys, n = _vectors(table.column("vector"), dimension), table.column("key").to_numpy(), table.column("n").to_numpy()
        members, queries = np.flatnonzero(listed), np.flatnonzero(~listed)
        empty = pa.table({"key": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        if not len(members) or not len(queries):
            return empty
        cell = group[1].as_py()
        codes = np.frombuffer(b"".join(table.column("code").take(pa.array(members)).to_pylist()), np.uint8).reshape(len(members), -1)
        errors = quantiser.errors(vectors[members], cell, codes)
        found = []
        for i in range(0, len(queries), 256):
            some = queries[i : i + 256]
            q, m = quantiser.close(vectors[some], cell, codes, errors, reach)
            q, m = some[q], members[m]
            other = keys[q] != keys[m]
            q, m = q[other], m[other]
            near = np.concatenate([np.einsum("ij,ij->i", vectors[q[j : j + 65536]], vectors[m[j : j + 65536]]) for j in range(0, len(q), 65536)] or [np.empty(0)])
            found.append((q[near >= similarity], m[near >= similarity]))
        q, m = (np.concatenate(x) for x in zip(*found))
        if not len(q):
            return empty
        names, which = np.unique(keys, return_inverse=True)
        links = np.bincount(which[q], n[m], len(names)).astype(np.int64)
        low = _spanning(which[q], which[m], len(names))
        linked = np.flatnonzero((links > 0) | (low != np.arange(len(names))))
        return pa.table({"key": names[linked], "links": links[linked], "other": names[low[linked]]})

    return parted.groupBy("label", "cell", "list_part", "query_part").applyInArrow(compare, "key long, links long, other long")


def link_vectors(
    vectors: DataFrame, similarity: float = 0.98, vector_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors link when their labels are equal and not null and their cosine, in
    double precision, is at least ``similarity``.  Null, empty and zero vectors
    and those with a null or non-finite component link with nothing, nor do
    vectors of different dimensions.  Equal vectors are compared once and count
    as often as they come.  ``component_id`` is the smallest vec_id reachable
    by links, and ``kept`` marks the vector that has it.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(vector_id).alias("vec_id"),
        F.when(F.col(label).isNotNull() & usable, F.xxhash64(label, vector)).alias("key"),
        F.col(label).alias("label"),
        F.col(vector).alias("vector"),
    )
    distinct = stored(
        rows.where("key is not null").groupBy("key").agg(
            F.any_value("label").alias("label"), F.any_value("vector").alias("vector"), F.count("*").alias("n"), F.min("vec_id").alias("first_id")
        ),
        "distinct-vectors",
    )
    found = None
    for row in distinct.select(F.size("vector").alias("dimension")).distinct().collect():
        links = close_vectors(distinct.where(F.size("vector") == row["dimension"]), row["dimension"], similarity)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    joined = components(found.select(F.col("key").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "key")
    members = distinct.select("key", "n", "first_id").join(joined, "key", "left").withColumn("component", F.coalesce("component", "key"))
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    labels = (
        members.join(first, "component").join(counts, "key", "left")
        .select("key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    )
    return rows.select("vec_id", "key").join(labels, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
