"""Codes of vectors against a plain search of all codebook entries."""

import hashlib

import numpy as np
import pytest

from tillroll.llm import jobs, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int"


def test_tree_finds_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(5)
    for count in (1, 2, 7, 64):
        for spread in (2, 50, 100_000):
            entries, queries = rng.integers(-spread, spread, (count, 4)), rng.integers(-spread, spread, (500, 4))
            index, squared = vector_codes.EntryTree(entries).nearest(queries)
            apart = ((queries[:, None] - entries) ** 2).sum(axis=2)
            assert (index == apart.argmin(axis=1)).all() and (squared == apart.min(axis=1)).all()


def plain(rows):
    """The codes, errors and final entries, computed vector by vector."""
    kept = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), label) for i, v, label in rows]
    size = len(kept[0][1]) // 16
    entries = [[v[p * size : (p + 1) * size] for _, v, _ in sorted(kept, key=lambda r: r[0])[:64]] for p in range(16)]

    def nearest(part, p):
        return min((int(((part - e) ** 2).sum()), k) for k, e in enumerate(entries[p]))

    for _ in range(2):
        for p in range(16):
            parts = [v[p * size : (p + 1) * size] for _, v, _ in kept]
            near = [nearest(part, p)[1] for part in parts]
            entries[p] = [
                np.sum(own, axis=0) // len(own) if (own := [x for x, n in zip(parts, near) if n == k]) else e for k, e in enumerate(entries[p])
            ]
    found = {i: [nearest(v[p * size : (p + 1) * size], p) for p in range(16)] for i, v, _ in kept}
    return found, ",".join(str(x) for book in entries for e in book for x in e)


@pytest.mark.parametrize("count", [300, 20])
def test_codes_equal_a_plain_version(spark, tmp_path, count):
    rng = np.random.default_rng(count)
    rows = [(int(i), rng.normal(size=32).round(1).tolist(), [None, 1, 2][i % 3]) for i in rng.permutation(count)]
    rows += [(count + i, rows[i][1], 1) for i in range(10)]
    broken = [(-1, None, 1), (-2, [None] + [0.5] * 31, 1), (-3, [float("nan")] * 32, None), (-4, [float("inf")] * 32, 2), (-5, [], 1), (-6, [1.0], 1)]
    spark.createDataFrame(rows + broken, VECTORS).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    result = {r.vec_id: r for r in jobs.embedding_codes(spark, str(tmp_path)).collect()}
    found, entries = plain(rows)
    assert set(result) == set(found)
    errors = {i: sum(e for e, _ in found[i]) for i in found}
    for i, _, label in rows:
        assert result[i].code == "".join(f"{k:02x}" for _, k in found[i])
        assert result[i].error == errors[i]
        assert result[i].label_error == sum(errors[j] for j, _, other in rows if other == label)
        assert result[i].codebooks_sha256 == hashlib.sha256(entries.encode()).hexdigest()


def test_no_vectors_give_no_codes(spark):
    empty = spark.createDataFrame([(1, None, 1)], VECTORS)
    for table in (empty, empty.limit(0)):
        assert vector_codes.encode_vectors(table, vector_codes.fit_codebooks(table)).count() == 0
