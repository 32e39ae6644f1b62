"""Links among vectors against all pairs."""

import numpy as np

from tillroll.llm import vectors

TYPE = "vec_id long, embedding array<double>, label int"


def plain_links(rows, similarity=0.98):
    unit = {}
    for i, v, label in rows:
        if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            v = np.array(v) / np.abs(v).max()
            unit[i] = (label, v / np.linalg.norm(v))
    near = {i: {j for j in unit if j != i and unit[i][0] == unit[j][0] and len(unit[i][1]) == len(unit[j][1])
                and unit[i][1] @ unit[j][1] >= similarity} if i in unit else set() for i, _, _ in rows}
    result = {}
    for i in near:
        reached, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        result[i] = (len(near[i]), min(reached), min(reached) == i)
    return result


def check(spark, rows):
    found = vectors.link_vectors(spark.createDataFrame(rows, TYPE).repartition(3)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == plain_links(rows)
    assert len(found) == len(rows)


def test_links_equal_all_pairs(spark, monkeypatch):
    # Many small lists and parts, so that look-ups have to cross them.
    monkeypatch.setattr(vectors, "LISTED", 8)
    monkeypatch.setattr(vectors, "GROUP", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = []
    for i in range(500):
        v = centres[i % 12] + rng.normal(size=16) * rng.choice([0.02, 0.12, 0.2, 1.0])
        rows.append((i, (v * rng.choice([1.0, 1e-3, 50.0])).tolist(), int(i % 3) if i % 17 else None))
    check(spark, rows)


def test_odd_vectors(spark):
    one = [1.0, 2.0, 3.0]
    odd = [None, [], [0.0] * 3, [1.0, None, 3.0], [1.0, float("nan"), 3.0], [1.0, float("inf"), 3.0], [1.0, 2.0], [1e200] * 3, [2e200] * 3, [-1.0] * 3]
    rows = [(i, v, 1) for i, v in enumerate([one, one, *odd, one])] + [(90, one, 2), (91, one, None), (92, [2.0, 4.0, 6.0], 1)]
    check(spark, rows)


def test_many_copies_are_one_group(spark):
    check(spark, [(i, [1.0, 0.0, float(i % 2) / 100], 1) for i in range(300)])


def test_empty_table(spark):
    assert vectors.link_vectors(spark.createDataFrame([], TYPE)).count() == 0
