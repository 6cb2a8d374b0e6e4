"""Whitening against a full eigendecomposition, and mixing against plain water-filling, on small made-up rows."""

import random
from collections import defaultdict

import numpy as np
import pytest

from geomatch.llm.mixing import copies, mix, repeated_weights
from geomatch.llm.whitening import whiten

DDL = "vec_id long, embedding array<double>, x string, n int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "own", 1) for i, v in vectors], DDL).repartition(3)


def test_whitening_equals_a_full_eigendecomposition(spark):
    chance = np.random.default_rng(2)
    stretch = chance.normal(size=(70, 70)) * np.linspace(0.02, 0.3, 70)
    vectors = [(i, (chance.normal(size=70) @ stretch).tolist()) for i in range(400)]
    odd = [(1, None), (2, []), (3, [None] * 70), (4, [float("inf")] * 70), (5, [1.0, 2.0]), (None, vectors[0][1]), (7, vectors[7][1])]
    found = whiten(frame(spark, vectors + odd)).toPandas()
    used = np.array([v for _, v in [*vectors, odd[-2], odd[-1]]])
    x = np.floor(1024 * used) + 100_000
    n, apart = len(x), x - x.mean(axis=0)
    values, turn = np.linalg.eigh(apart.T @ apart / n)
    values, expected = values[::-1], apart @ turn[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 8 * n and (found.n == n).all() and found.identity_error.max() < 1e-9
    deviations = {i: int(((n * row.astype(int) - x.sum(axis=0).astype(int)) ** 2).sum()) for (i, _), row in zip(vectors, x, strict=False)}
    for component, own in found.dropna(subset="vec_id").drop_duplicates(["vec_id", "component"]).groupby("component"):
        own = own.sort_values("vec_id")
        column = expected[:400, component - 1]
        assert np.abs(own.whitened * np.sign(own.whitened @ column) - column).max() < 1e-7
        assert own.explained.iloc[0] == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
        assert own.deviation.tolist() == list(deviations.values())


def test_whitening_of_few_or_equal_vectors(spark):
    assert whiten(frame(spark, [])).count() == whiten(frame(spark, [(1, None)])).count() == 0
    assert whiten(frame(spark, [(i, [0.5, 0.25]) for i in range(5)])).count() == 0
    line = whiten(frame(spark, [(i, [float(i), 2.0 * i, 1.0]) for i in range(5)])).toPandas()
    assert line.component.tolist() == [1] * 5 and line.explained[0] == pytest.approx(1)
    assert sorted(np.abs(line.whitened)) == pytest.approx([0, 0.5**0.5, 0.5**0.5, 2**0.5, 2**0.5])


def plain_targets(sizes, weights, total):
    caps, left = {s: 2.0 * n for s, n in sizes.items()}, dict(weights)
    target = {}
    while left:
        rest = total - sum(target.values())
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        above = [s for s in left if share[s] > caps[s]]
        if not above:
            return target | share
        for s in above:
            target[s] = caps[s]
            del left[s]
    return target


def test_sources_meet_their_targets(spark):
    chance = random.Random(6)
    docs = [(i, " ".join("w" * chance.randint(1, 9) for _ in range(chance.choice([0, 3, 40, 900]))), chance.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(300)]
    docs += [(400, None, "a"), (401, "", "d"), (None, "one  two\tthree", "e"), (402, "same words", "c"), (402, "same words", "c")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, step int, place string").repartition(4)
    weights = repeated_weights(table, (3.0, 1.0, 2.0))
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3, "b": 1, "c": 2, "d": 3, "e": 1, None: 2}
    mixed = mix(table, weights, keep=("text",))
    found = mixed.collect()
    assert len(found) == len(docs)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert r["size"] == len((r.text or "").split()) and r["size"] <= r.taken + r["size"] <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    expected = plain_targets(sizes, {r.source: r.weight for r in weights.collect()}, 1.5 * sum(sizes.values()))
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    assert sum(len(r.text.split()) for r in copies(mixed).collect()) == sum(taken.values())
    key = lambda r: (str(r.doc_id), r.source or "", r.taken)
    assert sorted(map(key, mix(table.repartition(2), weights).collect())) == sorted(map(key, found))


def test_mixes_of_nothing(spark):
    table = spark.createDataFrame([(1, "a b", "s"), (2, "c", "t")], "doc_id long, text string, source string")
    assert mix(table.limit(0), repeated_weights(table, (1.0,))).count() == 0
    none = spark.createDataFrame([("s", 0.0), ("t", None)], "source string, weight double")
    assert [r.taken for r in mix(table, none).collect()] == [0, 0]
    only = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    assert {r.source: r.taken for r in mix(table, only, share=10).collect()} == {"s": 4, "t": 0}
