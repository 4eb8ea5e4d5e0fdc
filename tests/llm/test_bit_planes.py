"""Clusters from bit planes against the same rounds in plain integers."""

import hashlib
import math
import random

import numpy as np

from tessera.llm.bit_planes import clusters, dot_products, from_planes, to_planes


def plain_clusters(rows, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def assign():
        out = []
        for i, v in kept:
            d = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((i, d.index(min(d)), min(d)))
        return out

    for _ in range(rounds):
        placed = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (_, at, _) in zip(kept, placed) if at == c]
            if own:
                centroids[c] = [sum(col) // len(own) for col in zip(*own)]
    placed = assign()
    whole = sum(d for *_, d in placed)
    return sorted((i, c, d, sum(e for _, o, e in placed if o == c), whole,
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in placed)


def test_planes_hold_vectors_and_dot_products():
    draw = np.random.default_rng(1)
    for width in (1, 5, 40, 10 ** 7):
        a, b = draw.integers(-width, width + 1, (30, 64)), draw.integers(-3, 2, (7, 64))
        assert (from_planes(to_planes(a)) == a).all()
        assert (dot_products(to_planes(a)[:, None], to_planes(b)) == a @ b.T).all()


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(i % 5 - 2, 0.3) for _ in range(64)]) for i in range(150)]
    rows += [(1000, rows[0][1]), (1001, [0.0] * 64), (1002, [40.0] * 64), (1002, [40.0] * 64)]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [None] + [1.0] * 63), (2004, [math.nan] * 64),
           (2005, [-math.inf] + [0.0] * 63)]
    schema = "distance string, embedding array<double>, vec_id long"
    table = spark.createDataFrame([("x", v, i) for i, v in rows + odd], schema).repartition(5)
    for k in (4, 16):
        assert sorted(tuple(r) for r in clusters(table, k).collect()) == plain_clusters(rows, k, 3)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert clusters(spark.createDataFrame([], schema)).count() == 0
    few = spark.createDataFrame([(1, [0.5] * 64), (None, [0.25] * 64)], schema)
    assert sorted((r.vec_id or 0, r.distance) for r in clusters(few).collect()) == [(0, 0), (1, 0)]
