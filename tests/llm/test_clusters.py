"""Bit-plane clustering against plain integer arithmetic, on made-up vectors with odd rows."""

import hashlib
import math
import random

import numpy as np
import pytest

from attrition.llm.clusters import clustered_vectors, dots, nearest, pack, unpack

SCHEMA = "vec_id long, embedding array<float>, Planes string, cluster string"


@pytest.mark.parametrize("largest", [0, 1, 5, 130, (1 << 27) - 1])
def test_planes_give_exact_products(largest):
    rng = np.random.default_rng(largest)
    a = rng.integers(-largest - 1, largest, size=(50, 64), endpoint=True)
    b = rng.integers(-7, 7, size=(3, 64))
    assert (unpack(pack(a)) == a).all()
    assert (dots(pack(a), pack(b)[1]) == a @ b[1]).all()
    best, distance = nearest(pack(a), b)
    apart = ((a[:, None] - b[None]) ** 2).sum(axis=2)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def plain_clusters(rows):
    """The clusters of (id, integers) rows: 16 first centroids, three rounds, then a last look."""
    start = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:16]
    centroids = [list(v) for _, v in start]

    def look(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(3):
        found = [look(v)[1] for _, v in rows]
        for i in range(len(centroids)):
            members = [v for (_, v), f in zip(rows, found) if f == i]
            if members:
                centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    found = [(key, *look(v)) for key, v in rows]
    spread = {i: sum(d for _, d, j in found if j == i) for i in range(len(centroids))}
    return sorted((key, i, d, spread[i], sum(spread.values()),
                   hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest()) for key, d, i in found)


@pytest.mark.parametrize("size", [0, 5, 120])
def test_clusters_equal_plain_arithmetic(spark, tmp_path, size):
    draw = random.Random(size)
    good = [(i, [draw.choice([-0.5, 0.0, 0.25, draw.uniform(-1, 1)]) for _ in range(64)]) for i in range(size)]
    if size > 5:
        good += [(900, good[3][1]), (901, good[3][1]), (902, [0.0] * 64), (903, [100.0] + [0.0] * 63)]
    bad = [(1000, None), (1001, []), (1002, [0.5] * 63), (1003, [0.5] * 65), (1004, [None] + [0.5] * 63),
           (1005, [math.nan] + [0.5] * 63), (1006, [0.5] * 63 + [-math.inf])]
    table = spark.createDataFrame([(i, v, "x", None) for i, v in good + bad], SCHEMA)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    exact = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in good]
    assert sorted(map(tuple, clustered_vectors(spark, str(tmp_path)).collect())) == plain_clusters(exact)


def test_huge_components_stop_at_the_largest(spark, tmp_path):
    rows = [(1, [1e38] * 64, None, None), (2, [-1e38] * 64, None, None), (3, [0.0] * 64, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {r.distance for r in clustered_vectors(spark, str(tmp_path)).collect()} == {0}
