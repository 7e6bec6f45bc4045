"""Clusters and hard negatives against plain loops; the odd vectors are made up for the test."""

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow.llm import hard_negatives as mining
from depotflow.llm.centroid_clusters import clustered

ODD = [None, [], [0.5] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1e30] * 8]


def vectors(n=700, groups=6):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(groups, 8))
    made = (base[draw.integers(0, groups, n)] + draw.normal(size=(n, 8)) * 0.4).astype(np.float32).tolist()
    return [*made, *ODD, *made[:5], [0.0] * 8, *[made[7]] * 60]


def usable(v, width):
    return v is not None and len(v) == width and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v)


def whole(rows, width):
    """Exact Python integers, so that nothing can overflow or be rounded."""
    return {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows.items() if usable(v, width)}


def plain_kmeans(points, k, rounds, seed):
    def nearest(p):
        far = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids]
        return far.index(min(far)), min(far)

    first = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in first]
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for p in points.values():
            members[nearest(p)[0]].append(p)
        centroids = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centroids)]
    return {i: nearest(p) for i, p in points.items()}, centroids


@pytest.mark.parametrize("k, rounds", [(12, 5), (1, 2), (5000, 1)])
def test_clusters_equal_plain_kmeans(spark, k, rounds):
    rows = dict(enumerate(vectors(300)))
    docs = spark.createDataFrame([(i, v, "x") for i, v in rows.items()], "vec_id long, embedding array<float>, cluster string")
    found, centroids = clustered(docs, k=k, width=8, rounds=rounds, seed=2)
    expected, expected_centroids = plain_kmeans(whole(rows, 8), k, rounds, 2)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert centroids.tolist() == expected_centroids


def test_given_embeddings_in_clusters(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "embeddings.parquet"))
    rows = {r.vec_id: r.embedding for r in table.collect()}
    found, _ = clustered(table, k=40, width=64, seed=2)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == plain_kmeans(whole(rows, 64), 40, 5, 2)[0]


def plain_negatives(points, labels, anchors):
    out = set()
    for a in anchors:
        scores = sorted((-sum(x * y for x, y in zip(points[a], p)), i) for i, p in points.items())
        for minus_p, p in [(s, i) for s, i in scores if labels[i] == labels[a] and i != a][:5]:
            fitting = [(s, i) for s, i in scores if labels[i] != labels[a] and 50 * -minus_p <= 100 * -s <= 95 * -minus_p]
            out |= {(a, p, rank, i, -minus_p, -s) for rank, (s, i) in enumerate(fitting[:3], 1)}
    return out


@pytest.mark.parametrize("blocks", ["many", "one"])
def test_negatives_equal_a_plain_search(spark, monkeypatch, blocks):
    if blocks == "many":
        monkeypatch.setattr(mining, "ANCHORS", 40)
        monkeypatch.setattr(mining, "_CHUNK", 16)
    rows = dict(enumerate(vectors()))
    labels = {i: None if i % 31 == 5 else i % 3 for i in rows}
    docs = spark.createDataFrame([(i, v, labels[i], 0) for i, v in rows.items()],
                                 "vec_id long, embedding array<float>, label int, id int")
    points = {i: p for i, p in whole(rows, 8).items() if labels[i] is not None}
    got = mining.hard_negatives(docs, F.col("id") % 5 == 0, width=8).collect()
    expected = plain_negatives(points, labels, [i for i in points if i % 5 == 0])
    assert len(got) == len(expected) > 1000 and {tuple(r) for r in got} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert clustered(none, k=3, width=8)[0].count() == 0
    assert mining.hard_negatives(none, F.col("id") % 5 == 0, width=8).count() == 0
