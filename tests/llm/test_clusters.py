"""Centroid clustering against a plain version with whole numbers of any size."""

import hashlib
import math

import numpy as np

from quarry.llm import clusters, queries


def plain(vectors, k=16, rounds=3):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [vectors[i] for i in order[:k]]
    assign = lambda: {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for i, v in vectors.items()}
    for _ in range(rounds):
        own = assign()
        for n in range(len(centres)):
            if members := [vectors[i] for i, (_, c) in own.items() if c == n]:
                centres[n] = [sum(x) // len(members) for x in zip(*members)]
    own = assign()
    inertia = [sum(d for d, c in own.values() if c == n) for n in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {(i, c, d, inertia[c], sum(inertia), digest[c]) for i, (d, c) in own.items()}


def test_clusters_equal_plain_version(spark, odd):
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-9, 9, 5).tolist() for i in range(400)} | {i: [3, 3, 3, 3, 3] for i in range(400, 700)}
    make = lambda rows: spark.createDataFrame([(i, v, "x") for i, v in rows], "id bigint, vector array<bigint>, cluster string").repartition(4)
    run = lambda rows: {tuple(r) for r in clusters.cluster_vectors(make(rows)).collect()}
    assert run([*vectors.items(), (None, [1] * 5), (900, None)]) == plain(vectors)
    few = dict(list(vectors.items())[:3])
    assert run(few.items()) == plain(few)
    assert run([(1, None)]) == set()

    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    usable = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in rows
              if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)}
    assert {tuple(r) for r in queries.vector_clusters(spark, odd).collect()} == plain(usable)


def test_pivots_spare_most_distances():
    rng = np.random.default_rng(6)
    centres = rng.integers(-500, 500, (16, 8))
    vectors = np.repeat(centres, 100, axis=0) + rng.integers(-9, 9, (1600, 8))
    pivots = centres[:8]
    cluster, distance, compared = clusters.nearest(vectors, clusters.distances(vectors, pivots), centres, pivots)
    exact = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < exact.size / 4
