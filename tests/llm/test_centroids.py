import hashlib
import math

import numpy as np
import pytest

from hirescope.llm import centroids, jobs


def brute_force(rows, clusters, rounds, length, scale):
    """Plain k-means in Python integers, as (vec_id, cluster, distance), and the centroids."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    means = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means))

    for _ in range(rounds):
        groups = [[v for _, v in kept if nearest(v)[1] == c] for c in range(len(means))]
        means = [[sum(col) // len(g) for col in zip(*g)] if g else m for g, m in zip(groups, means)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), means


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_search_equals_full_comparison(spread):
    rng = np.random.default_rng(3)
    centres = (rng.normal(0, 1, (40, 12)) * 64).astype(np.int64)
    centres[7] = centres[3]  # a tie: the smaller number wins
    x = (centres[rng.integers(0, 40, 3000)] + rng.normal(0, 64 * spread, (3000, 12))).astype(np.int64)
    number, distance = centroids.CentroidSearch(centres).nearest(x)
    full = np.square(x[:, None] - centres[None]).sum(2)
    assert (number == full.argmin(1)).all() and (distance == full.min(1)).all()


def test_clusters_equal_plain_means(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(i % 5, 0.6, 64)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300, None), (301, []), (302, [1.0] * 63), (303, [None] + [1.0] * 63), (304, [math.nan] * 64),
             (305, [math.inf] + [0.0] * 63), (7, rows[7][1]), (306, [0.0] * 64)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, cluster int")
    frame.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.clustered_vectors(spark, str(tmp_path)).collect()
    expected, means = brute_force(rows, 16, 3, 64, 64)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == expected
    assert {r.inertia for r in got} == {sum(d for _, _, d in expected)}
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, means[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, -0.5]), (2, [4.0, 4.0])], "vec_id long, embedding array<double>")
    found, centres = centroids.cluster_vectors(frame, clusters=5, length=2, scale=2)
    assert sorted((r.vec_id, r.distance) for r in found.collect()) == [(1, 0), (2, 0)] and len(centres) == 2
    found, centres = centroids.cluster_vectors(frame.where("vec_id > 9"), clusters=5, length=2)
    assert found.collect() == [] and len(centres) == 0
