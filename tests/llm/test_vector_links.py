from collections import Counter

import numpy as np

from hirescope.llm import vector_links as V


def usable(r):
    return r.label is not None and bool(r.embedding) and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)


def brute(rows, least=0.98):
    """vec_id, n_links, component_id by comparing all vectors of a label."""
    out = []
    by = {}
    for r in rows:
        if usable(r):
            by.setdefault((r.label, len(r.embedding)), []).append(r)
        else:
            out.append((r.vec_id, 0, r.vec_id))
    for own in by.values():
        x = np.array([r.embedding for r in own], dtype=np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= least
        np.fill_diagonal(near, True)
        least_id = np.array([r.vec_id for r in own])
        while True:
            new = np.array([least_id[n].min() for n in near])
            if (new == least_id).all():
                break
            least_id = new
        out += [(r.vec_id, int(n.sum()) - 1, int(c)) for r, n, c in zip(own, near, least_id)]
    return Counter(out)


def found(rows, **options):
    return Counter((r.vec_id, r.n_links, r.component_id) for r in V.link_vectors(rows, **options).collect())


def recall(got, expected):
    """Share of the true links that were found; there must be no others."""
    want = {i: n for i, n, _ in expected}
    assert sorted(i for i, _, _ in got.elements()) == sorted(i for i, _, _ in expected.elements())
    assert all(n <= want[i] for i, n, _ in got)
    total = sum(n for _, n, _ in expected.elements())
    return sum(n for _, n, _ in got.elements()) / total if total else 1.0


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, None, 1), (6, [0.0, 0.0], 1),
               (7, [nan, 1.0], 1), (8, [inf, 1.0], 1), (9, [None, 1.0], 1), (10, [1.0, 0.0], None), (11, [], 1), (12, [1.0], 1), (13, [1.0, 0.1], 1),
               (14, [1e200, 0.0], 2), (15, [-1.0, 0.0], 1)]
    rows = spark.createDataFrame([(*v, 1, 2) for v in vectors], "vec_id long, embedding array<double>, label int, id int, n int")
    got = found(rows)
    assert got == Counter([(1, 4, 1), (2, 4, 1), (3, 4, 1), (3, 4, 1), (13, 4, 1), (4, 1, 4), (14, 1, 4),
                           *((i, 0, i) for i in (5, 6, 7, 8, 9, 10, 11, 12, 15))])
    assert V.link_vectors(rows.where("vec_id < 0")).count() == 0


def test_graph_finds_close_copies():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(2500, 32))
    # Pairs of copies, and one group of 400 copies around one vector.
    x = np.vstack((base, base[:500] + 0.02 * rng.normal(size=(500, 32)), base[0] + 0.05 * rng.normal(size=(400, 32))))
    x = V._unit(x[rng.permutation(len(x))])
    graph = V.SmallWorldGraph(x.astype(np.float32))
    true = x @ x.T >= 0.98
    got = V.shard_links(graph, x, x)
    assert not (got & ~true).any() and got.sum() >= 0.97 * true.sum()
    assert graph.near(x[:500].astype(np.float32), 0.98, 64)[:, :].sum() >= 0.8 * true[:500].sum()


class ShortSighted(V.SmallWorldGraph):
    """Finds only the queries themselves and links of the large group until the beam is wide."""

    def near(self, queries, least, width):
        found = super().near(queries, least, len(self.unit))
        if width < 500:
            found &= np.eye(len(found), dtype=bool) | (found.sum(1) > 100)[:, None]
        return found


def test_missed_pairs_widen_the_beam():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(3000, 32))
    pairs = base[:40] + 0.02 * rng.normal(size=(40, 32))
    group = base[50] + 0.02 * rng.normal(size=(1500, 32))
    for parts in ((base, pairs), (base, pairs, group)):
        x = np.vstack(parts)
        x = V._unit(x[rng.permutation(len(x))])
        assert (V.shard_links(ShortSighted(x.astype(np.float32)), x, x) == (x @ x.T >= 0.98)).all()
