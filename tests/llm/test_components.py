import random

from hirescope.llm.components import components


def test_groups_equal_a_plain_search(spark):
    rng = random.Random(2)
    links = [(i, i // 2 + 1000) for i in range(60)] + [(i, (i + 1) // 2 + 2000) for i in range(60)]  # a long chain
    links += [(rng.randrange(100, 200), rng.randrange(3000, 3060)) for _ in range(110)]
    links += [(i, 5000) for i in range(300, 500)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, key in links:
        a, b = sorted((root(("id", i)), root(("key", key))))
        parent[b] = a
    got = {r.id: r.label for r in components(spark.createDataFrame(links, "id long, key long")).collect()}
    groups = {}
    for i in got:
        groups.setdefault(root(("id", i)), set()).add(i)
    assert set(got) == {i for i, _ in links}
    assert all(got[i] == min(members) for members in groups.values() for i in members)
    assert components(spark.createDataFrame([], "id long, key long")).count() == 0
