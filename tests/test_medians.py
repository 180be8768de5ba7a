import math
from collections import defaultdict
from statistics import median

import numpy as np
from hirescope.functions.medians import exact_medians, medians_and_sizes


def test_medians_equal_brute_force(spark):
    # Made-up groups: a large one, a null key, negative values, ties, single values and groups of nulls alone.
    rng = np.random.default_rng(3)
    rows = [("large", float(v)) for v in rng.integers(-50_000, 200_000, 4001) / 4]
    rows += [(None, float(v)) for v in rng.normal(0, 2, 30)] + [("ties", 5.0)] * 7 + [("ties", 6.0)] * 7
    rows += [("one", -3.5), ("nulls", None), ("nulls", None), ("mixed", None), ("mixed", 0.0), ("mixed", 1e9)]
    values, sizes = defaultdict(list), defaultdict(int)
    for key, value in rows:
        sizes[key] += 1
        values[key] += [] if value is None else [value]
    counts = spark.createDataFrame([(k, v, 1) for k, v in rows], "k string, _v double, _n long")
    got = {r.k: r for r in medians_and_sizes(counts, ["k"]).collect()}
    assert {k: r["size"] for k, r in got.items()} == dict(sizes)
    for key, own in values.items():
        assert got[key].median is None if not own else math.isclose(got[key].median, median(own))
    assert {r.k for r in exact_medians(counts, ["k"]).collect()} == {k for k, own in values.items() if own}
    assert medians_and_sizes(counts.limit(0), ["k"]).count() == 0
