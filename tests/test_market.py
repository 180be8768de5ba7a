"""Exact medians, skill sets, subtotals and published versions."""

import random
from collections import Counter
from itertools import combinations
from math import isclose, prod
from statistics import median

import pytest

from hirescope.functions.medians import exact_medians
from hirescope.operators import market as MK
from hirescope.plans import jobs
from hirescope.plans import publish as PB
from hirescope.sources.versions import VersionedTables


def test_medians_equal_sorted_lists(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(30), rng.choice([None, rng.uniform(-5, 1e6), float(rng.randrange(5))])) for _ in range(3000)]
    rows += [("one", 1, 7.5), ("none", 1, None), ("a", 99, -0.0), ("a", 99, 3.0)]
    counts = spark.createDataFrame(rows, "k string, g int, _v double").groupBy("k", "g", "_v").count().withColumnRenamed("count", "_n")
    groups = {}
    for k, g, v in rows:
        if v is not None:
            groups.setdefault((k, g), []).append(v)
    got = {(r.k, r.g): r["median"] for r in exact_medians(counts, ["k", "g"]).collect()}
    assert got.keys() == groups.keys() and all(isclose(got[k], median(v), rel_tol=1e-15) for k, v in groups.items())


def brute_bundles(cohort):
    baskets = [(frozenset(r.skill_required or []), r.salary_standardized) for r in cohort.collect()]
    counts = Counter(c for has, _ in baskets for n in range(1, len(has) + 1) for c in combinations(sorted(has), n))
    out = {}
    for skills, n in counts.items():
        if len(skills) > 1 and n >= 5 and 100 * n >= 2 * len(baskets):
            pay = [float(s) for has, s in baskets if s is not None and has.issuperset(skills)]
            support = n / len(baskets)
            out[skills] = (n, support, support / prod(counts[s,] / len(baskets) for s in skills), median(pay) if pay else None)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_skill_bundles_equal_all_combinations(spark, data_root, folder):
    expected = brute_bundles(jobs.data_analyst_cohort(spark, f"{data_root}/{folder}"))
    got = {tuple(r.skills): tuple(r)[1:] for r in jobs.skill_bundles(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == expected.keys() and len(got) > 1
    for skills, values in expected.items():
        assert all(a == b or isclose(a, b, rel_tol=1e-9) for a, b in zip(got[skills], values))


def test_no_postings(spark, sf001):
    none = jobs.clean(spark, sf001).where("posting_id = 'none'")
    assert MK.skill_bundles(none).collect() == [] == MK.compare_job_families(none).collect()
    assert [tuple(r) for r in MK.market_cube(none).collect()] == [("", None, None, None, None, 0, 0, None, None)]


def test_published_versions(spark, sf001, scratch, monkeypatch):
    clean = jobs.clean(spark, sf001)
    assert PB.publish_version(clean, scratch) == 1
    old = PB.read_version(spark, scratch)
    assert PB.publish_version(clean.where("posting_id < '5'"), scratch) == 2
    rows = lambda tables: {name: tables[name].count() for name in ("salary_by_company", "onsite_salaries")}
    first, second = rows(PB.read_version(spark, scratch, 1)), rows(PB.read_version(spark, scratch))
    assert len(old) == 27 and rows(old) == first != second

    def stop(self, upto=0):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "commit", stop)
        with pytest.raises(RuntimeError):
            PB.publish_version(clean, scratch)
    assert rows(PB.read_version(spark, scratch)) == second
    report = PB.version_report(spark, scratch).collect()
    assert len(report) == 54 and {r.version for r in report if r.is_current} == {2}
    with pytest.raises(KeyError):
        PB.read_version(spark, scratch, 3)
