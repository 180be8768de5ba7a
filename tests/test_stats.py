"""Statistics: published test values, moment formulas and histogram laws."""

import pytest
from pyspark.sql import functions as F

from hirescope.functions import distributions as D
from hirescope.operators import analysis as A
from hirescope.operators import summaries as S
from hirescope.plans import jobs

from .helpers import rows_of


def test_published_f_and_t_values():
    f = 1709470579.98 / 920099094.10
    assert f == pytest.approx(1.857920077, abs=1e-9)
    assert 1 - D.f_cdf(f, 2912, 2010) < 1e-12
    assert D.f_quantile(0.95, 2912, 2010) == pytest.approx(1.07005651, abs=1e-8)
    a, b = 1709470579.98 / 2913, 920099094.10 / 2011
    t = (89187.17249 - 86167.47169) / (a + b) ** 0.5
    df = (a + b) ** 2 / (a * a / 2912 + b * b / 2010)
    assert t == pytest.approx(2.95485156, abs=1e-8) and round(df) == 4904
    assert D.t_upper_tail(t, 4904) == pytest.approx(0.001571538, abs=1e-9)
    assert D.t_quantile(0.95, 4904) == pytest.approx(1.645164406, abs=1e-8)
    assert D.t_quantile(0.975, 4904) == pytest.approx(1.960447844, abs=1e-8)


def _cohort_of(spark, values, remote_flags):
    rows = [(str(i), "t", "c", "Anywhere" if r else "Austin,TX", "Texas" if not r else None, "p", False,
             None, v, None, 2023, 8, r) for i, (v, r) in enumerate(zip(values, remote_flags))]
    schema = ("posting_id string, title string, company_name string, location string, state string, "
              "platform string, work_from_home boolean, date_time timestamp_ntz, "
              "salary_standardized decimal(18,4), job_level string, year int, month int, remote boolean")
    from decimal import Decimal
    rows = [r[:8] + (Decimal(str(r[8])) if r[8] is not None else None,) + r[9:] for r in rows]
    postings = spark.createDataFrame(rows, schema)
    mentions = postings.select("posting_id", "salary_standardized", "job_level", "year", "month",
                               F.lit("sql").alias("skill_name"))
    return A.Cohort(postings, mentions)


def test_moments_example(spark):
    cohort = _cohort_of(spark, [1, 2, 3, 4, 10], [True] * 5)
    m = {r[0]: r for r in rows_of(S.salary_moments(cohort))}
    _, n, mean, var, skew, kurt = m["remote"]
    assert n == 5 and mean == pytest.approx(4.0) and var == pytest.approx(12.5)
    assert skew == pytest.approx(1.697056, abs=1e-6) and kurt == pytest.approx(3.152, abs=1e-9)
    assert m["onsite"][1] == 0 and m["onsite"][2] is None


def test_histogram_laws(spark):
    vals = [1, 2, 3, 4, 10, 10, 5.5]
    cohort = _cohort_of(spark, vals, [True] * len(vals))
    h = [r for r in rows_of(S.salary_histogram(cohort)) if r[0] == "remote"]
    assert len(h) == 7 and sum(r[4] for r in h) == len(vals)
    assert dict((r[1], r[4]) for r in h)[7] == 2
    flat = _cohort_of(spark, [5, 5, 5], [True] * 3)
    h = [r for r in rows_of(S.salary_histogram(flat)) if r[0] == "remote"]
    assert dict((r[1], r[4]) for r in h)[1] == 3


def test_gap_tests_rows(spark, sf001):
    cohort = jobs.cohort(spark, sf001)
    out = {(r[0], r[1]): r for r in rows_of(S.remote_pay_gap_tests(cohort))}
    assert set(out) == {("f", 1), ("t", 1), ("t", 2)}
    f = rows_of(S.variance_f_test(cohort))[0]
    assert out[("t", 2)][5] == pytest.approx(2 * out[("t", 1)][5])
    assert out[("f", 1)][3] >= 1 and f[1] >= 1


def test_shares_sum_to_one(spark, sf001):
    cohort = jobs.cohort(spark, sf001)
    assert sum(r[2] for r in rows_of(S.level_shares(cohort))) == pytest.approx(1.0)
    mix = rows_of(S.company_platform_mix(cohort))
    per = {}
    for c, _, _, s in mix:
        per[c] = per.get(c, 0) + s
    assert all(v == pytest.approx(1.0) for v in per.values())


def test_remote_and_onsite_cover_cohort(spark, sf001):
    cohort = jobs.cohort(spark, sf001)
    r, o = A.remote_salaries(cohort), A.onsite_salaries(cohort)
    assert r.count() + o.count() == cohort.postings.count()
    assert r.join(o, "posting_id").count() == 0


def test_normal_points(spark, sf001):
    pts = rows_of(S.normal_probability_points(jobs.cohort(spark, sf001)))
    assert len(pts) == 198
    remote = sorted((p, z, s) for smp, p, z, s in pts if smp == "remote")
    assert remote[49][1] == pytest.approx(0.0, abs=1e-12)
    assert all(a[2] <= b[2] for a, b in zip(remote, remote[1:]))
