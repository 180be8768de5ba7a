"""Duplicates against brute force, sketches against exact answers, models against numpy."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hirescope.operators import approx as AP
from hirescope.operators import dedup as DD
from hirescope.operators import models as MD
from hirescope.plans import jobs
from hirescope.sources.tables import read_raw_postings

from .helpers import raw_frame, rows_of


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        parent[r["posting_id"]] = r["posting_id"]
    by_key = {}
    for r in rows:
        keys = [("j", r["job_id"])]
        if r["title"] is not None and r["company_name"] is not None and r["description"] is not None:
            keys.append(("c", r["title"], r["company_name"], r["description"]))
        for k in keys:
            if k in by_key:
                a, b = find(by_key[k]), find(r["posting_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = r["posting_id"]
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    out = {}
    for members in groups.values():
        g = min(members)
        for m in members:
            out[m] = (g, len(members))
    return out


def test_cross_board_duplicates_brute_force(spark, sf001):
    raw = read_raw_postings(spark, sf001)
    expected = _union_find(raw.select("posting_id", "job_id", "title", "company_name", "description").collect())
    got = {p: (g, n) for p, g, n in rows_of(DD.cross_board_duplicates(raw))}
    assert got == expected


def test_chain_links_transitively(spark):
    # Made-up rows: 1-2 share a job key, 2-3 share content, 3-4 share a job key.
    rows = [dict(posting_id="1", job_id="a", title="t", company_name="c", description="x"),
            dict(posting_id="2", job_id="a", title="t", company_name="c", description="y"),
            dict(posting_id="3", job_id="b", title="t", company_name="c", description="y"),
            dict(posting_id="4", job_id="b", title=None, company_name="c", description="y"),
            dict(posting_id="5", job_id="z", title="t", company_name="c", description="q")]
    got = dict((p, (g, n)) for p, g, n in rows_of(DD.cross_board_duplicates(raw_frame(spark, rows))))
    assert got == {"1": ("1", 4), "2": ("1", 4), "3": ("1", 4), "4": ("1", 4), "5": ("5", 1)}


def test_long_chain_closes(spark):
    # Made-up rows: a chain of 40 postings where neighbours alternately share a
    # job key and content; the smallest id sits at the far end.
    rows = []
    for i in range(40):
        pid = f"p{39 - i:02d}"
        rows.append(dict(posting_id=pid, job_id=f"j{(i + 1) // 2}", title="t", company_name="c",
                         description=f"d{i // 2}"))
    got = dict((p, (g, n)) for p, g, n in rows_of(DD.cross_board_duplicates(raw_frame(spark, rows))))
    assert got == {r["posting_id"]: ("p00", 40) for r in rows}
    assert got == {p: v for p, v in _union_find(rows).items()}


def test_latest_job_versions(spark, sf001):
    raw = read_raw_postings(spark, sf001)
    pdf = raw.select("job_id", "posting_id", "via", "date_time").toPandas()
    pdf["ts"] = pd.to_datetime(pdf["date_time"], format="mixed", errors="coerce")
    got = {r[0]: r for r in rows_of(DD.latest_job_versions(raw))}
    for job, g in pdf.groupby("job_id"):
        ok = g.dropna(subset=["ts"]).sort_values(["ts", "posting_id"])
        row = got[job]
        assert row[1] == (ok["posting_id"].iloc[-1] if len(ok) else None)
        assert row[2] == len(g) and row[5] == ok["via"].dropna().nunique()


def test_approx_quantiles_rank_error(spark, sf001):
    cohort = jobs.cohort(spark, sf001)
    approx = {(y, m): r for y, m, *r in rows_of(AP.approx_salary_quantiles(cohort))}
    pdf = cohort.postings.select("year", "month", F.col("salary_standardized").cast("double").alias("s")) \
        .where("s IS NOT NULL").toPandas()
    for (y, m), g in pdf.groupby(["year", "month"]):
        vals = np.sort(g["s"].to_numpy())
        n, q1, med, q3 = approx[(y, m)]
        assert n == len(vals)
        for p, q in ((0.25, q1), (0.5, med), (0.75, q3)):
            lo = np.searchsorted(vals, q, side="left")
            hi = np.searchsorted(vals, q, side="right")
            target = p * (n - 1)
            assert lo - 1 - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_and_top_skills(spark, sf001):
    clean = jobs.clean(spark, sf001)
    exact = {(y, m): c for y, m, c in rows_of(clean.groupBy(F.year("date_time"), F.month("date_time"))
                                              .agg(F.count_distinct("company_name")))}
    for y, m, _, est in rows_of(AP.approx_distinct_companies(clean)):
        assert abs(est - exact[(y, m)]) <= 0.05 * exact[(y, m)]
    counts = dict(rows_of(clean.select(F.explode("skill_required").alias("s")).groupBy("s").count()))
    total = sum(counts.values())
    got = dict(rows_of(AP.approx_top_skills(clean)))
    for s, c in counts.items():
        if c >= 0.01 * total:
            assert s in got and abs(got[s] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert s not in got


def test_regression_matches_numpy(spark, sf001):
    clean = jobs.clean(spark, sf001)
    from hirescope.operators import analysis as A
    cohort = A.data_analyst_cohort(clean)
    coef = {f: c for f, c, _ in rows_of(MD.salary_regression(cohort))}
    top = [r[0] for r in rows_of(A.top_skills(A.cohort_from_clean(clean)))]
    pdf = cohort.where("salary_standardized IS NOT NULL").select(
        "job_level", "location", "skill_required", F.col("salary_standardized").cast("double").alias("y")).toPandas()
    levels = sorted(pdf["job_level"].dropna().unique())
    names = ["intercept"] + [f"level:{lvl}" for lvl in levels] + ["remote"] + [f"skill:{s}" for s in top]
    x = np.zeros((len(pdf), len(names)))
    for i, r in enumerate(pdf.itertuples()):
        x[i, 0] = 1
        if r.job_level is not None:
            x[i, names.index(f"level:{r.job_level}")] = 1
        x[i, names.index("remote")] = 1 if r.location == "Anywhere" else 0
        for s in set(r.skill_required if r.skill_required is not None else []):
            if f"skill:{s}" in names:
                x[i, names.index(f"skill:{s}")] = 1
    beta = np.linalg.lstsq(x, pdf["y"].to_numpy(), rcond=None)[0]
    pred_np = x @ beta
    b = np.array([coef.get(n, 0.0) for n in names])
    assert np.allclose(x @ b, pred_np, rtol=1e-6, atol=1e-3)


def test_prediction_covers_unsalaried(spark, sf001):
    pred = jobs.salary_prediction(spark, sf001)
    assert pred.where(F.col("predicted_salary").isNull()).count() == 0
    assert pred.select("posting_id").distinct().count() == pred.count()


def test_prediction_held_out_accuracy(spark, sf001):
    # A fixed fifth of the salaried postings is held out: its salaries are hidden
    # from the fit and compared with the predictions.
    from hirescope.operators import cleaning as CL
    typed = CL.typed_postings(read_raw_postings(spark, sf001), salaried_only=False).where(F.size("errors") == 0)
    salaried = typed.where(F.col("salary_standardized").isNotNull())
    held = F.pmod(F.xxhash64("posting_id"), F.lit(5)) == 0
    truth = salaried.where(held).select("posting_id", "job_main",
                                        F.col("salary_standardized").cast("double").alias("y"))
    hidden = salaried.withColumn("salary_standardized",
                                 F.when(held, F.lit(None)).otherwise(F.col("salary_standardized")))
    pred = MD.salary_prediction(hidden)
    means = salaried.where(~held).groupBy("job_main").agg(
        F.avg(F.col("salary_standardized").cast("double")).alias("m"))
    joined = truth.join(pred, ["posting_id", "job_main"]).join(means, "job_main")
    n, model, baseline = joined.agg(
        F.count(F.lit(1)), F.sqrt(F.avg((F.col("y") - F.col("predicted_salary")) ** 2)),
        F.sqrt(F.avg((F.col("y") - F.col("m")) ** 2))).first()
    assert n == truth.join(means, "job_main").count() > 0
    # The penalised model must not fall far behind the family mean on unseen rows.
    assert model <= 1.05 * baseline
    unpenalised = MD.salary_prediction(hidden, ridge=0.0)
    n0, model0 = truth.join(unpenalised, ["posting_id", "job_main"]).agg(
        F.count(F.lit(1)), F.sqrt(F.avg((F.col("y") - F.col("predicted_salary")) ** 2))).first()
    assert n0 == n and model <= model0
