"""Star schema: numbering, laws, integrity checks and cascades."""

from pyspark.sql import functions as F

from hirescope.operators import analysis as A
from hirescope.operators import cleaning as CL
from hirescope.operators import integrity as IN
from hirescope.operators import star as ST
from hirescope.plans import jobs
from hirescope.sources.tables import read_raw_postings

from .helpers import raw_frame, rows_of, sample_rows, same_rows


def test_sample_star(spark):
    clean = CL.clean_postings(raw_frame(spark, sample_rows()))
    star = ST.build_star(clean)
    assert star.platform.count() == 4
    assert star.skill.count() == 16
    assert star.posting_skill.count() == 21
    states = dict(star.location.select("location", "state").collect())
    assert states["Jefferson City, MO"] == "Missouri" and states["Anywhere"] is None
    cohort = A.cohort_from_star(star)
    assert rows_of(A.top_skills(cohort))[:2] == [("sql", 4), ("power_bi", 3)]
    assert rows_of(A.hiring_trend(cohort)) == [(2023, 8, 5, 96500.0)]
    assert rows_of(A.wfh_trend(cohort)) == [(2023, 8, 1, 4)]
    assert rows_of(A.salary_by_level(cohort)) == [("Senior", 84258.0)]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    names = spark.createDataFrame([(f"c{i:05d}",) for i in range(2000)] + [(None,)], "company_name string")
    a = ST.number_values(names.repartition(7), "company_name", "company_id", partitions=5)
    b = ST.number_values(names.repartition(1), "company_name", "company_id", partitions=3)
    ra, rb = sorted(rows_of(a), key=repr), sorted(rows_of(b), key=repr)
    assert ra == rb
    ids = dict((n, i) for i, n in ra)
    assert ids["c00000"] == 1 and ids["c01999"] == 2000 and ids[None] == 2001


def test_company_numbering_nulls_last(spark):
    raw = raw_frame(spark, [dict(r, company_name=n) for r, n in zip(sample_rows(), ["B", None, "A", "B", "a"])])
    dim = rows_of(ST.dim_company(CL.clean_postings(raw)))
    assert sorted(dim) == [(1, "A"), (2, "B"), (3, "a"), (4, None)]
    fact = ST.build_star(CL.clean_postings(raw)).job_postings
    assert fact.where(F.col("company_id").isNull()).count() == 1


def test_star_laws(spark, sf001):
    clean = jobs.clean(spark, sf001)
    star = ST.build_star(clean)
    assert star.job_postings.count() == clean.count()
    sizes = clean.select(F.sum(F.coalesce(F.size("skill_required"), F.lit(0)))).first()[0]
    sizes = clean.where(F.col("skill_required").isNotNull()).select(F.sum(F.size("skill_required"))).first()[0]
    assert star.posting_skill.count() == sizes
    pk = rows_of(IN.check_primary_keys(star))
    assert all(n == 0 and d == 0 for _, n, d in pk)
    assert all(n == 0 for _, n in rows_of(IN.check_foreign_keys(star)))


def test_star_and_clean_cohorts_agree(spark, sf001):
    clean = jobs.clean(spark, sf001)
    star = ST.build_star(clean)
    a, b = A.cohort_from_clean(clean), A.cohort_from_star(star)
    for name, fn in A.COHORT_ANALYSES.items():
        assert same_rows(rows_of(fn(a)), rows_of(fn(b)), 1e-12), name


def test_key_checks_find_injected_faults(spark):
    clean = CL.clean_postings(raw_frame(spark, sample_rows()))
    star = ST.build_star(clean)
    dup = star.job_postings.unionByName(star.job_postings.where(F.col("posting_id") == "1"))
    bad_bridge = star.posting_skill.unionByName(spark.createDataFrame([("1", 999)], "posting_id string, skill_id int"))
    faulty = ST.Star(dup, star.job, star.company, star.location, star.platform, star.skill, bad_bridge)
    pk = {t: (n, d) for t, n, d in rows_of(IN.check_primary_keys(faulty))}
    assert pk["job_postings"] == (0, 1)
    fk = dict(rows_of(IN.check_foreign_keys(faulty)))
    assert fk["bridge_skill"] == 1 and fk["fact_job"] == 0


def test_cascade_delete_company(spark):
    clean = CL.clean_postings(raw_frame(spark, sample_rows()))
    star = ST.build_star(clean)
    after = IN.cascade_delete(star, "company", F.col("company_name") == "Walmart")
    assert after.job_postings.count() == 4
    assert after.posting_skill.count() == 12
    assert after.skill.count() == star.skill.count()


def test_takedowns(spark, sf001):
    clean = jobs.clean(spark, sf001)
    take = spark.read.parquet(f"{sf001}/takedowns.parquet")
    kept = IN.apply_takedowns(clean, take)
    removed = clean.join(kept.select("posting_id"), "posting_id", "left_anti")
    assert kept.count() + removed.count() == clean.count()
    names = [r[0] for r in take.where(F.col("company_name").isNotNull()).select("company_name").collect()]
    ids = [r[0] for r in take.where(F.col("posting_id").isNotNull()).select("posting_id").collect()]
    assert kept.where(F.col("company_name").isin(names) | F.col("posting_id").isin(ids)).count() == 0
    log = IN.takedown_log(clean, take)
    assert log.count() == take.count()


def test_clean_quarantine(spark):
    rows = sample_rows()
    rows[0] = dict(rows[0], salary_standardized="n/a")
    rows[1] = dict(rows[1], work_from_home="maybe")
    rows[2] = dict(rows[2], salary=None)
    rows[3] = dict(rows[3], salary="")
    raw = raw_frame(spark, rows)
    clean = CL.clean_postings(raw)
    assert sorted(r[0] for r in clean.select("posting_id").collect()) == ["4", "5"]
    q = dict(rows_of(CL.quarantined_postings(raw).select("posting_id", "failing_columns")))
    assert q == {"1": "salary_standardized", "2": "work_from_home"}
    report = dict(rows_of(CL.clean_quality_report(raw)))
    assert report["missing_salary"] == 1 and report["bad_salary_standardized"] == 1


def test_profile_missing(spark, sf001):
    raw = read_raw_postings(spark, sf001)
    prof = {r[0]: r[1:] for r in rows_of(CL.profile_missing(raw))}
    assert len(prof) == 27
    assert prof["commute_time"] == (raw.count(), None, 0)
