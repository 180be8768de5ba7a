"""The stored star follows deliveries and takedowns, and keeps its keys."""

import pytest

from hirescope.operators import cleaning as CL
from hirescope.operators import integrity as IN
from hirescope.operators import merge as MG
from hirescope.operators import star as ST
from hirescope.plans import jobs
from hirescope.plans import star_store as SS
from hirescope.schemas import RAW_COLUMNS
from hirescope.sources import delivered as DV
from hirescope.sources.tables import read_raw_postings, read_scrape_files, read_takedowns
from hirescope.sources.versions import VersionedTables

from .helpers import rows_of


def resolved(star):
    """The postings with the values behind their ids, as sorted rows."""
    skills = star.posting_skill.join(star.skill, "skill_id").selectExpr("posting_id", "skill_name")
    by_posting = skills.groupBy("posting_id").agg({"skill_name": "collect_list"}).toDF("posting_id", "names") \
        .selectExpr("posting_id", "array_sort(names) as names")
    rows = star.job_postings.join(star.job, "job_id", "left").join(star.company, "company_id", "left") \
        .join(star.location, "location_id", "left").join(star.platform, "platform_id", "left").join(by_posting, "posting_id", "left")
    return sorted(map(repr, rows_of(rows.drop("job_id", "company_id", "location_id", "platform_id"))))


def dimensions(star):
    return {name: {r[0]: r[1] for r in star.tables()[name].select(kind[0], kind[2]).collect()} for name, kind in SS.DIMENSIONS.items()}


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    """A star of the bulk scrape beside a posting table into which deliveries were merged."""
    root = str(tmp_path_factory.mktemp("star"))
    MG.write_posting_table(MG.as_posting_table(read_raw_postings(spark, sf001)), f"{root}/postings")
    SS.store_star(CL.clean_postings(MG.posting_table(spark, f"{root}/postings").select(*RAW_COLUMNS)), f"{root}/star", 1, rows_per_bucket=100)
    MG.merge_into_posting_table(DV.delivered_records(read_scrape_files(spark, sf001)), f"{root}/postings")
    return root


def test_refresh_equals_a_rebuild(spark, sf001, stored, monkeypatch):
    takedowns, star = read_takedowns(spark, sf001), f"{stored}/star"
    first = dimensions(SS.stored_star(spark, star))
    before = resolved(SS.stored_star(spark, star))

    def stop(self, upto=0):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "commit", stop)
        with pytest.raises(RuntimeError):
            SS.refresh_star(spark, star, f"{stored}/postings", takedowns)
    assert resolved(SS.stored_star(spark, star)) == before

    refreshed = SS.refresh_star(spark, star, f"{stored}/postings", takedowns)
    merged = CL.clean_postings(jobs.merged_postings(spark, sf001))
    rebuilt = IN.apply_takedowns_to_star(ST.build_star(merged), merged, takedowns)
    assert resolved(refreshed) == resolved(rebuilt) != before

    now = dimensions(refreshed)
    for name, ids in first.items():
        assert ids.items() <= now[name].items()
        added = [now[name][i] for i in sorted(now[name].keys() - ids.keys())]
        assert sorted(now[name]) == list(range(1, len(now[name]) + 1))
        assert [v for v in added if v is not None] == sorted(v for v in added if v is not None) and None not in added[:-1]
        assert set(now[name].values()) >= set(dimensions(rebuilt)[name].values())

    commits = VersionedTables(spark, star).commit_no
    assert resolved(SS.refresh_star(spark, star, f"{stored}/postings", takedowns)) == resolved(refreshed)
    assert VersionedTables(spark, star).commit_no == commits


def test_new_takedowns_reach_stored_postings(spark, sf001, stored):
    fact = SS.refresh_star(spark, f"{stored}/star", f"{stored}/postings", read_takedowns(spark, sf001)).job_postings
    gone = fact.where("company_id is not null").first()
    company = SS.stored_star(spark, f"{stored}/star").company.where(f"company_id = {gone.company_id}").first().company_name
    extra = spark.createDataFrame([(10**9, None, company, None, None)], read_takedowns(spark, sf001).schema)
    left = SS.refresh_star(spark, f"{stored}/star", f"{stored}/postings", read_takedowns(spark, sf001).union(extra))
    assert left.job_postings.where(f"company_id = {gone.company_id}").count() == 0
    assert left.posting_skill.join(left.job_postings, "posting_id", "left_anti").count() == 0


def test_job_lists_skills_of_each_posting(spark, sf001):
    rows = jobs.refresh_star_schema(spark, sf001)
    assert rows.columns[-1] == "skill_ids" and rows.schema["skill_ids"].dataType.simpleString() == "array<int>"
    assert all(r.skill_ids == sorted(r.skill_ids) for r in rows.collect())
