"""Streams give the batch answers and survive restarts without doubling."""

from hirescope.operators import analysis as A
from hirescope.plans import jobs
from hirescope.sources.tables import read_raw_postings
from hirescope.streaming import jobs as SJ

from .helpers import rows_of


def _split(spark, df, folder, parts):
    pieces = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, p in enumerate(pieces):
        path = f"{folder}/part{i}.parquet"
        p.write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def test_monthly_counts_restart(spark, sf001, scratch):
    raw = read_raw_postings(spark, sf001)
    landing = f"{scratch}/arriving"
    pieces = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    pieces[0].write.parquet(f"{landing}/a")
    pieces[1].write.parquet(f"{landing}/b")
    source = f"{landing}/*"
    SJ.stream_monthly_postings(spark, source, f"{scratch}/result", f"{scratch}/ck", max_files=1)
    pieces[2].write.parquet(f"{landing}/c")
    out = SJ.stream_monthly_postings(spark, source, f"{scratch}/result", f"{scratch}/ck", max_files=1)
    trend = A.hiring_trend(jobs.cohort(spark, sf001)).join(A.wfh_trend(jobs.cohort(spark, sf001)), ["year", "month"])
    expected = sorted(rows_of(trend.select("year", "month", "posting_count", "wfh", "non_wfh")))
    assert sorted(rows_of(out.select("year", "month", "posting_count", "wfh", "non_wfh"))) == expected


def test_skill_counts_stream(spark, sf001, scratch):
    out = SJ.stream_skill_counts(spark, f"{sf001}/raw_postings*.parquet", f"{scratch}/r", f"{scratch}/ck")
    full = A.skill_counts(jobs.cohort(spark, sf001).mentions)
    assert sorted(rows_of(out)) == sorted(rows_of(full))


def test_ingest_stream_restart(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/scrape_files.parquet")
    landing = f"{scratch}/arriving"
    first, rest = files.orderBy("delivered_at").limit(1), files.orderBy("delivered_at").offset(1)
    first.write.parquet(f"{landing}/a")
    SJ.stream_ingest_files(spark, f"{landing}/*", f"{scratch}/land", f"{scratch}/ck", max_files=1)
    rest.write.parquet(f"{landing}/b")
    out = SJ.stream_ingest_files(spark, f"{landing}/*", f"{scratch}/land", f"{scratch}/ck", max_files=1)
    out2 = SJ.stream_ingest_files(spark, f"{landing}/*", f"{scratch}/land", f"{scratch}/ck", max_files=1)
    batch = jobs.ingest_scrape_files(spark, sf001)
    assert sorted(rows_of(out), key=repr) == sorted(rows_of(batch), key=repr)
    assert out2.count() == batch.count()


def test_merge_stream_equals_batch(spark, sf001, scratch):
    raw = read_raw_postings(spark, sf001)
    out = SJ.stream_merge_deliveries(spark, raw, f"{sf001}/scrape_files*.parquet", f"{scratch}/t", f"{scratch}/ck")
    cols = ["posting_id", "date_time", "salary", "salary_standardized", "company_name", "title", "source_file"]
    batch = jobs.merge_scrape_deliveries(spark, sf001).select(*cols)
    assert sorted(rows_of(out.select(*cols)), key=repr) == sorted(rows_of(batch), key=repr)
