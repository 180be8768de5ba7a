"""Made-up rows at the edges of what scrapers deliver: huge fields, stray characters, unreadable times."""

import datetime as dt
import math

from pyspark.sql import functions as F

from hirescope.functions import columns as C
from hirescope.functions import distributions as D
from hirescope.operators import cleaning, dedup, integrity, merge, models
from hirescope.schemas import RAW_COLUMNS, SCRAPE_FILE_SCHEMA
from hirescope.sources import delivered

from .helpers import raw_frame

HEADER = ",".join(RAW_COLUMNS)


def line(posting_id, title=""):
    return ",".join({"posting_id": posting_id, "title": title}.get(c, "") for c in RAW_COLUMNS)


def test_bad_records_are_held_back_alone(spark):
    text = "\n".join([HEADER, line("1"), line("2", "x" * 1_000_000), line("3", "a\rb"), line("4"), "5,short", line("6")]) + "\n"
    nameless = "\n".join([HEADER.replace("title", ""), line("7")]) + "\n"
    files = spark.createDataFrame([("a.csv", dt.datetime(2024, 1, 1), text), ("b.csv", dt.datetime(2024, 1, 1), nameless)], SCRAPE_FILE_SCHEMA)
    good = {r.posting_id: r.title for r in delivered.ingest_scrape_files(files).collect()}
    assert set(good) == {"1", "2", "4", "6"} and len(good["2"]) == 1_000_000
    bad = sorted((r.file_name, r.record_text) for r in delivered.malformed_records(files).collect())
    assert bad == [("a.csv", line("3", "a\rb") + "\n"), ("a.csv", "5,short\n"), ("b.csv", line("7") + "\n")]


def test_text_patterns_cover_the_whole_value(spark):
    long = "[" + ", ".join(f"'s{i}'" for i in range(100_000)) + "]"
    rows = spark.createDataFrame([(1, long), (2, "['sql']\n"), (3, "['sql', \"r\"]")], "i int, t string")
    got = {r.i: r.n for r in rows.select("i", F.size(C.parse_token_list(F.col("t"))).alias("n")).collect()}
    assert got[1] == 100_000 and got[2] in (None, -1) and got[3] == 2
    times = ["2024-01-02 03:04:05.123456789123", "2024-01-02 03:04:05\n", "2024-01-02 03:04:05"]
    numbers = ["85000\n", " 85000 ", "8.5e4"]
    rows = spark.createDataFrame(list(zip(times, numbers)), "t string, n string")
    got = rows.select(C.parse_scrape_time(F.col("t")), C.parse_salary(F.col("n"))).collect()
    assert [r[0] for r in got] == [dt.datetime(2024, 1, 2, 3, 4, 5, 123456), None, dt.datetime(2024, 1, 2, 3, 4, 5)]
    assert [r[1] is None for r in got] == [True, False, False]


def test_unreadable_times_count_as_seen_only(spark):
    raw = raw_frame(spark, [dict(job_id="j", posting_id="1", via="a", date_time="2024-01-02 03:04:05"),
                            dict(job_id="j", posting_id="2", via="b", date_time="yesterday")])
    row = dedup.latest_job_versions(raw).first()
    assert (row.posting_id, row.times_seen, row.boards) == ("1", 2, 1)
    assert [r.posting_id for r in merge.as_posting_table(raw).collect()] == ["1"]


def test_takedown_log_has_one_row_per_request(spark):
    clean = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "b")], "posting_id string, company_name string")
    now = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame([(1, "1", "a", now, None), (2, "3", "a", now, None), (3, "9", None, now, None), (4, None, "b", now, None)],
                                     "takedown_id long, posting_id string, company_name string, requested_at timestamp_ntz, reason string")
    got = sorted((r.takedown_id, r.postings_removed) for r in integrity.takedown_log(clean, requests).collect())
    assert got == [(1, 2), (2, 3), (3, 0), (4, 1)]


def test_small_tail_of_f():
    # For two and two degrees of freedom the upper tail is 1 / (1 + f).
    assert math.isclose(D.f_upper_tail(1e30, 2, 2), 1e-30, rel_tol=1e-9)
    assert math.isclose(D.f_upper_tail(1.7, 5, 9), 1 - D.f_cdf(1.7, 5, 9), rel_tol=1e-9)


def test_regression_lists_features_that_no_salary_shows(spark):
    rows = spark.createDataFrame([("1", "Senior", "X, TX", ["sql"], 100), ("2", None, "X, TX", ["sql"], 100), ("3", None, "X, TX", ["r"], None)],
                                 "posting_id string, job_level string, location string, skill_required array<string>, salary_standardized int")
    got = {r.feature: (round(r.coefficient, 6), r.n) for r in models.salary_regression(rows).collect()}
    assert set(got) == {"intercept", "level:Senior", "remote", "skill:sql", "skill:r"}
    assert got["remote"] == (0, 2) and got["skill:r"] == (0, 2)
    equal = spark.createDataFrame([(["intercept"], 5.0), (["intercept"], 5.0)], "features array<string>, y double")
    fit = models.fit_quality(equal, models.fit_linear_model(equal)).first()
    assert fit.r2 is None and abs(fit.rmse) < 1e-9


def test_features_need_no_shuffle_of_postings(spark):
    rows = spark.createDataFrame([("1", None, "Anywhere", ["sql", "r", None, "sql"], 1), ("2", "Senior", None, None, 2)],
                                 "posting_id string, job_level string, location string, skill_required array<string>, salary_standardized int")
    top = spark.createDataFrame([("sql",)], "skill_name string")
    found = models.posting_features(rows, top)
    assert [r.features for r in found.orderBy("posting_id").collect()] == [["intercept", "remote", "skill:sql"], ["intercept", "level:Senior"]]
    pairs = models.normal_equations(models.with_target(found))
    assert "hashpartitioning(posting_id" not in pairs._jdf.queryExecution().toString()


def test_profile_tells_long_equal_starts_apart(spark):
    start = "x" * 100
    rows = spark.createDataFrame([(start + "b", None), (start + "a", None), (start + "b", None), (start + "a", None), ("", None), (None, None)],
                                 "text string, empty string")
    got = {r.column_name: tuple(r)[1:] for r in cleaning.profile_missing(rows, ["text", "empty"]).collect()}
    assert got == {"text": (1, start + "a", 2), "empty": (6, None, 0)}
    assert {tuple(r)[1:] for r in cleaning.profile_missing(rows.limit(0), ["text"]).collect()} == {(0, None, 0)}
