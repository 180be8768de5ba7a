"""Delivered CSV files and the newest-scrape merge."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope.operators import merge as M
from hirescope.plans import jobs
from hirescope.schemas import RAW_COLUMNS, SCRAPE_FILE_SCHEMA
from hirescope.sources import delivered as DV
from hirescope.sources.tables import read_raw_postings, read_scrape_files

from .helpers import raw_frame, rows_of, same_rows

HEADER = ",".join(RAW_COLUMNS)


def _record(**values):
    fields = []
    for c in RAW_COLUMNS:
        v = values.get(c)
        fields.append("" if v is None else v)
    return ",".join(fields)


def _files(spark, items):
    return spark.createDataFrame(items, SCRAPE_FILE_SCHEMA)


def test_csv_rules(spark):
    # A made-up delivery exercising quoting rules.
    good = _record(posting_id="7", title='"Data ""Lead"" Analyst"', description='"line one\r\nline, two"',
                   salary='""', date_time="2024-01-02 03:04:05")
    short = "8,only,three"
    content = HEADER + "\n" + good + "\n" + short + "\n"
    files = _files(spark, [("f1.csv", dt.datetime(2024, 1, 3), content)])
    rec = DV.ingest_scrape_files(files).collect()
    assert len(rec) == 1
    r = rec[0]
    assert r["title"] == 'Data "Lead" Analyst'
    assert r["description"] == "line one\r\nline, two"
    assert r["salary"] == "" and r["company_name"] is None
    bad = DV.malformed_records(files).collect()
    assert len(bad) == 1 and bad[0]["field_count"] == 3 and bad[0]["record_text"] == short + "\n"


def test_files_reach_python_in_short_pieces(spark, monkeypatch):
    # Made-up files: long and short lines, line breaks in quotes, a repeated file, one without records, one without text.
    texts = ["é😀" * 5000, '"a\r\n\n\n' + "b" * 4095 + "\n" + "c" * 4096 + '\n"', "d" * 9000]
    lines = [_record(posting_id=str(i), description=text) for i, text in enumerate(texts)]
    content = "\n".join([HEADER, *lines, "short", lines[0]])
    at = dt.datetime(2024, 1, 3)
    files = _files(spark, [("f", at, content), ("f", at, content), ("g", at, HEADER), ("h", at, ""), ("i", None, None), (None, None, content + "\n")]).coalesce(1)
    given, real = [], type(files).mapInPandas
    monkeypatch.setattr(type(files), "mapInPandas", lambda self, *args, **options: given.append(self) or real(self, *args, **options))
    parsed = DV.parse_delivered_files(files)
    strings = [name for name, kind in given[0].dtypes if kind == "string"]
    assert max(len(r[c] or "") for r in given[0].collect() for c in strings) <= 4097
    rows = [(r.file_name, r.record_no, r.posting_id, r.description, r.record_text) for r in parsed.collect()]
    plain = [text.strip('"') for text in texts]
    one = lambda name: [(name, i + 1, str(i), text, None) for i, text in enumerate(plain)] \
        + [(name, 4, None, None, "short\n"), (name, 5, "0", plain[0], None)]
    assert rows == one("f") + one("f") + one(None)


def test_ingest_keeps_repeats_and_matches_counts(spark, sf001):
    files = read_scrape_files(spark, sf001)
    parsed = DV.parse_delivered_files(files)
    good = DV.ingest_scrape_files(files)
    assert good.count() + DV.malformed_records(files).count() == parsed.count()
    assert good.columns == ["file_name", *RAW_COLUMNS]


def test_landing_is_idempotent(spark, sf001, scratch):
    files = read_scrape_files(spark, sf001)
    first = DV.land_scrape_files(files, scratch).count()
    again = DV.land_scrape_files(files, scratch).count()
    assert first == again == DV.ingest_scrape_files(files).count()


def test_stopped_landings_load_each_file_once(spark, scratch, monkeypatch):
    from hirescope.schemas import SCRAPE_FILE_SCHEMA
    from hirescope.sources.versions import VersionedTables
    # Made-up files of two records and a malformed one.
    header = ",".join(RAW_COLUMNS) + "\n"
    line = lambda i: f"{i}" + "," * (len(RAW_COLUMNS) - 1) + "\n"
    rows = [(f"f{i}", dt.datetime(2024, 1, 1), header + line(2 * i) + "short\n" + line(2 * i + 1)) for i in range(5)]
    files = lambda n: spark.createDataFrame(rows[:n], SCRAPE_FILE_SCHEMA)
    for step, (owner, name, after) in enumerate([(VersionedTables, "write", 1), (VersionedTables, "write", 2), (VersionedTables, "commit", 0)]):
        real, left = getattr(owner, name), iter(range(after))

        def stopping(self, *args, real=real, left=left, **options):
            if next(left, None) is None:
                raise InterruptedError
            done = real(self, *args, **options)
            return done

        with monkeypatch.context() as patch:
            patch.setattr(owner, name, stopping)
            if (name, after) == ("write", 2):  # stops right after the second write
                patch.setattr(owner, "commit", stopping)
            with pytest.raises(InterruptedError):
                DV.land_scrape_files(files(2 + step), scratch)
    for n in (4, 5, 5):
        landed = DV.land_scrape_files(files(n), scratch)
        assert sorted(int(r.posting_id) for r in landed.collect()) == list(range(2 * n))
        assert DV.landed_malformed_records(spark, scratch).count() == n
    assert DV.land_scrape_files(files(0), f"{scratch}/none").count() == 0


def test_merge_rules(spark):
    bulk = raw_frame(spark, [
        dict(posting_id="1", date_time="2024-01-01 00:00:00", salary="a"),
        dict(posting_id="2", date_time="2024-01-01 00:00:00", salary="a"),
        dict(posting_id="3", date_time="2024-01-01 00:00:00", salary="a"),
        dict(posting_id="4", date_time="2024-01-01 00:00:00", salary="a"),
    ])
    recs = spark.createDataFrame([
        ("f1", dt.datetime(2024, 2, 1), 1, "1", "2024-01-01 00:00:00", "tie"),
        ("f1", dt.datetime(2024, 2, 1), 2, "2", "2024-03-01 00:00:00", "newer"),
        ("f1", dt.datetime(2024, 2, 1), 3, "3", "2023-12-01 00:00:00", "late"),
        ("f2", dt.datetime(2024, 2, 5), 1, "4", "2024-05-01 00:00:00", "second"),
        ("f0", dt.datetime(2024, 2, 2), 1, "4", "2024-05-01 00:00:00", "first"),
        ("f3", dt.datetime(2024, 2, 9), 1, "5", "not a time", "bad"),
    ], "file_name string, delivered_at timestamp_ntz, record_no bigint, posting_id string, date_time string, salary string")
    for c in RAW_COLUMNS:
        if c not in recs.columns:
            recs = recs.withColumn(c, F.lit(None).cast("string"))
    out = {r["posting_id"]: (r["salary"], r["source_file"]) for r in M.merge_scrape_deliveries(bulk, recs).collect()}
    assert out == {"1": ("a", None), "2": ("newer", "f1"), "3": ("a", None), "4": ("first", "f0")}


def test_incremental_merge_equals_batch(spark, sf001, scratch):
    raw = read_raw_postings(spark, sf001)
    records = DV.delivered_records(read_scrape_files(spark, sf001))
    table = f"{scratch}/postings"
    M.write_posting_table(M.as_posting_table(raw), table, rows_per_bucket=100)
    changed = M.merge_into_posting_table(records, table).count()
    assert changed > 0
    stored = M.posting_table(spark, table).select(*RAW_COLUMNS, "source_file")
    batch = jobs.merged_postings(spark, sf001)
    assert sorted(rows_of(stored), key=repr) == sorted(rows_of(batch), key=repr)
    assert sorted(rows_of(jobs.merge_scrape_deliveries(spark, sf001)), key=repr) == sorted(rows_of(batch), key=repr)
    assert M.merge_into_posting_table(records, table).count() == 0


def test_extend_company_keys_keeps_ids(spark, sf001):
    existing = rows_of(jobs.dim_company(spark, sf001))
    extended = rows_of(jobs.extend_company_keys(spark, sf001))
    assert set(existing) <= set(extended)
    top = max(i for i, _ in existing)
    new = sorted((i, n) for i, n in extended if (i, n) not in set(existing))
    assert [i for i, _ in new] == list(range(top + 1, top + 1 + len(new)))
    assert [n for _, n in new] == sorted(n for _, n in new)


def test_incremental_refresh_matches_full_rebuild(spark, sf001, scratch):
    from hirescope.operators import analysis as A
    from hirescope.operators import cleaning as CL
    from hirescope.operators import integrity as IN
    from hirescope.plans import refresh as RF
    raw = read_raw_postings(spark, sf001)
    take = spark.read.parquet(f"{sf001}/takedowns.parquet")
    RF.build_analysis_tables(IN.apply_takedowns(CL.clean_postings(raw), take), f"{scratch}/tables")
    M.write_posting_table(M.as_posting_table(raw), f"{scratch}/postings", rows_per_bucket=100)
    records = DV.delivered_records(read_scrape_files(spark, sf001))
    M.merge_into_posting_table(records, f"{scratch}/postings")
    log = RF.refresh_analysis_tables(spark, f"{scratch}/tables", f"{scratch}/postings", take)
    assert log.count() > 0
    merged = jobs.merge_scrape_deliveries(spark, sf001).drop("source_file")
    full = A.cohort_from_clean(IN.apply_takedowns(CL.clean_postings(merged), take))
    family = A.data_analyst_cohort(IN.apply_takedowns(CL.clean_postings(merged), take), years=None)
    for name, fn in (A.COHORT_ANALYSES | A.FAMILY_ANALYSES).items():
        expected = fn(family if name in A.FAMILY_ANALYSES else full)
        stored = RF.analysis_table(spark, f"{scratch}/tables", name).select(*expected.columns)
        assert same_rows(rows_of(stored), rows_of(expected), rel=1e-9), name
    assert RF.refresh_analysis_tables(spark, f"{scratch}/tables", f"{scratch}/postings", take).count() == 0


def test_stopped_merge_and_refresh_can_run_again(spark, scratch, monkeypatch):
    from hirescope.operators import analysis as A
    from hirescope.operators import cleaning as CL
    from hirescope.plans import refresh as RF
    from hirescope.schemas import TAKEDOWN_SCHEMA
    from hirescope.sources.versions import VersionedTables
    from .helpers import sample_rows
    # Made-up rows: one posting is scraped again with other pay.
    rows = sample_rows()
    raw = raw_frame(spark, rows)
    records = raw_frame(spark, [dict(rows[0], date_time="2023-09-01 09:00:00", salary_standardized="90000")]).select(
        F.lit("late.csv").alias("file_name"), F.lit(dt.datetime(2023, 9, 2)).cast("timestamp_ntz")
        .alias("delivered_at"), F.lit(1).cast("bigint").alias("record_no"), *RAW_COLUMNS)
    take = spark.createDataFrame([], TAKEDOWN_SCHEMA)
    M.write_posting_table(M.as_posting_table(raw), f"{scratch}/postings")
    RF.build_analysis_tables(CL.clean_postings(raw), f"{scratch}/tables")

    def merge_and_refresh():
        M.merge_into_posting_table(records, f"{scratch}/postings")
        RF.refresh_analysis_tables(spark, f"{scratch}/tables", f"{scratch}/postings", take)

    write = VersionedTables.write
    for allowed in (0, 1, 2, 9):
        left = iter(range(allowed))

        def stopping(self, *args):
            if next(left, None) is None:
                raise InterruptedError
            return write(self, *args)

        with monkeypatch.context() as patch:
            patch.setattr(VersionedTables, "write", stopping)
            with pytest.raises(InterruptedError):
                merge_and_refresh()
    merge_and_refresh()
    full = A.cohort_from_clean(CL.clean_postings(M.merge_scrape_deliveries(raw, records).drop("source_file")))
    for name in ("hiring_trend", "salary_trend", "salary_by_company"):
        expected = A.COHORT_ANALYSES[name](full)
        stored = RF.analysis_table(spark, f"{scratch}/tables", name).select(*expected.columns)
        assert same_rows(rows_of(stored), rows_of(expected)), name
    stored = RF.analysis_table(spark, f"{scratch}/tables", "by_company_name").select("company_name", "postings", "median_sal")
    assert same_rows(rows_of(stored), rows_of(RF.group_summary(full, "company_name")))


def test_refresh_drops_a_month_left_empty(spark, scratch):
    from hirescope.operators import analysis as A
    from hirescope.operators import cleaning as CL
    from hirescope.plans import refresh as RF
    from hirescope.schemas import TAKEDOWN_SCHEMA
    from .helpers import sample_rows
    # Made-up rows: posting 1 is January's only posting until a re-scrape moves it to September.
    rows = sample_rows()
    rows[0]["date_time"] = "2023-01-15 09:00:00"
    raw = raw_frame(spark, rows)
    moved = dict(rows[0], date_time="2023-09-01 09:00:00")
    records = raw_frame(spark, [moved]).select(
        F.lit("late.csv").alias("file_name"), F.lit(dt.datetime(2023, 9, 2)).cast("timestamp_ntz")
        .alias("delivered_at"), F.lit(1).cast("bigint").alias("record_no"), *RAW_COLUMNS)
    take = spark.createDataFrame([], TAKEDOWN_SCHEMA)
    RF.build_analysis_tables(CL.clean_postings(raw), f"{scratch}/tables")
    M.write_posting_table(M.as_posting_table(raw), f"{scratch}/postings", rows_per_bucket=100)
    before = rows_of(RF.analysis_table(spark, f"{scratch}/tables", "hiring_trend"))
    assert sorted(r[:2] for r in before) == [(2023, 1), (2023, 8)]
    M.merge_into_posting_table(records, f"{scratch}/postings")
    log = {(t, m): n for t, m, n in RF.refresh_analysis_tables(
        spark, f"{scratch}/tables", f"{scratch}/postings", take).collect()}
    assert log[("hiring_trend", "2023-01")] == 0 and log[("hiring_trend", "2023-09")] == 1
    full = A.cohort_from_clean(CL.clean_postings(M.merge_scrape_deliveries(raw, records).drop("source_file")))
    for name, fn in RF.MONTHLY_ANALYSES.items():
        stored = RF.analysis_table(spark, f"{scratch}/tables", name).select(*fn(full).columns)
        assert sorted(rows_of(stored), key=repr) == sorted(rows_of(fn(full)), key=repr), name


def test_new_takedowns_reach_refreshed_analyses(spark, scratch):
    from hirescope.operators import cleaning as CL
    from hirescope.plans import refresh as RF
    from hirescope.schemas import TAKEDOWN_SCHEMA
    from .helpers import sample_rows
    raw = raw_frame(spark, sample_rows())
    M.write_posting_table(M.as_posting_table(raw), f"{scratch}/postings")
    RF.build_analysis_tables(CL.clean_postings(raw), f"{scratch}/tables")
    none = spark.createDataFrame([], TAKEDOWN_SCHEMA)
    take = spark.createDataFrame([(1, "1", None, None, None), (2, None, "Walmart", None, None)], TAKEDOWN_SCHEMA)
    companies = lambda: {r.company_name for r in RF.analysis_table(spark, f"{scratch}/tables", "salary_by_company").collect()}
    RF.refresh_analysis_tables(spark, f"{scratch}/tables", f"{scratch}/postings", none)
    before = companies()
    assert RF.refresh_analysis_tables(spark, f"{scratch}/tables", f"{scratch}/postings", take).count() > 0
    assert before - companies() == {"State of Missouri", "Walmart"} & before != set()
    assert RF.refresh_analysis_tables(spark, f"{scratch}/tables", f"{scratch}/postings", take).count() == 0


def test_refresh_group_tables_match_full_rebuild(spark, sf001, scratch):
    from hirescope.operators import analysis as A
    from hirescope.operators import cleaning as CL
    from hirescope.operators import integrity as IN
    from hirescope.plans import refresh as RF
    raw = read_raw_postings(spark, sf001)
    take = spark.read.parquet(f"{sf001}/takedowns.parquet")
    RF.build_analysis_tables(IN.apply_takedowns(CL.clean_postings(raw), take), f"{scratch}/tables")
    first = A.cohort_from_clean(IN.apply_takedowns(CL.clean_postings(raw), take))
    for key in RF.GROUP_KEYS:
        got = RF.analysis_table(spark, f"{scratch}/tables", f"by_{key}").select(key, "postings", "median_sal")
        assert sorted(rows_of(got), key=repr) == sorted(rows_of(RF.group_summary(first, key)), key=repr), key
    M.write_posting_table(M.as_posting_table(raw), f"{scratch}/postings", rows_per_bucket=100)
    records = DV.delivered_records(read_scrape_files(spark, sf001))
    M.merge_into_posting_table(records, f"{scratch}/postings")
    log = RF.refresh_analysis_tables(spark, f"{scratch}/tables", f"{scratch}/postings", take)
    assert log.where(F.col("table_name").startswith("by_")).count() > 0
    merged = jobs.merge_scrape_deliveries(spark, sf001).drop("source_file")
    full = A.cohort_from_clean(IN.apply_takedowns(CL.clean_postings(merged), take))
    for key in RF.GROUP_KEYS:
        got = RF.analysis_table(spark, f"{scratch}/tables", f"by_{key}").select(key, "postings", "median_sal")
        assert sorted(rows_of(got), key=repr) == sorted(rows_of(RF.group_summary(full, key)), key=repr), key
    companies = {r[0]: r[1] for r in rows_of(A.salary_by_company(full))}
    stored = {r[0]: r[2] for r in rows_of(RF.analysis_table(spark, f"{scratch}/tables", "by_company_name").select("company_name", "postings", "median_sal"))}
    assert stored == companies
