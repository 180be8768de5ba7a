"""Versions of postings and reports of deliveries, against plain Python over the same records."""

import random
from collections import defaultdict
from datetime import datetime

from hirescope.operators import history as HI
from hirescope.plans import jobs
from hirescope.sources import delivered as DV
from hirescope.sources.tables import read_raw_postings, read_scrape_files

from .helpers import raw_frame


def moment(text):
    try:
        return datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def test_history_has_no_gaps_and_keeps_the_first_delivery(spark, sf001):
    raw = [(r.posting_id, r.date_time, None, r.title) for r in read_raw_postings(spark, sf001).collect()]
    records = DV.delivered_records(read_scrape_files(spark, sf001)).collect()
    records.sort(key=lambda r: (r.delivered_at, r.file_name, r.record_no))
    expected = {}
    for posting, time, file, title in raw + [(r.posting_id, r.date_time, r.file_name, r.title) for r in records]:
        if posting is not None and moment(time):
            expected.setdefault((posting, moment(time)), (file, title))
    rows = jobs.posting_history(spark, sf001).collect()
    assert {(r.posting_id, r.valid_from): (r.source_file, r.title) for r in rows} == expected and len(rows) == len(expected)
    versions = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.valid_from):
        versions[r.posting_id].append(r)
    assert max(map(len, versions.values())) > 1
    for own in versions.values():
        assert [r.valid_to for r in own] == [r.valid_from for r in own[1:]] + [None]
        assert [r.is_current for r in own] == [False] * (len(own) - 1) + [True]
        for last, r in zip([None, *own], own):
            known = last and last.salary is not None and r.salary is not None
            assert r.salary_change == (r.salary - last.salary if known else None)


def delivery(spark, rows):
    """Delivered records from (file number, posting_id, date_time, salary)."""
    frame = raw_frame(spark, [dict(posting_id=p, date_time=t, salary_standardized=s, index=str(f)) for f, p, t, s in rows])
    return frame.selectExpr("*", "concat('f', index) as file_name", "timestamp_ntz'2024-01-01' + make_dt_interval(int(index)) as delivered_at",
                            "0L as record_no")


def test_history_does_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(3)
    rows = list({(p, t): (rng.randrange(4), p, t, rng.choice(["1", "2.5", "n/a", None]))
                 for p in "ab" for t in (f"2024-01-0{d} 00:00:00" for d in range(1, 8))}.values()) + [(1, None, "2024-01-01 00:00:00", "1"), (1, "a", "soon", "1")]
    got = []
    for _ in range(2):
        rng.shuffle(rows)
        got.append(sorted(map(repr, HI.posting_history(raw_frame(spark, []), delivery(spark, rows)).collect())))
    assert got[0] == got[1] and len(got[0]) == 14


def test_delivery_report(spark, sf001):
    files = sorted(read_scrape_files(spark, sf001).collect(), key=lambda f: (f.delivered_at, f.file_name))
    parsed = defaultdict(list)
    for r in DV.parse_delivered_files(read_scrape_files(spark, sf001)).collect():
        parsed[r.file_name].append(r)
    known, before = {}, set()
    for r in read_raw_postings(spark, sf001).collect():
        if moment(r.date_time):
            known[r.posting_id] = max(known.get(r.posting_id, datetime.min), moment(r.date_time))
    before = set(known)
    expected = []
    for f in files:
        latest, counts = {}, [0] * 6
        for r in parsed[f.file_name]:
            counts[0] += 1
            if not r.well_formed:
                counts[1] += 1
            elif r.posting_id is None or not moment(r.date_time):
                counts[2] += 1
            else:
                latest[r.posting_id] = max(latest.get(r.posting_id, datetime.min), moment(r.date_time))
        for posting, time in latest.items():
            counts[3 if posting not in known else 4 if time > known[posting] else 5] += 1
            known[posting] = max(known.get(posting, datetime.min), time)
        expected.append((f.file_name, f.delivered_at, *counts))
    got = sorted((tuple(r) for r in jobs.delivery_report(spark, sf001).collect()), key=lambda r: (r[1], r[0]))
    assert got == expected
    merged = {r.posting_id for r in jobs.merged_postings(spark, sf001).collect()}
    assert sum(r[5] for r in got) == len(merged - before)


def test_report_of_a_file_without_records(spark):
    files = spark.createDataFrame([("a", datetime(2024, 1, 1), None), ("b", datetime(2024, 1, 1), "")],
                                  "file_name string, delivered_at timestamp_ntz, content string")
    rows = HI.delivery_report(raw_frame(spark, []), files, DV.parse_delivered_files(files)).collect()
    assert sorted(tuple(r)[2:] for r in rows) == [(0,) * 6] * 2
