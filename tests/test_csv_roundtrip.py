"""Exact round trip: records written by the delivery CSV rules parse back unchanged."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirescope.schemas import RAW_COLUMNS, SCRAPE_FILE_SCHEMA
from hirescope.sources import delivered as DV
from hirescope.sources.csv_files import load_postings_csv, read_postings_csv

TEXT = st.text(alphabet=list('ab ,"\r\né-'), max_size=8)
FIELD = st.one_of(st.none(), TEXT)
ROW = st.lists(FIELD, min_size=len(RAW_COLUMNS), max_size=len(RAW_COLUMNS))


def _field(v):
    if v is None:
        return ""
    if v == "" or any(c in v for c in ',"\r\n') or v != v.strip(" "):
        return '"' + v.replace('"', '""') + '"'
    return v


def _content(rows):
    lines = [",".join(RAW_COLUMNS)] + [",".join(_field(v) for v in r) for r in rows]
    return "\n".join(lines) + "\n"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=6))
def test_parser_round_trip(spark, rows):
    # Random field text, made up for the test.
    files = spark.createDataFrame([("f.csv", dt.datetime(2024, 1, 1), _content(rows))], SCRAPE_FILE_SCHEMA)
    got = [tuple(r[c] for c in RAW_COLUMNS) for r in DV.delivered_records(files).orderBy("record_no").collect()]
    assert got == [tuple(r) for r in rows]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=6))
def test_spark_csv_reader_round_trip(spark, tmp_path_factory, rows):
    folder = tmp_path_factory.mktemp("csv")
    with open(os.path.join(folder, "part.csv"), "w", newline="") as fh:
        fh.write(_content(rows))
    df = read_postings_csv(spark, str(folder))
    got = sorted((tuple(r[c] for c in RAW_COLUMNS) for r in df.collect()), key=repr)
    assert got == sorted((tuple(r) for r in rows), key=repr)


def test_counts_match_collected_rows(spark, tmp_path_factory):
    # Made-up file: two good records, one with a missing field, one with an extra field.
    folder = tmp_path_factory.mktemp("csv-bad")
    good = [["a"] * len(RAW_COLUMNS), ["b"] * len(RAW_COLUMNS)]
    text = _content(good) + ",".join(["c"] * (len(RAW_COLUMNS) - 1)) + "\n" \
        + ",".join(["d"] * (len(RAW_COLUMNS) + 1)) + "\n"
    with open(os.path.join(folder, "part.csv"), "w", newline="") as fh:
        fh.write(text)
    df = read_postings_csv(spark, str(folder))
    rows = df.collect()
    bad = [r for r in rows if r["malformed_record"] is not None]
    assert len(rows) == 4 and len(bad) == 2
    assert df.count() == 4
    assert load_postings_csv(spark, str(folder)).count() == 2
    assert df.where(df.malformed_record.isNotNull()).count() == 2
