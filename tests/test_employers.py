"""Employer names that boards spell differently, and profiles against plain Python."""

from collections import Counter, defaultdict
from math import isclose
from statistics import median

from pyspark.sql import functions as F

from hirescope.operators.employers import employer_key
from hirescope.plans import jobs


def plain_key(name):
    words = "".join(c if c.isalpha() or c.isdecimal() else " " for c in name.lower()).split()
    if len(words) > 1 and words[-1] in ("inc", "llc", "ltd", "corp"):
        words.pop()
    return " ".join(words) or "=" + name


def test_spellings(spark):
    names = ["Acme, Inc.", "ACME", " acme  inc", "Acme Inc LLC", "Inc.", "LLC Inc", "!!!", "??", "", "Ärzte & Co", "ärzte co", "3M", "A.B.C. Corp", "Incorp"]
    got = spark.createDataFrame([(n,) for n in names], "n string").select("n", employer_key(F.col("n")).alias("k")).collect()
    assert {r.n: r.k for r in got} == {n: plain_key(n) for n in names}


def test_profiles(spark, data_root):
    folder = f"{data_root}/sf0.1"
    group = {r.posting_id: r.group_id for r in jobs.cross_board_duplicates(spark, folder).collect()}
    ads = defaultdict(list)
    for r in jobs.clean_postings(spark, folder).collect():
        if r.company_name is not None:
            ads[plain_key(r.company_name)].append(r)
    expected = {}
    for rows in ads.values():
        names = Counter(r.company_name for r in rows)
        pay = [float(r.salary_standardized) for r in rows if r.salary_standardized is not None]
        expected[min(names, key=lambda n: (-names[n], n))] = (
            len(names), len(rows), len({group[r.posting_id] for r in rows}), len({r.platform for r in rows} - {None}),
            sum(r.location == "Anywhere" for r in rows) / len(rows), median(pay) if pay else None)
    got = {r.employer: tuple(r)[1:] for r in jobs.employer_profiles(spark, folder).collect()}
    assert got.keys() == expected.keys() and any(v[0] > 1 for v in got.values())
    assert all(a == b or isclose(a, b) for name in got for a, b in zip(got[name], expected[name]))
