"""Skills named in descriptions, against a plain search for every skill."""

import re

import pytest
import regex
from pyspark.sql import functions as F

from hirescope.operators.described_skills import extract_description_skills
from hirescope.plans import jobs
from hirescope.schemas import RAW_COLUMNS
from hirescope.sources.tables import read_raw_postings

from .helpers import raw_frame


def plain_search(rows):
    """found_skills and unlisted_skills by posting, from (posting_id, description, skill list)."""
    known = sorted({s for _, _, own in rows for s in own or [] if s.strip()})
    patterns = {s: regex.compile(r"(?<![\p{L}\p{Nd}])" + r"(?:_|\s+)".join(map(re.escape, s.split("_"))) + r"(?![\p{L}\p{Nd}])", regex.I)
                for s in known}
    found = {i: [s for s in known if text and patterns[s].search(text)] for i, text, _ in rows}
    return {i: (found[i], [s for s in found[i] if s not in (own or [])]) for i, _, own in rows}


def check(frame, lists):
    rows = [(r.posting_id, r.description, lists[r.posting_id]) for r in frame.collect()]
    got = {r.posting_id: (r.found_skills, r.unlisted_skills) for r in extract_description_skills(frame).collect()}
    assert got == plain_search(rows)
    return got


def test_awkward_skills(spark):
    tokens = "['sql', 'pl/sql', 'power_bi', 'c++', 'c#', 'c', '.net', 'R', '&&', ' ', 'a.b', 'x_', 'é']"
    texts = ["PL/SQL and Power\r\n BI, C++.", "power_bi; powerbi; Power-BI", "mysql C# .NET asp.net r2 R", "a && b, a.b aXb", None, "", "x  É x_1", "C/C++/c", "sql"]
    frame = raw_frame(spark, [dict(posting_id=str(i), description=t, description_tokens=tokens if i == 8 else "['sql']" if i else None)
                              for i, t in enumerate(texts)])
    got = check(frame, {r.posting_id: r.skill_required for r in jobs.CL.skill_tokens(frame).collect()})
    assert got["0"][0] == ["c", "c++", "pl/sql", "power_bi", "sql"] and got["4"] == ([], [])


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_table(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = check(read_raw_postings(spark, path), {r.posting_id: r.skill_required for r in jobs.parse_skill_tokens(spark, path).collect()})
    assert any(unlisted for _, unlisted in got.values())


def test_words_of_descriptions_are_not_broadcast(spark, scratch):
    # Made-up postings of 300 words each, most of them in no other one.
    text = F.expr("concat('sql ', array_join(transform(sequence(1, 300), i -> concat('w', id * 300 + i)), ' '))")
    columns = {"posting_id": F.col("id").cast("string"), "description": text, "description_tokens": F.lit("['sql', 'pl/sql']")}
    spark.range(4000).select(*[columns.get(c, F.lit(None).cast("string")).alias(c) for c in RAW_COLUMNS]).write.parquet(f"{scratch}/raw_postings.parquet")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "64m")
    try:
        found = jobs.extract_description_skills(spark, scratch).groupBy("found_skills", "unlisted_skills").count().collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert [tuple(r) for r in found] == [(["sql"], [], 4000)]
