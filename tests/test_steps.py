"""Single cleaning and lookup steps, cascading deletes: each against a plain Python version."""

import re

from hirescope.operators import cleaning as CL
from hirescope.operators import integrity as IN
from hirescope.operators import star as ST
from hirescope.functions import rules
from hirescope.sources.tables import read_raw_postings

from .helpers import raw_frame, sample_rows


def test_fills_and_salaried_rows(spark, sf001):
    raw = read_raw_postings(spark, sf001)
    rows = raw.select("posting_id", "work_from_home", "location", "salary").collect()
    wfh = {r[0]: (r[1], r[2]) for r in CL.work_from_home_fills(raw).collect()}
    assert wfh == {r["posting_id"]: (r["work_from_home"], r["work_from_home"] if r["work_from_home"] is not None
                                     else "false") for r in rows}
    loc = {r[0]: (r[1], r[2]) for r in CL.location_fills(raw).collect()}
    assert loc == {r["posting_id"]: (r["location"], r["location"] if r["location"] is not None
                                     else rules.REMOTE_LOCATION) for r in rows}
    kept = sorted(tuple(r) for r in CL.salaried_postings(raw).collect())
    assert kept == sorted((r["posting_id"], r["salary"]) for r in rows if r["salary"] is not None)


def test_posting_types_agree_with_clean_table(spark, sf001):
    raw = read_raw_postings(spark, sf001)
    typed = CL.posting_types(raw)
    assert typed.count() == raw.count()
    salaried = {r[0] for r in raw.where("salary IS NOT NULL").select("posting_id").collect()}
    parsed = {r[0] for r in typed.where("failing_columns = ''").select("posting_id").collect()}
    clean = {r[0] for r in CL.clean_postings(raw).select("posting_id").collect()}
    assert clean == parsed & salaried


def test_posting_types_odd_text(spark):
    # Made-up rows: an unparsable flag, a bad timestamp, a bad salary and a good row.
    rows = sample_rows()[:4]
    rows[0]["work_from_home"] = "maybe"
    rows[1]["date_time"] = "yesterday"
    rows[2]["salary_standardized"] = "lots"
    got = {r[0]: r[1] for r in CL.posting_types(raw_frame(spark, rows))
           .select("posting_id", "failing_columns").collect()}
    assert got[rows[0]["posting_id"]] == "work_from_home"
    assert got[rows[1]["posting_id"]] == "date_time"
    assert got[rows[2]["posting_id"]] == "salary_standardized"
    assert got[rows[3]["posting_id"]] == ""


def test_state_codes_and_names(spark, sf001):
    location = ST.dim_location(CL.clean_postings(read_raw_postings(spark, sf001)))
    names = dict(rules.STATE_NAMES)
    expected = {}
    for lid, text in location.select("location_id", "location").collect():
        code = text[-2:] if text is not None and re.search(r",[ ]*..\Z", text, re.S) else None
        expected[lid] = (text, code, names.get(code))
    got = {r[0]: (r[1], r[2], r[3]) for r in ST.location_states(location).collect()}
    assert got == expected
    codes = {r[0]: r[2] for r in ST.location_state_codes(location).collect()}
    assert codes == {k: v[1] for k, v in expected.items() if v[1] is not None}


def test_delete_busiest_company(spark, sf001):
    star = ST.build_star(CL.clean_postings(read_raw_postings(spark, sf001)))
    fact = star.job_postings.select("posting_id", "company_id").collect()
    counts = {}
    for _, cid in fact:
        if cid is not None:
            counts[cid] = counts.get(cid, 0) + 1
    busiest = min(counts, key=lambda c: (-counts[c], c))
    kept_posts = {p for p, c in fact if c != busiest}
    bridge = star.posting_skill.select("posting_id").collect()
    got = {r[0]: (r[1], r[2]) for r in IN.delete_busiest_company(star).collect()}
    assert got["job_postings"] == (len(fact), len(kept_posts))
    assert got["posting_skill"] == (len(bridge), sum(1 for (p,) in bridge if p in kept_posts))
    assert got["company"][1] == got["company"][0] - 1
    for name in ("job", "location", "platform", "skill"):
        assert got[name][0] == got[name][1]
