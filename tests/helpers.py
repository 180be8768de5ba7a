import math
from decimal import Decimal


def norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel)
    return a == b


def same_rows(got, expected, rel=0.0):
    """Order-insensitive comparison; floats compared with a relative tolerance."""
    if len(got) != len(expected):
        return False
    key = lambda r: repr(tuple(round(x, 3) if isinstance(x, float) and not math.isnan(x) else x for x in r))
    a, b = sorted(got, key=key), sorted(expected, key=key)
    return all(_close(x, y, rel) for x, y in zip(a, b))


def raw_frame(spark, rows):
    """A raw posting table from dicts; missing columns are null."""
    from hirescope.schemas import RAW_COLUMNS, RAW_SCHEMA
    data = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def sample_rows():
    """Five postings in the shape of a scraper export (made up for the tests)."""
    base = dict(schedule_type="Full-time", salary="x", extensions="[]", index="0", job_id="j",
                posted_at="1 day ago", search_term="data analyst", search_location="United States")
    return [
        dict(base, posting_id="1", title="Senior Research/Data Analyst", company_name="State of Missouri",
             location="Jefferson City, MO", via="via Indeed", work_from_home=None,
             date_time="2023-08-17 03:00:13.426094", salary_standardized="68516.5",
             description_tokens="['spreadsheet', 'word']", job_id="j1"),
        dict(base, posting_id="2", title="Marketing Data Analyst", company_name="Acadia Technologies, Inc.",
             location="Oklahoma City, OK", via="via Dice", work_from_home=None,
             date_time="2023-08-17 03:00:13.426094", salary_standardized="70000.0",
             description_tokens="['sql']", job_id="j2"),
        dict(base, posting_id="3", title="Data Analyst II", company_name="Chickasaw Nation Industries",
             location="Norman, OK", via="via Ladders", work_from_home=None,
             date_time="2023-08-17 03:00:13.426094", salary_standardized="125000.0",
             description_tokens="['html', 'pl/sql', 'power_bi', 'java', 'power_bi', 'sharepoint', 'sql']",
             job_id="j3"),
        dict(base, posting_id="4", title="Business Data Analyst", company_name="Eliassen Group",
             location="Anywhere", via="via LinkedIn", work_from_home="True",
             date_time="2023-08-17 03:00:18.518689", salary_standardized="96500.0",
             description_tokens="['sql', 'sap']", job_id="j4"),
        dict(base, posting_id="5", title="(USA) Senior Data Analyst - Data Triage", company_name="Walmart",
             location="Bentonville, AR", via="via Ladders", work_from_home=None,
             date_time="2023-08-17 03:00:23.468605", salary_standardized="100000.0",
             description_tokens="['looker', 'python', 'crystal', 'power_bi', 'r', 'scala', 'spark', 'tableau', 'sql']",
             job_id="j5"),
    ]
