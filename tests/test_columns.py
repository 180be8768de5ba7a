"""Edge cases of the parsing and classification expressions."""

from decimal import Decimal

from pyspark.sql import functions as F

from hirescope.functions import columns as C


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_job_family_rules(spark):
    titles = ["Global Data Analyst", "Mobility Analyst", "Software Engineer", "Database Analyst",
              "HTML Analyst", "Machine Learning Engineer", None, "Data Warehouse Analyst"]
    assert _one(spark, titles, C.job_family) == [
        "Business Analyst", "Business Intelligence Analyst", "Data Engineer", "Business Analyst",
        "Machine Learning Engineer", "Data Engineer", "Data Analyst", "Data Architect"]


def test_job_level_rules(spark):
    titles = ["Associate Director", "Jr Data Analyst", "Data Analyst II", " II ", " ii ", None,
              "International Data Analyst", "VP, Data Analysis", " III "]
    assert _one(spark, titles, C.job_level) == [
        "Associate", None, None, "II", None, None, "Intern", "Vice President", "III"]


def test_strip_via(spark):
    vals = ["LinkedIn", "via Jobs via Dice", "Bolivia Jobs", "via LinkedIn", "VIA X", "via", "via ", None]
    assert _one(spark, vals, C.strip_via) == [
        "LinkedIn", "Jobs via Dice", "BoliJobs", "LinkedIn", "VIA X", "via", "via ", None]


def test_token_lists(spark):
    vals = ["[]", "junk", "['a', 'a']", '["sql", "word"]', "['sql', 'excel", "sql, excel", None, "['']",
            """["it's", 'x']"""]
    assert _one(spark, vals, C.parse_token_list) == [
        [], None, ["a", "a"], ["sql", "word"], None, None, None, [""], ["it's", "x"]]


def test_salary_text(spark):
    vals = ["68516.49999999999", " 1e5 ", "85,000", "n/a", "NaN ", "-2.5E-3", "1e400", "68516.50005"]
    assert _one(spark, vals, C.parse_salary) == [
        Decimal("68516.5000"), Decimal("100000.0000"), None, None, None, Decimal("-0.0025"), None,
        Decimal("68516.5001")]


def test_scrape_time(spark):
    vals = ["2023-01-02 03:04:05", "2023-01-02 03:04:05.123456", "2023-02-30 01:01:01", "2023-01-02T03:04:05"]
    out = _one(spark, vals, C.parse_scrape_time)
    assert out[0] is not None and out[1].microsecond == 123456 and out[2] is None and out[3] is None


def test_flag(spark):
    assert _one(spark, ["True", " false ", "TRUE", "yes", None], C.parse_flag) == [True, False, True, None, None]


def test_state_name(spark):
    vals = ["Austin,TX", "Albany, NY", "Tulsa, ok", "Tulsa, OK ", "Selrosnorth,   KS", "Anywhere",
            "Joplin, MO (+2 others)"]
    assert _one(spark, vals, C.state_name) == ["Texas", None, None, None, "Kansas", None, None]


def test_flatten_line_breaks(spark):
    assert _one(spark, ["a\r\n\r\nb\nc\rd", None, "x  y"], C.flatten_line_breaks) == ["a b c d", None, "x  y"]


def test_rounding(spark):
    df = spark.createDataFrame([(68516.5,), (68517.5,), (2.675,)], "v double")
    up = [r[0] for r in df.select(C.round_half_up(F.col("v"), 0)).collect()]
    even = [r[0] for r in df.select(C.round_half_even(F.col("v"), 0)).collect()]
    assert up == [68517.0, 68518.0, 3.0]
    assert even == [68516.0, 68518.0, 3.0]
