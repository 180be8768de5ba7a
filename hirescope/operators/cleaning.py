"""Cleaning: from the raw 27-column text table to the typed, classified posting table.

Every step is a narrow projection or filter, so the whole chain runs in one
stage with no shuffle. Rows whose typed fields do not parse are not dropped
silently: ``typed_postings`` keeps them with the names of the failing columns,
and ``quarantined_postings`` returns them for inspection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..functions import rules
from ..schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS
from ..session import as_table


def fill_work_from_home(df: DataFrame) -> DataFrame:
    """A missing work-from-home flag means the posting is not remote-flagged."""
    return df.withColumn("work_from_home", F.coalesce(F.col("work_from_home"), F.lit("false")))


def drop_missing_salary(df: DataFrame) -> DataFrame:
    """Keep postings whose salary text is present; an empty string counts as present."""
    return df.where(F.col("salary").isNotNull())


def fill_location(df: DataFrame, value: str = rules.REMOTE_LOCATION) -> DataFrame:
    """A missing location becomes the remote marker, so such postings count as remote."""
    return df.withColumn("location", F.coalesce(F.col("location"), F.lit(value)))


def flatten_description(df: DataFrame) -> DataFrame:
    """Make each description one line: each run of CR/LF becomes one space."""
    return df.withColumn("description", C.flatten_line_breaks(F.col("description")))


def classify_job_family(df: DataFrame, rule_table=rules.JOB_FAMILY_RULES,
                        default: str = rules.DEFAULT_JOB_FAMILY) -> DataFrame:
    """Add job_main, the role family of the title."""
    return df.withColumn("job_main", C.job_family(F.col("title"), rule_table, default))


def classify_job_level(df: DataFrame, rule_table=rules.JOB_LEVEL_RULES,
                       exact_titles=rules.JOB_LEVEL_EXACT_TITLES) -> DataFrame:
    """Add job_level, the seniority of the title, or null."""
    return df.withColumn("job_level", C.job_level(F.col("title"), rule_table, exact_titles))


def normalize_platform(df: DataFrame) -> DataFrame:
    """Add platform: the board name with its first 'via ' marker removed."""
    return df.withColumn("platform", C.strip_via(F.col("via")))


def parse_skill_tokens(df: DataFrame) -> DataFrame:
    """Add skill_required, the parsed skill list, keeping order and repeats."""
    return df.withColumn("skill_required", C.parse_token_list(F.col("description_tokens")))


def _error_list(checks: list[tuple[str, Column]]) -> Column:
    names = [F.when(bad, F.lit(name)) for name, bad in checks]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def typed_postings(raw: DataFrame, rule_table=rules.JOB_FAMILY_RULES,
                   level_rules=rules.JOB_LEVEL_RULES, salaried_only: bool = True) -> DataFrame:
    """Salaried raw rows with typed, classified columns and ``errors``.

    ``errors`` lists the typed columns whose text did not parse; it is empty
    for rows that belong in the clean table. The raw text of the typed columns
    is kept beside them (``*_text``) for the quarantine. With ``salaried_only=False`` rows
    without salary text are kept too (their salary is null).
    """
    wfh_text = F.col("work_from_home")
    wfh = F.when(wfh_text.isNull(), F.lit(False)).otherwise(C.parse_flag(wfh_text))
    ts = C.parse_scrape_time(F.col("date_time"))
    sal_text = F.col("salary_standardized")
    salary = C.parse_salary(sal_text)
    df = (drop_missing_salary(raw) if salaried_only else raw).select(
        "posting_id", "title", "company_name",
        F.coalesce(F.col("location"), F.lit(rules.REMOTE_LOCATION)).alias("location"),
        C.strip_via(F.col("via")).alias("platform"),
        "schedule_type",
        wfh.alias("work_from_home"),
        ts.alias("date_time"),
        salary.alias("salary_standardized"),
        C.parse_token_list(F.col("description_tokens")).alias("skill_required"),
        C.job_family(F.col("title"), rule_table).alias("job_main"),
        C.job_level(F.col("title"), level_rules).alias("job_level"),
        _error_list([
            ("work_from_home", wfh_text.isNotNull() & C.parse_flag(wfh_text).isNull()),
            ("date_time", ts.isNull()),
            ("salary_standardized", sal_text.isNotNull() & salary.isNull()),
        ]).alias("errors"),
        F.col("work_from_home").alias("work_from_home_text"),
        F.col("date_time").alias("date_time_text"),
        F.col("salary_standardized").alias("salary_standardized_text"),
    )
    return df


def clean_postings(raw: DataFrame, rule_table=rules.JOB_FAMILY_RULES,
                   level_rules=rules.JOB_LEVEL_RULES) -> DataFrame:
    """The clean analysis table: salaried postings whose typed fields all parse."""
    typed = typed_postings(raw, rule_table, level_rules)
    # The same rows as those without errors, as plain conditions inside generated code.
    parsed = F.col("work_from_home").isNotNull() & F.col("date_time").isNotNull() \
        & (F.col("salary_standardized").isNotNull() | F.col("salary_standardized_text").isNull())
    return typed.where(parsed).select(*CLEAN_COLUMNS)


def quarantined_postings(raw: DataFrame) -> DataFrame:
    """Salaried rows held back because a typed field did not parse, with the raw text."""
    return typed_postings(raw).where(F.size("errors") > 0).select(
        "posting_id", F.array_join("errors", ",").alias("failing_columns"),
        F.col("work_from_home_text").alias("work_from_home"),
        F.col("date_time_text").alias("date_time"),
        F.col("salary_standardized_text").alias("salary_standardized"))


def write_clean_tables(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and held-back rows from one pass over the raw rows; returns both tables.

    Rows are written once, partitioned by whether all typed fields parsed.
    Held-back rows have posting_id and the columns that failed.
    """
    typed = typed_postings(raw).withColumn("valid", F.size("errors") == 0)
    typed.select(*CLEAN_COLUMNS, F.when(~F.col("valid"), F.array_join("errors", ",")).alias("failing_columns"), "valid") \
        .write.partitionBy("valid").parquet(path)
    schema = T.StructType([*CLEAN_SCHEMA, T.StructField("failing_columns", T.StringType()), T.StructField("valid", T.BooleanType())])
    stored = raw.sparkSession.read.schema(schema).parquet(path)
    return stored.where("valid").select(*CLEAN_COLUMNS), stored.where("not valid").select("posting_id", "failing_columns")


#: Leading characters by which column profiling tells equally frequent values apart at first.
PROFILE_PREFIX = 40


def profile_missing(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Per column: null count, most frequent non-null value (ties to the smallest) and its count.

    Each column is read and counted on its own, by a 128-bit hash and the first
    characters, so no row is copied and long texts are not shuffled. Only
    columns whose most frequent value is longer than that are read again.
    """
    def value_counts(name: str) -> DataFrame:
        value = F.col("value")
        return raw.select(F.col(f"`{name}`").cast("string").alias("value")).select(
            F.when(value.isNotNull(), F.xxhash64("value")).alias("a"), F.when(value.isNotNull(), F.xxhash64(F.lit(1), "value")).alias("b"),
            F.left("value", F.lit(PROFILE_PREFIX)).alias("start"), (F.length("value") > PROFILE_PREFIX).alias("cut")) \
            .groupBy("a", "b", "start", "cut").agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("column_name"), "*")

    counts = as_table(reduce(DataFrame.unionByName, map(value_counts, columns)), "value-counts")
    some = F.col("a").isNotNull()
    # One row per column.
    found = {r.column_name: r for r in counts.groupBy("column_name").agg(
        F.sum(F.when(~some, F.col("n")).otherwise(0)).alias("nulls"),
        F.min(F.when(some, F.struct((-F.col("n")).alias("less"), "start", "cut"))).alias("best")).collect()}
    best = {name: r.best for name, r in found.items() if r.best is not None}
    modes = {name: top.start for name, top in best.items() if not top.cut}
    again = [name for name in best if name not in modes]
    if again:
        whole = []
        for name in again:
            # The values that share count and first characters; they come in as many rows as such values exist.
            same = counts.where((F.col("column_name") == name) & (F.col("n") == -best[name].less) & (F.col("start") == best[name].start))
            value = F.col(f"`{name}`").cast("string")
            whole.append(raw.select(value.alias("value"), F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))
                         .join(same.select("a", "b"), ["a", "b"], "left_semi").agg(F.lit(name), F.min("value")))
        modes |= dict(map(tuple, reduce(DataFrame.union, whole).collect()))
    return raw.sparkSession.createDataFrame(
        [(c, found[c].nulls if c in found else 0, modes.get(c), -best[c].less if c in best else 0) for c in columns],
        "column_name string, null_count bigint, mode string, mode_count bigint")


def clean_quality_report(raw: DataFrame) -> DataFrame:
    """Rows dropped, quarantined, filled or degraded by cleaning, per reason."""
    wfh_text = F.col("work_from_home")
    salaried = F.col("salary").isNotNull()
    bad_wfh = salaried & wfh_text.isNotNull() & C.parse_flag(wfh_text).isNull()
    bad_ts = salaried & C.parse_scrape_time(F.col("date_time")).isNull()
    sal_text = F.col("salary_standardized")
    bad_sal = salaried & sal_text.isNotNull() & C.parse_salary(sal_text).isNull()
    kept = salaried & ~bad_wfh & ~bad_ts & ~bad_sal
    reasons = [
        ("missing_salary", ~salaried),
        ("bad_work_from_home", bad_wfh),
        ("bad_date_time", bad_ts),
        ("bad_salary_standardized", bad_sal),
        ("null_location_filled", kept & F.col("location").isNull()),
        ("null_wfh_filled", kept & wfh_text.isNull()),
        ("bad_skill_list", kept & C.parse_token_list(F.col("description_tokens")).isNull()),
        ("null_salary_standardized", kept & sal_text.isNull()),
    ]
    agg = raw.agg(*[F.count_if(cond).alias(name) for name, cond in reasons])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in reasons)
    return agg.select(F.expr(f"stack({len(reasons)}, {stack}) as (reason, rows)")) \
        .select("reason", F.col("rows").cast("bigint").alias("rows"))


def flatten_descriptions(raw: DataFrame) -> DataFrame:
    """posting_id and its description on one line."""
    return raw.select("posting_id", C.flatten_line_breaks(F.col("description")).alias("description"))


def job_families(raw: DataFrame, rule_table=rules.JOB_FAMILY_RULES) -> DataFrame:
    """posting_id, title and the role family of every raw posting."""
    return raw.select("posting_id", "title", C.job_family(F.col("title"), rule_table).alias("job_main"))


def job_levels(raw: DataFrame, rule_table=rules.JOB_LEVEL_RULES) -> DataFrame:
    """posting_id, title and the seniority level of every raw posting."""
    return raw.select("posting_id", "title", C.job_level(F.col("title"), rule_table).alias("job_level"))


def platforms(raw: DataFrame) -> DataFrame:
    """posting_id, via and the derived platform name of every raw posting."""
    return raw.select("posting_id", "via", C.strip_via(F.col("via")).alias("platform"))


def skill_tokens(raw: DataFrame) -> DataFrame:
    """posting_id and the parsed skill list of every raw posting."""
    return raw.select("posting_id", C.parse_token_list(F.col("description_tokens")).alias("skill_required"))


def work_from_home_fills(raw: DataFrame) -> DataFrame:
    """posting_id, the raw flag text and the text after filling a missing flag."""
    filled = fill_work_from_home(raw.select("posting_id", F.col("work_from_home").alias("raw_work_from_home"),
                                            F.col("work_from_home")))
    return filled.select("posting_id", "raw_work_from_home", "work_from_home")


def location_fills(raw: DataFrame, value: str = rules.REMOTE_LOCATION) -> DataFrame:
    """posting_id, the raw location and the location after filling a missing one."""
    filled = fill_location(raw.select("posting_id", F.col("location").alias("raw_location"), "location"), value)
    return filled.select("posting_id", "raw_location", "location")


def salaried_postings(raw: DataFrame) -> DataFrame:
    """posting_id and salary text of the raw postings that carry a salary."""
    return drop_missing_salary(raw.select("posting_id", "salary"))


def posting_types(raw: DataFrame) -> DataFrame:
    """Every raw posting with its three typed columns and the names of those that did not parse.

    work_from_home becomes a boolean (a missing flag is false), date_time a
    timestamp and salary_standardized a decimal(18,4). ``failing_columns`` is
    empty when all three parse.
    """
    typed = typed_postings(raw, salaried_only=False)
    return typed.select("posting_id", "work_from_home", "date_time", "salary_standardized",
                        F.array_join("errors", ",").alias("failing_columns"))


def preview_postings(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` clean postings by posting_id, as a sample."""
    return clean.orderBy("posting_id").limit(n)
