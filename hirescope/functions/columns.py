"""Column expressions shared by cleaning, the star build and the analyses.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import rules

# A timestamp as the scraper writes it: date, one space, time, optional fraction.
TIMESTAMP_TEXT = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
# A decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_TEXT = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A list of quoted tokens: '[' then quoted elements separated by commas, then ']'.
# Possessive repeats keep the matcher's stack flat, however long the list is.
_ELEMENT = r"""(?:'[^']*+'|"[^"]*+")"""
TOKEN_LIST_TEXT = r"\A\[(?:" + _ELEMENT + r"(?: *, *" + _ELEMENT + r")*+)?\]\z"


def _keyword_match(lowered: Column, keywords: Iterable[str]) -> Column:
    cond = None
    for kw in keywords:
        c = lowered.contains(kw)
        cond = c if cond is None else (cond | c)
    return cond


def classify_title(title: Column, rule_table: Sequence[tuple[str, Sequence[str]]],
                   default: str | None) -> Column:
    """First rule whose keyword occurs in the lower-cased title, else ``default``."""
    lowered = F.lower(title)
    expr = None
    for label, keywords in rule_table:
        cond = _keyword_match(lowered, keywords)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def job_family(title: Column, rule_table=rules.JOB_FAMILY_RULES,
               default: str = rules.DEFAULT_JOB_FAMILY) -> Column:
    """Role family of a title; a null title gets the default family."""
    return F.coalesce(classify_title(title, rule_table, default), F.lit(default))


def job_level(title: Column, rule_table=rules.JOB_LEVEL_RULES,
              exact_titles=rules.JOB_LEVEL_EXACT_TITLES) -> Column:
    """Seniority level of a title: keyword rules, then exact numeral titles, else null."""
    lowered = F.lower(title)
    expr = None
    for label, keywords in rule_table:
        cond = _keyword_match(lowered, keywords)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    for text, label in exact_titles:
        cond = title == F.lit(text)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def strip_via(via: Column) -> Column:
    """Delete the first case-sensitive 'via ' that has text after it; else keep as is."""
    return F.regexp_replace(via, r"(?s)via (.+)", "$1")


def flatten_line_breaks(text: Column) -> Column:
    """Turn each run of CR and LF characters into one space."""
    return F.regexp_replace(text, r"[\r\n]+", " ")


def parse_token_list(text: Column) -> Column:
    """Parse list text such as ``['sql', "excel"]`` into an array; non-lists give null."""
    elements = F.regexp_extract_all(text, F.lit(r"""('[^']*'|"[^"]*")"""), 0)
    unquoted = F.transform(elements, lambda e: F.substring(e, 2, F.length(e) - 2))
    return F.when(text.rlike(TOKEN_LIST_TEXT), unquoted)


def parse_scrape_time(text: Column) -> Column:
    """Scrape time text to timestamp_ntz; null when it is not in the scraper's format."""
    # Microseconds are kept; further digits are cut off.
    return F.when(text.rlike(TIMESTAMP_TEXT), F.substring(text, 1, 26).try_cast("timestamp_ntz"))


def parse_flag(text: Column) -> Column:
    """'true'/'false' in any case with edge spaces to boolean; null stays null."""
    t = F.lower(F.trim(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_salary(text: Column) -> Column:
    """Number text to decimal(18,4), rounding half away from zero; null if not a number."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(18,4)"))


def state_code(location: Column) -> Column:
    """The two characters ending a location that ends in a comma, spaces and two characters."""
    return F.when(location.rlike(r"(?s),[ ]*..\z"), F.substring(location, -2, 2))


def state_name(location: Column, states=rules.STATE_NAMES) -> Column:
    """US state name from the code after the last comma, case-sensitive; else null."""
    mapping = F.create_map(*[F.lit(x) for pair in states for x in pair])
    return F.try_element_at(mapping, state_code(location))


def is_remote(location: Column) -> Column:
    """Remote means the location is exactly the remote marker text."""
    return location == F.lit(rules.REMOTE_LOCATION)


def exact_median(value: Column) -> Column:
    """Exact median, interpolated between the two middle values, as a double."""
    return F.percentile(value.cast("double"), F.lit(0.5))


def salary_counts(df: DataFrame, *keys, value: str = "salary_standardized") -> DataFrame:
    """keys, _v, _n: the number of rows per distinct value of each group, null values included.

    Counting (group, value) pairs is a plain partially combined aggregation, so
    a group holding a third of all rows is spread over many tasks. A median
    taken from these counts (``counted_quantile``) then merges one entry per
    distinct value, not one buffer per input partition.
    """
    return df.groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))


def counted_quantile(p) -> Column:
    """Exact interpolated quantile(s) of ``_v`` weighted by ``_n`` (see ``salary_counts``)."""
    ps = F.array(*[F.lit(x) for x in p]) if isinstance(p, (list, tuple)) else F.lit(p)
    return F.percentile(F.col("_v"), ps, F.col("_n"))


def round_half_up(value: Column, digits: int = 0) -> Column:
    """Round halves away from zero through a decimal, giving a double."""
    return F.round(value.cast("decimal(24,6)"), digits).cast("double")


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round halves to even through a decimal, giving a double."""
    return F.bround(value.cast("decimal(24,6)"), digits).cast("double")


def as_double(value: Column) -> Column:
    """A median or statistic normalised through decimal(24,6), as a double."""
    return value.cast("decimal(24,6)").cast("double")


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation that is null, not an error, for a constant column."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
