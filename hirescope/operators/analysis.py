"""The cohort analyses: pay, skill demand, hiring trends, boards, companies and states.

Every analysis reads a :class:`Cohort`: the postings of one role family in a
set of years, denormalised with company, location, state and platform, plus
one row per skill mention. A cohort can be cut straight from the clean table
(no joins at all) or assembled from the star schema; both give the same rows.

Medians are exact, never approximate. They are found by running sums over
salary counts, so no task holds the salaries of a company with a third of all
postings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules
from ..functions.medians import medians_and_sizes
from .star import Star

POSTING_COLUMNS = (
    "posting_id", "title", "company_name", "location", "state", "platform", "work_from_home",
    "date_time", "salary_standardized", "job_level", "year", "month", "remote",
)


@dataclass
class Cohort:
    """Cohort postings and their skill mentions.

    ``postings`` has :data:`POSTING_COLUMNS`; ``mentions`` has one row per skill
    mention with posting_id, skill_name, salary_standardized, job_level, year
    and month. ``skill_counts`` has posting_id, skill_count and salary of the
    postings with any mention, where these are known without counting.
    """

    postings: DataFrame
    mentions: DataFrame
    skill_counts: DataFrame | None = None


def _year_filter(ts, years: Sequence[int] | None):
    if years is None:
        return F.lit(True)
    ys = sorted(set(int(y) for y in years))
    # The range bounds reach the Parquet reader; the year list keeps gaps exact.
    lo = F.make_timestamp_ntz(F.lit(ys[0]), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(ys[-1] + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (ts >= lo) & (ts < hi) & F.year(ts).isin(ys)


def _decorate(df: DataFrame) -> DataFrame:
    return df.select(
        "posting_id", "title", "company_name", "location", "state", "platform", "work_from_home",
        "date_time", "salary_standardized", "job_level",
        F.year("date_time").alias("year"), F.month("date_time").alias("month"),
        C.is_remote(F.col("location")).alias("remote"))


def _mention_rows(postings: DataFrame, skills: DataFrame | None = None) -> DataFrame:
    cols = ["posting_id", "salary_standardized", "job_level", "year", "month"]
    if skills is None:
        return postings.select(*cols, F.explode("skill_required").alias("skill_name"))
    return skills.join(postings.select(*cols), "posting_id")


def data_analyst_cohort(clean: DataFrame, family: str = rules.DEFAULT_FAMILY,
                        years: Sequence[int] | None = rules.DEFAULT_YEARS,
                        levels: Sequence[str] | None = None) -> DataFrame:
    """Clean postings of one role family scraped in the given years (and levels)."""
    cond = (F.col("job_main") == F.lit(family)) & _year_filter(F.col("date_time"), years)
    if levels is not None:
        cond = cond & F.col("job_level").isin(list(levels))
    return clean.where(cond)


def cohort_from_clean(clean: DataFrame, family: str = rules.DEFAULT_FAMILY,
                      years: Sequence[int] | None = rules.DEFAULT_YEARS,
                      levels: Sequence[str] | None = None) -> Cohort:
    """Cut a cohort straight from the clean table: narrow operations only."""
    base = data_analyst_cohort(clean, family, years, levels).withColumn(
        "state", C.state_name(F.col("location")))
    postings = _decorate(base)
    mentions = _mention_rows(base.withColumn("year", F.year("date_time"))
                             .withColumn("month", F.month("date_time")))
    counts = base.select("posting_id", F.size("skill_required").cast("bigint").alias("skill_count"),
                         F.col("salary_standardized").alias("salary")).where(F.col("skill_count") > 0)
    return Cohort(postings, mentions, counts)


def cohort_from_star(star: Star, family: str = rules.DEFAULT_FAMILY,
                     years: Sequence[int] | None = rules.DEFAULT_YEARS,
                     levels: Sequence[str] | None = None) -> Cohort:
    """Assemble a cohort from the star: the selective job dimension is joined first."""
    job = star.job.where(F.col("job_title") == F.lit(family)).select("job_id")
    fact = star.job_postings.where(_year_filter(F.col("date_time"), years))
    if levels is not None:
        fact = fact.where(F.col("job_level").isin(list(levels)))
    base = (fact.join(F.broadcast(job), "job_id")
            .join(star.company, "company_id", "left")
            .join(star.location, "location_id", "left")
            .join(star.platform.withColumnRenamed("platform_name", "platform"), "platform_id", "left"))
    postings = _decorate(base)
    skills = star.posting_skill.join(star.skill, "skill_id").select("posting_id", "skill_name")
    return Cohort(postings, _mention_rows(postings, skills))


def _medians(df: DataFrame, *keys: str) -> DataFrame:
    """keys, median salary and size (number of rows) of every group."""
    return medians_and_sizes(C.salary_counts(df, *keys), keys)


def top_counts(df: DataFrame, count_col: str, name_col: str, n: int = 10) -> DataFrame:
    """The n rows with the highest count, ties by name."""
    return df.orderBy(F.col(count_col).desc(), F.col(name_col).asc()).limit(n)


# --- pay distribution over all years -------------------------------------------------------

def salary_bin_width(family_postings: DataFrame, bins: int = 7) -> DataFrame:
    """(max - min) / bins of the salaries, rounded half away from zero."""
    s = F.col("salary_standardized")
    return family_postings.agg(
        F.round((F.max(s) - F.min(s)) / F.lit(bins), 0).cast("bigint").alias("bin_width"))


def band_label(lo: int, hi: int) -> str:
    return f"${lo:,} - ${hi:,}"


def salary_band(bands=rules.SALARY_BANDS):
    """Label of the inclusive band that holds the salary, or null."""
    s = F.col("salary_standardized")
    label = None
    for lo, hi in bands:
        cond = s.between(F.lit(lo), F.lit(hi))
        label = F.when(cond, F.lit(band_label(lo, hi))) if label is None else label.when(cond, F.lit(band_label(lo, hi)))
    return label.alias("range")


def salary_distribution(family_postings: DataFrame, bands=rules.SALARY_BANDS) -> DataFrame:
    """Postings per inclusive salary band; salaries in no band share a null band."""
    return family_postings.groupBy(salary_band(bands)).agg(F.count(F.lit(1)).alias("count"))


# --- monthly trends ------------------------------------------------------------------------

def salary_trend(cohort: Cohort) -> DataFrame:
    """Monthly median salary, rounded to cents half away from zero."""
    return _medians(cohort.postings, "year", "month").select(
        "year", "month", C.round_half_up(F.col("median"), 2).alias("median_sal"))


def hiring_trend(cohort: Cohort) -> DataFrame:
    """Monthly posting volume and median salary rounded half to even."""
    return _medians(cohort.postings, "year", "month").select(
        "year", "month", F.col("size").alias("posting_count"), C.round_half_even(F.col("median"), 0).alias("median_sal"))


def wfh_trend(cohort: Cohort) -> DataFrame:
    """Monthly counts of postings flagged work-from-home and not."""
    wfh = F.col("work_from_home")
    return cohort.postings.groupBy("year", "month").agg(
        F.count_if(wfh).alias("wfh"), F.count_if(~wfh).alias("non_wfh"))


def skill_trend(cohort: Cohort, skills: Sequence[str] = rules.TREND_SKILLS) -> DataFrame:
    """Monthly mentions of chosen skills; months with any mention appear."""
    name = F.col("skill_name")
    return cohort.mentions.groupBy("year", "month").agg(
        *[F.count_if(name == F.lit(s)).alias(s) for s in skills])


def platform_trend(cohort: Cohort, platforms: Sequence[str] = rules.TREND_PLATFORMS) -> DataFrame:
    """Monthly postings on chosen boards; months with any board-named posting appear."""
    p = F.col("platform")
    return cohort.postings.where(p.isNotNull()).groupBy("year", "month").agg(
        *[F.count_if(p == F.lit(x)).alias(x.lower()) for x in platforms])


# --- skills --------------------------------------------------------------------------------

def skill_counts(mentions: DataFrame) -> DataFrame:
    """skill_name, count of mentions (repeats counted)."""
    return mentions.groupBy("skill_name").agg(F.count(F.lit(1)).alias("count"))


def top_skills(cohort: Cohort, n: int = 10) -> DataFrame:
    """The n most mentioned skills, ties by name."""
    return top_counts(skill_counts(cohort.mentions), "count", "skill_name", n)


def entry_level_skills(cohort: Cohort, levels: Sequence[str] = rules.JUNIOR_LEVELS, n: int = 10) -> DataFrame:
    """The n most mentioned skills in postings of junior levels."""
    return top_counts(skill_counts(cohort.mentions.where(F.col("job_level").isin(list(levels)))),
                "count", "skill_name", n)


def salary_by_skill(cohort: Cohort, n: int = 10) -> DataFrame:
    """The n skills with the highest median salary of their mentions, null medians first."""
    med = _medians(cohort.mentions, "skill_name").select("skill_name", C.as_double(F.col("median")).alias("median_sal"))
    return med.orderBy(F.col("median_sal").desc_nulls_first(), F.col("skill_name").asc()).limit(n)


def postings_skill_counts(cohort: Cohort) -> DataFrame:
    """Per posting with any mention: its number of mentions and its salary."""
    if cohort.skill_counts is not None:
        return cohort.skill_counts
    return cohort.mentions.groupBy("posting_id").agg(
        F.count(F.lit(1)).alias("skill_count"), F.max("salary_standardized").alias("salary"))


def salary_by_skill_count(cohort: Cohort) -> DataFrame:
    """Mean salary, rounded half away from zero, by number of skill mentions."""
    return postings_skill_counts(cohort).groupBy("skill_count").agg(
        F.round(F.avg("salary"), 0).cast("bigint").alias("avg_salary"))


def salary_skill_correlation(cohort: Cohort) -> DataFrame:
    """Pearson correlation of salary and mention count per posting, to 3 decimals."""
    pts = postings_skill_counts(cohort).where(F.col("salary").isNotNull())
    x, y = F.col("salary").cast("double"), F.col("skill_count").cast("double")
    return pts.agg(C.round_half_up(C.safe_corr(x, y), 3).alias("correlation"))


# --- levels --------------------------------------------------------------------------------

def highest_paid_titles(cohort: Cohort, n: int = 10) -> DataFrame:
    """The n best-paid postings (salary to one decimal), null salaries first."""
    sal = F.round(F.col("salary_standardized"), 1).cast("double")
    return (cohort.postings.select("title", sal.alias("salary"), "posting_id")
            .orderBy(F.col("salary").desc_nulls_first(), F.col("title").asc_nulls_last(),
                     F.col("posting_id").asc())
            .limit(n).select("title", "salary"))


def level_distribution(cohort: Cohort) -> DataFrame:
    """Postings per non-null seniority level."""
    return cohort.postings.where(F.col("job_level").isNotNull()).groupBy("job_level") \
        .agg(F.count(F.lit(1)).alias("count"))


def salary_by_level(cohort: Cohort) -> DataFrame:
    """Median salary per non-null level, rounded half to even."""
    leveled = cohort.postings.where(F.col("job_level").isNotNull())
    return _medians(leveled, "job_level").select("job_level", C.round_half_even(F.col("median"), 0).alias("median_sal"))


# --- remote and on-site --------------------------------------------------------------------

def _salary_sample(cohort: Cohort, remote: bool, also: Sequence[str]) -> DataFrame:
    cond = F.col("remote") if remote else ~F.col("remote")
    return cohort.postings.where(cond).select(
        "posting_id", F.round(F.col("salary_standardized"), 2).cast("double").alias("salary"), *also)


def remote_salaries(cohort: Cohort, also: Sequence[str] = ()) -> DataFrame:
    """posting_id and salary (to cents) of every remote posting; ``also`` names more columns to keep."""
    return _salary_sample(cohort, True, also)


def onsite_salaries(cohort: Cohort, also: Sequence[str] = ()) -> DataFrame:
    """posting_id and salary (to cents) of every on-site posting; ``also`` names more columns to keep."""
    return _salary_sample(cohort, False, also)


# --- companies -----------------------------------------------------------------------------

def _named(cohort: Cohort, col: str) -> DataFrame:
    return cohort.postings.where(F.col(col).isNotNull())


def top_companies(cohort: Cohort, n: int = 10) -> DataFrame:
    """The n companies with the most postings."""
    counts = _named(cohort, "company_name").groupBy("company_name").agg(F.count(F.lit(1)).alias("count"))
    return top_counts(counts, "count", "company_name", n)


def salary_by_company(cohort: Cohort) -> DataFrame:
    """Exact median salary of every company."""
    return _medians(_named(cohort, "company_name"), "company_name").select("company_name", C.as_double(F.col("median")).alias("median_sal"))


def most_used_platforms(counts: DataFrame, k: int = 2) -> DataFrame:
    """The k boards with the highest ``count`` of each company, ties by board name."""
    w = Window.partitionBy("company_name").orderBy(F.col("count").desc(), F.col("platform_name").asc())
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def company_top_platforms(cohort: Cohort, companies: Sequence[str] = rules.FOCUS_COMPANIES,
                          k: int = 2) -> DataFrame:
    """The k most used boards of each named company, ties by board name."""
    counts = (cohort.postings
              .where(F.col("company_name").isin(list(companies)) & F.col("platform").isNotNull())
              .groupBy("company_name", F.col("platform").alias("platform_name"))
              .agg(F.count(F.lit(1)).alias("count")))
    return most_used_platforms(counts, k)


def _remote_counts(cohort: Cohort, col: str, remote_name: str, onsite_name: str) -> DataFrame:
    return _named(cohort, col).groupBy(col).agg(
        F.count_if(F.col("remote")).alias(remote_name), F.count_if(~F.col("remote")).alias(onsite_name))


def remote_friendly_companies(cohort: Cohort, n: int = 10) -> DataFrame:
    """The n companies with the most remote postings, with their on-site counts."""
    counts = _remote_counts(cohort, "company_name", "remote_job", "onsite_job")
    return top_counts(counts, "remote_job", "company_name", n)


# --- boards --------------------------------------------------------------------------------

def platform_counts(cohort: Cohort) -> DataFrame:
    """platform_name, count of postings, for every non-null board."""
    return _named(cohort, "platform").groupBy(F.col("platform").alias("platform_name")) \
        .agg(F.count(F.lit(1)).alias("count"))


def top_platforms(cohort: Cohort, n: int = 10) -> DataFrame:
    """The n boards carrying the most postings."""
    return top_counts(platform_counts(cohort), "count", "platform_name", n)


def platform_salaries(cohort: Cohort, platforms: Sequence[str] = rules.FOCUS_PLATFORMS, also: Sequence[str] = ()) -> DataFrame:
    """Every salary on the named boards, unrounded, for box plots; ``also`` names more columns to keep."""
    return cohort.postings.where(F.col("platform").isin(list(platforms))).select(
        F.col("platform").alias("platform_name"),
        F.col("salary_standardized").cast("double").alias("salary_standardized"), *also)


def remote_platforms(cohort: Cohort, n: int = 10) -> DataFrame:
    """The n boards with the most remote postings, then most on-site postings."""
    counts = _remote_counts(cohort, "platform", "remote", "onsite") \
        .withColumnRenamed("platform", "platform_name")
    return counts.orderBy(F.col("remote").desc(), F.col("onsite").desc(),
                          F.col("platform_name").asc()).limit(n)


# --- states --------------------------------------------------------------------------------

def postings_by_state(cohort: Cohort) -> DataFrame:
    """Postings per non-null state."""
    return _named(cohort, "state").groupBy("state").agg(F.count(F.lit(1)).alias("count"))


def salary_by_state(cohort: Cohort) -> DataFrame:
    """Exact median salary per non-null state."""
    return _medians(_named(cohort, "state"), "state").select("state", C.as_double(F.col("median")).alias("median_sal"))


def level_by_state(cohort: Cohort) -> DataFrame:
    """Postings per (state, level) where both are known."""
    return (cohort.postings.where(F.col("state").isNotNull() & F.col("job_level").isNotNull())
            .groupBy("state", "job_level").agg(F.count(F.lit(1)).alias("count")))


# The analyses run by ``publish_analysis_tables``, by name. Each takes the
# cohort, except the two over all years, which take the family's postings.
COHORT_ANALYSES = {
    "salary_trend": salary_trend,
    "top_skills": top_skills,
    "skill_trend": skill_trend,
    "salary_by_skill": salary_by_skill,
    "salary_by_skill_count": salary_by_skill_count,
    "salary_skill_correlation": salary_skill_correlation,
    "hiring_trend": hiring_trend,
    "wfh_trend": wfh_trend,
    "highest_paid_titles": highest_paid_titles,
    "level_distribution": level_distribution,
    "salary_by_level": salary_by_level,
    "entry_level_skills": entry_level_skills,
    "remote_salaries": remote_salaries,
    "onsite_salaries": onsite_salaries,
    "top_companies": top_companies,
    "salary_by_company": salary_by_company,
    "company_top_platforms": company_top_platforms,
    "remote_friendly_companies": remote_friendly_companies,
    "top_platforms": top_platforms,
    "platform_salaries": platform_salaries,
    "platform_trend": platform_trend,
    "remote_platforms": remote_platforms,
    "postings_by_state": postings_by_state,
    "salary_by_state": salary_by_state,
    "level_by_state": level_by_state,
}
FAMILY_ANALYSES = {
    "salary_bin_width": salary_bin_width,
    "salary_distribution": salary_distribution,
}
