"""Analysis tables that follow the posting table without a full rebuild.

A store holds the clean postings by scrape month and everything computed
from them:

- by month: the monthly analyses, the lists of single salaries, counts per
  salary band and the best-paid titles;
- by group: row counts per (group, salary) for every company, board, state,
  level, skill and number of skills, and from these the postings and exact
  median salary of each group, in buckets of groups;
- every other analysis as one small table, made from the two above.

A refresh asks the posting table which postings changed since the last one,
and takedown requests which stored postings they name. It rebuilds the months
that hold their old or new rows from the stored clean rows of these months,
and turns the changes into count changes (-1 for an old row, +1 for a new
one) for the groups they touch. No analysis reads the other postings. One
commit then shows all of it and notes how far the store has followed the
posting table. A run that stops anywhere before that is made up for by the
next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules
from ..operators import analysis as A
from ..operators import cleaning as CL
from ..operators import integrity as IN
from ..schemas import RAW_COLUMNS
from ..session import reliable, run_concurrently
from ..sources.versions import VersionedTables

MONTHLY_ANALYSES = {name: A.COHORT_ANALYSES[name] for name in (
    "hiring_trend", "salary_trend", "wfh_trend", "skill_trend", "platform_trend")}
#: Analyses that list single postings.
MONTHLY_LISTS = {name: A.COHORT_ANALYSES[name] for name in ("remote_salaries", "onsite_salaries", "platform_salaries")}
#: Group column of each count table, and the columns that its counts are kept apart by.
GROUP_KEYS = {"company_name": ("platform", "remote"), "platform": ("remote",), "state": ("job_level",), "job_level": (),
              "skill_name": ("job_level",), "skill_count": ()}


def _by_month(clean: DataFrame) -> DataFrame:
    return clean.withColumn("part", F.coalesce(F.date_format("date_time", "yyyy-MM"), F.lit("undated")))


def _group_counts(cohort: A.Cohort, key: str, sign: int = 1) -> DataFrame:
    """Signed row counts (_n) per salary (_v) of each group, kept apart by its further columns."""
    rows = cohort.mentions if key == "skill_name" else cohort.postings
    if key == "skill_count":
        rows = A.postings_skill_counts(cohort).withColumnRenamed("salary", "salary_standardized")
    return C.salary_counts(rows.where(F.col(key).isNotNull()), key, *GROUP_KEYS[key]).withColumn("_n", F.col("_n") * F.lit(sign))


def _bucketed(counts: DataFrame, key: str, buckets: int) -> DataFrame:
    return counts.withColumn("part", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"))


def _group_summary(counts: DataFrame, key: str) -> DataFrame:
    """key, part, postings, median_sal: rows and exact median salary per group."""
    return counts.groupBy(key, "part").agg(
        F.sum("_n").cast("bigint").alias("postings"), C.as_double(C.counted_quantile(0.5)).alias("median_sal"))


def group_summary(cohort: A.Cohort, key: str) -> DataFrame:
    """key, postings, median_sal computed directly from a cohort (what the stored tables hold)."""
    return _group_summary(_bucketed(_group_counts(cohort, key), key, 1), key).drop("part")


def _write_monthly(tables: VersionedTables, clean: DataFrame, months: list[str] | None) -> dict:
    """Writes of everything kept by month, for ``clean``, which holds all rows of ``months``."""
    cohort, month = A.cohort_from_clean(clean), F.format_string("%04d-%02d", "year", "month").alias("part")
    dated = ("year", "month")
    family = A.data_analyst_cohort(clean, rules.DEFAULT_FAMILY, years=None)
    pay = F.col("salary_standardized")
    bands = _by_month(family).groupBy("part", A.salary_band()).agg(F.count(F.lit(1)).alias("count"), F.min(pay).alias("least"), F.max(pay).alias("most"))
    # As highest_paid_titles ranks them.
    best = Window.partitionBy(*dated).orderBy(F.round(pay, 1).desc_nulls_first(), F.col("title").asc_nulls_last(), "posting_id")
    titles = cohort.postings.select("title", "salary_standardized", "posting_id", *dated, F.row_number().over(best).alias("rank")).where("rank <= 10")
    results = {name: fn(cohort).withColumn("part", month) for name, fn in MONTHLY_ANALYSES.items()} \
        | {name: fn(cohort, also=dated).withColumn("part", month).drop(*dated) for name, fn in MONTHLY_LISTS.items()} \
        | {"pay_bands": bands, "best_titles": titles.withColumn("part", month).drop("rank", *dated)}
    return {name: lambda name=name: tables.write(name, results[name], months) for name in results}


def _correlation(counts: DataFrame) -> DataFrame:
    """salary_skill_correlation from the number of postings per skill count and salary."""
    x, y, n = F.col("_v"), F.col("skill_count").cast("double"), F.col("_n")
    mean = lambda v: F.try_divide(F.sum(v * n), F.sum(n))
    rows = counts.where("_v is not null")
    mx, my = rows.agg(mean(x), mean(y)).first()
    dx, dy = x - F.lit(mx), y - F.lit(my)
    return rows.agg(C.round_half_up(F.try_divide(F.sum(dx * dy * n), F.sqrt(F.sum(dx * dx * n)) * F.sqrt(F.sum(dy * dy * n))), 3).alias("correlation"))


def _write_whole(tables: VersionedTables) -> dict:
    """Writes of all other analyses, from the stored months and groups."""
    part = lambda name: tables.read(name).drop("part")
    by = {key: part(f"by_{key}") for key in GROUP_KEYS}
    counts = {key: part(f"counts_{key}") for key in GROUP_KEYS}
    number = lambda key, name=None: by[key].select(F.col(key).alias(name or key), F.col("postings").alias("count"))
    median = lambda key: by[key].select(key, "median_sal")
    n = F.sum("_n").alias("count")
    apart = lambda key, remote, onsite: counts[key].groupBy(key).agg(
        F.sum(F.when(F.col("remote"), F.col("_n")).otherwise(0)).alias(remote), F.sum(F.when(F.col("remote"), 0).otherwise(F.col("_n"))).alias(onsite))
    exact = F.col("_v").cast("decimal(18,4)")
    results = {
        "salary_bin_width": part("pay_bands").agg(F.round((F.max("most") - F.min("least")) / F.lit(7), 0).cast("bigint").alias("bin_width")),
        "salary_distribution": part("pay_bands").groupBy("range").agg(F.sum("count").alias("count")),
        "highest_paid_titles": A.highest_paid_titles(A.Cohort(part("best_titles"), part("best_titles"))),
        "top_skills": A.top_counts(number("skill_name"), "count", "skill_name"),
        "entry_level_skills": A.top_counts(counts["skill_name"].where(F.col("job_level").isin(list(rules.JUNIOR_LEVELS)))
                                           .groupBy("skill_name").agg(n), "count", "skill_name"),
        "salary_by_skill": median("skill_name").orderBy(F.col("median_sal").desc_nulls_first(), "skill_name").limit(10),
        "salary_by_skill_count": counts["skill_count"].groupBy("skill_count").agg(
            F.round(F.try_divide(F.sum(exact * F.col("_n")), F.sum(F.when(exact.isNotNull(), F.col("_n")))), 0).cast("bigint").alias("avg_salary")),
        "salary_skill_correlation": _correlation(counts["skill_count"]),
        "level_distribution": number("job_level"),
        "salary_by_level": median("job_level").withColumn("median_sal", C.round_half_even(F.col("median_sal"), 0)),
        "top_companies": A.top_counts(number("company_name"), "count", "company_name"),
        "salary_by_company": median("company_name"),
        "company_top_platforms": A.most_used_platforms(
            counts["company_name"].where(F.col("company_name").isin(list(rules.FOCUS_COMPANIES)) & F.col("platform").isNotNull())
            .groupBy("company_name", F.col("platform").alias("platform_name")).agg(n)),
        "remote_friendly_companies": A.top_counts(apart("company_name", "remote_job", "onsite_job"), "remote_job", "company_name"),
        "top_platforms": A.top_counts(number("platform", "platform_name"), "count", "platform_name"),
        "remote_platforms": apart("platform", "remote", "onsite").withColumnRenamed("platform", "platform_name")
            .orderBy(F.col("remote").desc(), F.col("onsite").desc(), "platform_name").limit(10),
        "postings_by_state": number("state"),
        "salary_by_state": median("state"),
        "level_by_state": counts["state"].where("job_level is not null").groupBy("state", "job_level").agg(n),
    }
    return {name: lambda name=name: tables.write(name, results[name].withColumn("part", F.lit("all")), ["all"]) for name in results}


def build_analysis_tables(clean: DataFrame, root: str, rows_per_bucket: int = 200_000) -> None:
    """Store clean postings and all their analyses below ``root``."""
    tables = VersionedTables(clean.sparkSession, root)
    stored = tables.write("clean", _by_month(clean)).drop("part")
    cohort = A.cohort_from_clean(stored)
    buckets = 1 + stored.count() // rows_per_bucket

    def write_groups(key: str) -> None:
        every = [str(b) for b in range(buckets)]
        counts = tables.write(f"counts_{key}", _bucketed(_group_counts(cohort, key), key, buckets), every)
        tables.write(f"by_{key}", _group_summary(counts, key), every)

    run_concurrently({key: lambda key=key: write_groups(key) for key in GROUP_KEYS} | _write_monthly(tables, stored, None))
    run_concurrently(_write_whole(tables))
    tables.commit()


def analysis_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored analysis (by its name) or group table (``by_`` and its column) as of the last commit."""
    return VersionedTables(spark, root).read(name).drop("part")


def _refresh_groups(tables: VersionedTables, old: A.Cohort, new: A.Cohort, key: str) -> list[str]:
    """Apply count changes to the groups they touch; returns the rewritten parts."""
    changes = _group_counts(old, key, -1).unionByName(_group_counts(new, key)) \
        .groupBy(key, *GROUP_KEYS[key], "_v").agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    changes = _bucketed(changes, key, len(tables.parts(f"counts_{key}")))
    # At most one value per bucket.
    touched = sorted(r.part for r in changes.select("part").distinct().collect())
    if touched:
        merged = tables.read(f"counts_{key}", touched).unionByName(changes) \
            .groupBy(key, *GROUP_KEYS[key], "_v", "part").agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
        tables.write(f"by_{key}", _group_summary(tables.write(f"counts_{key}", merged, touched), key), touched)
    return touched


def refresh_analysis_tables(spark: SparkSession, root: str, posting_path: str, takedowns: DataFrame) -> DataFrame:
    """Bring the analysis tables up to date with the posting table.

    Returns table_name, part, rows for every rebuilt part: a month
    (``yyyy-MM``), a bucket of groups, or ``all``. A month left without rows
    reports 0. Without changes since the last refresh nothing is returned.
    """
    postings, tables = VersionedTables(spark, posting_path), VersionedTables(spark, root)
    nothing = spark.createDataFrame([], "table_name string, part string, rows bigint")
    # Requests that came since the last refresh name stored postings.
    taken = reliable(IN.taken_down(tables.read("clean"), takedowns))
    if postings.commit_no == tables.upto and taken.isEmpty():
        return nothing
    changed = postings.read("postings").where(F.col("changed_in") > tables.upto)
    ids = changed.select("posting_id").union(taken).distinct()
    new = reliable(_by_month(IN.apply_takedowns(CL.clean_postings(changed.select(*RAW_COLUMNS)), takedowns)))
    old = reliable(tables.read("clean").join(ids, "posting_id", "left_semi"))
    # One value per calendar month.
    months = sorted(r.part for r in old.select("part").union(new.select("part")).distinct().collect())
    if not months:
        tables.commit(postings.commit_no)
        return nothing
    kept = tables.read("clean", months).join(ids, "posting_id", "left_anti")
    rebuilt = tables.write("clean", kept.unionByName(new), months).drop("part")
    before, after = A.cohort_from_clean(old.drop("part")), A.cohort_from_clean(new.drop("part"))
    groups = {key: lambda key=key: _refresh_groups(tables, before, after, key) for key in GROUP_KEYS}
    monthly = _write_monthly(tables, rebuilt, months)
    done = run_concurrently(groups | monthly)
    whole = _write_whole(tables)
    run_concurrently(whole)
    tables.commit(postings.commit_no)

    parts = {name: months for name in monthly} | {name: ["all"] for name in whole} | {f"by_{key}": done[key] for key in GROUP_KEYS}
    listed = spark.createDataFrame([(n, p) for n, ps in parts.items() for p in ps], "table_name string, part string")
    counts = reduce(DataFrame.unionByName, (
        tables.read(name, ps).groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "part", "rows") for name, ps in parts.items()))
    return listed.join(counts, ["table_name", "part"], "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("bigint")))
