"""Employers under one name, however job boards spell it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions.medians import exact_medians
from ..session import as_table


def employer_key(name: Column) -> Column:
    """The same text for spellings that differ in case, signs, spaces or a last word such as ``Inc``.

    A name without letters and digits keeps its own text, after a sign that no other key holds.
    """
    words = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    return F.when(words == "", F.concat(F.lit("="), name)).otherwise(F.regexp_replace(words, r"(?s)\A(.+) (?:inc|llc|ltd|corp)\z", "$1"))


def employer_profiles(clean: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per employer: usual name, spellings, ads, jobs, boards, remote share and exact median salary.

    groups: posting_id, group_id; postings of one group are the same job, seen several times.
    """
    rows = clean.where("company_name is not null").select(
        employer_key(F.col("company_name")).alias("key"), "posting_id", "company_name", "platform",
        C.is_remote(F.col("location")).alias("remote"), F.col("salary_standardized").cast("double").alias("_v"))
    rows = as_table(rows.join(groups.select("posting_id", "group_id"), "posting_id"), "employer-ads")
    # Names first become one row per spelling, so an employer with very many ads is spread over all tasks.
    names = rows.groupBy("key", "company_name").agg(F.count(F.lit(1)).alias("n"), F.count_if("remote").alias("remote")) \
        .groupBy("key").agg(F.min_by("company_name", F.struct(-F.col("n"), "company_name")).alias("employer"), F.count(F.lit(1)).alias("spellings"),
                            F.sum("n").alias("ads"), (F.sum("remote") / F.sum("n")).alias("remote_share"))
    distinct = lambda column, name: rows.where(F.col(column).isNotNull()).select("key", column).distinct() \
        .groupBy("key").agg(F.count(F.lit(1)).alias(name))
    medians = exact_medians(rows.groupBy("key", "_v").agg(F.count(F.lit(1)).alias("_n")), ["key"])
    return names.join(distinct("group_id", "jobs"), "key", "left").join(distinct("platform", "boards"), "key", "left") \
        .join(medians, "key", "left").select(
            "employer", "spellings", "ads", "jobs", F.coalesce("boards", F.lit(0).cast("bigint")).alias("boards"), "remote_share",
            F.col("median").alias("median_salary"))
