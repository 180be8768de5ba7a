"""One-pass approximate summaries for very large months and tables.

These use Spark's mergeable sketches: ``percentile_approx`` (a Greenwald-
Khanna summary with bounded rank error) and ``approx_count_distinct``
(HyperLogLog++). Each task builds a small sketch and the sketches merge, so
memory does not grow with the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .analysis import Cohort


def approx_salary_quantiles(cohort: Cohort, accuracy: int = 1000) -> DataFrame:
    """Monthly quartiles with rank error at most n / accuracy, and the exact count."""
    s = F.col("salary_standardized").cast("double")
    q = F.percentile_approx(s, [0.25, 0.5, 0.75], accuracy)
    return (cohort.postings.where(s.isNotNull()).groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("year", "month", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def approx_distinct_companies(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly posting count (exact) and distinct companies (HyperLogLog++ estimate)."""
    ts = F.col("date_time")
    return clean.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct("company_name", rsd).alias("companies"))


def approx_top_skills(clean: DataFrame, support: float = 0.01) -> DataFrame:
    """Skills holding at least ``support`` of all mentions, with their counts.

    The skill vocabulary is small next to the mentions, so the map-side
    partial aggregation of ``groupBy`` already reduces each task to one row
    per skill before the shuffle: one pass, exact counts, bounded memory.
    The total is a scalar subquery over the same mentions.
    """
    mentions = clean.select(F.explode("skill_required").alias("skill_name"))
    total = mentions.select(F.count(F.lit(1))).scalar()
    counts = mentions.groupBy("skill_name").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= F.lit(support) * total)
