"""Integrity of the star: key checks, cascading deletes and takedown requests.

A database would enforce keys on every write; here they are validated as
separate jobs. Checks are aggregations and anti-joins, so they scale with
the tables and never move a whole table to one place.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .star import Star, star_row_counts

PRIMARY_KEYS = (
    ("job_postings", "posting_id"), ("job", "job_id"), ("company", "company_id"),
    ("location", "location_id"), ("platform", "platform_id"), ("skill", "skill_id"),
)

FOREIGN_KEYS = (
    ("fact_job", "job_postings", "job_id", "job", "job_id"),
    ("fact_company", "job_postings", "company_id", "company", "company_id"),
    ("fact_location", "job_postings", "location_id", "location", "location_id"),
    ("fact_platform", "job_postings", "platform_id", "platform", "platform_id"),
    ("bridge_skill", "posting_skill", "skill_id", "skill", "skill_id"),
    ("bridge_posting", "posting_skill", "posting_id", "job_postings", "posting_id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_keys(star: Star) -> DataFrame:
    """table_name, null_keys, duplicate_keys for every keyed table."""
    tables = star.tables()
    parts = []
    for name, key in PRIMARY_KEYS:
        per_key = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("duplicate_keys"),
        ).select(F.lit(name).alias("table_name"), "null_keys", "duplicate_keys"))
    return _union(parts)


def check_foreign_keys(star: Star) -> DataFrame:
    """constraint_name, orphan_count: non-null child keys with no parent row."""
    tables = star.tables()
    parts = []
    for cname, child, ckey, parent, pkey in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(pkey).alias(ckey)).where(F.col(ckey).isNotNull())
        orphans = tables[child].select(ckey).where(F.col(ckey).isNotNull()).join(keys, ckey, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_count"))
                     .select(F.lit(cname).alias("constraint_name"), "orphan_count"))
    return _union(parts)


def validate_star(star: Star) -> None:
    """Raise if any primary key is null or repeated, or any foreign key has no parent."""
    problems = check_primary_keys(star).where("null_keys > 0 OR duplicate_keys > 0") \
        .select(F.concat_ws(" ", "table_name", F.lit("primary key")).alias("p")) \
        .unionByName(check_foreign_keys(star).where("orphan_count > 0").select(F.col("constraint_name").alias("p")))
    found = [r[0] for r in problems.collect()]
    if found:
        raise ValueError("star keys violated: " + ", ".join(found))


def cascade_delete(star: Star, table: str, condition) -> Star:
    """Delete rows of ``table`` matching ``condition`` and cascade along the foreign keys.

    Deleting a job, company or location removes its postings and their bridge
    rows; deleting a posting or a skill removes its bridge rows. Rows where the
    condition is null stay. Dimensions other than the target are unchanged.
    """
    t = star.tables()
    target = t[table]
    keep = target.where(~F.coalesce(condition, F.lit(False)))
    gone = target.where(F.coalesce(condition, F.lit(False)))
    out = dict(t)
    out[table] = keep
    parent_key = {"job": "job_id", "company": "company_id", "location": "location_id",
                  "platform": "platform_id"}
    if table in parent_key:
        k = parent_key[table]
        out["job_postings"] = t["job_postings"].join(gone.select(k), k, "left_anti")
    if table in parent_key or table == "job_postings":
        removed = t["job_postings"].join(out["job_postings"].select("posting_id"), "posting_id", "left_anti") \
            if table != "job_postings" else gone
        out["posting_skill"] = t["posting_skill"].join(removed.select("posting_id"), "posting_id", "left_anti")
    if table == "skill":
        out["posting_skill"] = t["posting_skill"].join(gone.select("skill_id"), "skill_id", "left_anti")
    return Star(**out)


def apply_takedowns(clean: DataFrame, takedowns: DataFrame) -> DataFrame:
    """Clean postings left after removing those named by takedown requests.

    A request names a posting_id or an exact company_name; repeated requests
    act once and requests matching nothing change nothing. Postings without a
    company are removed only by posting_id.
    """
    by_post = takedowns.where(F.col("posting_id").isNotNull()).select("posting_id").distinct()
    by_company = takedowns.where(F.col("company_name").isNotNull()).select("company_name").distinct()
    return clean.join(by_post, "posting_id", "left_anti").join(by_company, "company_name", "left_anti") \
        .select(*clean.columns)


def taken_down(postings: DataFrame, takedowns: DataFrame) -> DataFrame:
    """posting_id of the postings that takedown requests name, by posting_id or company_name."""
    by_post = takedowns.where(F.col("posting_id").isNotNull()).select("posting_id")
    by_company = takedowns.where(F.col("company_name").isNotNull()).select("company_name")
    return postings.join(by_post, "posting_id", "left_semi").select("posting_id") \
        .union(postings.join(by_company, "company_name", "left_semi").select("posting_id")).distinct()


def takedown_log(clean: DataFrame, takedowns: DataFrame) -> DataFrame:
    """Each request with the number of clean postings it names."""
    requests = takedowns.select("takedown_id", "posting_id", "company_name").distinct()
    # A posting of the company that the same request names is counted with the company.
    own = clean.select("posting_id", F.col("company_name").alias("_company"))
    by_post = (requests.where(F.col("posting_id").isNotNull()).join(own, "posting_id")
               .where(F.col("company_name").isNull() | ~F.col("_company").eqNullSafe(F.col("company_name")))
               .groupBy("takedown_id").agg(F.count(F.lit(1)).alias("postings_removed")))
    company_counts = clean.where(F.col("company_name").isNotNull()).groupBy("company_name") \
        .agg(F.count(F.lit(1)).alias("_n"))
    by_company = (requests.where(F.col("company_name").isNotNull()).select("takedown_id", "company_name")
                  .join(company_counts, "company_name", "left")
                  .select("takedown_id", F.coalesce("_n", F.lit(0)).alias("postings_removed")))
    removed = by_post.unionByName(by_company).groupBy("takedown_id").agg(F.sum("postings_removed").alias("postings_removed"))
    return takedowns.join(removed, "takedown_id", "left").select(
        "takedown_id", "posting_id", "company_name", "requested_at", "reason",
        F.coalesce("postings_removed", F.lit(0)).cast("bigint").alias("postings_removed"))


def apply_takedowns_to_star(star: Star, clean: DataFrame, takedowns: DataFrame) -> Star:
    """Remove taken-down postings from the fact and their bridge rows; dimensions stay."""
    remaining = apply_takedowns(clean, takedowns).select("posting_id")
    fact = star.job_postings.join(remaining, "posting_id", "left_semi")
    bridge = star.posting_skill.join(remaining, "posting_id", "left_semi")
    return replace(star, job_postings=fact, posting_skill=bridge)


def delete_busiest_company(star: Star) -> DataFrame:
    """Cascade the deletion of the company with the most postings through the star.

    table_name, rows_before, rows_after for each of the seven tables. The
    busiest company (ties go to the smaller id) is found by one aggregation;
    only its id reaches the driver.
    """
    busiest = (star.job_postings.where(F.col("company_id").isNotNull())
               .groupBy("company_id").agg(F.count(F.lit(1)).alias("_n"))
               .orderBy(F.col("_n").desc(), F.col("company_id").asc()).first())
    cond = F.col("company_id") == F.lit(busiest["company_id"] if busiest else None)
    after = cascade_delete(star, "company", cond)
    before = star_row_counts(star).withColumnRenamed("row_count", "rows_before")
    return before.join(star_row_counts(after).withColumnRenamed("row_count", "rows_after"), "table_name")
