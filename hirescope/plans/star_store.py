"""A stored star schema that follows the posting table and keeps its keys.

The fact table and the skill links lie in buckets of posting_ids, and each
dimension in parts that are only ever added to, so a value keeps its id for
good. A refresh reads the postings that changed since the last one, appends
the values they bring to the dimensions, and rewrites the buckets that hold
changed or taken-down postings. Keys are checked before one commit shows the
seven tables to readers together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import cleaning as CL
from ..operators import integrity as IN
from ..operators import star as ST
from ..schemas import RAW_COLUMNS
from ..session import as_table, run_concurrently
from ..sources.versions import VersionedTables

BY_POSTING = ("job_postings", "posting_skill")
#: Id column, its type and value column of each dimension.
DIMENSIONS = {"job": ("job_id", "bigint", "job_title"), "company": ("company_id", "bigint", "company_name"),
              "location": ("location_id", "bigint", "location"), "platform": ("platform_id", "int", "platform_name"),
              "skill": ("skill_id", "int", "skill_name")}


def _values(clean: DataFrame) -> dict[str, DataFrame]:
    """The distinct values of clean postings for each dimension, in a column named as there."""
    source = {"job": "job_main", "company": "company_name", "location": "location", "platform": "platform"}
    found = {name: clean.select(F.col(column).alias(DIMENSIONS[name][2])) for name, column in source.items()}
    return {name: rows.distinct() for name, rows in (found | {"skill": ST.skill_mentions(clean).select("skill_name")}).items()}


def _bucketed(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("part", F.pmod(F.xxhash64("posting_id"), F.lit(buckets)).cast("string"))


def _star(tables: VersionedTables, parts: list[str] | None = None) -> ST.Star:
    """The stored star, or of its two large tables only some parts."""
    return ST.Star(**{name: tables.read(name, parts if name in BY_POSTING else None).drop("part")
                      for name in (*BY_POSTING, *DIMENSIONS)})


def stored_star(spark: SparkSession, root: str) -> ST.Star:
    """The seven tables as of the last commit."""
    return _star(VersionedTables(spark, root))


def store_star(clean: DataFrame, root: str, upto: int = 0, rows_per_bucket: int = 200_000) -> ST.Star:
    """Build the star of clean postings and store it; ``upto`` is the commit of the posting table they stem from."""
    tables = VersionedTables(clean.sparkSession, root)
    built = ST.build_star(clean).tables()
    buckets = 1 + clean.count() // rows_per_bucket
    every = [str(b) for b in range(buckets)]
    run_concurrently({name: lambda name=name: tables.write(name, _bucketed(built[name], buckets), every) for name in BY_POSTING}
                     | {name: lambda name=name: tables.write(name, built[name].withColumn("part", F.lit("0")), ["0"])
                        for name in DIMENSIONS})
    IN.validate_star(_star(tables))
    tables.commit(upto)
    return _star(tables)


def _extend_dimensions(tables: VersionedTables, clean: DataFrame) -> None:
    """Append values not seen before, numbered after the largest id in code-point order, a null last."""
    known = {name: tables.read(name) for name in DIMENSIONS}
    new = {}
    for name, rows in _values(clean).items():
        value = DIMENSIONS[name][2]
        seen = known[name].select(F.col(value).alias("_seen"))
        new[name] = rows.join(seen, F.col(value).eqNullSafe(F.col("_seen")), "left_anti")
    numbered = ST.number_many(new)
    largest = reduce(DataFrame.union, (known[name].select(F.lit(name), F.coalesce(F.max(DIMENSIONS[name][0]).cast("bigint"), F.lit(0)))
                                       for name in DIMENSIONS))
    top, part = dict(map(tuple, largest.collect())), str(tables.commit_no)

    def append(name: str) -> None:
        id_column, kind, value = DIMENSIONS[name]
        rows = numbered[name].select((F.col("_id") + top[name]).cast(kind).alias(id_column), F.col("_value").alias(value))
        if name == "location":
            rows = rows.withColumn("state", C.state_name(F.col("location")))
        tables.write(name, rows.withColumn("part", F.lit(part)), [part])

    run_concurrently({name: lambda name=name: append(name) for name in DIMENSIONS})


def refresh_star(spark: SparkSession, root: str, posting_path: str, takedowns: DataFrame) -> ST.Star:
    """Bring the stored star up to date with the posting table and takedown requests.

    Values of changed postings extend the dimensions, also where a takedown
    removes the posting at once. Changed postings get new rows, or none if
    cleaning now drops them. A refresh without changes writes nothing, and one
    that stops midway leaves readers with the star as it was.
    """
    postings, tables = VersionedTables(spark, posting_path), VersionedTables(spark, root)
    companies = tables.read("company").select("company_id", "company_name")
    stored = tables.read("job_postings").select("posting_id", "company_id", "part")
    taken = IN.taken_down(stored.join(companies, "company_id", "left"), takedowns)
    changed = postings.read("postings").where(F.col("changed_in") > tables.upto)
    # Postings whose stored rows must go.
    old = as_table(changed.select("posting_id").union(taken).distinct(), "changed-ids")
    if postings.commit_no == tables.upto and old.isEmpty():
        return _star(tables)
    clean = as_table(CL.clean_postings(changed.select(*RAW_COLUMNS)), "changed-postings")
    _extend_dimensions(tables, clean)

    left, star, buckets = IN.apply_takedowns(clean, takedowns), _star(tables), len(tables.parts("job_postings"))
    # At most one value per bucket.
    touched = [r.part for r in stored.join(old, "posting_id", "left_semi").select("part")
               .union(_bucketed(left.select("posting_id"), buckets).select("part")).distinct().collect()]
    if touched:
        fresh = {"job_postings": ST.fact_job_postings(left, star.job, star.company, star.location, star.platform),
                 "posting_skill": ST.bridge_posting_skill(left, star.skill)}
        run_concurrently({name: lambda name=name: tables.write(name, _bucketed(
            tables.read(name, touched).drop("part").join(old, "posting_id", "left_anti").unionByName(fresh[name]), buckets), touched)
            for name in BY_POSTING})
    IN.validate_star(_star(tables, touched))
    tables.commit(postings.commit_no)
    return _star(tables)


def postings_with_skills(star: ST.Star) -> DataFrame:
    """The fact table with skill_ids, the ascending skill_id of every mention in a posting, repeats kept."""
    skills = star.posting_skill.groupBy("posting_id").agg(F.sort_array(F.collect_list("skill_id")).alias("skill_ids"))
    return star.job_postings.join(skills, "posting_id", "left") \
        .withColumn("skill_ids", F.coalesce("skill_ids", F.array().cast("array<int>")))
