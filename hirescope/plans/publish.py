"""Publishing the analysis tables.

``publish_analysis_tables`` keeps one current version of each table.
``publish_version`` keeps whole versions of all tables: readers get the last
complete one, or any older one by its number, and never a mix.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import analysis as A
from ..operators.star import Star
from ..session import as_table, run_concurrently
from ..sources.versions import VersionedTables


def _read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/_manifest")


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published table."""
    m = _read_current(spark, root).where(F.col("table_name") == name) \
        .orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()
    if m is None:
        raise KeyError(name)
    return spark.read.parquet(m["path"])


def publish_analysis_tables(star: Star, root: str, family: str = rules.DEFAULT_FAMILY,
                            years=rules.DEFAULT_YEARS, run_id: str | None = None) -> DataFrame:
    """Run every cohort analysis over one star and write each result as its own table.

    Each table is written to a new version folder ``root/<name>/run=<id>``;
    only after all writes succeed is one manifest file appended that points
    readers at the new versions, so a reader sees either the old or the new
    version of a table, never a half-written one. Returns table_name,
    row_count per table, counted from the written tables.
    """
    spark = star.job.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    base = root.rstrip("/")
    # The star-to-cohort joins run once; every analysis reads the stored result.
    cohort = A.cohort_from_star(star, family, years)
    cohort = A.Cohort(as_table(cohort.postings, "cohort"), as_table(cohort.mentions, "mentions"))
    family_rows = as_table(A.cohort_from_star(star, family, None).postings, "family")
    results = {name: fn(family_rows) for name, fn in A.FAMILY_ANALYSES.items()}
    results.update({name: fn(cohort) for name, fn in A.COHORT_ANALYSES.items()})
    written = [(name, f"{base}/{name}/run={run_id}") for name in results]
    run_concurrently({name: (lambda df=results[name], p=path: df.write.mode("overwrite").parquet(p))
                      for name, path in written})
    manifest = spark.createDataFrame(
        [(n, p, run_id) for n, p in written], "table_name string, path string, run_id string"
    ).withColumn("published_at", F.current_timestamp())
    manifest.coalesce(1).write.mode("append").parquet(f"{base}/_manifest")
    counts = None
    for name, path in written:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def publish_version(clean: DataFrame, root: str) -> int:
    """Run every analysis over clean postings and publish the results as the next version; returns its number.

    The version becomes the current one in a single step after its last table
    is written. Until then, and if the run stops, readers get the one before.
    """
    tables = VersionedTables(clean.sparkSession, root)
    clean = as_table(clean, "published-postings")
    cohort, family = A.cohort_from_clean(clean), A.data_analyst_cohort(clean, rules.DEFAULT_FAMILY, years=None)
    results = {name: fn(cohort) for name, fn in A.COHORT_ANALYSES.items()} | {name: fn(family) for name, fn in A.FAMILY_ANALYSES.items()}
    run_concurrently({name: lambda name=name: tables.write(name, results[name].withColumn("part", F.lit("all")), ["all"], even=False)
                      for name in results})
    tables.commit()
    return tables.commit_no


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """All analysis tables of one version, by name; of the current one if no number is given."""
    tables = VersionedTables(spark, root, version)
    if not tables.tables():
        raise KeyError(version)
    return {name: tables.read(name).drop("part") for name in tables.tables()}


def version_report(spark: SparkSession, root: str) -> DataFrame:
    """version, table_name, row_count and is_current for every table of every published version."""
    current = VersionedTables(spark, root).commit_no
    counts = [rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(version).cast("bigint").alias("version"), F.lit(name).alias("table_name"), "row_count", F.lit(version == current).alias("is_current"))
        for version in range(1, current + 1) for name, rows in read_version(spark, root, version).items()]
    return reduce(DataFrame.unionByName, counts)
