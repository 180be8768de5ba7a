"""The star schema: five numbered dimensions, a posting fact table and a skill bridge.

Dimension keys number the distinct natural values from 1 in code-point
order (Spark compares strings by UTF-8 bytes, which is code-point order), a
null value taking the id after the last name. Numbering a large dimension
never funnels it through one task: the values are range-partitioned and
sorted, each partition numbers its rows locally, and a small table of
partition sizes supplies the offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..session import as_table, reliable, run_concurrently

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _number_small(values: DataFrame, key: str, id_col: str) -> DataFrame:
    """Number a dimension whose size is bounded by a rule table (one task is enough)."""
    w = Window.orderBy(F.col(key).asc_nulls_last())
    return values.select(F.row_number().over(w).cast("bigint").alias(id_col), key)


def number_values(values: DataFrame, key: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """Give each distinct value of ``key`` its 1-based rank; a null value comes last.

    ``values`` must hold each value once. The result does not depend on how the
    input is partitioned.
    """
    spark = values.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(key).asc_nulls_last()
    ranged = (values.repartitionByRange(n, order)
              .sortWithinPartitions(order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Range bounds come from a sample; store the partitioned rows once so the
    # partition sizes and the local positions describe the same layout.
    ranged = reliable(ranged.select(
        key,
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_pos")))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: small by construction, so it is broadcast.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(id_col), key)


def number_many(values: dict[str, DataFrame], partitions: int | None = None) -> dict[str, DataFrame]:
    """Number several dimensions in one pass: name -> DataFrame(id, value).

    Each input holds the distinct values of one dimension in a single string
    column. The values are tagged with their dimension, range-partitioned and
    sorted together, and stored once; ranks restart at 1 for each dimension,
    a null value taking the last id.
    """
    first = next(iter(values.values()))
    spark = first.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = None
    for name, df in values.items():
        part = df.select(F.lit(name).alias("_dim"), F.col(df.columns[0]).cast("string").alias("_value"))
        tagged = part if tagged is None else tagged.unionByName(part)
    order = [F.col("_dim").asc(), F.col("_value").asc_nulls_last()]
    ranged = (tagged.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = reliable(ranged.select(
        "_dim", "_value",
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_pos")))
    # One row per (dimension, partition): small by construction, so it is broadcast.
    sizes = ranged.groupBy("_dim", "_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_start"))
    offsets = sizes.select(
        "_dim", "_part", "_start",
        F.coalesce(F.sum("_size").over(
            Window.partitionBy("_dim").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), ["_dim", "_part"]).select(
        "_dim", (F.col("_offset") + F.col("_pos") - F.col("_start") + 1).cast("bigint").alias("_id"), "_value")
    return {name: numbered.where(F.col("_dim") == name).select("_id", "_value") for name in values}


def dim_job(clean: DataFrame) -> DataFrame:
    """Role families numbered in code-point order: job_id, job_title."""
    families = clean.select(F.col("job_main").alias("job_title")).distinct()
    return _number_small(families, "job_title", "job_id")


def dim_location(clean: DataFrame) -> DataFrame:
    """Distinct location texts numbered in code-point order, with their US state."""
    locs = clean.select("location").distinct()
    numbered = number_values(locs, "location", "location_id")
    return numbered.select("location_id", "location", C.state_name(F.col("location")).alias("state"))


def dim_company(clean: DataFrame) -> DataFrame:
    """Distinct company names numbered in code-point order; a null name takes the last id."""
    names = clean.select("company_name").distinct()
    return number_values(names, "company_name", "company_id")


def dim_platform(clean: DataFrame) -> DataFrame:
    """Distinct platform names numbered in code-point order; a null name takes the last id."""
    names = clean.select(F.col("platform").alias("platform_name")).distinct()
    out = number_values(names, "platform_name", "platform_id")
    return out.select(F.col("platform_id").cast("int").alias("platform_id"), "platform_name")


def location_state_codes(location: DataFrame) -> DataFrame:
    """location_id, location and the two-character code ending it, for locations that have one."""
    code = C.state_code(F.col("location"))
    return location.select("location_id", "location", code.alias("code")).where(F.col("code").isNotNull())


def location_states(location: DataFrame) -> DataFrame:
    """location_id, location, code and the US state it names; unknown codes give a null state."""
    return location.select("location_id", "location", C.state_code(F.col("location")).alias("code"),
                           C.state_name(F.col("location")).alias("state"))


def skill_mentions(clean: DataFrame) -> DataFrame:
    """One row per element of each skill list: posting_id, skill_name (repeats kept)."""
    return clean.select("posting_id", F.explode("skill_required").alias("skill_name"))


def dim_skill(clean: DataFrame) -> DataFrame:
    """Distinct skill tokens numbered in code-point order."""
    names = skill_mentions(clean).select("skill_name").distinct()
    out = number_values(names, "skill_name", "skill_id")
    return out.select(F.col("skill_id").cast("int").alias("skill_id"), "skill_name")


def bridge_posting_skill(clean: DataFrame, skill: DataFrame) -> DataFrame:
    """posting_id, skill_id for every skill mention; repeated tokens give repeated rows."""
    return skill_mentions(clean).join(skill, "skill_name").select("posting_id", "skill_id")


def fact_job_postings(clean: DataFrame, job: DataFrame, company: DataFrame,
                      location: DataFrame, platform: DataFrame) -> DataFrame:
    """The posting fact: clean columns plus surrogate keys by plain equality.

    The job dimension is bounded by the rule table, so it is broadcast; the
    other lookups are left to adaptive execution, which broadcasts them when
    their measured size allows and otherwise splits skewed keys.
    """
    j = job.select("job_id", F.col("job_title").alias("_job"))
    c = company.select("company_id", F.col("company_name").alias("_company"))
    loc = location.select("location_id", F.col("location").alias("_location"))
    p = platform.select("platform_id", F.col("platform_name").alias("_platform"))
    return (clean
            .join(F.broadcast(j), F.col("job_main") == F.col("_job"), "left")
            .join(c, F.col("company_name") == F.col("_company"), "left")
            .join(loc, F.col("location") == F.col("_location"), "left")
            .join(p, F.col("platform") == F.col("_platform"), "left")
            .select("posting_id", "title", "schedule_type", "work_from_home", "date_time",
                    "salary_standardized", "job_level", "job_id", "company_id", "location_id",
                    "platform_id"))


@dataclass
class Star:
    """The seven tables of the posting star."""

    job_postings: DataFrame
    job: DataFrame
    company: DataFrame
    location: DataFrame
    platform: DataFrame
    skill: DataFrame
    posting_skill: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "job_postings": self.job_postings, "job": self.job, "location": self.location,
            "company": self.company, "platform": self.platform, "skill": self.skill,
            "posting_skill": self.posting_skill,
        }


def build_star(clean: DataFrame) -> Star:
    """Build all seven tables from the clean postings.

    The clean frame is stored once as Parquet in the shared checkpoint folder, so the
    seven tables do not re-read and re-clean the raw input. The four
    dimensions that grow with the data are numbered together in one pass.
    """
    clean = as_table(clean, "clean")
    job = dim_job(clean)
    ids = number_many({
        "company": clean.select("company_name").distinct(),
        "location": clean.select("location").distinct(),
        "platform": clean.select("platform").distinct(),
        "skill": skill_mentions(clean).select("skill_name").distinct(),
    })
    company = ids["company"].select(F.col("_id").alias("company_id"), F.col("_value").alias("company_name"))
    location = ids["location"].select(F.col("_id").alias("location_id"), F.col("_value").alias("location"),
                                      C.state_name(F.col("_value")).alias("state"))
    platform = ids["platform"].select(F.col("_id").cast("int").alias("platform_id"),
                                      F.col("_value").alias("platform_name"))
    skill = ids["skill"].select(F.col("_id").cast("int").alias("skill_id"), F.col("_value").alias("skill_name"))
    bridge = bridge_posting_skill(clean, skill)
    fact = fact_job_postings(clean, job, company, location, platform)
    return Star(fact, job, company, location, platform, skill, bridge)


def write_star(star: Star, root: str) -> Star:
    """Write the seven tables as Parquet under ``root`` and return them read back."""
    spark = star.job.sparkSession
    paths = {name: f"{root.rstrip('/')}/{name}" for name in star.tables()}
    run_concurrently({name: (lambda df=df, p=paths[name]: df.write.mode("overwrite").parquet(p))
                      for name, df in star.tables().items()})
    return Star(**{name: spark.read.parquet(p) for name, p in paths.items()})


def star_row_counts(star: Star) -> DataFrame:
    """table_name, row_count for each of the seven tables, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in star.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
