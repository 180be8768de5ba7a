"""The whole market at a glance: all role families side by side, subtotals for dashboards, and skills asked for together."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules
from ..functions.medians import exact_medians
from ..session import as_table

CUBE = ("job_main", "job_level", "state", "year")


def _subtotals(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Each row once per subset of the dimensions, named in ``grouped_by``; the others become null."""
    subsets = [[d for i, d in enumerate(dimensions) if mask >> i & 1] for mask in range(1 << len(dimensions))]
    kept = F.array(*(F.struct(F.lit(",".join(s)).alias("grouped_by"), *(F.lit(d in s).alias(d) for d in dimensions)) for s in subsets))
    spread = rows.withColumn("_set", F.explode(kept))
    return spread.select("_set.grouped_by", *(F.when(F.col(f"_set.{d}"), F.col(d)).alias(d) for d in dimensions),
                         *(c for c in rows.columns if c not in dimensions))


def market_cube(clean: DataFrame) -> DataFrame:
    """Postings, companies, remote share and median salary for every combination of family, level, state and year.

    Has one row per combination that occurs, for each of the 16 subsets of the
    four; ``grouped_by`` names the subset, so a null can be told from a
    subtotal. Postings are counted per combination before they enter the
    subtotals, once with each salary and once with each company.
    """
    rows = clean.select("job_main", "job_level", C.state_name(F.col("location")).alias("state"), F.year("date_time").alias("year"),
                        "company_name", C.is_remote(F.col("location")).alias("remote"), F.col("salary_standardized").cast("double").alias("_v"))
    keys = ["grouped_by", *CUBE]
    pay = rows.groupBy(*CUBE, "_v").agg(F.count(F.lit(1)).alias("_n"), F.count_if("remote").alias("_remote"))
    pay = as_table(_subtotals(pay, CUBE).groupBy(*keys, "_v").agg(F.sum("_n").alias("_n"), F.sum("_remote").alias("_remote")), "cube-pay")
    names = rows.where("company_name is not null").select(*CUBE, "company_name").distinct()
    companies = _subtotals(names, CUBE).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("companies"))
    # The grand total is there even without postings.
    total = clean.sparkSession.range(1).select(F.lit("").alias("grouped_by"), F.lit(0).cast("bigint").alias("_n"))
    parts = [pay.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.sum("_remote").alias("_remote")), companies,
             exact_medians(pay.select(*keys, "_v", "_n"), keys), total]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy(*keys).agg(*(F.max(c).alias(c) for c in ("_n", "_remote", "companies", "median"))).select(
        *keys, F.col("_n").alias("postings"), F.coalesce("companies", F.lit(0).cast("bigint")).alias("companies"),
        F.try_divide(F.col("_remote").cast("double"), "_n").alias("remote_share"), F.col("median").alias("median_salary"))


def compare_job_families(clean: DataFrame, years: tuple[int, int] = rules.DEFAULT_YEARS, skills: int = 5) -> DataFrame:
    """One row per role family: demand, pay and its change between the two years, remote share and leading values.

    All columns come from one table of counts per family and value, so clean
    postings are read once. The leading skills, company, board and state are
    the most frequent ones; ties go to the first in code-point order.
    """
    year = F.year("date_time")
    value = lambda kind, text: F.struct(F.lit(kind).alias("kind"), text.cast("string").alias("value"), F.lit(None).cast("double").alias("_v"))
    pay = F.struct(F.lit("pay").alias("kind"), year.cast("string").alias("value"), F.col("salary_standardized").cast("double").alias("_v"))
    single = F.array(pay, value("remote", C.is_remote(F.col("location"))), value("company", F.col("company_name")),
                     value("platform", F.col("platform")), value("state", C.state_name(F.col("location"))))
    mentions = F.transform(F.coalesce("skill_required", F.array().cast("array<string>")), lambda s: value("skill", s))
    counts = as_table(clean.where(year.isin(*years)).select("job_main", F.explode(F.concat(single, mentions)).alias("c"))
                      .select("job_main", "c.*").groupBy("job_main", "kind", "value", "_v").agg(F.count(F.lit(1)).alias("_n")), "family-counts")

    of = lambda kind: F.col("kind") == kind
    by_year = exact_medians(counts.where(of("pay")), ["job_main", "value"]).groupBy("job_main").agg(
        *(F.max(F.when(F.col("value") == str(y), F.col("median"))).alias(f"_{y}") for y in years))
    first, last = (F.col(f"_{y}") for y in years)
    totals = counts.where(of("remote")).groupBy("job_main").agg(
        F.sum("_n").alias("postings"), F.sum(F.when(F.col("value") == "true", F.col("_n")).otherwise(0)).alias("_remote"))
    ranked = Window.partitionBy("job_main", "kind").orderBy(F.col("_n").desc(), "value")
    leading = counts.where(F.col("kind").isin("skill", "company", "platform", "state") & F.col("value").isNotNull()) \
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= skills)
    top = lambda kind: F.max(F.when(of(kind) & (F.col("rank") == 1), F.col("value"))).alias(f"top_{kind}")
    in_order = F.sort_array(F.collect_list(F.when(of("skill"), F.struct("rank", "value"))))
    leading = leading.groupBy("job_main").agg(F.transform(in_order, lambda s: s.value).alias("top_skills"),
                                              top("company"), top("platform"), top("state"))
    return totals.join(exact_medians(counts.where(of("pay")), ["job_main"]), "job_main", "left").join(by_year, "job_main", "left") \
        .join(leading, "job_main", "left").select(
            "job_main", "postings", F.col("median").alias("median_salary"), (F.try_divide(last, first) - 1).alias("salary_change"),
            (F.col("_remote") / F.col("postings")).alias("remote_share"),
            F.coalesce("top_skills", F.array().cast("array<string>")).alias("top_skills"), "top_company", "top_platform", "top_state")


def skill_bundles(cohort: DataFrame, percent: int = 2, least: int = 5) -> DataFrame:
    """Sets of two or more skills that occur together in at least ``percent`` % and ``least`` of the postings.

    skills (in code-point order), postings that contain all of them, support
    (their share), lift (support over what independent skills would give) and
    the exact median salary. Sets are found by FP-growth. For the medians, each
    set is looked up by its rarest skill, so only postings with that skill are
    compared with it.
    """
    spark = cohort.sparkSession
    lists = F.array_sort(F.array_distinct(F.coalesce("skill_required", F.array().cast("array<string>"))))
    baskets = as_table(cohort.select(lists.alias("has"), F.col("salary_standardized").cast("double").alias("_v")), "baskets")
    total = baskets.count()
    enough = max(least, -(-total * percent // 100))
    if total < enough:
        return spark.createDataFrame([], "skills array<string>, postings bigint, support double, lift double, median_salary double")
    # Half a posting below the least count, as the share is multiplied by the number of postings again.
    model = FPGrowth(itemsCol="has", minSupport=(enough - 0.5) / total).fit(baskets.select("has"))
    found = as_table(model.freqItemsets.select(F.array_sort("items").alias("skills"), F.col("freq").alias("postings")), "skill-sets")

    singles = found.where("size(skills) = 1").select(F.col("skills")[0].alias("skill"), F.col("postings").alias("_of"))
    sets = found.where("size(skills) > 1")
    rated = sets.select("skills", F.explode("skills").alias("skill")).join(singles, "skill").groupBy("skills").agg(
        F.array_sort(F.collect_list(F.struct("skill", "_of"))).alias("single"), F.min_by("skill", F.struct("_of", "skill")).alias("rarest"))
    chance = F.aggregate("single", F.lit(1.0), lambda p, s: p * (s._of / F.lit(float(total))))
    sets = as_table(sets.join(rated, "skills").select("skills", "postings", "rarest", (F.col("postings") / F.lit(total)).alias("support"),
                                                     chance.alias("_chance")), "rated-sets")
    # Equal skill lists with equal pay are one row from here on.
    pay = baskets.where("_v is not null and size(has) > 1").groupBy("has", "_v").agg(F.count(F.lit(1)).alias("_n"))
    holds = pay.withColumn("rarest", F.explode("has")).join(sets.select("skills", "rarest"), "rarest") \
        .where(F.size(F.array_except("skills", "has")) == 0)
    medians = exact_medians(holds.groupBy("skills", "_v").agg(F.sum("_n").alias("_n")), ["skills"])
    return sets.join(medians, "skills", "left").select(
        "skills", "postings", "support", (F.col("support") / F.col("_chance")).alias("lift"), F.col("median").alias("median_salary"))


def career_moves(clean: DataFrame, years: tuple[int, int] = rules.DEFAULT_YEARS, most: int = 5) -> DataFrame:
    """For each ordered pair of role families how far skills carry over, which to learn first, and the change in pay.

    A skill's demand is the share of a family's postings that ask for it.
    skill_overlap is the sum of the smaller demands of all skills over the sum
    of the larger ones. Families come from the rule table, so their pairs are few.
    """
    spark = clean.sparkSession
    skills = F.array_distinct(F.coalesce("skill_required", F.array().cast("array<string>")))
    rows = as_table(clean.where(F.year("date_time").isin(*years)).select(
        "job_main", skills.alias("skills"), F.col("salary_standardized").cast("double").alias("_v")), "family-skills")
    counts = as_table(rows.select("job_main", F.explode("skills").alias("skill")).groupBy("job_main", "skill")
                      .agg(F.count(F.lit(1)).alias("n")), "family-skill-counts")
    sizes = dict(map(tuple, rows.groupBy("job_main").count().collect()))
    medians = dict(map(tuple, exact_medians(rows.groupBy("job_main", "_v").agg(F.count(F.lit(1)).alias("_n")), ["job_main"]).collect()))
    asked = dict(map(tuple, counts.groupBy("job_main").agg(F.sum("n")).collect()))
    change = lambda a, b: medians[b] / medians[a] - 1 if medians.get(a) and b in medians else None
    demand = lambda family: asked.get(family, 0) / sizes[family]
    pairs = spark.createDataFrame(
        [(a, b, sizes[a], sizes[b], demand(a) + demand(b), change(a, b)) for a in sizes for b in sizes if a != b],
        "from_family string, to_family string, _from long, _to long, _demand double, pay_change double")

    there = counts.select(F.col("job_main").alias("to_family"), "skill", F.col("n").alias("_there"))
    here = counts.select(F.col("job_main").alias("from_family"), "skill", F.col("n").alias("_here"))
    both = F.broadcast(pairs).join(there, "to_family").join(here, ["from_family", "skill"], "left") \
        .withColumn("_here", F.coalesce("_here", F.lit(0)))
    # Shares are compared over their common denominator, so without rounding.
    exact = lambda n, of: F.col(n).cast("decimal(18,0)") * F.col(of).cast("decimal(18,0)")
    both = both.withColumn("_more", exact("_there", "_from") - exact("_here", "_to"))
    rank = F.row_number().over(Window.partitionBy("from_family", "to_family").orderBy(F.col("_more").desc(), "skill"))
    learn = both.where("_more > 0").withColumn("rank", rank).where(F.col("rank") <= most).groupBy("from_family", "to_family") \
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "skill"))), lambda s: s.skill).alias("skills_to_learn"))
    shared = both.groupBy("from_family", "to_family").agg(
        F.sum(F.least(F.col("_here") / F.col("_from"), F.col("_there") / F.col("_to"))).alias("_shared"))
    keys = ["from_family", "to_family"]
    shared_demand = F.coalesce("_shared", F.lit(0.0))
    return pairs.join(shared, keys, "left").join(learn, keys, "left").select(
        *keys, F.when(F.col("_demand") > 0, shared_demand / (F.col("_demand") - shared_demand)).alias("skill_overlap"),
        F.coalesce("skills_to_learn", F.array().cast("array<string>")).alias("skills_to_learn"), "pay_change")
