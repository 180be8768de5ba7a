"""Report statistics built on the cohort analyses: shares, moments, histograms,
significance tests, box plots, trend lines and state-level summaries.

All per-posting work is a distributed aggregation. Python runs only on the
handful of aggregated numbers of a significance test.
"""

from __future__ import annotations

import statistics
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import distributions as D
from ..functions import rules
from . import analysis as A
from .analysis import Cohort



def share_of_total(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Add share: each row's count over the sum of all rows, which is added up by all tasks."""
    return counts.withColumn("share", F.col(count_col) / counts.select(F.sum(count_col)).scalar())


def share_within_group(counts: DataFrame, by: Sequence[str], count_col: str = "count") -> DataFrame:
    """Add share: each row's count over the sum of its group."""
    return counts.withColumn("share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*by)))


def band_shares(family_postings: DataFrame) -> DataFrame:
    """Each salary band's fraction of the family's postings, the null band included."""
    return share_of_total(A.salary_distribution(family_postings))


def level_shares(cohort: Cohort) -> DataFrame:
    """Each level's fraction of the postings that have a level."""
    return share_of_total(A.level_distribution(cohort))


def top_platform_shares(cohort: Cohort, n: int = 10) -> DataFrame:
    """The n largest boards and their share of all board-named postings."""
    counts = share_of_total(A.platform_counts(cohort))
    return counts.orderBy(F.col("count").desc(), F.col("platform_name").asc()).limit(n)


def company_platform_mix(cohort: Cohort) -> DataFrame:
    """Postings per (company, board) and their share of the company's postings."""
    counts = (cohort.postings.where(F.col("company_name").isNotNull() & F.col("platform").isNotNull())
              .groupBy("company_name", F.col("platform").alias("platform_name"))
              .agg(F.count(F.lit(1)).alias("count")))
    return share_within_group(counts, ["company_name"])


def state_level_mix(cohort: Cohort) -> DataFrame:
    """Each level's share of the state's levelled postings."""
    return share_within_group(A.level_by_state(cohort), ["state"])


def skill_mention_rate(cohort: Cohort, clean: DataFrame, n: int = 10) -> DataFrame:
    """Mentions of the top skills per clean posting and per cohort posting."""
    total_all = clean.select(F.count(F.lit(1))).scalar()
    total_cohort = cohort.postings.select(F.count(F.lit(1))).scalar()
    return A.top_skills(cohort, n).select(
        "skill_name", "count",
        (F.col("count") / total_all).alias("rate_all"),
        (F.col("count") / total_cohort).alias("rate_cohort"))


def _remote_share(cohort: Cohort, col: str, name: str) -> DataFrame:
    counts = A._remote_counts(cohort, col, "remote", "onsite").withColumnRenamed(col, name)
    return counts.select(
        name, "remote", "onsite",
        (F.col("remote") / (F.col("remote") + F.col("onsite"))).alias("share"),
        (F.col("onsite") == 0).alias("remote_only"))


def company_remote_share(cohort: Cohort) -> DataFrame:
    """Remote fraction of each company's postings; flags remote-only companies."""
    return _remote_share(cohort, "company_name", "company_name")


def platform_remote_share(cohort: Cohort) -> DataFrame:
    """Remote fraction of each board's postings; flags remote-only boards."""
    return _remote_share(cohort, "platform", "platform_name")


def level_pay_progression(cohort: Cohort, order: Sequence[str] = rules.LEVEL_ORDER) -> DataFrame:
    """Percent change of median pay from each level to the next present level."""
    rank = F.create_map(*[x for i, lvl in enumerate(order) for x in (F.lit(lvl), F.lit(i))])
    med = A.salary_by_level(cohort).where(F.col("job_level").isin(list(order))) \
        .withColumn("_rank", F.element_at(rank, F.col("job_level")))
    prev = F.lag("median_sal").over(Window.partitionBy().orderBy("_rank"))
    return med.select(
        "job_level", "median_sal",
        F.when(prev != 0, F.lit(100.0) * (F.col("median_sal") - prev) / prev).alias("pct_change"))


def market_summary(cohort: Cohort, clean: DataFrame) -> DataFrame:
    """Headline counts, distinct companies and states, and the salary range."""
    total_all = clean.select(F.count(F.lit(1))).scalar()
    s = F.col("salary_standardized")
    return cohort.postings.agg(
        F.count(F.lit(1)).alias("cohort_postings"),
        F.count_distinct("company_name").alias("companies"),
        F.count_distinct("state").alias("states"),
        F.min(s).cast("double").alias("min_salary"),
        F.max(s).cast("double").alias("max_salary"),
    ).select(
        total_all.cast("bigint").alias("total_postings"), "cohort_postings",
        F.try_divide(F.col("cohort_postings"), total_all).cast("double").alias("cohort_share"),
        "companies", "states", "min_salary", "max_salary")


# --- the three salary samples ---------------------------------------------------------------

SAMPLES = ("remote", "onsite", "company_medians")


def salary_samples(cohort: Cohort, names: Sequence[str] = SAMPLES) -> DataFrame:
    """sample, value: remote and on-site salaries (to cents) and company medians.

    Remote and on-site values come from one pass over the postings; company
    medians from one aggregation.
    """
    out = None
    if "remote" in names or "onsite" in names:
        kinds = [k for k in ("remote", "onsite") if k in names]
        label = F.when(F.col("remote"), F.lit("remote")).otherwise(F.lit("onsite"))
        out = cohort.postings.select(
            label.alias("sample"),
            F.round(F.col("salary_standardized"), 2).cast("double").alias("value")) \
            .where(F.col("sample").isin(kinds))
    if "company_medians" in names:
        med = A.salary_by_company(cohort).select(
            F.lit("company_medians").alias("sample"), F.col("median_sal").alias("value"))
        out = med if out is None else out.unionByName(med)
    return out.where(F.col("value").isNotNull())


def _sample_names(spark, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "sample string")


def salary_moments(cohort: Cohort) -> DataFrame:
    """n, mean, sample variance, skewness G1 and excess kurtosis G2 per sample.

    Spark's ``skewness`` and ``kurtosis`` aggregates keep running central
    moments (numerically stable, mergeable across tasks) and return the
    population ratios g1 and g2; the sample-corrected forms follow from n.
    """
    vals = salary_samples(cohort)
    agg = vals.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.var_samp("value").alias("_var"), F.var_pop("value").alias("_m2"),
        F.skewness("value").alias("_g1"), F.kurtosis("value").alias("_g2"))
    names = _sample_names(cohort.postings.sparkSession, SAMPLES)
    df = names.join(agg, "sample", "left")
    n = F.col("n").cast("double")
    spread = F.col("_m2") > 0
    variance = F.when(F.col("n") >= 2, F.col("_var"))
    skew = F.when((F.col("n") >= 3) & spread, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when((F.col("n") >= 4) & spread,
                  ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return df.select("sample", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean",
                     variance.alias("variance"), skew.alias("skewness"), kurt.alias("kurtosis"))


def salary_histogram(cohort: Cohort, bins: int = 7) -> DataFrame:
    """Equal-width histogram of each sample; the maximum falls in the last bin."""
    vals = salary_samples(cohort)
    rng = vals.groupBy("sample").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    # One row per sample, so salaries are not shuffled by three names.
    binned = vals.join(F.broadcast(rng), "sample").withColumn("_w", w)
    raw_bin = F.floor(F.try_divide(F.col("value") - F.col("lo"), F.col("_w"))).cast("int") + 1
    clamped = F.coalesce(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)), F.lit(1))
    lower_of = lambda b: F.col("lo") + (b - 1) * F.col("_w")
    upper_of = lambda b: F.col("lo") + b * F.col("_w")
    # Keep bins consistent with the edges as reported: lower <= v < upper.
    fixed = (F.when(F.col("_w") == 0, F.lit(1))
             .when((F.col("_b") > 1) & (F.col("value") < lower_of(F.col("_b"))), F.col("_b") - 1)
             .when((F.col("_b") < bins) & (F.col("value") >= upper_of(F.col("_b"))), F.col("_b") + 1)
             .otherwise(F.col("_b")))
    counts = (binned.withColumn("_b", clamped).withColumn("bin", fixed)
              .groupBy("sample", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.withColumn("_w", w).select(
        "sample", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "_w")
    return (grid.join(counts, ["sample", "bin"], "left")
            .select("sample", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("_w")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def normal_probability_points(cohort: Cohort, points: int = 99) -> DataFrame:
    """Sample quantiles of remote and on-site salaries against standard normal quantiles."""
    ps = [i / (points + 1) for i in range(1, points + 1)]
    zs = [statistics.NormalDist().inv_cdf(p) for p in ps]
    vals = salary_samples(cohort, ("remote", "onsite"))
    q = C.salary_counts(vals, "sample", value="value").where(F.col("_v").isNotNull()) \
        .groupBy("sample").agg(C.counted_quantile(ps).alias("_q"))
    pz = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.array(*[F.lit(z) for z in zs]).alias("z"),
                      F.col("_q").alias("salary"))
    return q.select("sample", F.inline(pz))


def _two_sample_stats(cohort: Cohort) -> DataFrame:
    s = F.col("salary_standardized").cast("double")
    r = F.col("remote")
    has = s.isNotNull()
    return cohort.postings.agg(
        F.count_if(r & has).alias("n_remote"), F.count_if(~r & has).alias("n_onsite"),
        F.avg(F.when(r, s)).alias("mean_remote"), F.avg(F.when(~r, s)).alias("mean_onsite"),
        F.var_samp(F.when(r, s)).alias("var_remote"), F.var_samp(F.when(~r, s)).alias("var_onsite"))


def variance_f_test(cohort: Cohort) -> DataFrame:
    """F = remote variance / on-site variance, with both degrees of freedom."""
    st = _two_sample_stats_rounded(cohort)
    return st.select(
        F.when(F.col("var_onsite") != 0, F.col("var_remote") / F.col("var_onsite")).alias("f_stat"),
        (F.col("n_remote") - 1).cast("bigint").alias("df1"),
        (F.col("n_onsite") - 1).cast("bigint").alias("df2"))


def _two_sample_stats_rounded(cohort: Cohort) -> DataFrame:
    """Sample statistics of the remote and on-site salary samples (to cents)."""
    vals = salary_samples(cohort, ("remote", "onsite"))
    r = F.col("sample") == "remote"
    v = F.col("value")
    return vals.agg(
        F.count_if(r).alias("n_remote"), F.count_if(~r).alias("n_onsite"),
        F.avg(F.when(r, v)).alias("mean_remote"), F.avg(F.when(~r, v)).alias("mean_onsite"),
        F.var_samp(F.when(r, v)).alias("var_remote"), F.var_samp(F.when(~r, v)).alias("var_onsite"))


def _welch(st: DataFrame) -> DataFrame:
    a = F.col("var_remote") / F.col("n_remote")
    b = F.col("var_onsite") / F.col("n_onsite")
    df = F.try_divide((a + b) * (a + b),
                      a * a / (F.col("n_remote") - 1) + b * b / (F.col("n_onsite") - 1))
    t = F.try_divide(F.col("mean_remote") - F.col("mean_onsite"), F.sqrt(a + b))
    return st.withColumn("t_stat", t).withColumn("df_raw", df)


def welch_t_test(cohort: Cohort) -> DataFrame:
    """Welch t for the remote minus on-site mean gap and its rounded degrees of freedom."""
    w = _welch(_two_sample_stats_rounded(cohort))
    return w.select("mean_remote", "mean_onsite", "t_stat",
                    F.round(F.col("df_raw"), 0).cast("bigint").alias("df"))


_TEST_SCHEMA = ("test string, tails int, statistic double, df1 bigint, df2 bigint, "
                "p_value double, critical double, reject boolean")


def _test_rows(batches, alpha: float):
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            f, d1, d2 = r.f_stat, r.n_remote - 1, r.n_onsite - 1
            if f is not None and not pd.isna(f) and d1 > 0 and d2 > 0:
                p = min(D.f_cdf(f, d1, d2), D.f_upper_tail(f, d1, d2))
                rows.append(("f", 1, f, d1, d2, p, D.f_quantile(1 - alpha, d1, d2), p < alpha))
            else:
                rows.append(("f", 1, None, d1, d2, None, None, None))
            t, dfr = r.t_stat, r.df_raw
            if t is not None and not pd.isna(t) and dfr is not None and not pd.isna(dfr) and round(dfr) > 0:
                df = int(round(dfr))
                p1 = D.t_upper_tail(abs(t), df)
                rows.append(("t", 1, t, df, None, p1, D.t_quantile(1 - alpha, df), p1 < alpha))
                p2 = min(1.0, 2 * p1)
                rows.append(("t", 2, t, df, None, p2, D.t_quantile(1 - alpha / 2, df), p2 < alpha))
            else:
                rows.append(("t", 1, None, None, None, None, None, None))
                rows.append(("t", 2, None, None, None, None, None, None))
        out = pd.DataFrame(rows, columns=["test", "tails", "statistic", "df1", "df2",
                                          "p_value", "critical", "reject"])
        yield out.astype({"tails": "int32", "df1": "Int64", "df2": "Int64",
                          "statistic": "float64", "p_value": "float64", "critical": "float64",
                          "reject": "boolean"})


def remote_pay_gap_tests(cohort: Cohort, alpha: float = 0.05) -> DataFrame:
    """F test of variances and Welch t test of means, remote against on-site pay.

    The samples are reduced to one row of counts, means and variances by a
    distributed aggregation; only that row reaches Python, which adds the
    p-values and critical values.
    """
    st = _welch(_two_sample_stats(cohort)).withColumn(
        "f_stat", F.when(F.col("var_onsite") != 0, F.col("var_remote") / F.col("var_onsite")))
    return st.select("n_remote", "n_onsite", "f_stat", "t_stat", "df_raw") \
        .mapInPandas(lambda it: _test_rows(it, alpha), _TEST_SCHEMA)


def platform_salary_quartiles(cohort: Cohort, platforms: Sequence[str] = rules.FOCUS_PLATFORMS) -> DataFrame:
    """min, quartiles, max and IQR of salaries on each named board."""
    s = A.platform_salaries(cohort, platforms).where(F.col("salary_standardized").isNotNull())
    q = C.salary_counts(s, "platform_name").groupBy("platform_name").agg(
        F.min("_v").alias("min"),
        C.counted_quantile([0.25, 0.5, 0.75]).alias("_q"),
        F.max("_v").alias("max"))
    return q.select("platform_name", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max", (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"))


def skill_count_trendline(cohort: Cohort) -> DataFrame:
    """Least-squares slope and intercept of mean salary against mention count."""
    pts = A.salary_by_skill_count(cohort).where(F.col("avg_salary").isNotNull())
    x, y = F.col("skill_count").cast("double"), F.col("avg_salary").cast("double")
    enough = F.count_distinct("skill_count") >= 2
    return pts.agg(F.when(enough, F.regr_slope(y, x)).alias("slope"),
                   F.when(enough, F.regr_intercept(y, x)).alias("intercept"))


def wfh_share(cohort: Cohort) -> DataFrame:
    """Monthly work-from-home share with the plain and pooled yearly averages."""
    t = A.wfh_trend(cohort)
    total = F.col("wfh") + F.col("non_wfh")
    year = Window.partitionBy("year")
    return t.select(
        "year", "month", (F.col("wfh") / total).alias("share"),
        F.avg(F.col("wfh") / total).over(year).alias("year_mean_share"),
        (F.sum("wfh").over(year) / F.sum(total).over(year)).alias("year_pooled_share"))


def top_paying_companies(cohort: Cohort, n: int = 10) -> DataFrame:
    """The n companies with the highest median salary, null medians first."""
    return A.salary_by_company(cohort).orderBy(
        F.col("median_sal").desc_nulls_first(), F.col("company_name").asc()).limit(n)


def trend_extremes(trend: DataFrame, series: Sequence[str]) -> DataFrame:
    """First, last, peak and trough of monthly series per year; earliest month wins ties."""
    stack = ", ".join(f"'{s}', cast(`{s}` as double)" for s in series)
    long = trend.select("year", "month", F.expr(f"stack({len(series)}, {stack}) as (series, value)"))
    v, m = F.col("value"), F.col("month")
    return long.groupBy("series", "year").agg(
        F.min_by(v, m).alias("first"), F.max_by(v, m).alias("last"),
        F.min_by(m, F.when(v.isNotNull(), F.struct(-v, m))).alias("peak_month"),
        F.max(v).alias("peak"),
        F.min_by(m, F.when(v.isNotNull(), F.struct(v, m))).alias("trough_month"),
        F.min(v).alias("trough"))


def hiring_trend_extremes(cohort: Cohort) -> DataFrame:
    """Start, end, peak and low of monthly volume and median pay per year."""
    return trend_extremes(A.hiring_trend(cohort), ("posting_count", "median_sal"))


def state_dispersion(cohort: Cohort) -> DataFrame:
    """Mean, median and spread across states of posting counts and median pay."""
    counts = A.postings_by_state(cohort).select(F.lit("count").alias("metric"),
                                               F.col("count").cast("double").alias("v"))
    pay = A.salary_by_state(cohort).where(F.col("median_sal").isNotNull()) \
        .select(F.lit("median_sal").alias("metric"), F.col("median_sal").alias("v"))
    stats = counts.unionByName(pay).groupBy("metric").agg(
        F.avg("v").alias("mean"), F.percentile("v", F.lit(0.5)).alias("median"),
        F.stddev_samp("v").alias("stddev"))
    names = cohort.postings.sparkSession.createDataFrame([("count",), ("median_sal",)], "metric string")
    return names.join(stats, "metric", "left")


def top_cities_by_state(cohort: Cohort, states: int = 3, k: int = 3) -> DataFrame:
    """The k busiest cities (text before the last comma) of the busiest states."""
    top_states = A.postings_by_state(cohort).orderBy(F.col("count").desc(), F.col("state").asc()) \
        .limit(states).select("state")
    rows = cohort.postings.where(F.col("state").isNotNull()).join(top_states, "state", "left_semi")
    city = F.regexp_extract(F.col("location"), r"(?s)^(.*),", 1)
    counts = rows.groupBy("state", city.alias("city")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("state").orderBy(F.col("count").desc(), F.col("city").asc())
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def state_volume_vs_pay(cohort: Cohort) -> DataFrame:
    """Each state's volume beside its median pay, and their correlation across states."""
    joined = A.postings_by_state(cohort).join(A.salary_by_state(cohort), "state")
    x = F.when(F.col("median_sal").isNotNull(), F.col("count").cast("double"))
    y = F.col("median_sal")
    corr = F.try_divide(F.covar_samp(x, y).over(Window.partitionBy()), F.stddev_samp(x).over(Window.partitionBy()) * F.stddev_samp(y).over(Window.partitionBy()))
    return joined.select("state", "count", "median_sal", corr.alias("correlation"))


def level_state_matrix(cohort: Cohort, levels: Sequence[str] = rules.LEVEL_ORDER) -> DataFrame:
    """One row per state, one count column per level in career order."""
    lvl = A.level_by_state(cohort)
    cols = [F.sum(F.when(F.col("job_level") == F.lit(l), F.col("count")).otherwise(0)).cast("bigint")
            .alias(l.lower().replace("-", "_").replace(" ", "_")) for l in levels]
    return lvl.groupBy("state").agg(*cols)
