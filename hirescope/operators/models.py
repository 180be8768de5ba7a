"""Linear salary models fitted with distributed normal equations.

Features are sparse 0/1 indicators (level, remote, top skills) plus an
intercept. Each distinct set of active features emits the products of its own
features (at most a few dozen pairs); summing them per
feature pair gives X'X and X'y in one aggregation. Only that small matrix,
one per model, is solved in Python (``applyInPandas`` per model group), with
the minimum-norm least-squares solution when the features are collinear.
Features and predictions are computed in the posting's own row, so postings
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C


# Weight of the L2 penalty of the prediction model, in postings.
RIDGE = 10.0


def posting_features(postings: DataFrame, top_skills: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``postings`` with ``features``, the active 0/1 features of each posting.

    ``postings`` has job_level, location, skill_required and the group
    columns; ``top_skills`` has the group columns and skill_name. Groups are
    few, such as role families, and so are their top skills.
    """
    g = list(group_cols)
    if g:
        # A few names per group, however many postings there are.
        named = top_skills.groupBy(*g).agg(F.collect_set("skill_name").alias("_top"))
        rows = postings.join(F.broadcast(named), g, "left")
    else:
        rows = postings.withColumn("_top", top_skills.select(F.collect_set("skill_name")).scalar())
    general = F.array(
        F.lit("intercept"),
        F.when(F.col("job_level").isNotNull(), F.concat(F.lit("level:"), F.col("job_level"))),
        F.when(C.is_remote(F.col("location")), F.lit("remote")))
    skills = F.transform(F.array_intersect("skill_required", "_top"), lambda s: F.concat(F.lit("skill:"), s))
    features = F.array_compact(F.concat(general, F.coalesce(skills, F.array().cast("array<string>"))))
    return rows.withColumn("features", features).drop("_top")


def with_target(postings: DataFrame) -> DataFrame:
    """``postings`` with their salary as ``y``."""
    return postings.withColumn("y", F.col("salary_standardized").cast("double"))


def normal_equations(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Group columns, fi, fj, xx (sum of x_i x_j) and xy (sum of x_i y, on the diagonal rows).

    ``rows`` has the group columns, features and y.
    """
    g = list(group_cols)
    # Postings with the same features are one row before they are spread over pairs.
    alike = rows.groupBy(*g, F.array_sort("features").alias("features")).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))
    pairs = alike.select(*g, "n", "y", F.explode("features").alias("fi"), "features").select(
        *g, "n", "y", "fi", F.explode("features").alias("fj"))
    return pairs.groupBy(*g, "fi", "fj").agg(
        F.sum("n").cast("double").alias("xx"),
        F.sum(F.when(F.col("fi") == F.col("fj"), F.col("y"))).alias("xy"))


def _solver(group_cols: Sequence[str], ridge: float = 0.0):
    g = list(group_cols)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        names = sorted(set(pdf["fi"]))
        idx = {n: i for i, n in enumerate(names)}
        k = len(names)
        xtx = np.zeros((k, k))
        xty = np.zeros(k)
        for fi, fj, xx, xy in zip(pdf["fi"], pdf["fj"], pdf["xx"], pdf["xy"]):
            xtx[idx[fi], idx[fj]] = xx
            if fi == fj:
                xty[idx[fi]] = xy
        # X'X of 0/1 features holds counts, so it is well scaled; lstsq gives the
        # minimum-norm solution when features are collinear. A ridge penalty acts
        # like ``ridge`` extra postings with no effect for every feature but the
        # intercept, pulling rarely seen features toward the group mean.
        penalty = np.array([0.0 if n == "intercept" else ridge for n in names])
        beta = np.linalg.lstsq(xtx + np.diag(penalty), xty, rcond=1e-10)[0]
        n = float(xtx[idx["intercept"], idx["intercept"]]) if "intercept" in idx else 0.0
        out = pd.DataFrame({"feature": names, "coefficient": beta, "n": int(n)})
        for c in g:
            out.insert(0, c, pdf[c].iloc[0])
        return out

    return solve


def fit_linear_model(rows: DataFrame, group_cols: Sequence[str] = (), ridge: float = 0.0) -> DataFrame:
    """Group columns, feature, coefficient, n: least-squares coefficients per model group.

    ``rows`` has the group columns, features and y. With ``ridge`` > 0 every coefficient but the intercept is shrunk by an L2
    penalty of that weight; 0 gives ordinary least squares.
    """
    g = list(group_cols)
    ne = normal_equations(rows, g)
    schema = ", ".join([f"`{c}` string" for c in g] + ["feature string", "coefficient double", "n bigint"])
    if g:
        return ne.groupBy(*g).applyInPandas(_solver(g, ridge), schema)
    return ne.withColumn("_model", F.lit(0)).groupBy("_model").applyInPandas(
        lambda pdf: _solver([], ridge)(pdf.drop(columns=["_model"])), schema)


def predict(rows: DataFrame, coefficients: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``prediction``, the sum of the coefficients of active features.

    Rows of a group without a model are left out.
    """
    g = list(group_cols)
    model = F.map_from_entries(F.collect_list(F.struct("feature", "coefficient")))
    if g:
        # One small map per group.
        rows = rows.join(F.broadcast(coefficients.groupBy(*g).agg(model.alias("_model"))), g)
    else:
        rows = rows.withColumn("_model", coefficients.select(model).scalar())
    effect = lambda total, f: total + F.coalesce(F.try_element_at("_model", f), F.lit(0.0))
    return rows.withColumn("prediction", F.aggregate("features", F.lit(0.0), effect)).drop("_model")


def top_skills_by_group(postings: DataFrame, group_cols: Sequence[str] = (), n: int = 10) -> DataFrame:
    """The n most mentioned skills per group, ties by name."""
    g = list(group_cols)
    counts = postings.select(*g, F.explode("skill_required").alias("skill_name")) \
        .groupBy(*g, "skill_name").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("skill_name").asc()]
    if not g:
        # A distributed top-n: each task keeps its n best, then one merge.
        return counts.orderBy(*order).limit(n).drop("count")
    w = Window.partitionBy(*g).orderBy(*order)
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn", "count")


def salary_regression(cohort_postings: DataFrame, n_skills: int = 10) -> DataFrame:
    """feature, coefficient, n: salary on level, remote and top-skill indicators.

    ``cohort_postings`` are clean cohort rows (with skill_required). Rows with
    a null salary are left out of the fit.
    """
    rows = cohort_postings.where(F.col("salary_standardized").isNotNull())
    top = top_skills_by_group(cohort_postings, (), n_skills)
    fitted = fit_linear_model(with_target(posting_features(rows, top)))
    # A top skill or remote status that no salaried posting has is listed too, without effect.
    remote = rows.agg(F.count(F.lit(1))).select(F.lit("remote").alias("feature"))
    listed = remote.unionByName(top.select(F.concat(F.lit("skill:"), F.col("skill_name")).alias("feature")))
    unused = listed.join(fitted, "feature", "left_anti").select(
        "feature", F.lit(0.0).alias("coefficient"), F.coalesce(rows.select(F.count(F.lit(1))).scalar(), F.lit(0)).alias("n"))
    return fitted.unionByName(unused)


def fit_quality(rows: DataFrame, coefficients: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Group columns, n, r2 and rmse of a fitted model on its training rows."""
    g = list(group_cols)
    pred = predict(rows, coefficients, g)
    resid = F.col("y") - F.col("prediction")
    stats = pred.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.sum(resid * resid).alias("sse"),
        F.var_pop("y").alias("_vy"))
    return stats.select(*g, "n", (1 - F.try_divide(F.col("sse"), F.col("n") * F.col("_vy"))).alias("r2"),
                        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))


def salary_prediction(candidates: DataFrame, n_skills: int = 10, ridge: float = RIDGE) -> DataFrame:
    """Predicted salary for postings lacking one, from a model per role family.

    ``candidates`` are typed postings (posting_id, job_main, job_level,
    location, skill_required, salary_standardized). Each family's model is
    fitted on its salaried rows; postings without a salary get a prediction.
    Families with no salaried rows give no prediction.
    """
    g = ["job_main"]
    train = candidates.where(F.col("salary_standardized").isNotNull())
    top = top_skills_by_group(train, g, n_skills)
    coef = fit_linear_model(with_target(posting_features(train, top, g)), g, ridge)
    todo = candidates.where(F.col("salary_standardized").isNull())
    pred = predict(posting_features(todo, top, g), coef, g)
    return pred.select("posting_id", "job_main", F.col("prediction").alias("predicted_salary"))
