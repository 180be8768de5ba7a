"""Exact medians of groups of any size, from value counts.

Values are first summed up in coarse steps, which tells in which step the
middle of each group lies. Only the counts within that step are then sorted.
So no task holds the values of a large group, and nothing is approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Coarse steps for each factor of e between two values.
STEPS = 1000.0


def medians_and_sizes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, median, size: the exact median of each group and its number of rows, nulls included.

    counts: the keys (null is a group of its own), ``_v`` (double) and ``_n``
    (how often it occurs; a value may come in several rows). The median is the
    middle value, or the mean of the two middle ones; null values don't count,
    and a group that has no others has a null median.
    """
    keys = list(keys)
    step = F.floor(F.signum("_v") * F.log1p(F.abs("_v")) * STEPS)  # never falls as _v rises
    rows = counts.withColumn("_step", step)
    group, before = Window.partitionBy(*keys), (Window.unboundedPreceding, -1)
    filled = F.when(F.col("_step").isNotNull(), F.col("_in"))
    steps = rows.groupBy(*keys, "_step").agg(F.sum("_n").alias("_in")) \
        .withColumn("_size", F.sum("_in").over(group)) \
        .withColumn("_total", F.coalesce(F.sum(filled).over(group), F.lit(0))) \
        .withColumn("_before", F.coalesce(F.sum(filled).over(group.orderBy("_step").rowsBetween(*before)), F.lit(0)))
    first, last = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")  # places of the middle values, from 1
    holds_middle = F.col("_step").isNotNull() & (F.col("_before") < last) & (F.col("_before") + F.col("_in") >= first)
    middle = steps.where(holds_middle | (F.col("_total") == 0)) \
        .select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), F.col("_step").alias("_s"), "_size", "_total", "_before")
    same = F.col("_step").eqNullSafe(F.col("_s"))
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    values = rows.groupBy(*keys, "_step", "_v").agg(F.sum("_n").alias("_n")).join(middle, same)
    within = Window.partitionBy(*keys, "_step").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
    return values.where(F.col("_v").isNull() | (F.col("_upto") - F.col("_n") < last) & (F.col("_upto") >= first)) \
        .groupBy(*keys).agg(((F.min("_v") + F.max("_v")) / 2).alias("median"), F.max("_size").alias("size"))


def exact_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, median of every group that has a value (see ``medians_and_sizes``)."""
    return medians_and_sizes(counts, keys).where(F.col("median").isNotNull()).drop("size")
