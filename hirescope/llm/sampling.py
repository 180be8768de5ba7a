"""Repeatable samples of rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A pseudorandom double in [0, 1) that depends only on the columns and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)) / F.lit(float(1 << 30))


def balanced_sample(rows: DataFrame, key: str, by: str, per_group: int, seed: int = 0,
                    weight: str | None = None) -> DataFrame:
    """About ``per_group`` rows of each value of ``by`` (all of a smaller group).

    Rows are drawn by a hash of ``key``, so repeated runs draw the same rows.
    Group sizes are counted over the whole table first; the number of distinct
    values of ``by`` must be small, as for classes and languages. ``weight``
    names a new column: how many rows of its group each drawn row stands for.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(by).count().collect() if r[0] is not None}
    drawn, stands_for = F.lit(False), F.lit(1.0)
    for value, count in sizes.items():
        drawn = drawn | ((F.col(by) == F.lit(value)) & (unit_hash(key, seed=seed) < per_group / count))
        stands_for = F.when(F.col(by) == F.lit(value), F.lit(max(1.0, count / per_group))).otherwise(stands_for)
    return rows.where(drawn).withColumn(weight, stands_for) if weight else rows.where(drawn)
