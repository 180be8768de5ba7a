"""Groups of rows that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import as_table


def components(links: DataFrame) -> DataFrame:
    """id, label: equal for ids that are connected by shared keys. links: id, key, both filled.

    In each round every key learns the least label of its ids, every id the
    least of its keys, and then the label that this label's own id has got. So
    a chain of n links closes in about log n rounds. Rounds go on until no key
    sees two labels. Each is written to the shared folder, which keeps plans
    short and makes a lost executor cost one round at most.
    """
    links = as_table(links.select("id", "key"), "links")
    labels = links.select("id").distinct().withColumn("label", F.col("id"))
    while True:
        keys = as_table(links.join(labels, "id").groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")), "keys")
        if keys.where("low < high").isEmpty():
            return labels
        lower = as_table(links.join(keys, "key").groupBy("id").agg(F.min("low").alias("label")), "lower-labels")
        further = lower.select(F.col("id").alias("label"), F.col("label").alias("further"))
        labels = as_table(lower.join(further, "label").select("id", F.col("further").alias("label")), "labels")
