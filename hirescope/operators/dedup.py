"""Re-scrapes and cross-board copies of the same job.

``latest_job_versions`` collapses rows sharing the scraper's job key.
``cross_board_duplicates`` links postings that share a job key or identical
content and closes the links transitively. Links are never expanded into
pairs of postings: every posting points at its keys (at most two), and
connected components are found by alternating min-label aggregations
between postings and keys. A key shared by a third of all rows is just a hot
group in a partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..session import reliable


def latest_job_versions(raw: DataFrame) -> DataFrame:
    """Per job key: the newest posting, how often and when it was seen, and on how many boards."""
    ts = C.parse_scrape_time(F.col("date_time"))
    rows = raw.select("job_id", "posting_id", "via", ts.alias("_ts"))
    return rows.groupBy("job_id").agg(
        F.max_by(F.col("posting_id"), F.when(F.col("_ts").isNotNull(), F.struct("_ts", "posting_id")))
        .alias("posting_id"),
        F.count(F.lit(1)).alias("times_seen"),
        F.min("_ts").alias("first_seen"), F.max("_ts").alias("last_seen"),
        F.count_distinct(F.when(F.col("_ts").isNotNull(), F.col("via"))).alias("boards"))


def posting_links(raw: DataFrame) -> DataFrame:
    """posting_id, key: each posting's job key and, when complete, its content key."""
    content = F.when(
        F.col("title").isNotNull() & F.col("company_name").isNotNull() & F.col("description").isNotNull(),
        F.concat(F.lit("c:"), F.sha2(F.to_json(F.array("title", "company_name", "description")), 256)))
    keys = F.array(F.concat(F.lit("j:"), F.col("job_id")), content)
    return raw.select("posting_id", F.explode(keys).alias("key")).where(F.col("key").isNotNull())


def connected_groups(links: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """posting_id, group_id: the smallest posting_id reachable through shared keys.

    Each round sends every posting's label to its keys (min per key) and back
    (min per posting). It runs until no label changes, so every group is
    closed however long its chain. Each round also jumps every label to its
    own posting's label, so a chain of n links closes in about log2(n)
    rounds rather than n.
    """
    # The links are hashed once and stored; every round reads them again.
    links = reliable(links)
    labels = reliable(links.select("posting_id").distinct().withColumn("label", F.col("posting_id")))
    i = 0
    while True:
        key_label = links.join(labels, "posting_id").groupBy("key").agg(F.min("label").alias("kl"))
        step = (links.join(key_label, "key").groupBy("posting_id").agg(F.min("kl").alias("kl"))
                .join(labels, "posting_id")
                .select("posting_id", F.least("label", "kl").alias("label")))
        # Pointer jumping: a label names a posting of the same group, so that
        # posting's label is also reachable. This halves long chains each round.
        hop = step.select(F.col("posting_id").alias("label"), F.col("label").alias("_hop"))
        new = step.join(hop, "label", "left").select(
            "posting_id", F.least("label", F.coalesce("_hop", "label")).alias("label"))
        new = reliable(new) if (i + 1) % checkpoint_every == 0 else new.persist()
        changed = new.join(labels, ["posting_id", "label"], "left_anti").limit(1).count()
        labels.unpersist()
        labels = new
        i += 1
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "group_id")


def cross_board_duplicates(raw: DataFrame) -> DataFrame:
    """posting_id, group_id (smallest posting_id of its group) and group_size."""
    groups = connected_groups(posting_links(raw))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return raw.select("posting_id").join(groups, "posting_id", "left").select(
        "posting_id", F.coalesce("group_id", "posting_id").alias("group_id")) \
        .join(sizes, "group_id", "left").select(
            "posting_id", "group_id", F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"))
