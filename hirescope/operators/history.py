"""What deliveries brought: every version of each posting, and a report for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C


def _dated(rows: DataFrame) -> DataFrame:
    """Rows with a posting_id and a scrape time, which becomes ``valid_from``."""
    return rows.withColumn("valid_from", C.parse_scrape_time(F.col("date_time"))) \
        .where("posting_id is not null and valid_from is not null")


def posting_versions(raw: DataFrame, records: DataFrame) -> DataFrame:
    """One row per posting_id and scrape time: valid_from, source_file, title, company_name, salary.

    raw: the bulk scrape. records: delivered records with file_name,
    delivered_at and record_no. Of several rows with the same posting_id and
    time the one delivered first counts; the bulk scrape came before all files.
    """
    text = ["posting_id", "date_time", "title", "company_name", "salary_standardized"]
    bulk = raw.select(*text, F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
                      F.lit(None).cast("bigint").alias("record_no"))
    files = records.select(*text, F.col("file_name").alias("source_file"), "delivered_at", F.col("record_no").cast("bigint").alias("record_no"))
    rows = _dated(bulk.unionByName(files)).withColumn("salary", C.parse_salary(F.col("salary_standardized")))
    # Nulls come first in a struct, so the bulk scrape wins; the rest only settles repeated rows.
    order = F.struct("delivered_at", "source_file", "record_no", "title", "company_name", "salary")
    version = F.min_by(F.struct("source_file", "title", "company_name", "salary"), order).alias("v")
    return rows.groupBy("posting_id", "valid_from").agg(version).select("posting_id", "valid_from", "v.*")


def with_periods(versions: DataFrame) -> DataFrame:
    """Versions with valid_to (start of the next one), is_current and the change in salary since the one before."""
    own = Window.partitionBy("posting_id").orderBy("valid_from")
    following = F.lead("valid_from").over(own)
    return versions.select("posting_id", "valid_from", following.alias("valid_to"), following.isNull().alias("is_current"),
                           "source_file", "title", "company_name", "salary",
                           (F.col("salary") - F.lag("salary").over(own)).alias("salary_change"))


def posting_history(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Every scraped version of each posting with its period of validity; late records take their place by time."""
    return with_periods(posting_versions(raw, records))


def delivery_report(raw: DataFrame, files: DataFrame, parsed: DataFrame) -> DataFrame:
    """For each delivered file its records by what they brought, against the state that all earlier files left.

    parsed: every record of ``files``, well-formed or not. A file's latest
    version of a posting is compared with the latest one known before, from
    the bulk scrape and from files delivered earlier (ties by name).
    """
    known = _dated(raw.select("posting_id", "date_time")).groupBy("posting_id").agg(F.max("valid_from").alias("latest")) \
        .select("posting_id", "latest", F.lit(None).cast("timestamp_ntz").alias("delivered_at"), F.lit(None).cast("string").alias("file_name"))
    records = parsed.withColumn("valid_from", F.when(F.col("posting_id").isNotNull(), C.parse_scrape_time(F.col("date_time"))))
    usable = F.col("valid_from").isNotNull()
    per_posting = records.groupBy("file_name", "delivered_at", F.when(usable, F.col("posting_id")).alias("posting_id")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("well_formed")).alias("malformed"),
        F.count_if(F.col("well_formed") & ~usable).alias("unusable"), F.max("valid_from").alias("latest"))
    counts = ["records", "malformed", "unusable"]
    # Unusable records form one row per file, which needs no window.
    earlier = Window.partitionBy("posting_id").orderBy(F.col("delivered_at").asc_nulls_first(), F.col("file_name").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    compared = per_posting.where("posting_id is not null").unionByName(known, allowMissingColumns=True) \
        .withColumn("before", F.max("latest").over(earlier)).where("file_name is not null")
    rest = per_posting.where("posting_id is null")
    kinds = {"new_postings": F.col("before").isNull(), "updated_postings": F.col("latest") > F.col("before"),
             "stale_postings": F.col("latest") <= F.col("before")}
    brought = compared.groupBy("file_name").agg(*(F.sum(c).alias(c) for c in counts), *(F.count_if(v).alias(k) for k, v in kinds.items())) \
        .unionByName(rest.select("file_name", *counts), allowMissingColumns=True) \
        .groupBy("file_name").agg(*(F.sum(c).alias(c) for c in (*counts, *kinds)))
    return files.select("file_name", "delivered_at").join(brought, "file_name", "left").select(
        "file_name", "delivered_at", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (*counts, *kinds)))
