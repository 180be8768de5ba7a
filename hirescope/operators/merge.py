"""Merging delivered records into the posting table, and keeping company ids stable.

Each posting_id keeps its newest scrape: the candidate with the latest
``date_time``; on equal times the earliest delivery wins (the bulk scrape
first, then files by delivery time, then file name, then record order). The
winner is picked with one hash aggregation per posting_id using ``min_by``
over an ordering struct, which combines map-side; no window sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import columns as C
from ..schemas import RAW_COLUMNS
from ..session import as_table
from ..sources.versions import VersionedTables
from .star import number_values

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _micros(ts_col: str):
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {ts_col})")


def as_posting_table(raw: DataFrame) -> DataFrame:
    """Bulk rows in the stored layout: 27 columns, delivery position, and the commit that last changed the row.

    Rows whose scrape time does not parse cannot compete and are left out, as in a merge.
    """
    return _dated(raw.select(
        *RAW_COLUMNS, F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("timestamp_ntz").alias("source_delivered_at"),
        F.lit(None).cast("bigint").alias("source_record"), F.lit(0).cast("bigint").alias("changed_in")))


def _delivered_rows(records: DataFrame, changed_in: int = 0) -> DataFrame:
    """Delivered records (file_name, delivered_at, record_no and the 27 text columns) in the stored layout."""
    return _dated(records.select(
        *RAW_COLUMNS, F.col("file_name").alias("source_file"), F.col("delivered_at").alias("source_delivered_at"),
        F.col("record_no").cast("bigint").alias("source_record"), F.lit(changed_in).cast("bigint").alias("changed_in")))


def _dated(rows: DataFrame) -> DataFrame:
    return rows.where(C.parse_scrape_time(F.col("date_time")).isNotNull())


def newest_per_posting(candidates: DataFrame) -> DataFrame:
    """One row per posting_id: the newest scrape, ties to the earliest delivery, then to the stored row."""
    order = F.struct(
        (-_micros("_ts")).alias("a"), F.col("source_record").isNotNull().alias("b"),
        _micros("source_delivered_at").alias("c"), F.col("source_file").alias("d"),
        F.col("source_record").alias("e"), F.col("changed_in").alias("f"))
    row = F.struct(*[c for c in candidates.columns if c != "posting_id"])
    won = candidates.withColumn("_ts", C.parse_scrape_time(F.col("date_time"))) \
        .groupBy("posting_id").agg(F.min_by(row, order).alias("w"))
    return won.select("posting_id", "w.*").select(*candidates.columns)


def merge_scrape_deliveries(raw: DataFrame, records: DataFrame) -> DataFrame:
    """The posting table after upserting delivered records into the bulk scrape."""
    return newest_per_posting(as_posting_table(raw).unionByName(_delivered_rows(records))) \
        .select(*RAW_COLUMNS, "source_file")


def _bucket(buckets: int):
    """Part of the stored posting table that holds a posting_id."""
    return F.pmod(F.xxhash64("posting_id"), F.lit(buckets)).cast("string")


def write_posting_table(postings: DataFrame, path: str, rows_per_bucket: int = 200_000) -> None:
    """Store a posting table in buckets of posting_ids, as many as its size asks for."""
    buckets = 1 + postings.count() // rows_per_bucket
    tables = VersionedTables(postings.sparkSession, path)
    tables.write("postings", newest_per_posting(postings).withColumn("part", _bucket(buckets)),
                 [str(b) for b in range(buckets)])
    tables.commit()


def posting_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored posting table as of its last merge."""
    return VersionedTables(spark, path).read("postings").drop("part")


def merge_into_posting_table(records: DataFrame, path: str) -> DataFrame:
    """Upsert delivered records into the stored table, rewriting only touched buckets.

    Only postings that were delivered again compete; the others of a bucket
    are copied. A merge that stops midway leaves the table as it was. Merging
    the same records again changes nothing, as stored rows win ties. Returns
    the changed postings, which carry this merge's commit in ``changed_in``.
    """
    tables = VersionedTables(records.sparkSession, path)
    change = tables.commit_no + 1
    buckets = len(tables.parts("postings"))
    # Stored once, as delivered files are costly to parse.
    fresh = as_table(_delivered_rows(records, change), "delivered")
    # At most one value per bucket.
    touched = [r.part for r in fresh.select(_bucket(buckets).alias("part")).distinct().collect()]
    current = tables.read("postings", touched).drop("part")
    delivered = fresh.select(F.col("posting_id").alias("_delivered")).distinct()
    again = F.col("posting_id").eqNullSafe(F.col("_delivered"))
    merged = newest_per_posting(current.join(delivered, again, "left_semi").unionByName(fresh)) \
        .unionByName(current.join(delivered, again, "left_anti"))
    stored = tables.write("postings", merged.withColumn("part", _bucket(buckets)), touched)
    tables.commit()
    return stored.where(F.col("changed_in") == change).drop("part")


def extend_company_keys(existing: DataFrame, new_names: DataFrame) -> DataFrame:
    """Existing company rows unchanged, plus ids after the largest for names not seen before."""
    fresh = (new_names.where(F.col("company_name").isNotNull()).select("company_name").distinct()
             .join(existing.select("company_name"), "company_name", "left_anti"))
    top = existing.select(F.coalesce(F.max("company_id"), F.lit(0))).scalar()
    numbered = number_values(fresh, "company_name", "_n")
    added = numbered.select((top + F.col("_n")).cast("bigint").alias("company_id"), "company_name")
    return existing.unionByName(added)
