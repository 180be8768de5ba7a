"""Continuous versions of the ingest, merge and counting jobs.

Sources are Parquet file streams: each arriving file is picked up once, and
the source's progress lives in the query's checkpoint folder, so a stopped
job resumes where it left off. Sinks use ``foreachBatch`` with writes keyed
by the micro-batch id (dynamic partition overwrite), so a batch that is run
again after a failure replaces its own output instead of doubling it.
Running counts keep their state in the checkpoint; no watermark is set
because late rows, even months behind, must still count (the key space is
months or skills, so the state stays small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import analysis as A
from ..operators import cleaning as CL
from ..operators import merge as M
from ..schemas import CLEAN_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, SCRAPE_FILE_SCHEMA
from ..sources.delivered import parse_delivered_files
from ..sources.versions import VersionedTables


def _run(writer, checkpoint: str, max_files: int | None = None):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _file_stream(spark: SparkSession, source: str, schema, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def stream_ingest_files(spark: SparkSession, source: str, landing_root: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Land delivered files from a stream; returns the landed well-formed records.

    ``source`` is a folder or glob of Parquet files with file_name,
    delivered_at and content. Well-formed records go to
    ``landing_root/records``, malformed ones to ``landing_root/quarantine``,
    both partitioned by micro-batch id.
    """
    root = landing_root.rstrip("/")

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_delivered_files(batch).withColumn("batch", F.lit(batch_id)).persist()
        (parsed.where("well_formed").select("file_name", "delivered_at", "record_no", *RAW_COLUMNS, "batch")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{root}/records"))
        (parsed.where("NOT well_formed").select("file_name", "record_no", "field_count", "record_text", "batch")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{root}/quarantine"))
        parsed.unpersist()

    stream = _file_stream(spark, source, SCRAPE_FILE_SCHEMA, max_files)
    _run(stream.writeStream.foreachBatch(land), checkpoint)
    return spark.read.parquet(f"{root}/records").select("file_name", *RAW_COLUMNS)


def stream_merge_deliveries(spark: SparkSession, raw: DataFrame, source: str, table_path: str,
                            checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Upsert each arriving file into the posting table; returns the table.

    The table starts as ``raw`` (if it does not exist yet) and is partitioned
    by posting_id bucket; each micro-batch rewrites only the buckets its
    records touch. Merging the same batch twice gives the same table.
    """
    if not VersionedTables(spark, table_path).parts("postings"):
        M.write_posting_table(M.as_posting_table(raw), table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        records = parse_delivered_files(batch).where("well_formed")
        M.merge_into_posting_table(records, table_path)

    stream = _file_stream(spark, source, SCRAPE_FILE_SCHEMA, max_files)
    _run(stream.writeStream.foreachBatch(merge), checkpoint)
    return M.posting_table(spark, table_path)


def _clean_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    raw = _file_stream(spark, source, RAW_SCHEMA, max_files)
    return CL.typed_postings(raw).where(F.size("errors") == 0).select(*CLEAN_COLUMNS)


def _versioned(path: str):
    """Write each micro-batch's complete result under its own batch id.

    A batch that runs again after a failure replaces only its own folder, and
    a reader keeps seeing the previous complete result until the new one is
    written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))
    return write


def _latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result written by ``_versioned``."""
    stored = spark.read.parquet(path)
    newest = stored.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch") == F.lit(newest)).drop("batch")


def stream_monthly_postings(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    """Running monthly cohort postings and work-from-home counts from streamed raw rows."""
    cohort = A.data_analyst_cohort(_clean_stream(spark, source, max_files))
    wfh = F.col("work_from_home")
    counts = cohort.groupBy(F.year("date_time").alias("year"), F.month("date_time").alias("month")).agg(
        F.count(F.lit(1)).alias("posting_count"), F.count_if(wfh).alias("wfh"), F.count_if(~wfh).alias("non_wfh"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_versioned(result_path)), checkpoint)
    return _latest(spark, result_path)


def stream_skill_counts(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                        max_files: int | None = None,
                        family: str = rules.DEFAULT_FAMILY, years=rules.DEFAULT_YEARS) -> DataFrame:
    """Running mention counts per skill in cohort postings from streamed raw rows."""
    cohort = A.data_analyst_cohort(_clean_stream(spark, source, max_files), family, years)
    counts = cohort.select(F.explode("skill_required").alias("skill_name")) \
        .groupBy("skill_name").agg(F.count(F.lit(1)).alias("count"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_versioned(result_path)), checkpoint)
    return _latest(spark, result_path)
