"""Schemas of every layer: raw text, clean typed postings and the star tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 text columns of a scraped posting, in the scraper's CSV order.
RAW_COLUMNS = (
    "posting_id", "index", "title", "company_name", "location", "via", "description",
    "extensions", "job_id", "thumbnail", "posted_at", "schedule_type", "work_from_home",
    "salary", "search_term", "date_time", "search_location", "commute_time", "salary_pay",
    "salary_rate", "salary_avg", "salary_min", "salary_max", "salary_hourly", "salary_yearly",
    "salary_standardized", "description_tokens",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

SALARY_TYPE = T.DecimalType(18, 4)

CLEAN_COLUMNS = (
    "posting_id", "title", "company_name", "location", "platform", "schedule_type",
    "work_from_home", "date_time", "salary_standardized", "skill_required", "job_main",
    "job_level",
)

CLEAN_SCHEMA = T.StructType([
    T.StructField("posting_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("schedule_type", T.StringType()),
    T.StructField("work_from_home", T.BooleanType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("salary_standardized", SALARY_TYPE),
    T.StructField("skill_required", T.ArrayType(T.StringType())),
    T.StructField("job_main", T.StringType()),
    T.StructField("job_level", T.StringType()),
])

FACT_COLUMNS = (
    "posting_id", "title", "schedule_type", "work_from_home", "date_time",
    "salary_standardized", "job_level", "job_id", "company_id", "location_id", "platform_id",
)

SCRAPE_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

TAKEDOWN_SCHEMA = T.StructType([
    T.StructField("takedown_id", T.LongType()),
    T.StructField("posting_id", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])
