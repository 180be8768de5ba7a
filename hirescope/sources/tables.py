"""Reading the input tables with fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import RAW_SCHEMA, SCRAPE_FILE_SCHEMA, TAKEDOWN_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk scrape: 27 text columns."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "raw_postings"))


def read_scrape_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files, one row per file with its whole text."""
    return spark.read.schema(SCRAPE_FILE_SCHEMA).parquet(table_path(data_dir, "scrape_files"))


def read_takedowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to remove postings, by posting or by company."""
    return spark.read.schema(TAKEDOWN_SCHEMA).parquet(table_path(data_dir, "takedowns"))
