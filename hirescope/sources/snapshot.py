"""Independent copies of the raw postings, partitioned by scrape month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ..schemas import RAW_COLUMNS, RAW_SCHEMA


def snapshot_postings(raw: DataFrame, path: str) -> DataFrame:
    """Write every raw row unchanged plus scrape_month (YYYY-MM) and read the copy back.

    The copy is a separate set of files: changing it never changes the source.
    """
    spark = raw.sparkSession
    copy = raw.select(*RAW_COLUMNS, F.substring("date_time", 1, 7).alias("scrape_month"))
    copy.write.mode("overwrite").partitionBy("scrape_month").parquet(path)
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("scrape_month", T.StringType())])
    back = spark.read.schema(schema).parquet(path)
    return back.select(*RAW_COLUMNS, F.col("scrape_month").cast("string").alias("scrape_month"))
