"""Loading posting CSV files with Spark's own CSV reader.

Records may hold line breaks inside quoted fields, so each file is read
whole by one task (``multiLine``); files are spread across the cluster.
Every column is read as text with a fixed schema, no inference. An unquoted
empty field is null and a quoted empty field is the empty string: the null
marker is set to a character that never occurs in the data, which keeps the
reader from turning empty strings into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RAW_COLUMNS, RAW_SCHEMA

_BAD = "_malformed_record"


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path``: file_name, the 27 text columns and
    ``malformed_record`` (the record's text when its field count is wrong, else null)."""
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField(_BAD, T.StringType())])
    df = (spark.read.schema(schema)
          .option("header", True).option("multiLine", True).option("escape", '"')
          .option("nullValue", "\u0000").option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", _BAD).option("recursiveFileLookup", True)
          .csv(path))
    # Spark refuses a CSV scan that needs the corrupt-record column alone, as a
    # count of malformed records would. Tying the column to posting_id with a
    # test that holds for every record keeps one data column in every scan.
    pid = F.col(RAW_COLUMNS[0])
    malformed = F.when(pid.isNull() | pid.isNotNull(), F.col(_BAD))
    return df.select(F.col("_metadata.file_path").alias("file_name"), *RAW_COLUMNS,
                     malformed.alias("malformed_record"))


def load_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Well-formed posting records of the CSV files under ``path``."""
    return read_postings_csv(spark, path).where(F.col("malformed_record").isNull()).drop("malformed_record")
