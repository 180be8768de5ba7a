"""Delivered CSV files: parse each file's text into raw posting records.

A delivered file is one row (file name, delivery time, whole text). Quoted
fields may span lines, so a file cannot be split between tasks; files are
the unit of parallelism, exactly as Spark's own multi-line CSV reader treats
them. Parsing runs in ``mapInPandas`` with Python's ``csv`` module, whose
``QUOTE_NOTNULL`` mode keeps the difference between an unquoted empty field
(null) and a quoted one (empty string). Python gets a file line by line, so
its memory depends neither on the size of a file nor on the number of files.
"""

from __future__ import annotations

import csv
import itertools

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import RAW_COLUMNS
from .versions import VersionedTables

PARSED_SCHEMA = (
    "file_name string, delivered_at timestamp_ntz, record_no bigint, well_formed boolean, "
    "field_count int, record_text string, "
    + ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
)
ROWS_AT_ONCE = 2000
# A line with its line feed; longer ones come in several pieces, so that no batch of rows gets large.
_PIECE = r"[^\n]{1,4096}+\n?|\n"


def _lines(pieces):
    """Whole lines from consecutive pieces of a text."""
    line: list[str] = []
    for piece in pieces:
        line.append(piece)
        if piece.endswith("\n"):
            yield "".join(line)
            line.clear()
    if line:
        yield "".join(line)


def _records(lines):
    """Yield (fields, text) per CSV record; fields is None when the text cannot be parsed."""
    consumed: list[str] = []

    def noted():
        for line in lines:
            consumed.append(line)
            yield line

    reader = csv.reader(noted(), quoting=csv.QUOTE_NOTNULL)
    while True:
        try:
            fields = next(reader)
        except StopIteration:
            return
        except csv.Error:
            # The reader starts afresh with the next line, so only this record is lost to it.
            yield None, "".join(consumed)
            consumed.clear()
            continue
        yield fields, "".join(consumed)
        consumed.clear()


def _parse_file(name: str, delivered, lines):
    """Yield one row per record; only malformed ones carry their text."""
    header = None
    order = None
    n = len(RAW_COLUMNS)
    for i, (fields, text) in enumerate(_records(lines)):
        if header is None:
            header = fields or []
            if len(header) == n and set(header) == set(RAW_COLUMNS):
                order = [header.index(c) for c in RAW_COLUMNS]
            continue
        ok = fields is not None and order is not None and len(fields) == n
        values = [fields[j] for j in order] if ok else [None] * n
        yield (name, delivered, i, ok, -1 if fields is None else len(fields), None if ok else text, *values)


def _pieces(batches):
    """Yield ((number of the file, its name, its delivery time), piece) in the order of the text."""
    file = (0, None, None)
    for pdf in batches:
        for name, delivered, piece_no, piece in zip(pdf["file_name"], pdf["delivered_at"], pdf["piece_no"], pdf["piece"]):
            if piece_no == 0:
                file = (file[0] + 1, name, delivered)
            yield file, piece


def _parse_batches(batches):
    cols = ["file_name", "delivered_at", "record_no", "well_formed", "field_count", "record_text",
            *RAW_COLUMNS]
    csv.field_size_limit(2**31 - 1)  # as long as a column value can be
    for (_, name, delivered), pieces in itertools.groupby(_pieces(batches), key=lambda p: p[0]):
        records = _parse_file(name, delivered, _lines(piece for _, piece in pieces))
        while rows := list(itertools.islice(records, ROWS_AT_ONCE)):
            yield pd.DataFrame(rows, columns=cols)


def parse_delivered_files(files: DataFrame) -> DataFrame:
    """Every record of every file, flagged well-formed or not; malformed ones keep their raw text."""
    pieces = F.posexplode(F.regexp_extract_all("content", F.lit(_PIECE), F.lit(0))).alias("piece_no", "piece")
    return files.select("file_name", "delivered_at", pieces).mapInPandas(_parse_batches, PARSED_SCHEMA)


def delivered_records(files: DataFrame) -> DataFrame:
    """Well-formed records: file_name, delivered_at, record_no and the 27 text columns."""
    return parse_delivered_files(files).where("well_formed").select(
        "file_name", "delivered_at", "record_no", *RAW_COLUMNS)


def ingest_scrape_files(files: DataFrame) -> DataFrame:
    """file_name and the 27 raw text columns of every well-formed record."""
    return delivered_records(files).select("file_name", *RAW_COLUMNS)


def malformed_records(files: DataFrame) -> DataFrame:
    """Records held back: file name, record number, field count and the record's text."""
    return parse_delivered_files(files).where("NOT well_formed").select(
        "file_name", "record_no", "field_count", "record_text")


def land_scrape_files(files: DataFrame, landing_root: str) -> DataFrame:
    """Parse files not landed before into ``landing_root``; return the landed records.

    Records, held-back records and the names of the files they came from
    become visible in one commit. A run that stops before it leaves nothing
    behind for readers, so the next run loads the same files, and any that
    arrived since, once.
    """
    tables = VersionedTables(files.sparkSession, landing_root)
    known = bool(tables.parts("files"))
    new = files.join(tables.read("files").select("file_name"), "file_name", "left_anti") if known else files
    if not known or not new.isEmpty():
        run = tables.commit_no + 1
        good, bad = f"{_GOOD}{run}", f"{_BAD}{run}"
        parsed = parse_delivered_files(new).withColumn("part", F.when(F.col("well_formed"), good).otherwise(bad))
        tables.write("records", parsed, [good, bad], even=False)
        tables.write("files", new.select("file_name", "delivered_at").withColumn("part", F.lit(str(run))), [str(run)])
        tables.commit()
    return _landed(tables, _GOOD).select("file_name", "delivered_at", "record_no", *RAW_COLUMNS)


def landed_malformed_records(spark: SparkSession, landing_root: str) -> DataFrame:
    """The records held back by all landings: file name, record number, field count and the record's text."""
    return _landed(VersionedTables(spark, landing_root), _BAD).select("file_name", "record_no", "field_count", "record_text")


_GOOD, _BAD = "good-", "malformed-"


def _landed(tables: VersionedTables, kind: str) -> DataFrame:
    return tables.read("records", [p for p in tables.parts("records") if p.startswith(kind)])
