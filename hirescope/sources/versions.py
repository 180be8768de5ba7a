"""Partitioned Parquet tables that change only in whole commits.

All tables of a store lie under one folder. Each write goes to a new folder
that nobody reads yet. A commit then appends one small file that says, for
every table, which folder holds each of its parts, so readers switch to all
new parts at once. A run that stops before its commit leaves the tables as
they were, and running it again starts from there.

A store takes one writer at a time. Folders of earlier commits stay on disk,
so a reader can go on with the commit it began with, or ask for an older one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMITS = "commit_no bigint, upto bigint, table_name string, part string, version string, schema string"


class VersionedTables:
    """The tables under ``root`` as of the last commit, or of commit ``at``; a folder without commits has none.

    ``commit_no`` counts the commits. ``upto`` is a number that the writer
    keeps with them, such as the last commit of another store it has followed.
    """

    def __init__(self, spark: SparkSession, root: str, at: int | None = None):
        self._spark, self._root = spark, root.rstrip("/")
        self.commit_no, self.upto = 0, 0
        self._parts: dict[str, dict[str, str]] = {}
        self._schemas: dict[str, str] = {}
        try:
            log = spark.read.schema(_COMMITS).parquet(f"{self._root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        shown = log.agg(F.max("commit_no")).scalar() if at is None else F.lit(at)
        # One row per table and part.
        for row in log.where(F.col("commit_no") == shown).collect():
            self.commit_no, self.upto = row.commit_no, row.upto
            self._parts.setdefault(row.table_name, {})[row.part] = row.version
            self._schemas[row.table_name] = row.schema

    def tables(self) -> list[str]:
        return sorted(self._parts)

    def parts(self, table: str) -> list[str]:
        return sorted(self._parts.get(table, {}))

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """The table, or some of its parts, with the column ``part``."""
        live = {p: v for p, v in self._parts[table].items() if parts is None or p in parts}
        schema = StructType.fromJson(json.loads(self._schemas[table])).add("version", "string").add("part", "string")
        if not live:
            return self._spark.createDataFrame([], schema).drop("version")
        base = f"{self._root}/{table}"
        rows = self._spark.read.schema(schema).option("basePath", base) \
            .parquet(*(f"{base}/version={v}" for v in sorted(set(live.values()))))
        # Both are partition columns, so other parts are not read.
        return rows.where(F.concat("version", F.lit("/"), "part").isin([f"{v}/{p}" for p, v in live.items()])).drop("version")

    def write(self, table: str, rows: DataFrame, parts: Sequence[str] | None = None, even: bool = True) -> DataFrame:
        """Write new parts, named by the column ``part``, and return them read back.

        With ``parts``, these are replaced, also those without rows, and others
        stay. Without it the whole table is replaced. Other readers see nothing
        of this before ``commit``. Rows are dealt out again for even files,
        unless ``even`` is false.
        """
        version = uuid.uuid4().hex
        (rows.hint("rebalance", "part") if even else rows).write.partitionBy("part").parquet(f"{self._root}/{table}/version={version}")
        self._schemas[table] = rows.drop("part").schema.json()
        if parts is None:
            written = self._spark.read.schema("part string").parquet(f"{self._root}/{table}/version={version}")
            self._parts[table] = {r.part: version for r in written.distinct().collect()}
        else:
            self._parts[table] = self._parts.get(table, {}) | {p: version for p in parts}
        return self.read(table, parts)

    def commit(self, upto: int = 0) -> None:
        """Let readers see everything written since the last commit."""
        rows = [(self.commit_no + 1, upto, table, part, version, self._schemas[table])
                for table, parts in self._parts.items() for part, version in parts.items()]
        self._spark.createDataFrame(rows, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self._root}/_commits")
        self.commit_no, self.upto = self.commit_no + 1, upto
