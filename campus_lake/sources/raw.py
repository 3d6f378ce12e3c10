"""Raw tables: every landed snapshot of a source dataset, from Parquet tables or from the lake's bronze layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_lake import policy
from campus_lake.operators.snapshots import newest_run
from campus_lake.schemas import SOURCE_OF, raw_schema
from campus_lake.sources.bronze import Bronze, snapshot_named
from campus_lake.sources.lake import Lake, files_digest


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan a raw table with its declared schema (no inference pass; pruning and pushdown apply)."""
    return spark.read.schema(raw_schema(table)).parquet(raw_path(root, table))


class RawTables:
    """Lazy accessor for the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.root, table)

    def newest(self, table: str) -> datetime | None:
        """Time of a table's newest snapshot, or None without any."""
        return newest_run(self[table])

    def digest(self, tables: list[str]) -> str:
        """Digest of the files of some tables."""
        return files_digest(self.spark, [raw_path(self.root, t) for t in tables])


class LandedTables:
    """The same tables from the complete snapshots in a lake's bronze layer, optionally none later than `until`
    (the last run of each table; a table missing there is empty).

    Scholarships landed one academic year at a time are read from that year's dataset.
    """

    def __init__(self, lake: Lake, until: dict[str, datetime] | None = None):
        self.bronze = Bronze(lake)
        self.until = until

    def _dataset(self, table: str) -> tuple[str, str]:
        source, dataset = SOURCE_OF[table], table
        if table == "bourses" and not self.bronze.landed(source, dataset):
            dataset = f"bourses_{policy.DEFAULT_SCHOLARSHIP_YEAR.replace('-', '_')}"
        return source, dataset

    def __getitem__(self, table: str) -> DataFrame:
        rows = self.bronze.read_snapshots(*self._dataset(table), raw_schema(table))
        if self.until is None:
            return rows
        last = self.until.get(table)
        return rows.where(F.lit(False) if last is None else F.col("extracted_at") <= F.lit(last).cast("timestamp_ntz"))

    def newest(self, table: str) -> datetime | None:
        """Time of a table's newest snapshot, from the manifest, or None without any."""
        times = map(snapshot_named, self.bronze.landed(*self._dataset(table)))
        if self.until is not None:
            last = self.until.get(table)
            times = [t for t in times if last is not None and t <= last]
        return max(times, default=None)

    def digest(self, tables: list[str]) -> str:
        """Digest of the manifest rows of some tables."""
        folders = [self.bronze.manifest_folder(SOURCE_OF[t], "") for t in tables]
        return files_digest(self.bronze.spark, sorted(set(folders)))
