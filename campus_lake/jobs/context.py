"""What a job run needs besides its input: the lake, the raw tables and one processing time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from campus_lake.sources.lake import Lake, default_lake_root, run_time
from campus_lake.sources.raw import LandedTables, RawTables


@dataclass
class RunContext:
    spark: SparkSession
    raw: RawTables | LandedTables
    lake: Lake
    at: datetime

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        raw_root: str | None,
        lake_root: str | None = None,
        at: datetime | None = None,
    ) -> RunContext:
        """A run over the raw tables in `raw_root`, or, when that is None, over the snapshots landed in the lake."""
        if raw_root is None and lake_root is None:
            raise ValueError("name the raw tables, the lake, or both")
        lake = Lake(spark, lake_root or default_lake_root(spark, raw_root))
        raw = LandedTables(lake) if raw_root is None else RawTables(spark, raw_root)
        return cls(spark, raw, lake, at or run_time())
