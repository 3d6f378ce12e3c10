"""Snapshot rules over raw tables that hold every landed extraction run, stamped `extracted_at`.

A record keeps its id in every run, so "current" means: for each id, the rows of its newest run. Rows
landed twice inside one run are verbatim copies. The number of runs is small and bounded by the landing
schedule, not by the data, so listing run times on the driver is cheap; row data never leaves the cluster.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

SNAPSHOT = "extracted_at"


def _has_map(dt) -> bool:
    if isinstance(dt, MapType):
        return True
    if isinstance(dt, StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    if isinstance(dt, ArrayType):
        return _has_map(dt.elementType)
    return False


def orderable_columns(df: DataFrame, exclude: set[str] = frozenset()) -> list[str]:
    """Columns that can take part in a sort, in table order (maps cannot)."""
    return [f.name for f in df.schema.fields if f.name not in exclude and not _has_map(f.dataType)]


def run_times(df: DataFrame, ts_col: str = SNAPSHOT) -> list[datetime]:
    """Distinct snapshot times of a raw table, oldest first (one small aggregate; bounded by runs)."""
    rows = df.select(ts_col).distinct().orderBy(ts_col).collect()
    return [r[0] for r in rows if r[0] is not None]


def newest_run(df: DataFrame, as_of: datetime | None = None, ts_col: str = SNAPSHOT) -> datetime | None:
    """Greatest snapshot time not after `as_of` (no limit when None), or None when there is none."""
    q = df.select(ts_col)
    if as_of is not None:
        q = q.where(F.col(ts_col) <= F.lit(as_of).cast("timestamp_ntz"))
    return q.agg(F.max(ts_col)).first()[0]


def snapshot_at(df: DataFrame, at: datetime, ts_col: str = SNAPSHOT) -> DataFrame:
    """Rows of one snapshot, as a literal filter that reaches the scan (partition or row-group pruning)."""
    return df.where(F.col(ts_col) == F.lit(at).cast("timestamp_ntz"))


def latest_snapshot(df: DataFrame, as_of: datetime | None = None, ts_col: str = SNAPSHOT) -> DataFrame:
    """Rows of the newest snapshot at or before `as_of`, repeated rows kept. Raises when there is none."""
    t = newest_run(df, as_of, ts_col)
    if t is None:
        raise ValueError(f"no snapshot at or before {as_of}")
    return snapshot_at(df, t, ts_col)


def newest_rows(df: DataFrame, ts_col: str = SNAPSHOT) -> DataFrame:
    """Rows of the table's newest snapshot, repeated rows kept; a table without snapshots is empty."""
    t = newest_run(df, None, ts_col)
    return df.where(F.lit(False)) if t is None else snapshot_at(df, t, ts_col)


def ended_ids(df: DataFrame, id_col: str, last: datetime, ts_col: str = SNAPSHOT) -> DataFrame:
    """Ids (`ended_id`) that the newest snapshot `last` does not hold, with the time of the last one that does (`ended_at`)."""
    seen = df.groupBy(F.col(id_col).alias("ended_id")).agg(F.max(ts_col).alias("ended_at"))
    return seen.where(~F.col("ended_at").eqNullSafe(F.lit(last).cast("timestamp_ntz")))


def last_rows(df: DataFrame, id_col: str, ended: DataFrame, ts_col: str = SNAPSHOT) -> DataFrame:
    """The rows of ended ids in the last snapshot that holds them."""
    same = F.col(id_col).eqNullSafe(F.col("ended_id")) & F.col(ts_col).eqNullSafe(F.col("ended_at"))
    return df.join(ended, same, "left_semi")


def current_state(df: DataFrame, ts_col: str = SNAPSHOT) -> DataFrame:
    """The table's newest snapshot, one row per record. Rows equal in id (the first column) and snapshot are copies,
    so only the id is compared, and columns that the caller doesn't use are neither read nor shuffled."""
    return newest_rows(df, ts_col).dropDuplicates([df.columns[0]])
