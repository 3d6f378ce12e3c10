"""Date and time expressions: lenient date parsing, snapshot identifiers and clock-time arithmetic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a date: 4-digit year, month and day of 1 or 2 digits, separated by '-'.
YMD_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
# Clock time as HH:mm with a 2-digit hour 00-23 and minute 00-59.
HHMM_PATTERN = r"^([01]\d|2[0-3]):([0-5]\d)$"
# Snapshot identifier layout: sortable by name.
SNAPSHOT_ID_FORMAT = "yyyyMMdd_HHmmss"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_ymd_date(col: str | Column) -> Column:
    """Parse `yyyy-M-d` text (surrounding spaces ignored) into a DATE; anything else, or an impossible
    date such as 2025-02-30, gives NULL instead of an error."""
    t = F.trim(_c(col))
    y = F.regexp_extract(t, YMD_PATTERN, 1).cast("int")
    m = F.regexp_extract(t, YMD_PATTERN, 2).cast("int")
    d = F.regexp_extract(t, YMD_PATTERN, 3).cast("int")
    midnight = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(t.rlike(YMD_PATTERN), midnight.cast("date"))


def snapshot_id(ts: str | Column) -> Column:
    """Sortable run identifier `yyyyMMdd_HHmmss` of a snapshot time."""
    return F.date_format(_c(ts), SNAPSHOT_ID_FORMAT)


def snapshot_time(snapshot: str | Column) -> Column:
    """Inverse of `snapshot_id`: the TIMESTAMP_NTZ of a run identifier, NULL when malformed."""
    return F.try_to_timestamp(_c(snapshot), F.lit(SNAPSHOT_ID_FORMAT)).cast("timestamp_ntz")


def stamp(df, name: str, at: datetime | str):
    """Add one constant processing time to every row (a single time per run, never per table)."""
    value = at if isinstance(at, str) else at.isoformat(timespec="seconds")
    return df.withColumn(name, F.lit(value).cast("timestamp_ntz"))


def hhmm_to_minutes(col: str | Column) -> Column:
    """Minutes since midnight of an `HH:mm` clock time as a BIGINT; NULL when not a valid time."""
    t = _c(col)
    h = F.regexp_extract(t, HHMM_PATTERN, 1).cast("bigint")
    mi = F.regexp_extract(t, HHMM_PATTERN, 2).cast("bigint")
    return F.when(t.rlike(HHMM_PATTERN), h * 60 + mi)
