"""Column expressions: text normalisation, exact rounding, dates, labels and null handling."""

from campus_lake.functions.dates import hhmm_to_minutes, parse_ymd_date, snapshot_id, snapshot_time, stamp
from campus_lake.functions.labels import band, fill_label, flag_at_least, label_codes
from campus_lake.functions.numeric import (
    mean_finish,
    mean_parts,
    pct,
    round_half_up_units,
    stddev_finish,
    stddev_parts,
    zero_if_null,
)
from campus_lake.functions.text import join_words, normalize_lower, normalize_title, normalize_upper

__all__ = [
    "band",
    "fill_label",
    "flag_at_least",
    "hhmm_to_minutes",
    "join_words",
    "label_codes",
    "mean_finish",
    "mean_parts",
    "normalize_lower",
    "normalize_title",
    "normalize_upper",
    "parse_ymd_date",
    "pct",
    "round_half_up_units",
    "snapshot_id",
    "snapshot_time",
    "stamp",
    "stddev_finish",
    "stddev_parts",
    "zero_if_null",
]
