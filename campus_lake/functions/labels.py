"""Flags, code labels and bands: small `when` chains evaluated inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag_at_least(col: str | Column, threshold: float) -> Column:
    """`col >= threshold`, with NULL giving false."""
    return F.coalesce(_c(col) >= F.lit(threshold), F.lit(False))


def label_codes(col: str | Column, mapping: Mapping, default: str) -> Column:
    """Map codes to labels; NULL or an unknown code gives the default."""
    c = _c(col)
    out = None
    for code, label in mapping.items():
        out = F.when(c == F.lit(code), F.lit(label)) if out is None else out.when(c == F.lit(code), F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def band(col: str | Column, cuts: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the highest threshold reached; below all thresholds (or NULL) gives the default.

    `cuts` holds (threshold, label) pairs in any order.
    """
    c = _c(col)
    out = None
    for cut, label in sorted(cuts, key=lambda p: p[0], reverse=True):
        cond = c >= F.lit(cut)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def fill_label(col: str | Column, text: str = "N/A") -> Column:
    """Show a missing value as text."""
    return F.coalesce(_c(col).cast("string"), F.lit(text))
