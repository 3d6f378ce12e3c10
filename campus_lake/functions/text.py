"""String normalisation used by the cleaning rules. All are built-in Spark expressions."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trim": leading and trailing spaces only, as SQL TRIM does.


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_lower(col: str | Column) -> Column:
    """Trim surrounding spaces, then lower-case (Unicode)."""
    return F.lower(F.trim(_c(col)))


def normalize_upper(col: str | Column, trim: bool = True) -> Column:
    """Upper-case (Unicode), trimming surrounding spaces unless `trim` is false."""
    c = _c(col)
    return F.upper(F.trim(c) if trim else c)


def normalize_title(col: str | Column) -> Column:
    """Trim, then upper-case the first letter of each space-separated word and lower-case the rest.

    `jean-luc` becomes `Jean-luc`: only spaces separate words.
    """
    return F.initcap(F.trim(_c(col)))


def join_words(*cols: str | Column) -> Column:
    """Join values with one space, skipping NULLs; all NULL gives the empty string."""
    return F.concat_ws(" ", *[_c(c) for c in cols])


@cache
def _accented() -> tuple[str, str]:
    """Characters that canonical decomposition splits into a base and combining marks, and these bases."""
    pairs = []
    for c in map(chr, range(0xC0, sys.maxunicode + 1)):
        base, *marks = unicodedata.normalize("NFD", c)
        if marks and all(map(unicodedata.combining, marks)):
            pairs.append((c, base))
    return "".join(c for c, _ in pairs), "".join(b for _, b in pairs)


def without_accents(col: str | Column) -> Column:
    """Text without accents: `é` becomes `e`, and combining marks of their own go."""
    return F.regexp_replace(F.translate(_c(col), *_accented()), r"\p{Mn}+", "")
