"""Relational building blocks shared by the rules: filters, shares, histograms, top-k and unions.

Each is a plain DataFrame function over built-in expressions, so Catalyst sees through it: filters reach the
scan, aggregates run partial then final, and a top-k is planned as one `TakeOrderedAndProject`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_present(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where none of `cols` is NULL (empty strings pass)."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def require_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose `col` is one of `values`, compared exactly; NULL is dropped."""
    return df.where(F.col(col).isin(*list(values)))


def require_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with `lo <= col <= hi`; NULL is dropped."""
    return df.where(F.col(col).between(lo, hi))


def where_equal(df: DataFrame, **criteria) -> DataFrame:
    """AND of `column == value` for each criterion given; None and "" mean no filter on that column.

    Values become literals, so each test is a filter the Parquet scan can apply (`False` is a real value).
    """
    for col, value in criteria.items():
        if value is None or value == "":
            continue
        df = df.where(F.col(col) == F.lit(value))
    return df


def value_shares(df: DataFrame, col: str, count_name: str = "nb", share_name: str = "part_pct") -> DataFrame:
    """Count per non-NULL value of `col` and its share of those rows in percent (unrounded), largest first.

    Meant for label columns with few distinct values: the share's denominator is a window over the grouped
    result (one row per distinct value), which runs in a single task.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(
        col, count_name, (F.col(count_name).cast("double") / total * F.lit(100.0)).alias(share_name)
    ).orderBy(F.col(count_name).desc(), F.col(col))


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def histogram(df: DataFrame, col: str, bins: int, lo, hi, count_name: str = "nb") -> DataFrame:
    """Counts of `col` in `bins` equal-width bins over [lo, hi]; the last bin is closed, empty bins are kept.

    `lo` and `hi` are numbers or scalar columns (such as a scalar sub-query of the data's range), so the
    whole histogram stays one lazy plan. Bins are numbered from 1; values outside [lo, hi] and NULLs are not
    counted. Each map task counts its own bins before the shuffle, so the work is one grouped pass.
    """
    lo_c, hi_c = _as_col(lo), _as_col(hi)
    x = F.col(col)
    b = F.least(F.floor(F.lit(float(bins)) * (x - lo_c) / (hi_c - lo_c)) + 1, F.lit(bins)).cast("bigint")
    counts = (
        df.where(x.isNotNull() & (x >= lo_c) & (x <= hi_c))
        .groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    axis = df.sparkSession.range(1, bins + 1).select(F.col("id").alias("bin"))
    return axis.join(counts, "bin", "left").select(
        "bin", *bin_edges(F.col("bin"), bins, lo_c, hi_c), F.coalesce(F.col(count_name), F.lit(0)).alias(count_name)
    )


def bin_edges(bin_col: Column, bins: int, lo, hi) -> list[Column]:
    """Lower and upper edge of an equal-width bin numbered from 1."""
    lo_c, hi_c = _as_col(lo), _as_col(hi)
    n = F.lit(float(bins))
    return [
        (lo_c + (bin_col - 1) * (hi_c - lo_c) / n).alias("borne_inf"),
        (lo_c + bin_col * (hi_c - lo_c) / n).alias("borne_sup"),
    ]


def top_k(df: DataFrame, order: Sequence[Column], k: int, where: Column | None = None) -> DataFrame:
    """The first `k` rows in `order` (make the order total with a key as last tie-break)."""
    src = df if where is None else df.where(where)
    return src.orderBy(*order).limit(k)


def union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a part reads as NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def unnest_records(df: DataFrame, col: str = "records", keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the array of structs `col`, its fields as columns, next to the `keep` columns."""
    return df.select(*keep, F.inline(F.col(col)))
