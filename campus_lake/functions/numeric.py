"""Exact, order-independent rounding of means and percentages.

A floating-point `avg` depends on summation order, so `round(avg(x), 2)` can differ between runs and engines
on a value close to a rounding edge. Means here sum whole units instead (hundredths by default): with
`H = sum(round(x * 10^scale))` and `n = count(x)`, the mean rounded half up to `digits` decimals is
`sign(H) * floor((2|H| + m) / 2m) / 10^digits` where `m = n * 10^(scale - digits)`. Integer sums are exact,
associative and therefore identical on every partitioning. Inputs must carry at most `scale` decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def mean_parts(col: str | Column, name: str, scale: int = 2) -> list[Column]:
    """Aggregate expressions for an exact mean: the sum of units and the non-NULL count.

    Use in `agg(...)`, then finish with `mean_finish(name, digits, scale)`.
    """
    x = _c(col)
    units = F.round(x * F.lit(10**scale)).cast("bigint") if scale else x.cast("bigint")
    return [F.sum(units).alias(f"{name}__units"), F.count(x).alias(f"{name}__n")]


def round_half_up_units(total: Column, n: Column, digits: int, scale: int) -> Column:
    """`total / (n * 10^scale)` rounded half up (away from zero) to `digits` decimals, as a DOUBLE.

    Exact integer arithmetic; NULL when `n` is 0 or NULL.
    """
    num = F.abs(total) * F.lit(10 ** max(0, digits - scale)) * 2
    den = n * F.lit(10 ** max(0, scale - digits))
    a = num + den
    b = den * 2
    whole = ((a - F.pmod(a, b)) / b).cast("bigint")
    return F.when(n > 0, (F.signum(total).cast("bigint") * whole).cast("double") / F.lit(10**digits))


def mean_finish(name: str, digits: int = 2, scale: int = 2) -> Column:
    """Finish an exact mean started with `mean_parts`; NULL when there was no non-NULL value."""
    return round_half_up_units(F.col(f"{name}__units"), F.col(f"{name}__n"), digits, scale)



def pct(num: str | Column, den: str | Column, digits: int = 1) -> Column:
    """Percentage `num / den * 100` in doubles, in that order, rounded half up; NULL unless `den > 0`."""
    a, b = _c(num), _c(den)
    return F.when(b > 0, F.round(a.cast("double") / b.cast("double") * F.lit(100.0), digits))


def zero_if_null(col: str | Column) -> Column:
    """Default of 0 for a missing count or amount."""
    return F.coalesce(_c(col), F.lit(0))


def coerce_number(col: str | Column) -> Column:
    """The number that a text holds, surrounding white space ignored; NULL for anything else, NaN and infinity included.

    A plain cast also accepts a trailing `F` or `D`, so only digits, a point, signs and an exponent count."""
    text = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    number = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def stddev_parts(col: str | Column, name: str, scale: int = 2) -> list[Column]:
    """Aggregate expressions for an exact sample standard deviation: sums of units and squared units.

    Sums are DECIMAL(38,0), so they neither overflow nor depend on summation order.
    """
    x = _c(col)
    units = F.round(x * F.lit(10**scale)).cast("decimal(38,0)")
    return [
        F.sum(units).alias(f"{name}__s1"),
        F.sum(units * units).cast("decimal(38,0)").alias(f"{name}__s2"),
        F.count(x).alias(f"{name}__sn"),
    ]


def stddev_finish(name: str, digits: int = 2, scale: int = 2) -> Column:
    """Sample standard deviation from `stddev_parts`, rounded half up; NULL below two values."""
    s1, s2, n = F.col(f"{name}__s1"), F.col(f"{name}__s2"), F.col(f"{name}__sn")
    nd = n.cast("decimal(38,0)")
    numerator = (nd * s2 - s1 * s1).cast("double")
    var_units = numerator / (n.cast("double") * (n - 1).cast("double"))
    return F.when(n > 1, F.round(F.sqrt(var_units) / F.lit(float(10**scale)), digits))
