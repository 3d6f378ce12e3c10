"""Fragments of reference SQL (DuckDB dialect) shared by the reference queries of the plans."""

from __future__ import annotations


def mean_sql(x: str, digits: int = 2, scale: int = 2) -> str:
    """Exact mean of `x` rounded half up, summing whole units of 10^-scale (see functions.numeric)."""
    units = f"CAST(round(({x}) * {10**scale}) AS BIGINT)" if scale else f"CAST(({x}) AS BIGINT)"
    h = f"CAST(sum({units}) AS HUGEINT)"
    n = f"count({x})"
    num = f"(2 * abs({h}) * {10 ** max(0, digits - scale)})"
    den = f"({n} * {10 ** max(0, scale - digits)})"
    return (
        f"(CASE WHEN {n} > 0 THEN CAST(sign({h}) * (({num} + {den}) // (2 * {den})) AS DOUBLE)"
        f" / {10**digits} END)"
    )


def pct_sql(a: str, b: str, digits: int = 1) -> str:
    """round(a / b * 100, digits) in doubles; NULL unless b > 0."""
    return f"(CASE WHEN ({b}) > 0 THEN round(CAST(({a}) AS DOUBLE) / ({b}) * 100, {digits}) END)"


def count_where_sql(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


def initcap_sql(x: str) -> str:
    """Upper-case the first letter of each space-separated word, lower-case the rest."""
    return (
        f"array_to_string(list_transform(string_split(lower({x}), ' '), "
        f"lambda w: upper(w[1:1]) || w[2:]), ' ')"
    )


def newest_per_id_sql(table: str, id_col: str = "id") -> str:
    """Rows carrying their id's newest extracted_at."""
    return (
        f"(SELECT * FROM {table} QUALIFY rank() OVER (PARTITION BY {id_col} ORDER BY extracted_at DESC) = 1)"
    )


def current_state_sql(table: str) -> str:
    """The newest snapshot of a table, identical rows once."""
    return f"(SELECT DISTINCT * FROM {table} WHERE extracted_at = (SELECT max(extracted_at) FROM {table}))"


def with_ctes(body: str, ctes: dict[str, str]) -> str:
    """Prefix a query with named sub-queries."""
    if not ctes:
        return body
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


def stddev_sql(x: str, digits: int = 2, scale: int = 2) -> str:
    """Sample standard deviation from exact sums of units, as functions.numeric.stddev_finish."""
    u = f"CAST(round(({x}) * {10**scale}) AS HUGEINT)"
    s1 = f"sum({u})"
    s2 = f"sum({u} * {u})"
    n = f"count({x})"
    return (
        f"(CASE WHEN {n} > 1 THEN round(sqrt(CAST(CAST({n} AS HUGEINT) * {s2} - {s1} * {s1} AS DOUBLE)"
        f" / (CAST({n} AS DOUBLE) * CAST({n} - 1 AS DOUBLE))) / {float(10**scale)}, {digits}) END)"
    )
