"""Builders for the DuckDB expected-result SQL that states, independently of the Spark plans, what
several analyses return. Tests run it over the same tables and compare results."""

from __future__ import annotations

from collections.abc import Sequence

ACTIVE = "NOT list_contains(patterns, -1)"
IDLE = "list_contains(patterns, -1)"


def profile_sql(values: str, group: str | None = None, group_type: str = "INTEGER") -> str:
    """Profile columns over ``values`` (a query giving column x, and g when grouped)."""
    if group is None:
        return f"""
WITH v AS ({values}),
o AS (SELECT x, row_number() OVER (ORDER BY x) AS r, count(*) OVER () AS c FROM v WHERE x IS NOT NULL),
q AS (SELECT max(x) FILTER (WHERE r = (c + 1) // 2) AS m1, max(x) FILTER (WHERE r = c // 2 + 1) AS m2,
             max(x) FILTER (WHERE r = (c + 3) // 4 + 1) AS q1, max(x) FILTER (WHERE r = (3 * c + 3) // 4 + 1) AS q3
      FROM o),
s AS (SELECT count(x) AS n, min(x) AS min_value, max(x) AS max_value, sum(x) AS sm FROM v)
SELECT s.n, CAST(s.min_value AS BIGINT) AS min_value, CAST(s.max_value AS BIGINT) AS max_value,
       CASE WHEN s.n > 0 THEN CAST(s.sm AS DOUBLE) / s.n END AS mean,
       (CAST(q.m1 AS DOUBLE) + CAST(q.m2 AS DOUBLE)) / 2 AS median,
       CAST(q.q1 AS BIGINT) AS q1, CAST(q.q3 AS BIGINT) AS q3
FROM s, q"""
    return f"""
WITH v AS ({values}),
o AS (SELECT g, x, row_number() OVER (PARTITION BY g ORDER BY x) AS r, count(*) OVER (PARTITION BY g) AS c
      FROM v WHERE x IS NOT NULL),
q AS (SELECT g, max(x) FILTER (WHERE r = (c + 1) // 2) AS m1, max(x) FILTER (WHERE r = c // 2 + 1) AS m2,
             max(x) FILTER (WHERE r = (c + 3) // 4 + 1) AS q1, max(x) FILTER (WHERE r = (3 * c + 3) // 4 + 1) AS q3
      FROM o GROUP BY g),
s AS (SELECT g, count(x) AS n, min(x) AS min_value, max(x) AS max_value, sum(x) AS sm FROM v GROUP BY g)
SELECT CAST(s.g AS {group_type}) AS {group}, s.n, CAST(s.min_value AS BIGINT) AS min_value,
       CAST(s.max_value AS BIGINT) AS max_value,
       CASE WHEN s.n > 0 THEN CAST(s.sm AS DOUBLE) / s.n END AS mean,
       (CAST(q.m1 AS DOUBLE) + CAST(q.m2 AS DOUBLE)) / 2 AS median,
       CAST(q.q1 AS BIGINT) AS q1, CAST(q.q3 AS BIGINT) AS q3
FROM s LEFT JOIN q ON s.g IS NOT DISTINCT FROM q.g"""


def histogram_sql(values: str, edges: Sequence[float], group: str | None = None,
                  group_type: str = "INTEGER") -> str:
    k = len(edges) - 1
    rows = ", ".join(f"({i}, {float(edges[i])!r}::DOUBLE, {float(edges[i + 1])!r}::DOUBLE)" for i in range(k))
    inside = f"x >= e.lo AND (x < e.hi OR (e.bucket = {k - 1} AND x <= e.hi))"
    if group is None:
        return f"""
WITH v AS ({values}), e AS (SELECT * FROM (VALUES {rows}) t(bucket, lo, hi))
SELECT CAST(e.bucket AS INTEGER) AS bucket, e.lo, e.hi, (SELECT count(*) FROM v WHERE {inside}) AS n FROM e"""
    return f"""
WITH v AS ({values}), e AS (SELECT * FROM (VALUES {rows}) t(bucket, lo, hi)),
gs AS (SELECT DISTINCT g FROM v)
SELECT CAST(gs.g AS {group_type}) AS {group}, CAST(e.bucket AS INTEGER) AS bucket, e.lo, e.hi,
       (SELECT count(*) FROM v WHERE v.g IS NOT DISTINCT FROM gs.g AND {inside}) AS n
FROM gs CROSS JOIN e"""


def counts_and(profile: str, where: str) -> str:
    return f"""
SELECT (SELECT count(*) FROM io_phases WHERE {where}) AS matched, (SELECT count(*) FROM io_phases) AS total, p.*
FROM ({profile}) p"""
