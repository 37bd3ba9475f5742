"""Per-member time attribution: every phase credits its full duration to each member it lists.

Members are the ids of a list column (jobs or patterns). Totals are partial-then-final hash
aggregations, so a member present in a large share of rows is pre-aggregated per map task
before the shuffle and never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def member_rows(df: DataFrame, members: str, member_name: str, *carry: str, distinct: bool = False) -> DataFrame:
    """One row per non-null list element (per distinct element when ``distinct``), with the
    ``carry`` columns of its phase."""
    lst = F.array_distinct(F.col(members)) if distinct else F.col(members)
    return df.select(F.explode(lst).alias(member_name), *carry).where(F.col(member_name).isNotNull())


def member_totals(df: DataFrame, members: str, weight: str, member_name: str, total_name: str,
                  distinct: bool = False) -> DataFrame:
    """``member, total``: exact sum of ``weight`` over the rows listing the member, once per
    occurrence (once per row when ``distinct``); 0 when every weight is NULL."""
    rows = member_rows(df, members, member_name, weight, distinct=distinct)
    return rows.groupBy(member_name).agg(F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias(total_name))


def exact_sum(c: str | Column) -> Column:
    """Exact bigint sum of non-null values, 0 on empty input."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")
