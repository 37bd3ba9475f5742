"""Phase predicates as native Column expressions.

A phase is idle when its pattern list holds -1, even beside other ids, and active otherwise.
A missing id within a list does not matter to that. All predicates compare ids as integers and ignore
list order and repeats unless stated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

IDLE_ID = -1


def is_idle(patterns: str = "patterns") -> Column:
    return F.array_position(F.col(patterns), IDLE_ID) > 0


def is_active(patterns: str = "patterns") -> Column:
    return F.array_position(F.col(patterns), IDLE_ID) == 0


def has_pattern(p: int, patterns: str = "patterns") -> Column:
    return F.array_contains(F.col(patterns), p)


def pattern_alone(p: int, patterns: str = "patterns") -> Column:
    """The list is exactly [p]: one element."""
    c = F.col(patterns)
    return (F.size(c) == 1) & (F.get(c, 0) == p)


def pattern_concurrent(p: int, patterns: str = "patterns") -> Column:
    """p is in a list of more than one element (so [3, 3] is concurrent for 3)."""
    c = F.col(patterns)
    return F.array_contains(c, p) & (F.size(c) > 1)


def single_pattern(npatterns: str = "npatterns") -> Column:
    """The stored pattern count is 1; idle rows are not excluded."""
    return F.col(npatterns) == 1


def _id_array(ids: Iterable[int]) -> Column:
    ids = [int(i) for i in ids]
    if not ids:
        raise ValueError("at least one pattern id is required")
    return F.array(*[F.lit(i) for i in ids])


def has_all_patterns(ids: Iterable[int], patterns: str = "patterns") -> Column:
    """Superset test: every target id occurs in the list."""
    return F.coalesce(F.size(F.array_except(_id_array(ids), F.col(patterns))) == 0, F.lit(False))


def has_any_pattern(ids: Iterable[int], patterns: str = "patterns") -> Column:
    c = F.col(patterns)
    return F.coalesce(F.exists(c, lambda x: F.array_contains(_id_array(ids), x)), F.lit(False))


def has_exact_pattern_set(ids: Iterable[int], patterns: str = "patterns") -> Column:
    """The set of distinct ids in the list equals the set of targets."""
    target = sorted({int(i) for i in ids})
    if not target:
        raise ValueError("at least one pattern id is required")
    wanted = F.array(*[F.lit(i) for i in target])
    return F.coalesce(F.array_sort(F.array_distinct(F.col(patterns))) == wanted, F.lit(False))
