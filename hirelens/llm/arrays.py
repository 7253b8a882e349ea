"""Look-ups in small sorted lists that become part of the plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array(values: Sequence[int]) -> Column:
    """The values as one literal array of longs."""
    return F.expr(f"array({', '.join(f'{int(v)}L' for v in values)})" if len(values) else "cast(array() as array<bigint>)")


def count_not_above(ascending: Sequence[int] | Sequence[str], value: Column) -> Column:
    """How many of the ascending longs or strings are at most ``value``, by binary search."""
    texts = bool(ascending) and isinstance(ascending[0], str)
    edges = F.array(*[F.lit(v) for v in ascending]) if texts else long_array(ascending)
    steps = [1 << k for k in reversed(range(len(ascending).bit_length()))]
    return F.aggregate(long_array(steps), F.lit(0).cast("bigint"), lambda n, step: F.when(
        F.get(edges, (n + step - 1).cast("int")) <= value, n + step).otherwise(n))
