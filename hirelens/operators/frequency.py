"""Frequency tables, top-n rankings and shares.

A frequency table is (key, count).  Rankings sort by count descending and
then by key ascending with nulls first, so a tie at the cut is settled the
same way on every run.  A positive ``n`` plans as ``TakeOrderedAndProject``
(every task keeps its own n best rows, one task merges them); ``n = -1``
(or ``None``) keeps every row with a distributed range sort; ``n = 0``
returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: str | list[str], count_col: str = "count") -> DataFrame:
    """Number of rows per distinct key (nulls form their own group)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def check_n(n: int | None) -> int | None:
    """Validate a top-n parameter: None or -1 mean all, 0 none, negatives are rejected."""
    if n is None or n == -1:
        return None
    if n < 0:
        raise ValueError(f"n must be -1 (all), 0 or positive, got {n}")
    return int(n)


def ranking_order(count_col: str, keys: list[str]):
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_first() for k in keys]


def top_counts(counts: DataFrame, keys: str | list[str], count_col: str = "count",
               n: int | None = None) -> DataFrame:
    """Sort a frequency table by count descending, key ascending; keep ``n`` rows."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    n = check_n(n)
    ordered = counts.orderBy(*ranking_order(count_col, keys))
    return ordered if n is None else ordered.limit(n)


def with_share_of_rows(df: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` over the rows of ``df``.

    The total is a scalar subquery evaluated once, not a join or an
    unpartitioned window, so it works for a table of any size.
    """
    total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(share_col, F.col(count_col).cast("double") / total)


def top_with_shares(counts: DataFrame, key: str, count_col: str, n: int | None = 10,
                    share_col: str = "share") -> DataFrame:
    """Top-n of a frequency table with each row's share of the returned rows.

    For a bounded ``n`` the share is a window over those n rows (they sit
    in one task after the top-n merge anyway); for all rows it is a scalar
    subquery over the whole table.
    """
    n = check_n(n)
    top = top_counts(counts, key, count_col, n)
    if n is None:
        shared = with_share_of_rows(top, count_col, share_col)
    else:
        shared = top.withColumn(
            share_col, F.col(count_col).cast("double") / F.sum(count_col).over(Window.partitionBy()))
    return shared.orderBy(*ranking_order(count_col, [key]))


def top_n_per_group(counts: DataFrame, group: str | list[str], key: str, count_col: str,
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the ``n`` keys with the highest count in every group, ranked 1..n.

    Ties go to the key that sorts first.  The ``rank <= n`` filter lets
    Spark insert a partial window group limit before the shuffle, so a
    dominant group sends at most n rows per task instead of all its keys.
    """
    if n < 1:
        raise ValueError(f"n must be positive, got {n}")
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_first())
    return (counts.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .select(*group, F.col(rank_col).cast("int").alias(rank_col), key, count_col))
