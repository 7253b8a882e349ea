"""Cleaning raw postings.

Cleaning follows the service's order: exact repeats are kept once, rows
with any null are dropped, rows whose experience is the unknown sentinel
are dropped, and the columns get their canonical names.  All three steps
look at every input column before the rename, so the deduplication key is
the whole row.  The steps are row-wise filters around one aggregation;
Catalyst pushes the filters below the deduplication (and into the Parquet
scan), so the shuffle carries only rows that survive, and the partial
aggregation before the shuffle already folds repeats within each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.schema import RAW_COLUMNS, RAW_TO_CANONICAL, UNKNOWN_EXPERIENCE


def canonical_columns(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Cast the eight posting fields to string under canonical names; drop other columns."""
    mapping = mapping or RAW_TO_CANONICAL
    return raw.select(*[F.col(src).cast("string").alias(dst) for src, dst in mapping.items()])


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the named columns and every row."""
    return df.select(*columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal) kept once."""
    return df.dropDuplicates()


def drop_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all); repeats stay."""
    return df.na.drop(how="any", subset=columns)


def known_experience(column: str, sentinel: str = UNKNOWN_EXPERIENCE) -> Column:
    """True when the experience text is present and not exactly the sentinel."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(sentinel))


def drop_unknown_experience(df: DataFrame, column: str = "yearsExp",
                            sentinel: str = UNKNOWN_EXPERIENCE) -> DataFrame:
    """Drop rows whose experience is null or exactly ``sentinel`` (case and spaces count)."""
    return df.where(known_experience(column, sentinel))


def clean_postings(raw: DataFrame, sentinel: str = UNKNOWN_EXPERIENCE) -> DataFrame:
    """The cleaned postings table every ranked analysis reads.

    Repeats kept once, incomplete rows and unknown experience dropped,
    canonical column names.  Values are copied unchanged.
    """
    deduped = distinct_rows(raw.select(*RAW_COLUMNS))
    complete = drop_null_rows(deduped)
    known = drop_unknown_experience(complete, "YearsExp", sentinel)
    return canonical_columns(known)


def duplicate_row_groups(raw: DataFrame, count_col: str = "copies") -> DataFrame:
    """Rows that occur more than once, with their number of copies."""
    return (raw.groupBy(*raw.columns)
            .agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: its number of nulls and the table's row count.

    A single aggregation pass computes every count; the eight results are
    then turned into rows with ``stack``.
    """
    columns = columns or list(df.columns)
    sums = [F.sum(F.col(c).isNull().cast("long")).alias(f"n{i}") for i, c in enumerate(columns)]
    totals = df.agg(F.count(F.lit(1)).alias("row_count"), *sums)
    pairs = ", ".join(f"'{c}', coalesce(n{i}, 0L)" for i, c in enumerate(columns))
    return totals.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)",
                             "row_count")
