"""Looking at raw input: previews, column profiles and JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators.cleaning import canonical_columns
from hirelens.schema import RAW_COLUMNS


def preview(df: DataFrame, n: int = 10, order_by: str | list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, unsorted unless ``order_by`` is given (then reproducible)."""
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    if order_by:
        names = [order_by] if isinstance(order_by, str) else order_by
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in names])
    return df.limit(n)


def json_records(df: DataFrame, column: str = "json") -> DataFrame:
    """Each row as one JSON object text; null fields are left out of the object."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias(column))


def preview_canonical_json(raw: DataFrame, n: int = 10, order_by: str | list[str] | None = None) -> DataFrame:
    """The first ``n`` uncleaned rows under canonical names, one JSON object each."""
    return json_records(preview(canonical_columns(raw), n, order_by))


# A decimal number, optionally signed, with an optional exponent and surrounding spaces.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

STATISTICS = ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]


def numeric_value(df: DataFrame, column: str) -> Column:
    """The column as a double: text only when it reads as a decimal number, else null.

    The pattern is checked before casting, so text that is not a number
    never reaches the cast (a failed cast is far more expensive per row).
    """
    col = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        return F.when(col.rlike(DECIMAL_NUMBER), col.try_cast("double"))
    return col.cast("double")


def summary_profile(raw: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Count, mean, stddev, min, quartiles and max of every column, as text.

    One aggregation pass computes every statistic of every column.  count
    skips nulls; min and max compare the values (text in code-point
    order); mean, sample stddev and the approximate quartiles (rank error
    1 / ``accuracy``) use only the values that read as decimal numbers and
    are null when none does.
    """
    columns = columns or RAW_COLUMNS
    # The numbers are columns of their own, so that each text is read as one once and not for every statistic.
    values = raw.select(*columns, *[numeric_value(raw, c).alias(f"_num_{i}") for i, c in enumerate(columns)])
    aggs = []
    for i, c in enumerate(columns):
        num = F.col(f"_num_{i}")
        aggs += [F.count(c).alias(f"count_{i}"), F.avg(num).alias(f"mean_{i}"),
                 F.stddev_samp(num).alias(f"stddev_{i}"), F.min(c).alias(f"min_{i}"),
                 F.percentile_approx(num, [0.25, 0.5, 0.75], accuracy).alias(f"q_{i}"),
                 F.max(c).alias(f"max_{i}")]
    row = values.agg(*aggs)

    def stat(name: str, i: int) -> str:
        quartile = {"25%": 0, "50%": 1, "75%": 2}
        if name in quartile:
            return f"CAST(q_{i}[{quartile[name]}] AS STRING)"
        return f"CAST({name}_{i} AS STRING)"

    parts = ", ".join(f"'{name}', " + ", ".join(stat(name, i) for i in range(len(columns)))
                      for name in STATISTICS)
    names = ", ".join(f"`{c}`" for c in columns)
    return row.selectExpr(f"stack({len(STATISTICS)}, {parts}) AS (summary, {names})")
