"""Reading posting CSV exports from files with Spark's CSV reader.

``escape='"'`` makes doubled quotes inside a quoted field read as one
quote; without it a title such as ``"Lead ""Data"", Core"`` splits in two
and shifts every later column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.schema import CANONICAL_COLUMNS, RAW_COLUMNS

CORRUPT = "_corrupt_record"


def read_csv_inferred(spark: SparkSession, paths: str | list[str], escape: str = '"') -> DataFrame:
    """Header-named columns with inferred types (inference costs one extra pass over the files)."""
    return spark.read.csv(paths, header=True, inferSchema=True, escape=escape, mode="PERMISSIVE")


def read_csv_positional(spark: SparkSession, paths: str | list[str], escape: str = '"') -> DataFrame:
    """Eight text columns bound by position under canonical names, plus ``_corrupt_record``.

    Lines of the wrong width keep their first fields and carry the raw
    line in ``_corrupt_record``.  Spark only checks the columns a query
    reads, so persist (or write) the full-width result before selecting a
    few columns if the corrupt-record flag matters.
    """
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_COLUMNS]
                          + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = spark.read.csv(paths, schema=schema, header=True, escape=escape, mode="PERMISSIVE",
                         columnNameOfCorruptRecord=CORRUPT)
    return raw.select(*[F.col(src).alias(dst) for src, dst in zip(RAW_COLUMNS, CANONICAL_COLUMNS)],
                      F.col(CORRUPT))
