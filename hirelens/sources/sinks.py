"""Writing results: JSON-record folders and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a folder of JSON-lines files, one object per row, nulls left out."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, column: str = "json") -> DataFrame:
    """The records of a JSON-lines folder as raw object texts, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", column)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written table cuts the lineage: later jobs start from
    durable files instead of recomputing (or re-shuffling) the input, and
    survive the loss of executors that held cached blocks.
    """
    write_table(df, path)
    return spark.read.parquet(path)
