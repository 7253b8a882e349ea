"""Loading the posting tables from a folder of Parquet files.

A tables folder holds one Parquet file (or folder) per table:
``job_posts``, ``job_post_lines`` and ``job_post_feed``.  Reads are lazy;
column pruning and filters reach the Parquet scan.

Jobs on postings also take two other places instead of a tables folder:
``csv:PATH`` for CSV exports (a file, folder or glob), and ``clean:PATH``
for a table that the job ``clean_postings`` wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.schema import CANONICAL_COLUMNS, RAW_COLUMNS
from hirelens.sources.csv_files import read_csv_positional

JOB_POSTS = "job_posts"
JOB_POST_LINES = "job_post_lines"
JOB_POST_FEED = "job_post_feed"
CSV_EXPORTS, CLEAN_TABLE = "csv:", "clean:"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_job_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings under their CSV header names, from a tables folder or ``csv:PATH``."""
    if tables_dir.startswith(CLEAN_TABLE):
        raise ValueError(f"this job needs raw postings, but {tables_dir} is a clean table")
    if tables_dir.startswith(CSV_EXPORTS):
        exports = read_csv_positional(spark, tables_dir.removeprefix(CSV_EXPORTS))
        return exports.select(*CANONICAL_COLUMNS).toDF(*RAW_COLUMNS)
    return read_table(spark, tables_dir, JOB_POSTS)


def read_job_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of CSV exports: file_name, line_number, line."""
    return read_table(spark, tables_dir, JOB_POST_LINES)


def read_job_post_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed of posting snapshots as a batch table."""
    return read_table(spark, tables_dir, JOB_POST_FEED)
