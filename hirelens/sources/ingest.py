"""Incremental, restartable loading of CSV exports into a postings table.

Files arrive whole, in any order, and a run may stop at any point.  Each
run writes two things under the table folder:

* ``data/run=<id>``: the parsed valid lines of the files new in this run;
* ``files/run=<id>``: the names of those files (its manifest).

A run counts only once its manifest is committed (Spark's ``_SUCCESS``
marker), and the manifest is written after the data.  Readers take the
data of committed runs only, so a run that died half way is invisible
and its files are simply picked up again by the next run.  A run with no
new files writes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.schema import CANONICAL_COLUMNS
from hirelens.sources.csv_lines import classify_lines, parsed_postings
from hirelens.sources.workspace import list_children, path_exists

_RUN = "run="


def committed_runs(spark: SparkSession, table_root: str) -> list[str]:
    runs = []
    for name in list_children(spark, f"{table_root}/files"):
        if name.startswith(_RUN) and path_exists(spark, f"{table_root}/files/{name}/_SUCCESS"):
            runs.append(name[len(_RUN):])
    return sorted(runs)


def loaded_files(spark: SparkSession, table_root: str) -> DataFrame:
    runs = committed_runs(spark, table_root)
    if not runs:
        return spark.createDataFrame([], "file_name string")
    return spark.read.parquet(*[f"{table_root}/files/{_RUN}{r}" for r in runs])


def read_postings_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Rows of every committed run."""
    runs = committed_runs(spark, table_root)
    schema = ("file_name string, line_number bigint, "
              + ", ".join(f"{c} string" for c in CANONICAL_COLUMNS))
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table_root}/data/{_RUN}{r}" for r in runs])


def ingest_new_files(lines: DataFrame, table_root: str) -> int:
    """Load the valid lines of files not loaded before; returns the number of new files.

    Valid lines: not a file's first line, not empty, exactly eight fields
    and not equal to the file's header.
    """
    spark = lines.sparkSession
    arrived = lines.select("file_name").distinct()
    new_files = arrived.join(loaded_files(spark, table_root), "file_name", "left_anti")
    if new_files.isEmpty():
        return 0
    run_id = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    manifest = f"{table_root}/files/{_RUN}{run_id}"
    # The list of new files is fixed in a staging folder first, so that the data written
    # below and the manifest committed after it name exactly the same files.
    staging = f"{table_root}/staging/{_RUN}{run_id}"
    new_files.write.parquet(staging)
    names = spark.read.parquet(staging)
    fresh = lines.join(names, "file_name", "left_semi")
    valid = classify_lines(fresh).where(F.col("reason").isNull())
    parsed_postings(valid).write.parquet(f"{table_root}/data/{_RUN}{run_id}")
    names.write.parquet(manifest)
    return names.count()
