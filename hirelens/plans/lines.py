"""Jobs over raw CSV export lines (``job_post_lines``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import cleaning, postings, skills
from hirelens.plans.postings import TOKENS_CTE
from hirelens.schema import CANONICAL_COLUMNS, RAW_COLUMNS
from hirelens.sources import csv_lines, ingest
from hirelens.sources.sinks import materialize
from hirelens.sources.tables import CSV_EXPORTS, read_job_post_lines, read_job_posts
from hirelens.sources.workspace import new_folder


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file's data lines under the header's names, every value as text exactly as written."""
    return csv_lines.scan_with_header(read_job_post_lines(spark, tables_dir), infer_types=False)


def csv_scan_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines bound by position to the eight canonical names, wrong widths flagged."""
    return csv_lines.scan_positional(read_job_post_lines(spark, tables_dir))


def repeated_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV data lines occurring more than once, with occurrences and distinct files."""
    return csv_lines.repeated_lines(read_job_post_lines(spark, tables_dir))


REPEATED_CSV_LINES_SQL = """
SELECT line, count(*) AS occurrences, count(DISTINCT file_name) AS files
FROM job_post_lines WHERE line_number > 1 AND line <> ''
GROUP BY line HAVING count(*) >= 2"""


def quarantine_lines(lines: DataFrame, output_root: str) -> DataFrame:
    """Split data lines into parsed postings and quarantined lines, written to two folders.

    ``<output_root>/valid`` receives the parsed postings and
    ``<output_root>/quarantined`` the malformed lines with their reason.
    The classification is persisted so both writes share one pass over
    the input.  Returns the counts per outcome, read from what was written.
    """
    spark = lines.sparkSession
    classified = csv_lines.classify_lines(lines).persist()
    try:
        valid = classified.where(F.col("reason").isNull())
        csv_lines.parsed_postings(valid).write.parquet(f"{output_root}/valid")
        classified.where(F.col("reason").isNotNull()).write.parquet(f"{output_root}/quarantined")
    finally:
        classified.unpersist()
    written_valid = spark.read.parquet(f"{output_root}/valid").select(F.lit("valid").alias("outcome"))
    written_bad = spark.read.parquet(f"{output_root}/quarantined").select(F.col("reason").alias("outcome"))
    return written_valid.unionByName(written_bad).groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Quarantined lines (file_name, line_number, line, reason) after a validation run.

    ``output`` receives the folders ``valid``, ``quarantined`` and
    ``counts`` (lines per outcome).
    """
    root = output or new_folder(spark, "quarantine")
    quarantine_lines(read_job_post_lines(spark, tables_dir), root).write.parquet(f"{root}/counts")
    return spark.read.parquet(f"{root}/quarantined")


# Field count in SQL: drop the content of quoted fields, count the remaining commas.
QUARANTINE_MALFORMED_LINES_SQL = """
WITH d AS (
  SELECT l.file_name, l.line_number, l.line, h.line AS header,
         length(regexp_replace(l.line, '(^|,)"([^"]|"")*"', '\\1', 'g'))
           - length(replace(regexp_replace(l.line, '(^|,)"([^"]|"")*"', '\\1', 'g'), ',', '')) + 1 AS fields
  FROM job_post_lines l LEFT JOIN job_post_lines h ON h.file_name = l.file_name AND h.line_number = 1
  WHERE l.line_number > 1 AND l.line <> '')
SELECT file_name, line_number, line,
       CASE WHEN fields < 8 THEN 'too_few_fields' WHEN fields > 8 THEN 'too_many_fields'
            ELSE 'repeated_header' END AS reason
FROM d WHERE fields <> 8 OR line = header"""


def incremental_csv_ingest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load the files not loaded before into the postings table at ``output``.

    Called again with the same ``output``, it goes on where it stopped.
    """
    root = output or new_folder(spark, "postings_ingest")
    ingest.ingest_new_files(read_job_post_lines(spark, tables_dir), root)
    return ingest.read_postings_table(spark, root)


def csv_export_rankings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Most frequent employers, titles, locations and skills of CSV exports: cleaned once, ranked in one report.

    The exports are a table of lines, or files (``csv:PATH``).
    """
    if tables_dir.startswith(CSV_EXPORTS):
        raw = read_job_posts(spark, tables_dir)
    else:
        raw = csv_lines.scan_positional(read_job_post_lines(spark, tables_dir)).select(*CANONICAL_COLUMNS).toDF(*RAW_COLUMNS)
    clean = materialize(spark, cleaning.clean_postings(raw), new_folder(spark, "export_postings"))
    reports = {"companies": postings.top_by(clean, "company", "mentions", n), "titles": postings.top_by(clean, "title", "mentions", n),
               "locations": postings.top_by(clean, "location", "mentions", n), "skills": skills.top_skills(clean, n)}
    return reduce(DataFrame.union, [df.select(F.lit(name).alias("report"), *df.columns) for name, df in reports.items()]) \
        .toDF("report", "label", "mentions", "share")


# The same report from the parsed exports, which the statement reads as ``job_posts``.
CSV_EXPORT_RANKINGS_SQL = TOKENS_CTE + """,
labels AS (
  SELECT 'companies' AS report, company AS label FROM clean UNION ALL SELECT 'titles', title FROM clean
  UNION ALL SELECT 'locations', location FROM clean UNION ALL SELECT 'skills', skill FROM tokens),
top AS (
  SELECT report, label, count(*) AS mentions FROM labels GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY report ORDER BY mentions DESC, label) <= 10)
SELECT *, mentions / sum(mentions) OVER (PARTITION BY report) AS share FROM top"""
