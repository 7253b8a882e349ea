"""Jobs on how postings and hiring change over time (``job_post_feed``)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import hiring, history
from hirelens.sources.sinks import materialize
from hirelens.sources.tables import read_job_post_feed
from hirelens.sources.workspace import new_folder

_CONTENT_SQL = "status, Title, Company, Location, Type, Level, YearsExp, Country, Skills"


def posting_version_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the history of all postings' versions to ``output`` and read it back; see ``postings_as_of``."""
    versions = history.version_history(read_job_post_feed(spark, tables_dir))
    return materialize(spark, versions, output or new_folder(spark, "posting_history")).select(*history.HISTORY_COLUMNS)


POSTING_VERSION_HISTORY_SQL = f"""
WITH s AS (
  SELECT * FROM job_post_feed
  QUALIFY row_number() OVER (PARTITION BY post_id, scraped_at ORDER BY {_CONTENT_SQL.replace(",", " NULLS LAST,")} NULLS LAST) = 1),
c AS (
  SELECT *, row({_CONTENT_SQL}) AS content FROM s
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY post_id ORDER BY scraped_at)
    OR row_number() OVER (PARTITION BY post_id ORDER BY scraped_at) = 1)
SELECT post_id, CAST(row_number() OVER w AS INTEGER) AS version, CAST(scraped_at AS TIMESTAMP) AS valid_from,
       CAST(lead(scraped_at) OVER w AS TIMESTAMP) AS valid_to, {_CONTENT_SQL}
FROM c WINDOW w AS (PARTITION BY post_id ORDER BY scraped_at)"""


def postings_as_of(spark: SparkSession, tables_dir: str, at: str = "2026-04-01 00:00:00",
                   history_table: str | None = None) -> DataFrame:
    """All postings as they stood at a time (UTC), from the table that ``posting_version_history`` saved."""
    saved = (spark.read.parquet(history_table) if history_table
             else history.version_history(read_job_post_feed(spark, tables_dir)))
    moment = datetime.datetime.fromisoformat(at).replace(tzinfo=datetime.timezone.utc)
    return history.postings_as_of(saved, F.timestamp_seconds(F.lit(moment.timestamp())))


def reposted_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs that an employer advertised again after the earlier posting had closed, and the days between."""
    return hiring.reposted_jobs(read_job_post_feed(spark, tables_dir))


_POSTS_SQL = """
WITH p AS (
  SELECT post_id, min(posted_at) AS published, max(scraped_at) AS last_seen,
         min(scraped_at) FILTER (WHERE status = 'closed') AS closed_at
  FROM job_post_feed GROUP BY post_id),
f AS (
  SELECT post_id, {fields} FROM job_post_feed
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY scraped_at, {order}) = 1),
posts AS (SELECT * FROM p JOIN f USING (post_id))"""


def _posts_sql(*fields: str) -> str:
    return _POSTS_SQL.format(fields=", ".join(fields), order=", ".join(f"{f} NULLS LAST" for f in fields))


REPOSTED_JOBS_SQL = _posts_sql("Company", "Title", "Location") + """
SELECT a.post_id, a.Company, a.Title, a.Location, CAST(a.published AS TIMESTAMP) AS published, b.post_id AS previous_post_id,
       (epoch_us(a.published) - epoch_us(b.closed_at)) / 86400000000.0 AS days_between
FROM posts a JOIN posts b
  ON a.Company = b.Company AND a.Title = b.Title AND a.Location = b.Location
  AND a.post_id <> b.post_id AND b.closed_at <= a.published
QUALIFY row_number() OVER (PARTITION BY a.post_id ORDER BY b.closed_at DESC, b.post_id) = 1"""


def posting_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each title's postings that stay open beyond each day, those still open counted in."""
    return hiring.survival_curve(read_job_post_feed(spark, tables_dir))


POSTING_SURVIVAL_CURVE_SQL = _posts_sql("Title") + """,
a AS (
  SELECT Title AS title, closed_at IS NOT NULL AS ended,
         CAST(greatest(0, floor((epoch_us(coalesce(closed_at, last_seen)) - epoch_us(published)) / 86400000000.0)) AS INTEGER) AS day
  FROM posts WHERE Title IS NOT NULL),
d AS (SELECT title, day, count(*) AS closed FROM a WHERE ended GROUP BY ALL),
r AS (SELECT *, (SELECT count(*) FROM a WHERE a.title = d.title AND a.day >= d.day) AS at_risk FROM d)
SELECT title, day, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY title ORDER BY day) AS still_open FROM r"""


def hiring_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per employer and day, flagged where far more than usual for the employer."""
    return hiring.hiring_spikes(read_job_post_feed(spark, tables_dir))


HIRING_SPIKES_SQL = _posts_sql("Company") + """,
d AS (SELECT Company, CAST(published AS DATE) AS day, count(*) AS postings FROM posts WHERE Company IS NOT NULL GROUP BY ALL),
b AS (
  SELECT d.Company, d.day, d.postings, coalesce(e.postings, 0) AS n, median(coalesce(e.postings, 0)) OVER (PARTITION BY d.Company, d.day) AS usual
  FROM d CROSS JOIN range(1, 29) AS k(back) LEFT JOIN d e ON e.Company = d.Company AND e.day = d.day - CAST(back AS INTEGER)),
u AS (SELECT Company, day, postings, any_value(usual) AS usual, median(abs(n - usual)) AS spread FROM b GROUP BY ALL),
k AS (SELECT *, day - (SELECT min(day) FROM d) >= 28 AS known FROM u)
SELECT Company, CAST(day AS TIMESTAMP) AS day, postings, CASE WHEN known THEN usual END AS usual,
       CASE WHEN known THEN spread END AS spread, known AND postings > usual + 4 * greatest(spread, 1) AS is_spike FROM k"""


def skill_demand_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of each skill per month of publication."""
    return hiring.skill_demand_by_month(read_job_post_feed(spark, tables_dir))


SKILL_DEMAND_BY_MONTH_SQL = _posts_sql("Skills") + """
SELECT regexp_replace(piece, '^[\\[ ]|\\]$', '', 'g') AS skill, CAST(date_trunc('month', published) AS TIMESTAMP) AS month,
       count(*) AS mentions
FROM (SELECT published, unnest(string_split('[' || Skills || ']', ',')) AS piece FROM posts) GROUP BY 1, 2"""


def distinct_employers_any_period(spark: SparkSession, tables_dir: str, periods: list[tuple[str, str]] | None = None,
                                  output: str | None = None) -> DataFrame:
    """Postings and different employers of each period, from daily summaries saved in ``output``.

    ``periods`` are first and last days (``YYYY-MM-DD``); by default all runs of whole months.
    """
    days = materialize(spark, hiring.daily_employers(read_job_post_feed(spark, tables_dir)),
                       output or new_folder(spark, "daily_employers"))
    wanted = hiring.month_runs(days) if periods is None else spark.createDataFrame(
        periods, "first_day string, last_day string").select(*[F.col(c).cast("date").alias(c) for c in ("first_day", "last_day")])
    return hiring.employers_in_periods(days, wanted)
