"""Jobs over the scrape feed (``job_post_feed``).

Batch jobs read the table directly.  Stream jobs read the feed's folder
as a file stream (``job_post_feed.parquet`` is the arriving file set),
run until caught up and return the resulting table.  State and checkpoint
are kept in ``output``, where the next call goes on; without it, in a
fresh folder below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.skills import explode_skill_tokens
from hirelens.operators import audit, feed as ops
from hirelens.operators.frequency import top_counts, value_counts
from hirelens.sources.sinks import materialize, write_table
from hirelens.sources.tables import JOB_POST_FEED, read_job_post_feed, table_path
from hirelens.sources.workspace import is_directory, new_folder
from hirelens.streaming import feed as streams


def feed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """The feed as a file stream; each micro-batch takes at most ``max_files_per_trigger`` files.

    The feed table is either a folder of Parquet part files (streamed as
    it is) or a single Parquet file in the tables folder (the folder is
    streamed with a file-name filter).
    """
    path = table_path(tables_dir, JOB_POST_FEED)
    if is_directory(spark, path):
        return streams.read_feed_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return streams.read_feed_stream(spark, tables_dir, file_glob=f"{JOB_POST_FEED}.parquet",
                                    max_files_per_trigger=max_files_per_trigger)


# ---- batch ------------------------------------------------------------------

def late_first_snapshots(spark: SparkSession, tables_dir: str, min_delay_hours: float = 72.0) -> DataFrame:
    """Posts first scraped 72 hours or more after publication, with the delay in hours."""
    return ops.late_first_snapshots(read_job_post_feed(spark, tables_dir), min_delay_hours)


LATE_FIRST_SNAPSHOTS_SQL = """
SELECT post_id, CAST(min(posted_at) AS TIMESTAMP) AS published,
       CAST(min(scraped_at) AS TIMESTAMP) AS first_seen,
       (epoch(min(scraped_at)) - epoch(min(posted_at))) / 3600.0 AS delay_hours
FROM job_post_feed GROUP BY post_id
HAVING epoch(min(scraped_at)) - epoch(min(posted_at)) >= 72 * 3600"""


def posting_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed posts: publication, first closed scrape, hours open and distinct scrape times."""
    return ops.posting_lifetime(read_job_post_feed(spark, tables_dir))


POSTING_LIFETIME_SQL = """
SELECT post_id, CAST(min(posted_at) AS TIMESTAMP) AS published,
       CAST(min(scraped_at) FILTER (WHERE status = 'closed') AS TIMESTAMP) AS closed_at,
       (epoch(min(scraped_at) FILTER (WHERE status = 'closed')) - epoch(min(posted_at))) / 3600.0 AS open_hours,
       count(DISTINCT scraped_at) AS snapshots
FROM job_post_feed GROUP BY post_id
HAVING count(*) FILTER (WHERE status = 'closed') > 0"""


def posting_edit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: distinct scrape times and distinct versions of skills and level."""
    return ops.posting_edit_counts(read_job_post_feed(spark, tables_dir))


POSTING_EDIT_COUNTS_SQL = """
SELECT post_id, count(DISTINCT scraped_at) AS snapshots,
       count(DISTINCT Skills) + max(CASE WHEN Skills IS NULL THEN 1 ELSE 0 END) AS skills_versions,
       count(DISTINCT Level) + max(CASE WHEN Level IS NULL THEN 1 ELSE 0 END) AS level_versions
FROM job_post_feed GROUP BY post_id"""


def monthly_company_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New posts per employer per UTC publication month."""
    return ops.monthly_company_postings(read_job_post_feed(spark, tables_dir))


MONTHLY_COMPANY_POSTINGS_SQL = """
WITH r AS (
  SELECT Company, min(posted_at) OVER (PARTITION BY post_id) AS published,
         row_number() OVER (PARTITION BY post_id ORDER BY scraped_at, Company IS NULL, Company) AS rn
  FROM job_post_feed)
SELECT Company, CAST(date_trunc('month', published) AS TIMESTAMP) AS month, count(*) AS postings
FROM r WHERE rn = 1 AND Company IS NOT NULL GROUP BY 1, 2"""


def daily_open_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts open on each UTC day of the publication span."""
    return ops.daily_open_inventory(read_job_post_feed(spark, tables_dir))


DAILY_OPEN_INVENTORY_SQL = """
WITH p AS (
  SELECT post_id, min(posted_at) AS published,
         min(scraped_at) FILTER (WHERE status = 'closed') AS closed_at
  FROM job_post_feed GROUP BY post_id),
days AS (
  SELECT unnest(generate_series(date_trunc('day', min(published)), date_trunc('day', max(published)),
                                INTERVAL 1 DAY)) AS day FROM p)
SELECT CAST(day AS TIMESTAMP) AS day, count(p.post_id) AS open_posts
FROM days LEFT JOIN p
  ON p.published < day + INTERVAL 1 DAY AND (p.closed_at IS NULL OR p.closed_at >= day)
GROUP BY day"""


def feed_consistency_audit(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """How many postings have snapshots that contradict each other or lack fields.

    Their snapshots go to the table ``quarantine`` below ``output``, all others to ``accepted``.
    """
    output = output or new_folder(spark, "feed_audit")
    feed = read_job_post_feed(spark, tables_dir)
    failed = materialize(spark, audit.failed_checks(feed), f"{output}/failed_posts")
    write_table(audit.quarantined_snapshots(feed, failed), f"{output}/quarantine")
    write_table(audit.accepted_snapshots(feed, failed), f"{output}/accepted")
    return audit.audit_report(failed)


FEED_CONSISTENCY_AUDIT_SQL = """
WITH f AS (SELECT DISTINCT * FROM job_post_feed),
r AS (
  SELECT *, min(scraped_at) FILTER (WHERE status = 'closed') OVER (PARTITION BY post_id) AS closing,
         count(*) OVER (PARTITION BY post_id, scraped_at) AS at_once FROM f),
p AS (
  SELECT post_id, count(DISTINCT posted_at) > 1 AS posted_at_changed, bool_or(scraped_at < posted_at) AS scraped_before_posted,
         coalesce(bool_or(scraped_at > closing), false) AS seen_after_closing, bool_or(at_once > 1) AS conflicting_snapshots,
         bool_or(status NOT IN ('open', 'closed')) AS unknown_status,
         bool_or(Title IS NULL OR Company IS NULL OR Location IS NULL OR Type IS NULL OR Level IS NULL
                 OR YearsExp IS NULL OR Country IS NULL OR Skills IS NULL) AS missing_field
  FROM r GROUP BY post_id),
a AS (SELECT *, posted_at_changed OR scraped_before_posted OR seen_after_closing OR conflicting_snapshots
             OR unknown_status OR missing_field AS "any" FROM p)
SELECT "check", CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS posts
FROM (UNPIVOT a ON COLUMNS(* EXCLUDE post_id) INTO NAME "check" VALUE failed) GROUP BY 1"""


# ---- streams ----------------------------------------------------------------

def feed_dedupe_snapshots(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Distinct snapshots, written once each to an append-only table by a stream."""
    work = output or new_folder(spark, "feed_dedupe")
    streams.write_deduped_snapshots(feed_stream(spark, tables_dir), f"{work}/snapshots", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/snapshots")


FEED_DEDUPE_SNAPSHOTS_SQL = """
SELECT DISTINCT post_id, CAST(posted_at AS TIMESTAMP) AS posted_at, CAST(scraped_at AS TIMESTAMP) AS scraped_at,
       status, Title, Company, Location, Type, Level, YearsExp, Country, Skills
FROM job_post_feed"""


def current_postings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The current-postings table after merging the whole feed, one row per open post."""
    work = output or new_folder(spark, "current_postings")
    table = streams.upsert_current_postings(feed_stream(spark, tables_dir), f"{work}/table",
                                            f"{work}/checkpoint")
    return table.read()


def current_postings_upsert(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Current postings after merging the feed stream by post id; closed posts removed."""
    return current_postings(spark, tables_dir, output).drop("status")


def open_postings_top_companies(spark: SparkSession, tables_dir: str, n: int = 10,
                                output: str | None = None) -> DataFrame:
    """Employers ranked by posts whose latest snapshot is open."""
    current = current_postings(spark, tables_dir, output).where("Company is not null and status = 'open'")
    return top_counts(value_counts(current, "Company", "open_postings"), "Company", "open_postings", n)


OPEN_POSTINGS_TOP_COMPANIES_SQL = """
WITH r AS (
  SELECT Company, status,
         row_number() OVER (PARTITION BY post_id
                            ORDER BY scraped_at DESC, CASE WHEN status = 'closed' THEN 1 ELSE 0 END DESC) AS rn
  FROM job_post_feed)
SELECT Company, count(*) AS open_postings FROM r
WHERE rn = 1 AND status = 'open' AND Company IS NOT NULL
GROUP BY 1 ORDER BY open_postings DESC, Company LIMIT 10"""


def open_postings_top_skills(spark: SparkSession, tables_dir: str, n: int = 20,
                             output: str | None = None) -> DataFrame:
    """Skills ranked by mentions in the latest snapshots of open posts."""
    current = current_postings(spark, tables_dir, output)
    tokens = explode_skill_tokens(current, "Skills", "skill")
    return top_counts(value_counts(tokens, "skill", "skill_count"), "skill", "skill_count", n)


def _company_pairs(spark: SparkSession, tables_dir: str, output: str | None, distinct: bool = True) -> DataFrame:
    work = output or new_folder(spark, "company_posts")
    table = streams.track_company_posts(feed_stream(spark, tables_dir), f"{work}/table", f"{work}/checkpoint",
                                        distinct)
    return table.read()


def feed_company_post_counts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per employer (null included) in the feed stream: distinct posts and distinct snapshots."""
    return streams.company_post_counts(_company_pairs(spark, tables_dir, output))


FEED_COMPANY_POST_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_post_feed)
SELECT Company, count(DISTINCT post_id) AS postings, count(*) AS snapshots FROM d GROUP BY Company"""


def company_first_seen(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per employer in the feed stream: first publication time, the least post id then, distinct posts."""
    return streams.company_first_seen(_company_pairs(spark, tables_dir, output, distinct=False))


COMPANY_FIRST_SEEN_SQL = """
SELECT Company, CAST(min(posted_at) AS TIMESTAMP) AS first_posted_at,
       arg_min(post_id, (posted_at, post_id)) AS first_post_id, count(DISTINCT post_id) AS posts
FROM job_post_feed WHERE Company IS NOT NULL GROUP BY Company"""


def daily_new_postings(spark: SparkSession, tables_dir: str, late_after_hours: float = 72.0,
                       output: str | None = None) -> DataFrame:
    """Posts per UTC publication day from the feed stream, split into on-time and late first sightings."""
    work = output or new_folder(spark, "first_sightings")
    table = streams.track_first_sightings(feed_stream(spark, tables_dir), f"{work}/table", f"{work}/checkpoint")
    return streams.daily_new_postings(table.read(), late_after_hours)


DAILY_NEW_POSTINGS_SQL = """
WITH p AS (SELECT post_id, min(posted_at) AS published, min(scraped_at) AS first_seen
           FROM job_post_feed GROUP BY post_id)
SELECT CAST(date_trunc('day', published) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('day', published) + INTERVAL 1 DAY AS TIMESTAMP) AS window_end,
       count(*) FILTER (WHERE epoch(first_seen) - epoch(published) < 72 * 3600) AS on_time_postings,
       count(*) FILTER (WHERE epoch(first_seen) - epoch(published) >= 72 * 3600) AS late_postings
FROM p GROUP BY 1, 2"""


def hourly_scrape_volume(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per UTC hour of scraping: distinct snapshots, distinct posts and closed snapshots (stream)."""
    work = output or new_folder(spark, "hourly_volume")
    table = streams.track_hourly_volume(feed_stream(spark, tables_dir), f"{work}/table", f"{work}/checkpoint")
    return streams.hourly_scrape_volume(table.read())


HOURLY_SCRAPE_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_post_feed)
SELECT CAST(date_trunc('hour', scraped_at) AS TIMESTAMP) AS window_start, count(*) AS snapshots,
       count(DISTINCT post_id) AS posts, count(*) FILTER (WHERE status = 'closed') AS closed
FROM d GROUP BY 1"""


def daily_counts_with_watermark(spark: SparkSession, tables_dir: str, delay: str = "72 hours",
                                output: str | None = None) -> DataFrame:
    """Distinct posts per UTC publication day from a feed stream that drops rows behind a watermark."""
    work = output or new_folder(spark, "daily_watermark")
    table = streams.daily_counts_with_watermark(feed_stream(spark, tables_dir), f"{work}/table",
                                                f"{work}/checkpoint", delay)
    return table.read()
