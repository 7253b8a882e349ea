"""Per-posting views of the scrape feed (batch).

The feed holds repeated snapshots of each posting.  Everything here is an
aggregation keyed by ``post_id`` (or a rollup of one), so the work spreads
over all posts; a dominant employer never becomes a single group until
the final, pre-aggregated rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.utc import date_start, utc_date, utc_month_start
from hirelens.schema import CLOSED, FEED_COLUMNS, OPEN

HOUR_SECONDS = 3600.0


def is_closed(status: str = "status") -> Column:
    return F.col(status) == F.lit(CLOSED)


def hours_between(later: str, earlier: str) -> Column:
    """(later - earlier) in seconds, fractions included, divided by 3600, as a double."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(HOUR_SECONDS * 1e6)


def post_timeline(feed: DataFrame) -> DataFrame:
    """Per post: first publication, first and last scrape, first closed scrape, snapshot count."""
    return feed.groupBy("post_id").agg(
        F.min("posted_at").alias("published"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.min(F.when(is_closed(), F.col("scraped_at"))).alias("closed_at"),
        F.countDistinct("scraped_at").alias("snapshots"),
    )


def late_first_snapshots(feed: DataFrame, min_delay_hours: float = 72.0) -> DataFrame:
    """Posts whose first snapshot arrived ``min_delay_hours`` or more after publication."""
    timeline = feed.groupBy("post_id").agg(F.min("posted_at").alias("published"),
                                           F.min("scraped_at").alias("first_seen"))
    delay = hours_between("first_seen", "published")
    return (timeline.withColumn("delay_hours", delay)
            .where(F.col("delay_hours") >= F.lit(min_delay_hours)))


def posting_lifetime(feed: DataFrame) -> DataFrame:
    """Closed posts: publication, first closed scrape, hours open, distinct scrape times."""
    timeline = post_timeline(feed).where(F.col("closed_at").isNotNull())
    return timeline.select("post_id", "published", "closed_at",
                           hours_between("closed_at", "published").alias("open_hours"), "snapshots")


def versions(column: str) -> Column:
    """Distinct values of a column in a group, a null counting as one value."""
    return (F.countDistinct(column) + F.max(F.col(column).isNull().cast("long"))).cast("long")


def posting_edit_counts(feed: DataFrame) -> DataFrame:
    """Per post: distinct scrape times and distinct versions of Skills and Level."""
    return feed.groupBy("post_id").agg(
        F.countDistinct("scraped_at").alias("snapshots"),
        versions("Skills").alias("skills_versions"),
        versions("Level").alias("level_versions"),
    )


def latest_order_key(columns: list[str] | None = None) -> Column:
    """Struct ordering snapshots: newest scrape first wins, a closed one winning a tie."""
    rest = [c for c in (columns or FEED_COLUMNS) if c not in ("scraped_at",)]
    return F.struct(F.col("scraped_at").alias("scraped_at"),
                    is_closed().cast("int").alias("_closed"),
                    *[F.col(c) for c in rest])


def latest_snapshots(feed: DataFrame) -> DataFrame:
    """Each post's latest snapshot (greatest scraped_at; closed wins a tie).

    ``max`` over a struct is an ordinary aggregate with a partial step,
    so only one candidate per post and task crosses the shuffle.
    """
    latest = feed.groupBy("post_id").agg(F.max(latest_order_key()).alias("s"))
    return latest.select(*[F.col(f"s.{c}").alias(c) for c in FEED_COLUMNS])


def open_now(latest: DataFrame) -> DataFrame:
    """Posts whose latest snapshot is open."""
    return latest.where(F.col("status") == OPEN)


def monthly_company_postings(feed: DataFrame) -> DataFrame:
    """New posts per employer per UTC calendar month of publication.

    A post's employer is the Company of its earliest scrape (ties: least
    Company, nulls last); posts without one are left out.
    """
    first = F.struct(F.col("scraped_at"), F.col("Company").isNull(), F.col("Company"))
    per_post = feed.groupBy("post_id").agg(F.min("posted_at").alias("published"),
                                           F.min(first).alias("first"))
    posts = per_post.select(F.col("first.Company").alias("Company"),
                            utc_month_start("published").alias("month"))
    return (posts.where(F.col("Company").isNotNull())
            .groupBy("Company", "month").agg(F.count(F.lit(1)).alias("postings")))


def daily_open_inventory(feed: DataFrame) -> DataFrame:
    """Posts open on each UTC day from the first to the last publication day.

    A post is open from its publication day through the day of its first
    closed scrape (or to the end if never closed).  Rather than expand
    every post into its days, each post emits +1 on its first open day and
    -1 on the day after its last; the feed is aggregated once, per post,
    and the events are summed per day in every task before the shuffle.
    Everything after that works on one row per day: the calendar bounds
    (first and last publication day), the missing days and the running sum.
    """
    per_post = feed.groupBy("post_id").agg(
        F.min("posted_at").alias("published"),
        F.min(F.when(is_closed(), F.col("scraped_at"))).alias("closed_at"))
    spans = per_post.select(utc_date("published").alias("start"), utc_date("closed_at").alias("end"))
    # One never closed has no -1.  One closed before its publication day is never open: its events
    # cancel out on that day, which still counts for the calendar.
    spans = spans.withColumn("end", F.greatest("end", F.when(F.col("end").isNotNull(), F.date_sub("start", 1))))
    events = spans.select(F.explode(F.array(
        F.struct(F.col("start").alias("d"), F.lit(1).alias("delta"), F.lit(True).alias("published")),
        F.struct(F.date_add("end", 1).alias("d"), F.lit(-1).alias("delta"), F.lit(False).alias("published")),
    )).alias("e")).select("e.*").where(F.col("d").isNotNull())
    per_day = events.groupBy("d").agg(F.sum("delta").alias("delta"),
                                      F.max(F.col("published").cast("int")).alias("published"))
    # One row per day of the publication span: a small axis, whatever the feed's size.
    bounds = per_day.where(F.col("published") == 1).agg(F.min("d").alias("first_day"),
                                                        F.max("d").alias("last_day"))
    calendar = bounds.select(F.explode(F.sequence("first_day", "last_day")).alias("d"))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(per_day.select("d", "delta"), "d", "left")
            .select("d", F.coalesce("delta", F.lit(0)).alias("delta"))
            .select(date_start("d").alias("day"),
                    F.sum("delta").over(running).cast("long").alias("open_posts")))