"""Hiring over time, from the scrape feed: reposted jobs, time to fill, spikes, skill demand, distinct employers.

Each post is first reduced to one row (``posts``); what follows works on these
rows or on counts of them, so a dominant employer is folded in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.skills import explode_skill_tokens
from hirelens.functions.utc import date_start, utc_date, utc_month_start
from hirelens.operators.feed import is_closed
from hirelens.operators.history import nulls_last

DAY_MICROS = 86_400_000_000
# Sketches of 2**14 cells estimate within 1 % or so, and never take more than a few kilobytes.
SKETCH_BITS = 14


def posts(feed: DataFrame, fields: list[str]) -> DataFrame:
    """(post_id, published, closed_at, last_seen, fields): one row for each post.

    ``fields`` come from the post's first snapshot; of several at that time, from the least.
    """
    first = F.min(F.struct("scraped_at", *nulls_last(fields)))
    return (feed.groupBy("post_id")
            .agg(F.min("posted_at").alias("published"), F.min(F.when(is_closed(), F.col("scraped_at"))).alias("closed_at"),
                 F.max("scraped_at").alias("last_seen"), first.alias("first"))
            .select("post_id", "published", "closed_at", "last_seen", *[F.col("first")[c].alias(c) for c in fields]))


def days_between(later: Column, earlier: Column) -> Column:
    """Days of 24 hours, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(DAY_MICROS))


def reposted_jobs(feed: DataFrame) -> DataFrame:
    """Posts that follow a closed one of the same employer, title and location, with the latest of those.

    Publications and closings of a job are put in order of time once, and each
    publication looks back to the last closing.  Every closing also knows the one
    before it, for posts that closed before they were published and must not follow themselves.
    """
    job = ["Company", "Title", "Location"]
    known = posts(feed, job).na.drop(subset=job)
    closing = F.struct("closed_at", "post_id")
    events = known.select("*", F.explode(F.array(
        F.struct(F.col("closed_at").alias("time"), F.lit(0).alias("kind"), closing.alias("closing")),
        F.struct(F.col("published").alias("time"), F.lit(1).alias("kind"), F.lit(None).alias("closing")))).alias("event")) \
        .select("post_id", *job, "published", "event.*").where("time is not null")
    # Of closings at one time the one with the least id comes last, and so counts as the latest.
    over = "over (partition by Company, Title, Location order by time, kind, post_id desc rows between unbounded preceding and {})"
    before = F.expr("last_value(closing) ignore nulls " + over.format("1 preceding"))
    chained = events.withColumn("before", F.when(F.col("kind") == 0, before)) \
        .withColumn("chain", F.when(F.col("kind") == 0, F.struct("closing", "before")))
    found = chained.withColumn("last", F.expr("last_value(chain) ignore nulls " + over.format("current row"))).where("kind = 1")
    previous = F.when(F.col("last.closing.post_id") == F.col("post_id"), F.col("last.before")).otherwise(F.col("last.closing"))
    return found.withColumn("previous", previous).where("previous is not null").select(
        "post_id", *job, "published", F.col("previous.post_id").alias("previous_post_id"),
        days_between(F.col("published"), F.col("previous.closed_at")).alias("days_between"))


def survival_curve(feed: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per title of the share of postings still open after each day on which one closed.

    Postings that are still open count for as long as they were seen.
    """
    end = F.coalesce("closed_at", "last_seen")
    age = F.greatest(F.floor(days_between(end, F.col("published"))), F.lit(0)).cast("int")
    ages = (posts(feed, ["Title"]).where("Title is not null and published is not null")
            .groupBy(F.col("Title").alias("title"), age.alias("day"))
            .agg(F.count(F.lit(1)).alias("ended"), F.count("closed_at").alias("closed")))
    at_risk = ages.withColumn("at_risk", F.expr("sum(ended) over (partition by title order by day desc)")).where("closed > 0")
    left = F.product(1 - F.col("closed") / F.col("at_risk"))
    return at_risk.select("title", "day", "at_risk", "closed",
                          left.over(Window.partitionBy("title").orderBy("day")).alias("still_open"))


def hiring_spikes(feed: DataFrame, days: int = 28, factor: float = 4.0) -> DataFrame:
    """Every employer's postings per day, against the median and spread of the ``days`` days before.

    Days without a posting count as 0 there.  A day is a spike if it exceeds the
    median by more than ``factor`` times the median distance from it (1 at least).
    """
    daily = (posts(feed, ["Company"]).where("Company is not null and published is not null")
             .groupBy("Company", F.unix_date(utc_date("published")).alias("number")).agg(F.count(F.lit(1)).alias("postings")))
    first_day = feed_first_day(feed)
    earlier = F.expr(f"array_sort(collect_list(postings) over (partition by Company order by number range between {days} preceding and 1 preceding))")

    def median(ascending: Column) -> Column:
        return (F.get(ascending, F.lit((days - 1) // 2)) + F.get(ascending, F.lit(days // 2))) / 2

    padded = F.concat(F.array_repeat(F.lit(0).cast("bigint"), days - F.size("earlier")), F.col("earlier"))
    known = F.col("number") - first_day >= days
    return (daily.withColumn("earlier", earlier).withColumn("earlier", padded).withColumn("median", median(F.col("earlier")))
            .withColumn("distances", F.array_sort(F.transform("earlier", lambda n: F.abs(n - F.col("median")))))
            .select("Company", date_start(F.date_from_unix_date("number")).alias("day"), "postings",
                    F.when(known, F.col("median")).alias("usual"), F.when(known, median(F.col("distances"))).alias("spread"))
            .withColumn("is_spike", F.coalesce(
                F.col("postings") > F.col("usual") + factor * F.greatest("spread", F.lit(1.0)), F.lit(False))))


def feed_first_day(feed: DataFrame) -> Column:
    """Number of the first day on which an employer published, as a scalar subquery."""
    named = posts(feed, ["Company"]).where("Company is not null")
    return named.agg(F.min(F.unix_date(utc_date("published")))).scalar()


def skill_demand_by_month(feed: DataFrame) -> DataFrame:
    """Mentions of each skill per UTC month of publication, from each post's first snapshot."""
    first = posts(feed, ["Skills"]).select(utc_month_start("published").alias("month"), "Skills")
    return (explode_skill_tokens(first, "Skills", "skill", keep=["month"])
            .groupBy("skill", "month").agg(F.count(F.lit(1)).alias("mentions")))


def daily_employers(feed: DataFrame) -> DataFrame:
    """(day, postings, employers): one row for each UTC day of publication; ``employers`` is a sketch of the different ones."""
    named = posts(feed, ["Company"]).where("Company is not null and published is not null")
    return named.groupBy(utc_date("published").alias("day")).agg(
        F.count(F.lit(1)).alias("postings"), F.hll_sketch_agg("Company", F.lit(SKETCH_BITS)).alias("employers"))


def month_runs(days: DataFrame) -> DataFrame:
    """(first_day, last_day): every run of one or more whole calendar months from the first to the last ``day``."""
    span = days.agg(F.trunc(F.min("day"), "month").alias("a"), F.trunc(F.max("day"), "month").alias("b")).where("a is not null")
    return (span.select("b", F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("first_day"))
            .select("first_day", F.explode(F.expr("sequence(first_day, b, interval 1 month)")).alias("month"))
            .select("first_day", F.last_day("month").alias("last_day")))


def employers_in_periods(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Exact postings and estimated different employers of each period (first_day, last_day: dates, both included).

    Everything comes from the rows of ``daily_employers``, whose sketches merge.
    """
    wanted = periods.distinct()
    merged = (wanted.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day")).join(days, "day")
              .groupBy("first_day", "last_day")
              .agg(F.sum("postings").alias("postings"), F.hll_sketch_estimate(F.hll_union_agg("employers")).alias("employers")))
    return wanted.join(merged, ["first_day", "last_day"], "left").select(
        date_start("first_day").alias("first_day"), date_start("last_day").alias("last_day"),
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce("employers", F.lit(0)).cast("double").alias("approx_employers"))
