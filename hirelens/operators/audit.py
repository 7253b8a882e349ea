"""Consistency checks of the scrape feed, and the rows of postings that fail them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.schema import CLOSED, FEED_COLUMNS, OPEN, RAW_COLUMNS

CHECKS = ["posted_at_changed", "scraped_before_posted", "seen_after_closing", "conflicting_snapshots",
          "unknown_status", "missing_field"]


def failed_checks(feed: DataFrame) -> DataFrame:
    """(post_id, failed): every posting that fails a check, with the names of those it fails.

    All that is kept of a posting are extremes and flags, which repeated
    or reordered rows cannot change; they are folded in every task before
    the shuffle.  Two rows differ if the least and the greatest of their
    time do.
    """
    known = F.coalesce(F.col("status").isin(OPEN, CLOSED), F.lit(False))
    missing = F.greatest(*[F.col(c).isNull() for c in RAW_COLUMNS])
    content = F.struct("posted_at", "status", *RAW_COLUMNS)
    moments = feed.groupBy("post_id", "scraped_at").agg(
        F.min("posted_at").alias("first_posted"), F.max("posted_at").alias("last_posted"),
        F.bool_or(F.col("status") == CLOSED).alias("closed"), F.bool_or(~known).alias("unknown"), F.bool_or(missing).alias("missing"),
        (~F.min(content).eqNullSafe(F.max(content))).alias("conflict"))
    tests = [F.min("first_posted") < F.max("last_posted"),
             F.bool_or(F.col("scraped_at") < F.col("last_posted")),
             F.max("scraped_at") > F.min(F.when(F.col("closed"), F.col("scraped_at"))),
             F.bool_or(F.col("conflict") & F.col("scraped_at").isNotNull()),
             F.bool_or("unknown"), F.bool_or("missing")]
    failed = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in zip(CHECKS, tests)]))
    return moments.groupBy("post_id").agg(failed.alias("failed")).where(F.size("failed") > 0)


def quarantined_snapshots(feed: DataFrame, failed: DataFrame) -> DataFrame:
    """Every different snapshot of the failing postings, with the checks that they fail."""
    posts = failed.select(F.col("post_id").alias("_post"), "failed")
    rows = feed.select(*FEED_COLUMNS)
    return rows.join(posts, rows["post_id"].eqNullSafe(posts["_post"])).drop("_post").distinct()


def accepted_snapshots(feed: DataFrame, failed: DataFrame) -> DataFrame:
    """Every different snapshot of the postings that pass all checks."""
    posts = failed.select(F.col("post_id").alias("_post"))
    rows = feed.select(*FEED_COLUMNS)
    return rows.join(posts, rows["post_id"].eqNullSafe(posts["_post"]), "left_anti").distinct()


def audit_report(failed: DataFrame) -> DataFrame:
    """(check, posts): how many postings fail each check, and any of them."""
    counts = failed.agg(*[F.count_if(F.array_contains("failed", c)).alias(c) for c in CHECKS], F.count("*").alias("any"))
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("posts")) for c in [*CHECKS, "any"]])).alias("row")).select("row.*")
