"""Versions of postings over time: a history table with validity intervals, and look-ups in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.schema import RAW_COLUMNS

CONTENT = ["status", *RAW_COLUMNS]
HISTORY_COLUMNS = ["post_id", "version", "valid_from", "valid_to", *CONTENT]


def nulls_last(columns: list[str]) -> list[Column]:
    """Struct fields that order rows by ``columns`` in turn, a null after all values."""
    return [field for c in columns for field in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))]


def version_history(feed: DataFrame) -> DataFrame:
    """One row for each version of a posting, with the time from which and until which it held.

    Snapshots of a post taken at one time count as one, the least of them.
    Neighbouring snapshots with equal status and fields are one version;
    content that comes back after a change starts another.  ``valid_to`` is null
    for a post's last version.  All steps share one exchange by post.
    """
    rows = feed.select("post_id", "scraped_at", *CONTENT).where("scraped_at is not null").repartition("post_id")
    snapshots = (rows.groupBy("post_id", "scraped_at").agg(F.min(F.struct(*nulls_last(CONTENT))).alias("row"))
                 .select("post_id", "scraped_at", F.struct(*[F.col("row")[c].alias(c) for c in CONTENT]).alias("content")))
    before = F.expr("lag(content) over (partition by post_id order by scraped_at)")
    changes = snapshots.withColumn("before", before).where(~F.col("content").eqNullSafe(F.col("before")))
    return changes.select(
        "post_id", F.expr("row_number() over (partition by post_id order by scraped_at)").alias("version"),
        F.col("scraped_at").alias("valid_from"),
        F.expr("lead(scraped_at) over (partition by post_id order by scraped_at)").alias("valid_to"), "content.*")


def holds_at(at: Column) -> Column:
    """Whether a version of the history held at the time ``at``."""
    return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))


def postings_as_of(history: DataFrame, at: Column) -> DataFrame:
    """Every posting as its latest snapshot showed it at the time ``at``; later ones are left out."""
    return history.where(holds_at(at))


def versions_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (post_id, at, ...) with the version of the posting that held then, null if there was none.

    Moments and versions of a post are merged in order of time, so no pair of them is compared.
    """
    events = [c for c in history.columns if c != "post_id"]
    versions = history.select("post_id", F.col("valid_from").alias("time"), F.lit(0).alias("asked"),
                              F.struct(*events).alias("version_row"), F.lit(None).cast(moments.select(F.struct("*")).schema[0].dataType).alias("moment"))
    asked = moments.select("post_id", F.col("at").alias("time"), F.lit(1).alias("asked"),
                           F.lit(None).cast(versions.schema["version_row"].dataType).alias("version_row"), F.struct("*").alias("moment"))
    latest = F.expr("last_value(version_row) ignore nulls over (partition by post_id order by time, asked "
                    "rows between unbounded preceding and current row)")
    return (versions.union(asked).withColumn("version_row", latest).where("asked = 1")
            .select("moment.*", *[F.col("version_row")[c].alias(c) for c in events]))
