"""Streaming jobs over the scrape feed.

The feed arrives as Parquet files in a folder.  Each job declares a
``readStream`` over that folder, a stateful transformation and a sink
with a checkpoint location; a restarted job resumes from its checkpoint,
so no file is read twice and none is skipped.

State layout, chosen so that no employer becomes a hot key in the state
store:

* dedupe: keyed by the whole snapshot row;
* current postings: keyed by ``post_id`` (latest snapshot per post);
* employer/post pairs: keyed by ``(Company, post_id)``, so the dominant
  employer's posts spread over all state partitions; per-employer answers
  are small batch rollups of this table.

``run_until_caught_up`` drives a job with the *available-now* trigger:
it processes everything present and stops, which is how a scheduled job
(or a test) runs a stream to a final answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from hirelens.functions.utc import date_start, utc_date
from hirelens.operators.feed import hours_between, is_closed, latest_order_key
from hirelens.schema import FEED_COLUMNS, FEED_SCHEMA
from hirelens.sources.workspace import list_children
from hirelens.streaming.keyed_table import KeyedTable


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None,
                     schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """The feed as a stream of rows from the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query over all available input, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# ---- snapshot deduplication -------------------------------------------------

def dedupe_snapshots(feed: DataFrame, watermark: str | None = None) -> DataFrame:
    """Snapshots with repeated deliveries dropped (rows equal in every column).

    Without ``watermark`` the state remembers every distinct snapshot, so
    the answer is exact whatever the arrival order.  With a watermark
    delay on ``scraped_at`` the state is bounded, and rows later than the
    delay are dropped as late.
    """
    if watermark:
        return feed.withWatermark("scraped_at", watermark).dropDuplicates(FEED_COLUMNS)
    return feed.dropDuplicates(FEED_COLUMNS)


def write_deduped_snapshots(feed: DataFrame, output: str, checkpoint: str,
                            watermark: str | None = None) -> None:
    """Append each distinct snapshot once to a Parquet table (exactly-once file sink)."""
    writer = (dedupe_snapshots(feed, watermark).writeStream.format("parquet")
              .option("path", output).outputMode("append"))
    run_until_caught_up(writer, checkpoint)


# ---- current postings (upsert by post id) -----------------------------------

CURRENT_SCHEMA = T.StructType([f for f in FEED_SCHEMA.fields])


def latest_per_post(feed: DataFrame) -> DataFrame:
    """Running latest snapshot of each post (update mode: one row per touched post)."""
    latest = feed.groupBy("post_id").agg(F.max(latest_order_key()).alias("s"))
    return latest.select(*[F.col(f"s.{c}").alias(c) for c in FEED_COLUMNS])


def upsert_current_postings(feed: DataFrame, table_root: str, checkpoint: str) -> KeyedTable:
    """Merge each micro-batch's latest snapshots into a table keyed by ``post_id``.

    A post whose latest snapshot is closed is deleted.  The streaming
    aggregation remembers each post's latest snapshot, so an older
    snapshot arriving late never resurrects or overwrites a newer one,
    and replaying rows changes nothing.
    """
    spark = feed.sparkSession
    table = KeyedTable(spark, table_root, ["post_id"], CURRENT_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, delete_when=is_closed(), stream=checkpoint)

    writer = latest_per_post(feed).writeStream.outputMode("update").foreachBatch(merge)
    run_until_caught_up(writer, checkpoint)
    return table


# ---- employer / post pairs --------------------------------------------------

PAIR_SCHEMA = T.StructType([
    T.StructField("Company", T.StringType(), True),
    T.StructField("post_id", T.LongType(), True),
    T.StructField("first_posted_at", T.TimestampType(), True),
    T.StructField("snapshots", T.LongType(), True),
])


def company_post_pairs(feed: DataFrame) -> DataFrame:
    """Per (Company, post_id): earliest posted_at and number of snapshots."""
    return (feed.groupBy("Company", "post_id")
            .agg(F.min("posted_at").alias("first_posted_at"),
                 F.count(F.lit(1)).alias("snapshots")))


def track_company_posts(feed: DataFrame, table_root: str, checkpoint: str, distinct: bool = True) -> KeyedTable:
    """Keep the table of pairs current.

    ``distinct`` counts repeated deliveries once, for which the state holds
    every snapshot; without it the state is one row per pair.
    """
    spark = feed.sparkSession
    feed = dedupe_snapshots(feed) if distinct else feed
    table = KeyedTable(spark, table_root, ["Company", "post_id"], PAIR_SCHEMA)
    writer = (company_post_pairs(feed).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id, stream=checkpoint)))
    run_until_caught_up(writer, checkpoint)
    return table


def company_post_counts(pairs: DataFrame) -> DataFrame:
    """Per Company (null included): distinct posts and distinct snapshots."""
    return pairs.groupBy("Company").agg(F.count(F.lit(1)).alias("postings"),
                                        F.sum("snapshots").cast("long").alias("snapshots"))


def company_first_seen(pairs: DataFrame) -> DataFrame:
    """Per non-null Company: first publication time, the least post id then, distinct posts."""
    first = F.min(F.struct("first_posted_at", "post_id"))
    return (pairs.where(F.col("Company").isNotNull())
            .groupBy("Company")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("posts"))
            .select("Company", F.col("f.first_posted_at").alias("first_posted_at"),
                    F.col("f.post_id").alias("first_post_id"), "posts"))


# ---- first sightings per post -----------------------------------------------

SIGHTING_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType(), True),
    T.StructField("published", T.TimestampType(), True),
    T.StructField("first_seen", T.TimestampType(), True),
])


def track_first_sightings(feed: DataFrame, table_root: str, checkpoint: str) -> KeyedTable:
    """Per post: least posted_at and least scraped_at, kept current as snapshots arrive."""
    spark = feed.sparkSession
    table = KeyedTable(spark, table_root, ["post_id"], SIGHTING_SCHEMA)
    sightings = feed.groupBy("post_id").agg(F.min("posted_at").alias("published"),
                                            F.min("scraped_at").alias("first_seen"))
    writer = (sightings.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id, stream=checkpoint)))
    run_until_caught_up(writer, checkpoint)
    return table


def daily_new_postings(sightings: DataFrame, late_after_hours: float = 72.0) -> DataFrame:
    """Posts per UTC publication day, split into on-time and late first sightings."""
    late = hours_between("first_seen", "published") >= late_after_hours
    return (sightings.groupBy(F.window("published", "1 day").alias("w"))
            .agg(F.sum((~late).cast("long")).alias("on_time_postings"),
                 F.sum(late.cast("long")).alias("late_postings"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "on_time_postings", "late_postings"))


# ---- hourly scrape volume ---------------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("post_id", T.LongType(), True),
    T.StructField("snapshots", T.LongType(), True),
    T.StructField("closed", T.LongType(), True),
])


def track_hourly_volume(feed: DataFrame, table_root: str, checkpoint: str,
                        watermark: str | None = None) -> KeyedTable:
    """Per (UTC hour of scrape, post): distinct snapshots and closed ones.

    Keyed by hour *and* post so that a busy hour spreads over the state
    partitions; the per-hour rollup is a small batch job over this table.
    """
    spark = feed.sparkSession
    table = KeyedTable(spark, table_root, ["window_start", "post_id"], HOURLY_SCHEMA)
    per_post_hour = (dedupe_snapshots(feed, watermark)
                     .groupBy(F.window("scraped_at", "1 hour").alias("w"), "post_id")
                     .agg(F.count(F.lit(1)).alias("snapshots"),
                          F.sum(is_closed().cast("long")).alias("closed"))
                     .select(F.col("w.start").alias("window_start"), "post_id", "snapshots", "closed"))
    writer = (per_post_hour.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id, stream=checkpoint)))
    run_until_caught_up(writer, checkpoint)
    return table


def hourly_scrape_volume(per_post_hour: DataFrame) -> DataFrame:
    return per_post_hour.groupBy("window_start").agg(
        F.sum("snapshots").cast("long").alias("snapshots"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("closed").cast("long").alias("closed"))


# ---- daily counts with a watermark ------------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("postings", T.LongType(), True),
])


def daily_counts_with_watermark(feed: DataFrame, table_root: str, checkpoint: str,
                                delay: str = "72 hours") -> KeyedTable:
    """Distinct posts per UTC publication day, dropping rows of days behind the watermark.

    The watermark trails the greatest ``posted_at`` seen by ``delay``.  A
    day that it has passed is closed: later rows for it are dropped and its
    state is evicted, so state stays bounded however long the stream runs.
    """
    spark = feed.sparkSession
    table = KeyedTable(spark, table_root, ["window_start"], DAILY_SCHEMA)
    counts = (feed.withWatermark("posted_at", delay)
              .select(F.window("posted_at", "1 day").alias("w"), "post_id")
              .dropDuplicates(["w", "post_id"])
              .groupBy("w").agg(F.count(F.lit(1)).alias("postings"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "postings"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id, stream=checkpoint)))
    run_until_caught_up(writer, checkpoint)
    return table


# ---- employers' postings per month, closed behind a watermark -----------------

MONTHLY_SCHEMA = T.StructType([
    T.StructField("Company", T.StringType(), True),
    T.StructField("month", T.TimestampType(), True),
    T.StructField("postings", T.LongType(), True),
])


class CompanyMonths:
    """Postings per employer and month: the written counts of closed months, and those of open months from the stream's state."""

    def __init__(self, closed: KeyedTable, checkpoint: str):
        self.closed = closed
        self.checkpoint = checkpoint

    @staticmethod
    def counts(posts: DataFrame) -> DataFrame:
        """Posts (closes, first) counted per employer and month; posts without an employer are left out."""
        month = date_start(F.add_months(utc_date("closes"), -1))
        return (posts.where("first.Company is not null").groupBy(F.col("first.Company").alias("Company"), month.alias("month"))
                .agg(F.count(F.lit(1)).alias("postings")))

    def read(self) -> DataFrame:
        """The counts as of the last batch."""
        spark = self.closed.spark
        if not list_children(spark, f"{self.checkpoint}/commits"):
            return self.closed.read()
        state = spark.read.format("statestore").load(self.checkpoint)
        return self.closed.read().unionByName(self.counts(state.select("key.closes", F.col("value.min").alias("first"))))


def track_company_months(feed: DataFrame, table_root: str, checkpoint: str, delay: str = "72 hours") -> CompanyMonths:
    """Posts per employer and UTC month of publication, from a stream whose months close.

    A month is closed once the greatest ``posted_at`` of earlier batches is
    ``delay`` past its end; later rows for it are dropped.  The state holds the
    earliest snapshot's employer for each post of an open month.  When a month
    closes, its posts are counted once and leave the state, and only the counts stay.
    """
    spark = feed.sparkSession
    table = KeyedTable(spark, table_root, ["Company", "month"], MONTHLY_SCHEMA)
    month_end = date_start(F.add_months(F.trunc(utc_date("posted_at"), "month"), 1))
    # The second watermark makes months, not single rows, late.  No month ends before a row in it, so the first one leads.
    months = (feed.withWatermark("posted_at", delay).select(month_end.alias("closes"), "post_id", "scraped_at", "Company")
              .withWatermark("closes", "0 seconds"))
    # A missing employer comes after all names.
    first = F.min(F.struct("scraped_at", F.col("Company").isNull().alias("unnamed"), "Company"))
    posts = months.groupBy("closes", "post_id").agg(first.alias("first"))

    adaptive = "spark.sql.adaptive.enabled"
    wanted = spark.conf.get(adaptive)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A stateful stream's session plans a task for every partition.  Counting is a plan of its own, with little
        # to write and nothing in most batches, so it takes the caller's setting.
        session = batch.sparkSession
        fixed = session.conf.get(adaptive)
        session.conf.set(adaptive, wanted)
        try:
            table.merge(CompanyMonths.counts(batch), batch_id, stream=checkpoint)
        finally:
            session.conf.set(adaptive, fixed)

    # Two watermarks need a query that is limited to one stateful operator, as this one is.  Closed months
    # wait for the next data instead of a batch of their own.
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false",
                "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    before = {name: spark.conf.get(name, "true") for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        run_until_caught_up(posts.writeStream.outputMode("append").foreachBatch(merge), checkpoint)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return CompanyMonths(table, checkpoint)
