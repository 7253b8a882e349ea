"""Stream jobs without a SQL statement, checked by brute force in Python."""

from __future__ import annotations

import datetime
import glob
import os
import shutil
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelens.plans import feed as jobs
from hirelens.schema import FEED_COLUMNS
from hirelens.streaming import feed as streams
from tests.conftest import rows_of


def _tokens(skills):
    out = []
    for piece in ("[" + skills + "]").split(","):
        start = 1 if piece.startswith("[") or piece.startswith(" ") else 0
        end = len(piece) - 1 if piece.endswith("]") else len(piece)
        out.append(piece[start:end])
    return out


def _latest(rows):
    """Each post's latest snapshot: greatest scraped_at, closed wins, then the greatest other fields."""
    best = {}
    rest = [c for c in FEED_COLUMNS if c != "scraped_at"]

    def key(r):
        return (r.scraped_at, r.status == "closed",
                tuple((getattr(r, c) is not None, getattr(r, c) or "") if not isinstance(getattr(r, c), int)
                      else (True, getattr(r, c)) for c in rest))
    for r in rows:
        if r.post_id not in best or key(r) > key(best[r.post_id]):
            best[r.post_id] = r
    return best


def test_open_postings_top_skills_brute_force(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/job_post_feed.parquet").collect()
    counts = Counter()
    for r in _latest(feed).values():
        if r.status != "closed" and r.Skills is not None:
            counts.update(_tokens(r.Skills))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.skill, r.skill_count) for r in jobs.open_postings_top_skills(spark, odd_dir).collect()]
    assert got == want


def _day(ts: datetime.datetime) -> datetime.datetime:
    return datetime.datetime(ts.year, ts.month, ts.day)


def test_daily_watermark_single_batch_counts_every_post_day(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/job_post_feed.parquet").collect()
    per_day = Counter(day for _, day in {(r.post_id, _day(r.posted_at)) for r in feed})
    got = {r.window_start: r.postings for r in jobs.daily_counts_with_watermark(spark, odd_dir).collect()}
    assert got == dict(per_day)


def test_daily_watermark_drops_rows_behind_it(spark, sf_small, scratch):
    feed = spark.read.parquet(f"{sf_small}/job_post_feed.parquet")
    parts = 4
    ordered = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("scraped_at", "post_id")))
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    batches = []
    for i in range(1, parts + 1):
        part = ordered.where(F.col("_part") == i).drop("_part")
        part.coalesce(1).write.parquet(f"{scratch}/p{i}")
        batches.append(part.collect())
    delay = datetime.timedelta(hours=72)
    watermark, seen, kept = None, set(), Counter()
    for i, batch in enumerate(batches):
        for r in batch:
            day = _day(r.posted_at)
            if watermark is not None and day + datetime.timedelta(days=1) <= watermark:
                continue
            if (r.post_id, day) not in seen:
                seen.add((r.post_id, day))
                kept[day] += 1
        newest = max(r.posted_at for r in batch)
        watermark = max(watermark, newest - delay) if watermark else newest - delay
    table_root, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    for i in range(1, parts + 1):
        for j, f in enumerate(sorted(glob.glob(f"{scratch}/p{i}/*.parquet"))):
            shutil.copy(f, f"{incoming}/p{i}-{j}.parquet")
        stream = streams.read_feed_stream(spark, incoming, file_glob="*.parquet")
        table = streams.daily_counts_with_watermark(stream, table_root, checkpoint, "72 hours")
    got = {r.window_start: r.postings for r in table.read().collect()}
    assert got == dict(kept)
    assert sum(kept.values()) < len({(r.post_id, _day(r.posted_at)) for b in batches for r in b})


def test_feed_company_counts_restart(spark, sf_small, scratch):
    feed = spark.read.parquet(f"{sf_small}/job_post_feed.parquet")
    halves = feed.randomSplit([0.5, 0.5], seed=7)
    incoming = f"{scratch}/incoming"
    for i, half in enumerate(halves + [halves[0]]):
        half.coalesce(1).write.parquet(f"{scratch}/h{i}")
        os.makedirs(incoming, exist_ok=True)
        for j, f in enumerate(sorted(glob.glob(f"{scratch}/h{i}/*.parquet"))):
            shutil.copy(f, f"{incoming}/h{i}-{j}.parquet")
        stream = streams.read_feed_stream(spark, incoming, file_glob="*.parquet")
        table = streams.track_company_posts(stream, f"{scratch}/table", f"{scratch}/checkpoint")
    got = rows_of(streams.company_post_counts(table.read()))
    distinct = feed.distinct()
    want = rows_of(distinct.groupBy("Company").agg(F.countDistinct("post_id").alias("postings"),
                                                   F.count(F.lit(1)).alias("snapshots")))
    assert got == want
