"""Feed jobs: SQL parity, and stream restarts that neither lose nor repeat rows."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelens.operators import feed as ops
from hirelens.plans import feed as jobs
from hirelens.schema import FEED_COLUMNS
from hirelens.streaming import feed as streams
from tests.conftest import duck_rows, rows_of

CASES = [
    ("late_first_snapshots", jobs.LATE_FIRST_SNAPSHOTS_SQL),
    ("posting_lifetime", jobs.POSTING_LIFETIME_SQL),
    ("posting_edit_counts", jobs.POSTING_EDIT_COUNTS_SQL),
    ("monthly_company_postings", jobs.MONTHLY_COMPANY_POSTINGS_SQL),
    ("daily_open_inventory", jobs.DAILY_OPEN_INVENTORY_SQL),
    ("feed_dedupe_snapshots", jobs.FEED_DEDUPE_SNAPSHOTS_SQL),
    ("open_postings_top_companies", jobs.OPEN_POSTINGS_TOP_COMPANIES_SQL),
    ("feed_company_post_counts", jobs.FEED_COMPANY_POST_COUNTS_SQL),
    ("company_first_seen", jobs.COMPANY_FIRST_SEEN_SQL),
    ("daily_new_postings", jobs.DAILY_NEW_POSTINGS_SQL),
    ("hourly_scrape_volume", jobs.HOURLY_SCRAPE_VOLUME_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    assert rows_of(getattr(jobs, name)(spark, tables)) == duck_rows(sql, tables)


def _split_feed(spark, tables, folder, parts):
    """Write the feed as ``parts`` files ordered by arrival, to replay as separate arrivals."""
    feed = spark.read.parquet(f"{tables}/job_post_feed.parquet")
    bucketed = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("scraped_at", "post_id")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        bucketed.where(F.col("_part") == i).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def _deliver(path, incoming, name):
    """Copy the Parquet files of ``path`` into the watched folder under a new name."""
    os.makedirs(incoming, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(f"{path}/*.parquet"))):
        shutil.copy(f, f"{incoming}/{name}-{i}.parquet")


def test_upsert_survives_restart_and_replay(spark, sf_small, scratch):
    parts = _split_feed(spark, sf_small, f"{scratch}/parts", 3)
    incoming = f"{scratch}/incoming"
    table_root, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"

    def run():
        stream = streams.read_feed_stream(spark, incoming, file_glob="*.parquet")
        return streams.upsert_current_postings(stream, table_root, checkpoint)

    # The newest third arrives first, then the older ones; then one file is delivered again.
    for name, path in [("c", parts[2]), ("a", parts[0]), ("b", parts[1]), ("a_again", parts[0])]:
        _deliver(path, incoming, name)
        table = run()
    got = table.read()

    feed = spark.read.parquet(f"{sf_small}/job_post_feed.parquet")
    expected = ops.open_now(ops.latest_snapshots(feed)).drop("status")
    assert sorted(r.post_id for r in got.collect()) == sorted(r.post_id for r in expected.collect())
    # Posts without competing snapshots at their latest scrape time must match exactly.
    ties = feed.groupBy("post_id", "scraped_at").agg(F.countDistinct(*FEED_COLUMNS[3:]).alias("n")) \
        .where("n > 1").select("post_id")
    cols = [c for c in FEED_COLUMNS if c != "status"]
    assert rows_of(got.select(*cols).join(ties, "post_id", "left_anti")) == \
        rows_of(expected.select(*cols).join(ties, "post_id", "left_anti"))


def test_dedupe_stream_restarts_without_repeats(spark, sf_small, scratch):
    parts = _split_feed(spark, sf_small, f"{scratch}/parts", 2)
    incoming, out, checkpoint = f"{scratch}/incoming", f"{scratch}/out", f"{scratch}/checkpoint"
    for name, path in [("a", parts[0]), ("b", parts[1]), ("a_again", parts[0])]:
        _deliver(path, incoming, name)
        stream = streams.read_feed_stream(spark, incoming, file_glob="*.parquet")
        streams.write_deduped_snapshots(stream, out, checkpoint)
    feed = spark.read.parquet(f"{sf_small}/job_post_feed.parquet")
    assert rows_of(spark.read.parquet(out)) == rows_of(feed.distinct())


def test_keyed_table_replay_is_idempotent(spark, scratch):
    from hirelens.streaming.keyed_table import KeyedTable
    schema = "k string, v long"
    table = KeyedTable(spark, f"{scratch}/t", ["k"], spark.createDataFrame([], schema).schema)
    table.merge(spark.createDataFrame([("a", 1), (None, 2)], schema), 0)
    table.merge(spark.createDataFrame([("a", 5), (None, 6), ("b", 7)], schema), 1)
    table.merge(spark.createDataFrame([("zzz", 99)], schema), 1)  # replay of batch 1: ignored
    table.merge(spark.createDataFrame([("b", 0)], schema), 2, delete_when=F.col("v") == 0)
    assert rows_of(table.read()) == sorted([(None, 6), ("a", 5)], key=repr)


def test_keyed_table_compaction_keeps_the_newest_rows(spark, scratch):
    from hirelens.streaming.keyed_table import KeyedTable
    schema = "k string, v long"
    table = KeyedTable(spark, f"{scratch}/t", ["k"], spark.createDataFrame([], schema).schema,
                       compact_every=2)
    expected = {}
    for batch in range(7):
        rows = [(f"k{(batch + j) % 5}", batch * 10 + j) for j in range(3)] + [(None, batch)]
        table.merge(spark.createDataFrame(rows, schema), batch, delete_when=F.col("v") % 7 == 0)
        for k, v in rows:
            if v % 7 == 0:
                expected.pop(k, None)
            else:
                expected[k] = v
        assert rows_of(table.read()) == sorted(expected.items(), key=repr)


def test_feed_table_as_a_folder_of_parts(spark, sf_small, scratch):
    feed = spark.read.parquet(f"{sf_small}/job_post_feed.parquet")
    feed.repartition(3).write.parquet(f"{scratch}/tables/job_post_feed.parquet")
    got = jobs.feed_dedupe_snapshots(spark, f"{scratch}/tables")
    assert rows_of(got) == rows_of(feed.distinct())
