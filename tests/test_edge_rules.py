"""Rules that only rare rows show: made-up rows with long fields, odd letters, early closings and restarts."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.skills import normalize_token
from hirelens.operators import clustering
from hirelens.operators import feed as feed_ops
from hirelens.sources.csv_lines import field_count
from hirelens.streaming.keyed_table import KeyedTable


def utc(day: int, hour: int = 0, micros: int = 0) -> datetime.datetime:
    return datetime.datetime(2026, 1, day, hour, 0, 0, micros, tzinfo=datetime.timezone.utc)


def test_new_stream_on_existing_table_loses_no_batch(spark, scratch):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, scratch + "/table", ["k"], schema, compact_every=3)
    table.merge(spark.createDataFrame([("a", 1)], schema), 0, stream="first")
    table.merge(spark.createDataFrame([("b", 2)], schema), 0, stream="second")
    table.merge(spark.createDataFrame([("b", 9)], schema), 0, stream="second")
    for batch in range(1, 5):
        table.merge(spark.createDataFrame([("a", batch * 10)], schema), batch, stream="second")
    assert sorted(map(tuple, table.read().collect())) == [("a", 40), ("b", 2)]


def test_long_quoted_field_counts_once(spark):
    line = 'a,"' + 'x,""y"",' * 12_500 + '",b'
    assert spark.createDataFrame([(line,)], "line string").select(field_count("line")).first()[0] == 3


def test_posts_closed_before_publication_keep_their_calendar_days(spark):
    rows = [(1, utc(1), utc(2), "open"), (2, utc(3), utc(4), "open"), (3, utc(5), utc(2), "closed"), (1, utc(1), utc(3), "closed")]
    frame = spark.createDataFrame(rows, "post_id bigint, posted_at timestamp, scraped_at timestamp, status string")
    found = feed_ops.daily_open_inventory(frame).orderBy("day").collect()
    assert [r[1] for r in found] == [1, 1, 2, 1, 1]


def test_hours_keep_fractions_of_a_second(spark):
    frame = spark.createDataFrame([(utc(4, 0, 0), utc(1, 0, 800_000))], "later timestamp, earlier timestamp")
    assert 71.99 < frame.select(feed_ops.hours_between("later", "earlier")).first()[0] < 72


def test_case_folding_maps_single_characters(spark):
    frame = spark.createDataFrame([("İOS",), ("ΟΔΟΣ",)], "t string")
    assert [r[0] for r in frame.select(normalize_token("t")).collect()] == ["ios", "οδοσ"]


def test_silhouette_of_many_groups(spark):
    points = spark.range(2200).select((F.col("id") % 1100).alias("g"), (F.col("id") % 1100 * 10.0).alias("x"))
    assert clustering.mean_silhouette(points, "g", ["x"]).first()["silhouette"] > 0.99
