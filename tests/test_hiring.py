"""Postings over time: SQL parity, histories looked up, hand-computed curves."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from hirelens.operators import hiring, history
from hirelens.plans import hiring as jobs
from hirelens.schema import FEED_SCHEMA
from tests.conftest import duck_rows, rows_of

CASES = [
    ("posting_version_history", jobs.POSTING_VERSION_HISTORY_SQL),
    ("reposted_jobs", jobs.REPOSTED_JOBS_SQL),
    ("posting_survival_curve", jobs.POSTING_SURVIVAL_CURVE_SQL),
    ("hiring_spikes", jobs.HIRING_SPIKES_SQL),
    ("skill_demand_by_month", jobs.SKILL_DEMAND_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    assert rows_of(getattr(jobs, name)(spark, tables)) == duck_rows(sql, tables)


def at(day, hour=0):
    return datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=day, hours=hour)


def snapshots(spark, *rows):
    """Made-up snapshots: (post_id, published, scraped, status, title, company), days from 1 January."""
    return spark.createDataFrame([(p, at(a), at(b), s, t, c, "Cairo", "Full Time", "Entry", "1", "Egypt", "SQL")
                                  for p, a, b, s, t, c in rows], FEED_SCHEMA)


def test_lookups_in_the_history(spark, sf_small, scratch):
    feed = spark.read.parquet(f"{sf_small}/job_post_feed.parquet")
    saved = jobs.posting_version_history(spark, sf_small, output=f"{scratch}/history")
    when = "2026-04-01 00:00:00"
    found = jobs.postings_as_of(spark, sf_small, when, history_table=f"{scratch}/history")
    assert rows_of(found) == rows_of(jobs.postings_as_of(spark, sf_small, when))
    seen = feed.where(F.col("scraped_at") <= F.lit(when).cast("timestamp"))
    latest = seen.groupBy("post_id").agg(F.max("scraped_at").alias("scraped_at"))
    rows = {tuple(r) for r in seen.join(latest, ["post_id", "scraped_at"]).select("post_id", *history.CONTENT).collect()}
    got = [tuple(r) for r in found.select("post_id", *history.CONTENT).collect()]
    assert len(got) == latest.count() and set(got) <= rows

    moments = feed.select("post_id", F.col("scraped_at").alias("at"), F.lit(1).alias("asked")).distinct() \
        .union(feed.selectExpr("post_id", "timestamp'2000-01-01'", "2").distinct())
    joined = history.versions_at(saved, moments)
    assert joined.count() == moments.count()
    assert joined.where("at < '2001-01-01' and version is not null or at > '2001-01-01' and version is null").isEmpty()
    assert joined.where("version is not null").where(~history.holds_at(F.col("at"))).isEmpty()


def test_reposts_look_back_to_the_latest_closing_of_another_post(spark):
    feed = snapshots(
        spark, (1, 0, 1, "open", "A", "X"), (1, 0, 5, "closed", "A", "X"), (2, 0, 5, "closed", "A", "X"),
        (3, 9, 9, "open", "A", "X"),                              # follows 1 and 2, which closed together: the least id
        (4, 20, 8, "closed", "A", "X"), (5, 30, 30, "open", "A", "Y"),  # 4 closed before it was published; 5 is another employer's
        (6, 5, 6, "open", "A", "X"))                              # published the moment they closed
    got = {r.post_id: (r.previous_post_id, r.days_between) for r in hiring.reposted_jobs(feed).collect()}
    assert got == {3: (4, 1.0), 4: (1, 15.0), 6: (1, 0.0)}


def test_survival_counts_open_postings(spark):
    feed = snapshots(
        spark, (1, 0, 2, "closed", "A", "X"), (2, 0, 3, "open", "A", "X"), (3, 0, 5, "closed", "A", "X"), (4, 0, 5, "closed", "A", "X"),
        (5, 0, 9, "open", "A", "X"), (6, 4, 2, "closed", "B", "X"), (7, 0, 4, "open", "C", "X"))
    got = [(r.title, r.day, r.at_risk, r.closed, round(r.still_open, 9)) for r in hiring.survival_curve(feed).orderBy("title", "day").collect()]
    assert got == [("A", 2, 5, 1, 0.8), ("A", 5, 3, 2, round(0.8 / 3, 9)), ("B", 0, 1, 1, 0.0)]


def test_planted_spike_is_found(spark):
    daily = [(d * 100 + k, d, d, "open", "A", "X") for d in range(60) for k in range(30 if d == 45 else 2 + d % 3)]
    quiet = [(10_000 + d, d, d, "open", "A", "Y") for d in range(0, 60, 7)]
    spikes = hiring.hiring_spikes(snapshots(spark, *daily, *quiet)).where("is_spike").collect()
    assert [(r.Company, r.day.replace(tzinfo=datetime.timezone.utc), r.postings) for r in spikes] == [("X", at(45), 30)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_employers_of_any_period(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = jobs._posts_sql("Company") + """
      SELECT count(*), count(DISTINCT Company) FROM posts
      WHERE Company IS NOT NULL AND published >= DATE '{}' AND published < DATE '{}' + INTERVAL 1 DAY"""
    runs = jobs.distinct_employers_any_period(spark, tables).collect()
    assert len(runs) == 21
    odd = jobs.distinct_employers_any_period(spark, tables, [("2026-02-03", "2026-02-03"), ("2026-01-30", "2026-05-02"), ("1999-01-01", "1999-02-01")])
    for r in runs + odd.collect():
        (postings, employers), = duck_rows(exact.format(r.first_day.date(), r.last_day.date()), tables)
        assert r.postings == postings and abs(r.approx_employers - employers) <= 0.05 * employers
