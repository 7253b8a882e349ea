"""Free-text search, estimated experience and the feed audit: SQL parity, laws, hand-made cases."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from hirelens.operators.estimates import experience_estimates
from hirelens.plans import feed, postings
from hirelens.schema import CANONICAL_SCHEMA, FEED_COLUMNS
from tests.conftest import duck_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(postings.search_postings, postings.SEARCH_POSTINGS_SQL),
                                     (feed.feed_consistency_audit, feed.FEED_CONSISTENCY_AUDIT_SQL)], ids=["search", "audit"])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert rows_of(job(spark, tables)) == duck_rows(sql, tables)


def test_search_returns_all_matches_in_order(spark, sf_small):
    queries = ("Cairo cairo", "no such words zzz", "", "accountant")
    everything = postings.search_postings(spark, sf_small, queries, -1)
    assert rows_of(everything.where("rank <= 7")) == rows_of(postings.search_postings(spark, sf_small, queries, 7))
    for query in ("Cairo cairo", "accountant"):
        scores = [r.score for r in everything.where(F.col("query") == query).orderBy("rank").collect()]
        assert scores and scores == sorted(scores, reverse=True)
    assert everything.where(~F.col("query").isin("Cairo cairo", "accountant")).isEmpty()


def test_audit_deals_every_snapshot_to_one_table(spark, odd_dir, scratch):
    report = {r[0]: r[1] for r in feed.feed_consistency_audit(spark, odd_dir, output=f"{scratch}/audit").collect()}
    quarantine, accepted = (spark.read.parquet(f"{scratch}/audit/{t}") for t in ("quarantine", "accepted"))
    rows = spark.read.parquet(f"{odd_dir}/job_post_feed.parquet").select(*FEED_COLUMNS).distinct()
    assert rows_of(quarantine.select(*FEED_COLUMNS).union(accepted.select(*FEED_COLUMNS))) == rows_of(rows)
    assert quarantine.select("post_id").distinct().count() == report["any"] > 0
    assert quarantine.join(accepted, "post_id").isEmpty()


def estimated(spark, rows):
    """Estimates for made-up postings (title, company, level, years text)."""
    table = spark.createDataFrame([(t, c, "Cairo", "Full Time", level, years, "Egypt", "SQL") for t, c, level, years in rows], CANONICAL_SCHEMA)
    return experience_estimates(table).collect()


def error(found):
    known = [r for r in found if r.stated_years is not None]
    return (statistics.fmean((r.estimated_years - r.stated_years) ** 2 for r in known) ** 0.5
            / statistics.pstdev(r.stated_years for r in known))


def test_estimates_follow_the_title_and_do_not_chase_noise(spark):
    rng = random.Random(4)
    fixed = [(f"t{k % 20}", f"c{k}", f"l{k % 3}", f"{k % 20}+ Yrs of Exp") for k in range(1000)]
    noise = [(f"t{rng.randrange(300)}", f"c{k}", f"l{rng.randrange(40)}", f"{rng.randrange(12)} Yrs") for k in range(1000)]
    assert error(estimated(spark, fixed)) <= 0.5
    assert error(estimated(spark, noise)) <= 1.05


def test_estimates_ignore_what_the_posting_says_itself(spark):
    rest = [("a", "x", "l", "2 Yrs"), ("b", "y", "l", "4 Yrs"), ("b", "z", "m", "123 Yrs")]
    one, other = (estimated(spark, rest + [("a", "w", "l", years), ("a", "w", "l", "null Yrs of Exp")]) for years in ("9 Yrs", "1 Yrs"))
    own = {r.estimated_years for r in one + other if r.company == "w"}
    assert len(own) == 1 and 2 <= own.pop() <= 4
    assert [r.stated_years for r in one if r.company == "z"] == [None]
    assert [r.estimated_years for r in estimated(spark, [("a", "x", "l", "2 Yrs")])] == [None]


def test_estimates_of_real_postings(spark, sf_mid, odd_dir):
    for tables in (sf_mid, odd_dir):
        found = postings.experience_estimates(spark, tables)
        known = found.where("stated_years is not null").agg(
            F.sqrt(F.avg((F.col("estimated_years") - F.col("stated_years")) ** 2)), F.stddev_pop("stated_years"),
            F.min("stated_years"), F.max("stated_years")).first()
        assert known[0] <= 1.05 * known[1]
        assert found.where(~F.col("estimated_years").between(known[2], known[3])).isEmpty()
