"""Employers' postings per month as a stream: late rows, moved posts and restarts."""

from __future__ import annotations

import datetime

from hirelens.schema import FEED_SCHEMA
from hirelens.streaming import feed as streams


def _time(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def test_months_close_and_restarts_change_nothing(spark, scratch):
    # Made-up snapshots, one list for each arrival: (post, published, scraped, employer).
    arrivals = [
        [(1, "2026-01-05", "2026-01-06", "B"), (1, "2026-01-05", "2026-01-08", "A"), (2, "2026-01-31", "2026-02-01", None)],
        [(1, "2026-01-05", "2026-01-05", "A"), (3, "2026-02-02", "2026-02-03", "A"), (1, "2026-01-05", "2026-01-06", "B")],  # 1 moves to A
        [(4, "2026-01-20", "2026-02-04", "B"), (5, "2026-02-05", "2026-02-06", "B")],   # January closes on 3 February: still open here
        [(6, "2026-01-30", "2026-02-09", "C"), (7, "2026-02-09", "2026-02-09", "A")],   # too late
        [(8, "2026-02-01", "2026-02-10", "A")],                                         # old, but its month is open
    ]
    for n, rows in enumerate(arrivals):
        full = [(p, _time(a), _time(b), "open", "T", c, None, None, None, None, None, None) for p, a, b, c in rows]
        spark.createDataFrame(full, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        stream = streams.read_feed_stream(spark, f"{scratch}/feed")
        table = streams.track_company_months(stream, f"{scratch}/table", f"{scratch}/checkpoint")
    got = {(r.Company, r.month.month): r.postings for r in table.read().collect()}
    assert got == {("A", 1): 1, ("B", 1): 1, ("A", 2): 3, ("B", 2): 1}
    # January has closed: its counts are written, and the posts in the state are all of February.
    assert {(r.Company, r.month.month): r.postings for r in table.closed.read().collect()} == {("A", 1): 1, ("B", 1): 1}
    state = spark.read.format("statestore").load(f"{scratch}/checkpoint")
    assert {r[0] for r in state.select("key.post_id").collect()} == {3, 5, 7, 8}


def test_closed_months_are_few_files(spark, scratch):
    # Made-up snapshots of many employers; two of them come twice, and one names no employer.
    january = [(n % 38, "2026-01-05", "2026-01-06", f"C{n % 38}") for n in range(40)] + [(99, "2026-01-07", "2026-01-08", None)]
    for rows in (january, [(100, "2026-02-09", "2026-02-09", "A")], [(101, "2026-02-10", "2026-02-10", "A")]):
        full = [(p, _time(a), _time(b), "open", "T", c, None, None, None, None, None, None) for p, a, b, c in rows]
        spark.createDataFrame(full, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        table = streams.track_company_months(streams.read_feed_stream(spark, f"{scratch}/feed"), f"{scratch}/table", f"{scratch}/checkpoint")
    closed = table.closed.read()
    assert {(r.Company, r.month.month, r.postings) for r in closed.collect()} == {(f"C{n}", 1, 1) for n in range(38)}
    # The counts of a batch are not spread over a file for each partition of the state.
    assert len(closed.inputFiles()) == 3
