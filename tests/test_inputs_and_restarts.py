"""Postings from CSV files or a saved clean table, and jobs that go on in their output folder."""

from __future__ import annotations

import pytest

from hirelens.plans import clustering, feed, postings
from tests.conftest import rows_of


def test_rankings_agree_for_all_inputs(spark, sf_small, scratch):
    raw = spark.read.parquet(f"{sf_small}/job_posts.parquet")
    raw.write.option("header", True).option("escape", '"').csv(f"{scratch}/exports")
    postings.clean_postings(spark, sf_small, f"{scratch}/clean")
    expected = postings.top_companies(spark, sf_small).collect()
    assert postings.top_companies(spark, f"csv:{scratch}/exports").collect() == expected
    from_clean = postings.top_companies(spark, f"clean:{scratch}/clean")
    assert from_clean.collect() == expected
    plan = from_clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") < postings.top_companies(
        spark, sf_small)._jdf.queryExecution().optimizedPlan().toString().count("Aggregate")
    with pytest.raises(ValueError, match="raw postings"):
        postings.count_by_title(spark, f"clean:{scratch}/clean")


def test_previews_can_be_ordered_and_years_cut(spark, sf_small):
    titles = [r.title for r in postings.preview_canonical(spark, sf_small, 20, ["title", "company"]).collect()]
    assert titles == sorted(titles, key=lambda t: (t is not None, t)) and len(titles) == 20
    assert postings.preview_raw_rows(spark, sf_small, 5, "Title").count() == 5
    assert postings.min_years_experience(spark, sf_small, n=7).count() == 7


@pytest.mark.parametrize("job", [feed.current_postings_upsert, feed.feed_dedupe_snapshots, feed.company_first_seen,
                                 feed.daily_counts_with_watermark])
def test_stream_jobs_go_on_in_their_output(spark, odd_dir, scratch, job):
    first = rows_of(job(spark, odd_dir, output=f"{scratch}/job"))
    assert rows_of(job(spark, odd_dir, output=f"{scratch}/job")) == first


def test_saved_label_mapping_serves_a_later_job(spark, sf_small, scratch):
    clustering.category_index_mapping(spark, sf_small, f"{scratch}/mapping")
    saved = clustering.assign_feed_to_clusters(spark, sf_small, label_mapping=f"{scratch}/mapping")
    fitted = clustering.assign_feed_to_clusters(spark, sf_small)
    columns = ["post_id", "titleIndex", "companyIndex"]
    assert rows_of(saved.select(columns)) == rows_of(fitted.select(columns))
