"""Physical plans and partitioning laws of the core analyses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelens.operators import cleaning, postings, skills
from hirelens.operators.frequency import top_n_per_group, value_counts
from hirelens.plans import feed as feed_jobs
from hirelens.plans import lines as line_jobs
from hirelens.plans import postings as jobs
from tests.conftest import rows_of


def plan_text(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = ["top_companies", "top_titles", "top_locations", "top_skills", "company_share_of_all",
             "min_years_experience", "years_exp_bounds", "company_rollup", "top_titles_per_company",
             "top_skills_per_country", "skill_pair_cooccurrence", "skill_case_variants",
             "top_skills_normalized", "approx_distinct_companies", "approx_min_years_quantiles",
             "summary_profile", "count_by_title", "null_counts_per_column"]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, sf_small, name):
    text = plan_text(spark, getattr(jobs, name)(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize("job", [feed_jobs.posting_lifetime, feed_jobs.monthly_company_postings,
                                 line_jobs.csv_scan_positional, line_jobs.repeated_csv_lines])
def test_no_python_in_feed_and_line_plans(spark, sf_small, job):
    text = plan_text(spark, job(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES), text


def test_cleaning_filters_reach_the_scan(spark, sf_small):
    text = plan_text(spark, jobs.clean(spark, sf_small))
    assert "PushedFilters: [IsNotNull(YearsExp), Not(EqualTo(YearsExp,null Yrs of Exp))]" in text


def test_narrow_reads_prune_columns(spark, sf_small):
    text = plan_text(spark, jobs.count_by_country(spark, sf_small))
    assert "ReadSchema: struct<Country:string>" in text


def test_top_n_is_take_ordered(spark, sf_small):
    assert "TakeOrderedAndProject" in plan_text(spark, jobs.top_companies(spark, sf_small))
    assert "TakeOrderedAndProject" in plan_text(spark, jobs.top_skills(spark, sf_small))


def test_share_of_all_rows_uses_a_scalar_subquery(spark, sf_small):
    text = plan_text(spark, jobs.top_companies(spark, sf_small, n=-1))
    assert "Subquery" in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_per_group_top_n_limits_before_the_shuffle(spark, sf_small):
    counts = value_counts(jobs.clean(spark, sf_small), ["company", "title"], "job_count")
    text = plan_text(spark, top_n_per_group(counts, "company", "title", "job_count", 3))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_aggregations_are_partial_before_the_shuffle(spark, sf_small):
    text = plan_text(spark, jobs.top_companies(spark, sf_small))
    assert text.count("HashAggregate") >= 4 and "partial_count" in text


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, partitions):
    raw = spark.read.parquet(f"{odd_dir}/job_posts.parquet")
    base = cleaning.clean_postings(raw)
    moved = cleaning.clean_postings(raw.repartition(partitions))
    assert rows_of(moved) == rows_of(base)
    assert rows_of(postings.top_by(moved, "company", "job_count", 10)) == \
        rows_of(postings.top_by(base, "company", "job_count", 10))
    assert rows_of(skills.top_skills(moved, 10)) == rows_of(skills.top_skills(base, 10))


def test_frequencies_sum_to_the_row_count(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/job_posts.parquet")
    total = raw.count()
    for name in ("count_by_title", "count_by_country", "count_by_level", "count_by_years_exp"):
        assert getattr(jobs, name)(spark, odd_dir).agg(F.sum("count")).first()[0] == total
    clean = jobs.clean(spark, odd_dir).count()
    assert jobs.level_by_min_years(spark, odd_dir).agg(F.sum("job_count")).first()[0] == clean
    assert jobs.skills_per_posting_histogram(spark, odd_dir).agg(F.sum("postings")).first()[0] == clean
    dup = jobs.duplicate_row_groups(spark, odd_dir).agg(F.sum(F.col("copies") - 1)).first()[0]
    assert total - dup == jobs.distinct_postings(spark, odd_dir).count()
