"""Posting jobs compared with their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from hirelens.plans import postings as jobs
from tests.conftest import duck_rows, rows_of

CASES = [
    ("clean_postings", jobs.CLEAN_POSTINGS_SQL),
    ("distinct_postings", jobs.DISTINCT_POSTINGS_SQL),
    ("drop_incomplete_postings", jobs.DROP_INCOMPLETE_POSTINGS_SQL),
    ("drop_unknown_experience", jobs.DROP_UNKNOWN_EXPERIENCE_SQL),
    ("duplicate_row_groups", jobs.DUPLICATE_ROW_GROUPS_SQL),
    ("null_counts_per_column", jobs.NULL_COUNTS_PER_COLUMN_SQL),
    ("count_by_title", jobs.COUNT_BY_TITLE_SQL),
    ("count_by_country", jobs.COUNT_BY_COUNTRY_SQL),
    ("count_by_level", jobs.COUNT_BY_LEVEL_SQL),
    ("count_by_years_exp", jobs.COUNT_BY_YEARS_EXP_SQL),
    ("top_companies", jobs.TOP_COMPANIES_SQL),
    ("top_titles", jobs.TOP_TITLES_SQL),
    ("top_locations", jobs.TOP_LOCATIONS_SQL),
    ("top_skills", jobs.TOP_SKILLS_SQL),
    ("company_share_of_all", jobs.COMPANY_SHARE_OF_ALL_SQL),
    ("min_years_experience", jobs.MIN_YEARS_EXPERIENCE_SQL),
    ("years_exp_bounds", jobs.YEARS_EXP_BOUNDS_SQL),
    ("level_by_min_years", jobs.LEVEL_BY_MIN_YEARS_SQL),
    ("location_country_counts", jobs.LOCATION_COUNTRY_COUNTS_SQL),
    ("title_company_pair_counts", jobs.TITLE_COMPANY_PAIR_COUNTS_SQL),
    ("company_rollup", jobs.COMPANY_ROLLUP_SQL),
    ("top_titles_per_company", jobs.TOP_TITLES_PER_COMPANY_SQL),
    ("company_postings_lookup", jobs.COMPANY_POSTINGS_LOOKUP_SQL),
    ("skill_tokens", jobs.SKILL_TOKENS_SQL),
    ("top_skills_per_country", jobs.TOP_SKILLS_PER_COUNTRY_SQL),
    ("skills_per_posting_histogram", jobs.SKILLS_PER_POSTING_HISTOGRAM_SQL),
    ("skill_pair_cooccurrence", jobs.SKILL_PAIR_COOCCURRENCE_SQL),
    ("title_case_variants", jobs.TITLE_CASE_VARIANTS_SQL),
    ("canonical_columns", jobs.CANONICAL_COLUMNS_SQL),
    ("select_columns", jobs.SELECT_COLUMNS_SQL),
    ("company_counts_ranked", jobs.COMPANY_COUNTS_RANKED_SQL),
    ("top_companies_sql", jobs.TOP_COMPANIES_SQL_SQL),
    ("skill_pieces", jobs.SKILL_PIECES_SQL),
    ("title_experience_profile", jobs.TITLE_EXPERIENCE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    assert rows_of(getattr(jobs, name)(spark, tables)) == duck_rows(sql, tables)
