"""Jobs over the raw postings table (``job_posts``).

Each job takes ``(spark, tables_dir)`` plus optional parameters, and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over a view named ``job_posts``; the tests run them in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import cleaning, estimates, postings, profile, search, sketches, skills
from hirelens.functions.skills import wrapped_pieces
from hirelens.operators.frequency import top_counts, top_n_per_group, value_counts
from hirelens.sources.sinks import materialize, read_json_lines, write_json_records
from hirelens.sources.tables import CLEAN_TABLE, read_job_posts
from hirelens.sources.workspace import new_folder
from hirelens.schema import UNKNOWN_EXPERIENCE

# Clean postings in SQL: the common table expression the other statements start from.
CLEAN_CTE = """
WITH clean AS (
  SELECT DISTINCT Title AS title, Company AS company, Location AS location, Type AS type,
         Level AS level, YearsExp AS yearsExp, Country AS country, Skills AS skills
  FROM job_posts
  WHERE Title IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL AND Type IS NOT NULL
    AND Level IS NOT NULL AND YearsExp IS NOT NULL AND Country IS NOT NULL AND Skills IS NOT NULL
    AND YearsExp <> 'null Yrs of Exp'
)"""

# Skill tokens in SQL (DuckDB): wrap in brackets, split at commas, strip one '['/space and one ']'.
TOKENS_CTE = CLEAN_CTE + """,
pieces AS (SELECT *, unnest(string_split('[' || skills || ']', ',')) AS piece FROM clean),
tokens AS (SELECT *, regexp_replace(piece, '^[\\[ ]|\\]$', '', 'g') AS skill FROM pieces)"""


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings as a lazy DataFrame (repeats once, no nulls, known experience, canonical names).

    A saved clean table (``clean:PATH``) is read as it is, without another deduplication.
    """
    if tables_dir.startswith(CLEAN_TABLE):
        return spark.read.parquet(tables_dir.removeprefix(CLEAN_TABLE))
    return cleaning.clean_postings(read_job_posts(spark, tables_dir))


# ---- cleaning ---------------------------------------------------------------

def clean_postings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the clean postings as a Parquet table for the analyses, and read it back."""
    output = output or new_folder(spark, "clean_postings")
    return materialize(spark, clean(spark, tables_dir), output)


CLEAN_POSTINGS_SQL = CLEAN_CTE + "\nSELECT * FROM clean"


def distinct_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings with exact repeats kept once, header names and values unchanged."""
    return cleaning.distinct_rows(read_job_posts(spark, tables_dir))


DISTINCT_POSTINGS_SQL = "SELECT DISTINCT * FROM job_posts"


def drop_incomplete_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings without a null in any column; repeats stay."""
    return cleaning.drop_null_rows(read_job_posts(spark, tables_dir))


DROP_INCOMPLETE_POSTINGS_SQL = """
SELECT * FROM job_posts
WHERE Title IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL AND Type IS NOT NULL
  AND Level IS NOT NULL AND YearsExp IS NOT NULL AND Country IS NOT NULL AND Skills IS NOT NULL"""


def drop_unknown_experience(spark: SparkSession, tables_dir: str,
                            sentinel: str = UNKNOWN_EXPERIENCE) -> DataFrame:
    """Raw postings with known experience, under canonical names; repeats stay."""
    raw = read_job_posts(spark, tables_dir)
    return cleaning.canonical_columns(cleaning.drop_unknown_experience(raw, "YearsExp", sentinel))


DROP_UNKNOWN_EXPERIENCE_SQL = """
SELECT Title AS title, Company AS company, Location AS location, Type AS type, Level AS level,
       YearsExp AS yearsExp, Country AS country, Skills AS skills
FROM job_posts WHERE YearsExp IS NOT NULL AND YearsExp <> 'null Yrs of Exp'"""


def duplicate_row_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings occurring more than once, with their number of copies."""
    return cleaning.duplicate_row_groups(read_job_posts(spark, tables_dir))


DUPLICATE_ROW_GROUPS_SQL = """
SELECT Title, Company, Location, Type, Level, YearsExp, Country, Skills, count(*) AS copies
FROM job_posts GROUP BY ALL HAVING count(*) > 1"""


def null_counts_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every raw column, with the row count."""
    return cleaning.null_counts(read_job_posts(spark, tables_dir))


NULL_COUNTS_PER_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(*) AS row_count "
    f"FROM job_posts" for c in ["Title", "Company", "Location", "Type", "Level", "YearsExp",
                                "Country", "Skills"])


def canonical_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings under canonical names, every row kept (no cleaning)."""
    return cleaning.canonical_columns(read_job_posts(spark, tables_dir))


CANONICAL_COLUMNS_SQL = """
SELECT Title AS title, Company AS company, Location AS location, Type AS type, Level AS level,
       YearsExp AS yearsExp, Country AS country, Skills AS skills
FROM job_posts"""


def select_columns(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("title", "company")) -> DataFrame:
    """The named columns of every clean posting (by default the pair the clustering reads)."""
    return cleaning.select_columns(clean(spark, tables_dir), list(columns))


SELECT_COLUMNS_SQL = CLEAN_CTE + "\nSELECT title, company FROM clean"


# ---- raw frequencies --------------------------------------------------------

def count_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings per title, every value (null included), ranked."""
    return postings.count_by(read_job_posts(spark, tables_dir), "Title", "title")


def count_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings per country, every value (null included), ranked."""
    return postings.count_by(read_job_posts(spark, tables_dir), "Country", "country")


def count_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings per career level, every value (null included), ranked."""
    return postings.count_by(read_job_posts(spark, tables_dir), "Level", "level")


def count_by_years_exp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings per unparsed experience text, the unknown sentinel included, ranked."""
    return postings.count_by(read_job_posts(spark, tables_dir), "YearsExp", "yearsExp")


def _count_by_sql(column: str, name: str) -> str:
    return f"SELECT {column} AS {name}, count(*) AS count FROM job_posts GROUP BY 1"


COUNT_BY_TITLE_SQL = _count_by_sql("Title", "title")
COUNT_BY_COUNTRY_SQL = _count_by_sql("Country", "country")
COUNT_BY_LEVEL_SQL = _count_by_sql("Level", "level")
COUNT_BY_YEARS_EXP_SQL = _count_by_sql("YearsExp", "yearsExp")


# ---- rankings over clean postings ------------------------------------------

def top_companies(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n employers with the most clean postings, with shares of the n."""
    return postings.top_by(clean(spark, tables_dir), "company", "job_count", n)


def top_titles(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most common titles of clean postings, with shares of the n."""
    return postings.top_by(clean(spark, tables_dir), "title", "job_count", n)


def top_locations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n locations with the most clean postings, with shares of the n."""
    return postings.top_by(clean(spark, tables_dir), "location", "location_count", n)


def top_skills(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most mentioned skills of clean postings, with shares of the n."""
    return skills.top_skills(clean(spark, tables_dir), n)


def _top_sql(key: str, count_col: str, source: str = "clean", n: int = 10) -> str:
    return f"""
, ranked AS (
  SELECT {key}, count(*) AS {count_col} FROM {source} GROUP BY 1
  ORDER BY {count_col} DESC, {key} ASC LIMIT {n}
)
SELECT {key}, {count_col}, {count_col} / sum({count_col}) OVER () AS share FROM ranked"""


TOP_COMPANIES_SQL = CLEAN_CTE + _top_sql("company", "job_count")
TOP_TITLES_SQL = CLEAN_CTE + _top_sql("title", "job_count")
TOP_LOCATIONS_SQL = CLEAN_CTE + _top_sql("location", "location_count")
TOP_SKILLS_SQL = TOKENS_CTE + _top_sql("skill", "skillCount", "tokens")


def company_counts_ranked(spark: SparkSession, tables_dir: str, n: int = -1) -> DataFrame:
    """Every company's clean posting count, sorted by count descending then name (top n if given)."""
    return top_counts(value_counts(clean(spark, tables_dir), "company", "job_count"), "company", "job_count", n)


COMPANY_COUNTS_RANKED_SQL = CLEAN_CTE + "\nSELECT company, count(*) AS job_count FROM clean GROUP BY 1"


def top_companies_sql(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top companies stated in SQL over a temporary view, with ``n`` bound as a parameter marker."""
    statement = ("SELECT company, count(title) AS job_count FROM clean_postings GROUP BY company "
                 "ORDER BY job_count DESC, company ASC LIMIT :n")
    return postings.query_view(spark, clean(spark, tables_dir), "clean_postings", statement, {"n": n})


TOP_COMPANIES_SQL_SQL = CLEAN_CTE + """
SELECT company, count(title) AS job_count FROM clean GROUP BY company ORDER BY job_count DESC, company LIMIT 10"""


def company_share_of_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employer's clean postings and share of all clean postings, ranked."""
    return postings.share_of_all(clean(spark, tables_dir), "company", "job_count")


COMPANY_SHARE_OF_ALL_SQL = CLEAN_CTE + """
SELECT company, count(*) AS job_count, count(*) / sum(count(*)) OVER () AS share
FROM clean GROUP BY 1"""


# ---- experience -------------------------------------------------------------

def min_years_experience(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Per clean posting: experience text, its leading digits, and those digits as an int; ``n`` rows if given."""
    years = postings.min_years_experience(clean(spark, tables_dir))
    return years if n is None else profile.preview(years, n)


MIN_YEARS_EXPERIENCE_SQL = CLEAN_CTE + """
SELECT yearsExp, regexp_extract(yearsExp, '^[0-9]+', 0) AS yearsExpInt,
       TRY_CAST(NULLIF(regexp_extract(yearsExp, '^[0-9]+', 0), '') AS INTEGER) AS years_min
FROM clean"""


def years_exp_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower and upper years of each distinct experience text, with its posting count."""
    return postings.years_exp_bounds(clean(spark, tables_dir))


YEARS_EXP_BOUNDS_SQL = CLEAN_CTE + """
SELECT yearsExp,
       TRY_CAST(NULLIF(regexp_extract(yearsExp, '^[0-9]+', 0), '') AS INTEGER) AS years_min,
       TRY_CAST(NULLIF(regexp_extract(yearsExp, '^[0-9]+-([0-9]+)', 1), '') AS INTEGER) AS years_max,
       count(*) AS postings
FROM clean GROUP BY 1"""


def level_by_min_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings per career level and leading-digit experience text."""
    return postings.level_by_min_years(clean(spark, tables_dir))


LEVEL_BY_MIN_YEARS_SQL = CLEAN_CTE + """
SELECT level, regexp_extract(yearsExp, '^[0-9]+', 0) AS years_min, count(*) AS job_count
FROM clean GROUP BY 1, 2"""


# ---- other breakdowns -------------------------------------------------------

def location_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings per (country, location) and the location's share within its country."""
    return postings.location_country_counts(clean(spark, tables_dir))


LOCATION_COUNTRY_COUNTS_SQL = CLEAN_CTE + """
SELECT country, location, count(*) AS job_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share_in_country
FROM clean GROUP BY 1, 2"""


def title_company_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings per (title, company) pair."""
    return postings.title_company_pair_counts(clean(spark, tables_dir))


TITLE_COMPANY_PAIR_COUNTS_SQL = CLEAN_CTE + """
SELECT title, company, count(*) AS job_count FROM clean GROUP BY 1, 2"""


def company_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employer: clean postings, distinct titles, locations and countries, range of minimum years."""
    return postings.company_rollup(clean(spark, tables_dir))


COMPANY_ROLLUP_SQL = CLEAN_CTE + """
SELECT company, count(*) AS job_count, count(DISTINCT title) AS distinct_titles,
       count(DISTINCT location) AS distinct_locations, count(DISTINCT country) AS distinct_countries,
       min(TRY_CAST(NULLIF(regexp_extract(yearsExp, '^[0-9]+', 0), '') AS INTEGER)) AS min_years,
       max(TRY_CAST(NULLIF(regexp_extract(yearsExp, '^[0-9]+', 0), '') AS INTEGER)) AS max_years
FROM clean GROUP BY 1"""


def top_titles_per_company(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The n most common titles of each employer, ranked."""
    counts = value_counts(clean(spark, tables_dir), ["company", "title"], "job_count")
    return top_n_per_group(counts, "company", "title", "job_count", n)


TOP_TITLES_PER_COMPANY_SQL = CLEAN_CTE + """
, c AS (SELECT company, title, count(*) AS job_count FROM clean GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY company ORDER BY job_count DESC, title) AS rank FROM c)
SELECT company, CAST(rank AS INTEGER) AS rank, title, job_count FROM r WHERE rank <= 3"""


def company_postings_lookup(spark: SparkSession, tables_dir: str,
                            company: str = "Undisclosed Employer") -> DataFrame:
    """Clean postings of one employer, matched literally through a typed SQL parameter."""
    return postings.postings_of_company(spark, clean(spark, tables_dir), company)


COMPANY_POSTINGS_LOOKUP_SQL = CLEAN_CTE + "\nSELECT * FROM clean WHERE company = 'Undisclosed Employer'"


def title_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles written in several ways (case, surrounding or doubled spaces) among clean postings."""
    return postings.title_case_variants(clean(spark, tables_dir))


TITLE_CASE_VARIANTS_SQL = CLEAN_CTE + """
, t AS (SELECT lower(trim(regexp_replace(title, '\\s+', ' ', 'g'))) AS normalized, title, count(*) AS n
        FROM clean GROUP BY 1, 2)
SELECT normalized, list_sort(list(title)) AS variants, sum(n) AS postings
FROM t WHERE normalized <> '' GROUP BY 1 HAVING count(*) >= 2"""


def title_experience_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: clean postings, and the least, mean and greatest minimum years asked."""
    return postings.title_experience_profile(clean(spark, tables_dir))


TITLE_EXPERIENCE_PROFILE_SQL = CLEAN_CTE + """
, y AS (SELECT title, TRY_CAST(NULLIF(regexp_extract(yearsExp, '^[0-9]+', 0), '') AS INTEGER) AS m FROM clean)
SELECT title, count(*) AS postings, count(m) AS with_years, min(m) AS min_years,
       avg(m) AS avg_years, max(m) AS max_years
FROM y GROUP BY title"""


# ---- skills -----------------------------------------------------------------

def skill_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comma piece of '[' + skills + ']' of the clean postings, before stripping."""
    return clean(spark, tables_dir).select(F.explode(wrapped_pieces("skills")).alias("piece"))


SKILL_PIECES_SQL = CLEAN_CTE + "\nSELECT unnest(string_split('[' || skills || ']', ',')) AS piece FROM clean"


def skill_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per skill token of every clean posting, with its position."""
    return skills.skill_tokens(clean(spark, tables_dir))


SKILL_TOKENS_SQL = CLEAN_CTE + """
, pieces AS (
  SELECT title, company, skills, unnest(string_split('[' || skills || ']', ',')) AS piece,
         generate_subscripts(string_split('[' || skills || ']', ','), 1) AS position
  FROM clean)
SELECT title, company, skills, CAST(position AS INTEGER) AS position,
       regexp_replace(piece, '^[\\[ ]|\\]$', '', 'g') AS skill
FROM pieces"""


def top_skills_per_country(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n most mentioned skills within each country, ranked."""
    return skills.top_skills_per_group(clean(spark, tables_dir), "country", n)


TOP_SKILLS_PER_COUNTRY_SQL = TOKENS_CTE + """
, c AS (SELECT country, skill, count(*) AS skill_count FROM tokens GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY skill_count DESC, skill) AS rank FROM c)
SELECT country, CAST(rank AS INTEGER) AS rank, skill, skill_count FROM r WHERE rank <= 5"""


def skills_per_posting_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings per number of skill tokens."""
    return skills.skills_per_posting_histogram(clean(spark, tables_dir))


SKILLS_PER_POSTING_HISTOGRAM_SQL = CLEAN_CTE + """
SELECT CAST(length(skills) - length(replace(skills, ',', '')) + 1 AS INTEGER) AS tokens,
       count(*) AS postings
FROM clean GROUP BY 1"""


def top_skills_normalized(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most mentioned skills after folding case, surrounding spaces and brackets."""
    return skills.top_skills_normalized(clean(spark, tables_dir), n)


def skill_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills written in several ways (case, surrounding spaces), with spellings and mentions."""
    return skills.skill_case_variants(clean(spark, tables_dir))


def skill_pair_cooccurrence(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n skill pairs held together by the most clean postings."""
    return skills.skill_pair_cooccurrence(clean(spark, tables_dir), n)


SKILL_PAIR_COOCCURRENCE_SQL = TOKENS_CTE + """
, d AS (SELECT DISTINCT title, company, location, type, level, yearsExp, country, skills, skill
        FROM tokens WHERE skill <> ''),
p AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
      FROM d a JOIN d b USING (title, company, location, type, level, yearsExp, country, skills)
      WHERE a.skill < b.skill GROUP BY 1, 2)
SELECT * FROM p ORDER BY postings DESC, skill_a, skill_b LIMIT 100"""


# ---- approximate answers ----------------------------------------------------

def approx_distinct_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct employers among clean postings (HyperLogLog++), with the exact posting count."""
    return sketches.approx_distinct(clean(spark, tables_dir), "company")


def approx_distinct_companies_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: estimated distinct employers (HyperLogLog++) and the exact clean posting count."""
    return sketches.approx_distinct(clean(spark, tables_dir), "company", group=["country"])


def approx_min_years_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of the minimum years asked by clean postings."""
    return sketches.approx_min_years_quantiles(clean(spark, tables_dir))


def approx_skill_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills with at least 1% of all skill mentions, found by a frequent-items sketch, counted exactly."""
    return sketches.skill_heavy_hitters(clean(spark, tables_dir))


# ---- previews, profiles and records -----------------------------------------

def preview_raw_rows(spark: SparkSession, tables_dir: str, n: int = 10,
                     order_by: str | list[str] | None = None) -> DataFrame:
    """The first n raw postings under the CSV header names, as read or in the order of the named columns."""
    return profile.preview(read_job_posts(spark, tables_dir), n, order_by)


def preview_canonical(spark: SparkSession, tables_dir: str, n: int = 10,
                      order_by: str | list[str] | None = None) -> DataFrame:
    """The first ``n`` uncleaned postings under canonical names, as read or in the order of the named columns."""
    return profile.preview(cleaning.canonical_columns(read_job_posts(spark, tables_dir)), n, order_by)


def preview_canonical_json(spark: SparkSession, tables_dir: str, n: int = 10,
                           order_by: str | list[str] | None = None) -> DataFrame:
    """The rows of ``preview_canonical``, one JSON object each."""
    return profile.preview_canonical_json(read_job_posts(spark, tables_dir), n, order_by)


def summary_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min, quartiles and max of every raw column, as text."""
    return profile.summary_profile(read_job_posts(spark, tables_dir))


def postings_json_records(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write every raw posting (canonical names) as JSON lines and return the written records."""
    output = output or new_folder(spark, "postings_json")
    canonical = cleaning.canonical_columns(read_job_posts(spark, tables_dir))
    write_json_records(canonical, output)
    return read_json_lines(spark, output)


# ---- search and estimates ---------------------------------------------------

def search_postings(spark: SparkSession, tables_dir: str, queries: tuple[str, ...] = ("senior data engineer python", "accountant cairo"),
                    n: int = 10) -> DataFrame:
    """The clean postings that match each free-text query best, as a job seeker would search them."""
    return search.search_postings(clean(spark, tables_dir), list(queries), n, new_folder(spark, "search_hits"))


SEARCH_POSTINGS_SQL = CLEAN_CTE + """,
w AS (SELECT *, regexp_extract_all(lower(concat_ws(' ', title, company, location, type, level, yearsExp, country, skills)),
                                   '[\\p{L}\\p{M}\\p{N}]+') AS words FROM clean),
s AS (SELECT count(*) AS n, avg(len(words)) AS mean_length FROM w),
q AS (SELECT query, unnest(string_split(query, ' ')) AS word FROM (VALUES ('senior data engineer python'), ('accountant cairo')) AS v(query)),
d AS (SELECT word, count(*) AS d FROM q JOIN w ON list_contains(words, word) GROUP BY word),
t AS (
  SELECT query, w.*, ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean_length) AS part
  FROM (SELECT q.query, q.word, w.*, len(list_filter(words, lambda x: x = q.word)) AS f FROM q JOIN w ON list_contains(words, q.word)) w
  JOIN d USING (word) CROSS JOIN s),
r AS (SELECT query, floor(sum(part) * 1e6 + 0.5) / 1e6 AS score, title, company, location, type, level, yearsExp, country, skills
      FROM t GROUP BY ALL)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, title, company, location, type, level, yearsExp, country, skills) AS INTEGER) AS rank,
       * EXCLUDE (query) FROM r QUALIFY rank <= 10"""


def experience_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The years of experience that each posting is likely to ask for, judged by others like it.

    Postings with unknown experience are kept, as they need the estimate most.
    """
    complete = cleaning.drop_null_rows(cleaning.canonical_columns(read_job_posts(spark, tables_dir)))
    return estimates.experience_estimates(materialize(spark, cleaning.distinct_rows(complete), new_folder(spark, "complete_postings")))
