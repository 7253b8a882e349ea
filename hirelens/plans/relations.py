"""Jobs on what belongs together among clean postings: skills, titles, spellings of employers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import relations, skill_clusters
from hirelens.plans.postings import TOKENS_CTE, clean


def skill_association_rules(spark: SparkSession, tables_dir: str, support: float = 0.01, confidence: float = 0.3) -> DataFrame:
    """Which skill employers ask for beside a set of others, with how sure and how telling that is."""
    return relations.association_rules(clean(spark, tables_dir), support, confidence)


def related_titles(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For each job title, the titles that ask for the most similar skills."""
    return relations.related_titles(clean(spark, tables_dir), n)


RELATED_TITLES_SQL = TOKENS_CTE + """,
numbered AS (SELECT *, row_number() OVER () AS posting FROM clean),
listed AS (
  SELECT title, regexp_replace(piece, '^[\\[ ]|\\]$', '', 'g') AS skill, posting
  FROM (SELECT *, unnest(string_split('[' || skills || ']', ',')) AS piece FROM numbered)),
p AS (SELECT title, skill, count(DISTINCT posting) AS n FROM listed WHERE skill <> '' GROUP BY ALL),
size AS (SELECT title, sum(n * n) AS s FROM p GROUP BY ALL),
dot AS (SELECT a.title, b.title AS related_title, sum(a.n * b.n) AS d FROM p a JOIN p b USING (skill) WHERE a.title <> b.title GROUP BY ALL)
SELECT dot.title, related_title, floor(d / sqrt(a.s * b.s) * 1e6 + 0.5) / 1e6 AS similarity
FROM dot JOIN size a ON a.title = dot.title JOIN size b ON b.title = related_title
QUALIFY row_number() OVER (PARTITION BY dot.title ORDER BY similarity DESC, related_title) <= 5"""


def employer_name_matches(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    """Pairs of employer names that differ by few characters: likely misspellings of one employer."""
    return relations.similar_names(clean(spark, tables_dir), max_edits)


def skill_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Clean postings in ``k`` groups that ask for similar skills, with how well each posting fits its group."""
    return skill_clusters.skill_profile_clusters(clean(spark, tables_dir), k)
