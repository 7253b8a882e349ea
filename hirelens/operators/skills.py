"""Skill demand analyses over clean postings.

Every analysis explodes the skills string into tokens with the service's
stripping rule (see ``hirelens.functions.skills``) and aggregates with
partial (map-side) aggregation, so a hot skill or country is folded in
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.skills import (
    explode_skill_tokens, normalize_raw_token, normalize_token, token_count, wrapped_pieces,
    strip_piece,
)
from hirelens.operators.frequency import check_n, top_counts, top_n_per_group, top_with_shares, value_counts


def skill_tokens(clean: DataFrame) -> DataFrame:
    """One row per token: title, company, skills, 1-based position and the token."""
    return explode_skill_tokens(clean, "skills", "skill", position="position",
                                keep=["title", "company", "skills"])


def skill_counts(clean: DataFrame, count_col: str = "skillCount") -> DataFrame:
    """Mentions per token; a skill repeated within one posting counts each time."""
    return value_counts(explode_skill_tokens(clean), "skill", count_col)


def top_skills(clean: DataFrame, n: int | None = 10) -> DataFrame:
    """The n most mentioned skills with each one's share of the returned rows."""
    return top_with_shares(skill_counts(clean, "skillCount"), "skill", "skillCount", n)


def top_skills_per_group(clean: DataFrame, group: str = "country", n: int = 5) -> DataFrame:
    """The n most mentioned skills within each value of ``group``, ranked 1..n."""
    tokens = explode_skill_tokens(clean, keep=[group])
    counts = value_counts(tokens, [group, "skill"], "skill_count")
    return top_n_per_group(counts, group, "skill", "skill_count", n)


def skills_per_posting_histogram(clean: DataFrame) -> DataFrame:
    """Number of postings for each token count (commas plus one)."""
    return value_counts(clean.select(token_count("skills").alias("tokens")), "tokens", "postings")


def normalized_skill_counts(clean: DataFrame) -> DataFrame:
    """Mentions per skill after folding case, surrounding white space and brackets."""
    pieces = clean.select(F.explode(F.split("skills", ",")).alias("piece"))
    folded = pieces.select(normalize_raw_token("piece").alias("skill")).where(F.col("skill") != "")
    return value_counts(folded, "skill", "skill_count")


def top_skills_normalized(clean: DataFrame, n: int | None = 10) -> DataFrame:
    return top_counts(normalized_skill_counts(clean), "skill", "skill_count", n)


def skill_case_variants(clean: DataFrame) -> DataFrame:
    """Normalised forms written in two or more ways, with the spellings and total mentions.

    The spellings are first counted per (form, token), so the final
    per-form aggregation only collects distinct spellings, never mentions.
    """
    tokens = explode_skill_tokens(clean).select(normalize_token("skill").alias("normalized"), "skill")
    spellings = value_counts(tokens.where(F.col("normalized") != ""), ["normalized", "skill"], "n")
    return (spellings.groupBy("normalized")
            .agg(F.sort_array(F.collect_list("skill")).alias("variants"),
                 F.sum("n").alias("mentions"),
                 F.count(F.lit(1)).alias("spellings"))
            .where(F.col("spellings") >= 2)
            .select("normalized", "variants", F.col("mentions").cast("long").alias("mentions")))


def skill_pairs(clean: DataFrame) -> DataFrame:
    """Every unordered pair of distinct non-empty tokens of each posting, once per posting.

    Pairs come from the row's own sorted tokens, first one side and then
    the other, so no join, shuffle or array of all pairs is needed;
    ``skill_a`` sorts before ``skill_b``.
    """
    tokens = F.transform(wrapped_pieces("skills"), lambda p: strip_piece(p))
    distinct_sorted = F.array_sort(F.array_distinct(F.filter(tokens, lambda t: t != "")))
    with_tokens = clean.select(distinct_sorted.alias("t")).where(F.size("t") >= 2)
    firsts = with_tokens.select("t", F.posexplode("t").alias("at", "skill_a"))
    return firsts.select("skill_a", F.explode(F.slice("t", F.col("at") + 2, F.size("t"))).alias("skill_b"))


def skill_pair_cooccurrence(clean: DataFrame, n: int | None = 100) -> DataFrame:
    """The n skill pairs held together by the most postings; ties by skill_a, skill_b."""
    n = check_n(n)
    counts = value_counts(skill_pairs(clean), ["skill_a", "skill_b"], "postings")
    ordered = counts.orderBy(F.col("postings").desc(), F.col("skill_a").asc(), F.col("skill_b").asc())
    return ordered if n is None else ordered.limit(n)
