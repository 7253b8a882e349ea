"""Counts, cross-tabulations and rollups over posting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.experience import max_years, min_years, min_years_text
from hirelens.operators.frequency import top_counts, top_with_shares, value_counts


def count_by(raw: DataFrame, column: str, key_name: str, count_col: str = "count") -> DataFrame:
    """Full frequencies of one column, every value kept (null is a value), ordered."""
    counts = value_counts(raw.select(F.col(column).alias(key_name)), key_name, count_col)
    return top_counts(counts, key_name, count_col, None)


def top_by(clean: DataFrame, key: str, count_col: str, n: int | None = 10) -> DataFrame:
    """The n most frequent values of ``key`` among clean postings, with shares of the n."""
    return top_with_shares(value_counts(clean, key, count_col), key, count_col, n)


def share_of_all(clean: DataFrame, key: str = "company", count_col: str = "job_count") -> DataFrame:
    """Every value's count and share of all rows, ordered like the top-n ranking."""
    counts = value_counts(clean, key, count_col)
    total = clean.agg(F.count(F.lit(1))).scalar()
    return (counts.withColumn("share", F.col(count_col).cast("double") / total)
            .orderBy(F.col(count_col).desc(), F.col(key).asc()))


def min_years_experience(clean: DataFrame) -> DataFrame:
    """Per clean posting: the experience text, its leading digits and those digits as an int."""
    digits = min_years_text("yearsExp")
    return clean.select("yearsExp", digits.alias("yearsExpInt"), min_years("yearsExp").alias("years_min"))


def years_exp_bounds(clean: DataFrame) -> DataFrame:
    """Lower and upper years of each distinct experience text, with its posting count."""
    counts = value_counts(clean, "yearsExp", "postings")
    return counts.select("yearsExp", min_years("yearsExp").alias("years_min"),
                         max_years("yearsExp").alias("years_max"), "postings")


def level_by_min_years(clean: DataFrame) -> DataFrame:
    """Postings per (career level, leading-digit text of the experience)."""
    return value_counts(clean.select("level", min_years_text("yearsExp").alias("years_min")),
                        ["level", "years_min"], "job_count")


def location_country_counts(clean: DataFrame) -> DataFrame:
    """Postings per (country, location) and the location's share within its country.

    Countries are counted apart and joined, so that no task holds all locations of one.
    """
    pairs = value_counts(clean, ["country", "location"], "job_count")
    totals = value_counts(clean, "country", "in_country")
    return pairs.join(totals, "country").select(
        "country", "location", "job_count", (F.col("job_count").cast("double") / F.col("in_country")).alias("share_in_country"))


def title_company_pair_counts(clean: DataFrame) -> DataFrame:
    return value_counts(clean, ["title", "company"], "job_count")


def company_rollup(clean: DataFrame) -> DataFrame:
    """Per company: volume, distinct titles, locations and countries, range of minimum years."""
    years = clean.withColumn("_years", min_years("yearsExp"))
    return years.groupBy("company").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.countDistinct("title").alias("distinct_titles"),
        F.countDistinct("location").alias("distinct_locations"),
        F.countDistinct("country").alias("distinct_countries"),
        F.min("_years").alias("min_years"),
        F.max("_years").alias("max_years"),
    )


def title_case_variants(clean: DataFrame) -> DataFrame:
    """Titles that differ only by case or spacing: normalised form, sorted spellings, postings.

    The normal form lower-cases the title, collapses runs of white space
    to one space and trims the ends.  Spellings are counted per form first,
    so the final aggregation only collects distinct spellings.
    """
    folded = F.lower(F.trim(F.regexp_replace("title", r"\s+", " ")))
    spellings = value_counts(clean.select(folded.alias("normalized"), "title"), ["normalized", "title"], "n")
    return (spellings.where(F.col("normalized") != "").groupBy("normalized")
            .agg(F.sort_array(F.collect_list("title")).alias("variants"),
                 F.sum("n").cast("long").alias("postings"),
                 F.count(F.lit(1)).alias("spellings"))
            .where(F.col("spellings") >= 2).drop("spellings"))


def title_experience_profile(clean: DataFrame) -> DataFrame:
    """Per title: postings, postings stating a minimum, and least, mean and greatest minimum years."""
    years = clean.select("title", min_years("yearsExp").alias("m"))
    return years.groupBy("title").agg(
        F.count(F.lit(1)).alias("postings"), F.count("m").alias("with_years"),
        F.min("m").alias("min_years"), F.avg("m").alias("avg_years"), F.max("m").alias("max_years"))


def query_view(spark: SparkSession, df: DataFrame, view: str, statement: str,
               args: dict | None = None) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run ``statement`` over it.

    Values go in as named parameter markers (``:name``) through ``args``,
    so they are typed literals and never become SQL text.
    """
    df.createOrReplaceTempView(view)
    return spark.sql(statement, args=args or {})


def postings_of_company(spark: SparkSession, clean: DataFrame, company: str) -> DataFrame:
    """Clean postings of one employer, matched literally through a typed SQL parameter.

    The name is bound as a parameter marker, never spliced into SQL text,
    so quotes, semicolons or SQL words in it are plain characters.
    """
    return spark.sql("SELECT * FROM {clean} WHERE company = :company",
                     args={"company": company}, clean=clean)
