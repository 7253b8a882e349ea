"""Estimating the experience that a posting asks for from other postings like it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.experience import min_years_text
from hirelens.schema import CANONICAL_COLUMNS

# How many postings of a group weigh as much as the estimate of the wider group around it.
PRIOR_POSTINGS = 10
# From wide to narrow groups of postings.
GROUPS = (["level"], ["title"], ["title", "level"])


def stated_years(years_exp: str) -> Column:
    """Leading digits as a number; null without any, or with more than two."""
    digits = min_years_text(years_exp)
    return F.when(F.length(digits).between(1, 2), digits.cast("int"))


def experience_estimates(postings: DataFrame) -> DataFrame:
    """Distinct complete postings with ``stated_years`` and ``estimated_years``.

    The estimate begins with the mean of all stated years and moves towards
    the mean of the posting's level, of its title, and of both together, the further
    the more postings these have.  What the posting itself states, or others
    that differ from it only there, is taken out of every mean, so the
    estimate can be compared with it.
    """
    others = [c for c in CANONICAL_COLUMNS if c != "yearsExp"]
    same = Window.partitionBy(*others)
    rows = (postings.withColumn("stated_years", stated_years("yearsExp"))
            .withColumns({"own": F.coalesce(F.sum("stated_years").over(same), F.lit(0)), "own_n": F.count("stated_years").over(same)}))
    stated = postings.select("title", "level", stated_years("yearsExp").alias("years")).where("years is not null")
    pairs = stated.groupBy("title", "level").agg(F.sum("years").alias("s"), F.count("*").alias("n"))
    everything = pairs.agg(F.struct(F.sum("s").alias("s"), F.sum("n").alias("n"))).scalar()
    estimate = F.try_divide(everything["s"] - F.col("own"), everything["n"] - F.col("own_n"))
    for k, keys in enumerate(GROUPS):
        sums = pairs.groupBy(*keys).agg(F.sum("s").alias(f"s{k}"), F.sum("n").alias(f"n{k}"))
        rows = rows.join(sums, keys, "left")
        total, count = (F.coalesce(f"{c}{k}", F.lit(0)) - F.col(own) for c, own in (("s", "own"), ("n", "own_n")))
        estimate = (total + PRIOR_POSTINGS * estimate) / (count + PRIOR_POSTINGS)
    return rows.select(*CANONICAL_COLUMNS, "stated_years", estimate.alias("estimated_years"))
