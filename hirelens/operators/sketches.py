"""Approximate answers in bounded memory.

* Distinct employers: HyperLogLog++ (``approx_count_distinct``), whose
  sketches merge across tasks, so a dominant country is no hot spot.
* Experience quantiles: Spark's Greenwald-Khanna based
  ``percentile_approx`` with relative rank error ``1 / accuracy``.
* Skill heavy hitters: a Misra-Gries style frequent-items sketch
  (``DataFrame.stat.freqItems``) finds every candidate above the support
  with a bounded number of counters per task; the candidates (at most
  ``1 / support`` of them) are then counted exactly in one more pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.experience import min_years
from hirelens.functions.skills import explode_skill_tokens


def approx_distinct(df: DataFrame, column: str, group: list[str] | None = None,
                    rsd: float = 0.01, count_col: str = "postings",
                    estimate_col: str = "approx_companies") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values (per group), with exact row counts."""
    aggs = [F.approx_count_distinct(column, rsd).cast("double").alias(estimate_col),
            F.count(F.lit(1)).alias(count_col)]
    return df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)


def approx_min_years_quantiles(clean: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the minimum years asked, one row per quantile."""
    years = clean.select(min_years("yearsExp").alias("y")).where(F.col("y").isNotNull())
    probs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = years.agg(F.percentile_approx("y", probs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "years_min")).select(
        F.element_at(probs, F.col("i") + 1).alias("quantile"), F.col("years_min").cast("int"))


def skill_heavy_hitters(clean: DataFrame, threshold: float = 0.01, support: float = 0.005) -> DataFrame:
    """Skills holding at least ``threshold`` of all tokens, with their counts.

    ``support`` must not exceed ``threshold``: the frequent-items sketch
    never misses an item above its support, so every skill at or above the
    threshold is among the candidates.
    """
    if not 0 < support <= threshold:
        raise ValueError("support must lie in (0, threshold]")
    tokens = explode_skill_tokens(clean)
    candidates = (tokens.stat.freqItems(["skill"], support)
                  .select(F.explode("skill_freqItems").alias("candidate")))
    # At most 1/support candidates: a proven bound, so broadcasting them is safe.
    tagged = tokens.join(F.broadcast(candidates), tokens.skill == candidates.candidate, "left")
    counts = tagged.groupBy("candidate").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("total", total)
            .where(F.col("candidate").isNotNull() & (F.col("n") >= F.lit(threshold) * F.col("total")))
            .select(F.col("candidate").alias("skill"), F.col("n").cast("double").alias("approx_count")))
