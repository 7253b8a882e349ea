"""Free-text search over postings, ranked by how rare the words in common are (BM25)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from hirelens.functions.skills import fold_case
from hirelens.operators.clustering import consecutive_rank
from hirelens.operators.frequency import check_n
from hirelens.schema import CANONICAL_COLUMNS
from hirelens.sources.sinks import materialize

# How soon further mentions of a word stop counting, and how much long postings are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def text_words(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits of any script."""
    return F.regexp_extract_all(fold_case(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def search_postings(postings: DataFrame, queries: list[str], n: int | None, path: str) -> DataFrame:
    """The ``n`` postings that match each query best (-1: all that match), ranked from 1.

    One pass counts the queries' words in every posting and writes those that hold any to
    ``path``; word statistics over all postings are observed on the way.
    Equal scores are in order of the posting's fields.
    """
    spark, n, queries = postings.sparkSession, check_n(n), list(dict.fromkeys(queries))
    asked = {q: spark.range(1).select(F.array_distinct(text_words(F.lit(q)))).first()[0] for q in queries}
    terms = sorted({w for found in asked.values() for w in found})
    wanted = F.array(*[F.lit(w) for w in terms]).cast("array<string>")
    counted = (postings.select(*CANONICAL_COLUMNS, text_words(F.concat_ws(" ", *CANONICAL_COLUMNS)).alias("words"))
               .select(*CANONICAL_COLUMNS, F.size("words").alias("length"), F.filter("words", lambda w: F.array_contains(wanted, w)).alias("hits")))
    seen = Observation()
    hits = materialize(spark, counted.observe(
        seen, F.count(F.lit(1)).alias("postings"), F.sum("length").alias("words"),
        *[F.count_if(F.array_contains("hits", w)).alias(f"with_{k}") for k, w in enumerate(terms)]).where(F.size("hits") > 0), path)
    total = seen.get["postings"]
    mean_length = (seen.get["words"] or 0) / max(total, 1) or 1.0

    def weight(word: str) -> Column:
        holding = seen.get[f"with_{terms.index(word)}"]
        times = F.size(F.filter("hits", lambda w: w == word))
        damped = times + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.col("length") / mean_length
        return math.log(1 + (total - holding + 0.5) / (holding + 0.5)) * (SATURATION + 1) * times / damped

    scores = F.array(*[F.struct(F.lit(q).alias("query"), sum((weight(w) for w in found), F.lit(0.0)).alias("score"))
                       for q, found in asked.items()])
    scored = (hits.select(F.explode(scores).alias("s"), *CANONICAL_COLUMNS).where("s.score > 0")
              .select("s.query", (F.floor(F.col("s.score") * 1e6 + 0.5) / 1e6).alias("score"), *CANONICAL_COLUMNS))
    order = [F.desc("score"), *CANONICAL_COLUMNS]
    if n is None:
        numbered = consecutive_rank(scored, [F.col("query").asc(), F.desc("score"), *[F.col(c).asc() for c in CANONICAL_COLUMNS]], "number")
        firsts = numbered.groupBy("query").agg(F.min("number").alias("first"))  # one row for each query
        ranked = numbered.join(F.broadcast(firsts), "query").withColumn("rank", F.col("number") - F.col("first") + 1)
    else:
        ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= n)
    return ranked.select("query", F.col("rank").cast("int").alias("rank"), "score", *CANONICAL_COLUMNS)
