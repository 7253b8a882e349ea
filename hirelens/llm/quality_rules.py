"""Quality rules whose cutoffs come with a guarantee on good documents.

A rule rejects a document when one of its measures exceeds a cutoff.
Labelled documents certify the cutoffs: within each stratum of text length
and for each rule, cutoffs are tried from the loosest to the strictest, and
one passes while an exact binomial test rejects that the rule loses more
than its share of good documents.  Testing in a fixed order needs no
correction within a rule and stops at its first failure; the error
probability is divided over strata and rules (Bonferroni).  Of the certified
cutoffs, the one with the fewest labelled mistakes is used.  With too few
labels nothing can be certified, and the rule rejects nothing.

Defined results: null, empty and blank texts have all counts zero and fail
the base rules; repeated rows get the same verdict; unlabelled or
contradicting label rows certify nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.text import WHITE_SPACE, let, window_hashes, words

REPEAT_WINDOW = 5
# First word counts of the strata after the first.
STRATA = (200,)
# Rule: cutoffs from the loosest to the strictest.
CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.1, 0.05, 0.03, 0.02, 0.01),
    "capital_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1),
    "repeat_share": (0.9, 0.5, 0.2, 0.15, 0.1, 0.05, 0.03, 0.02),
}


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a five-word window which the text holds twice or more."""
    def covered(starts: Column) -> Column:
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
                           lambda a, p: F.struct((a["n"] + F.least(F.lit(REPEAT_WINDOW), p - a["last"])).alias("n"),
                                                 p.alias("last")))["n"]

    def repeated(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(pairs, lambda s: F.transform(
            F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])),
            lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(F.array_sort(starts))).otherwise(0)

    return let(window_hashes(tokens, REPEAT_WINDOW), repeated).cast("long")


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id and counts of every text: words, their characters, symbols, capitals, repeated lines and words."""
    text = F.coalesce("text", F.lit(""))
    tokens = words(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")
    return docs.select(
        "doc_id",
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(tokens).alias("n_repeat_words"),
        F.length(F.regexp_replace(text, r"\P{Lu}++", "")).cast("long").alias("n_capitals"),
    )


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _values() -> dict[str, Column]:
    return {"symbol_share": F.try_divide("n_symbols", "word_chars"),
            "capital_share": F.try_divide("n_capitals", "word_chars"),
            "repeat_share": F.try_divide("n_repeat_words", "n_words")}


def _stratum() -> Column:
    return sum((F.col("n_words") >= edge).cast("int") for edge in STRATA)


def binomial_tail(successes: int, trials: int, rate: float) -> float:
    """P(X <= successes) for X ~ Binomial(trials, rate)."""
    log_choose = lambda k: math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
    return min(1.0, math.fsum(math.exp(log_choose(k) + k * math.log(rate) + (trials - k) * math.log1p(-rate))
                              for k in range(successes + 1)))


def certified_cutoffs(measures: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
                      error: float = 0.05) -> dict[tuple[int, str], float]:
    """Cutoff by (stratum, rule), where one could be certified.

    With probability ``1 - error`` no stratum loses more than
    ``max_false_rejection`` of its good documents to all rules together.
    ``labels`` has doc_id and quality (1 is good).  The driver gets two
    counts for each stratum, rule and cutoff.
    """
    known = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other").drop("other"))
    counts = [F.count_if((value > cutoff) & (F.col("quality") == q)).alias(f"{rule} {cutoff} {q}")
              for rule, value in _values().items() for cutoff in CUTOFFS[rule] for q in (0, 1)]
    strata = (measures.where(~base_failed()).join(known, "doc_id").groupBy(_stratum().alias("stratum"))
              .agg(F.count_if(F.col("quality") == 1).alias("good"), *counts).collect())
    share, level = max_false_rejection / len(CUTOFFS), error / len(CUTOFFS) / (len(STRATA) + 1)
    chosen = {}
    for row in strata:
        for rule, cutoffs in CUTOFFS.items():
            best = 0
            for cutoff in cutoffs:
                lost, caught = row[f"{rule} {cutoff} 1"], row[f"{rule} {cutoff} 0"]
                if binomial_tail(lost, row["good"], share) > level:
                    break
                if caught - lost > best:
                    best, chosen[row["stratum"], rule] = caught - lost, cutoff
    return chosen


def judge_documents(measures: DataFrame, cutoffs: dict[tuple[int, str], float]) -> DataFrame:
    """The measures with base_failed and kept: not failed, and no measure above its stratum's cutoff."""
    values, stratum, rejected = _values(), _stratum(), F.lit(False)
    for (number, rule), cutoff in sorted(cutoffs.items()):
        rejected = rejected | ((stratum == number) & F.coalesce(values[rule] > cutoff, F.lit(False)))
    return measures.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~rejected})
