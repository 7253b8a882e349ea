"""Document quality by pairwise ranking (Bradley-Terry), with a cutoff at a score quantile.

A labelled good document is preferred over a labelled bad one.  Each such
pair is a comparison whose outcome has probability ``sigmoid(w . (good -
bad))``; ``w`` minimises the logistic loss over feature differences.  The
ranking score ``w . features`` has no natural zero, so the cutoff is the
quantile of the labelled scores that makes the fewest mistakes, and scores
are reported on a 0-to-1 scale on which that cutoff sits at
``ACCEPT_SCORE``.

Defined results: a null or blank text is scored from all-zero counts like
any other; with no label of one kind there is nothing to compare, and every
document scores 0.5; a document whose label rows disagree teaches nothing;
repeated rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.llm.logistic import minimise_logistic_loss

ACCEPT_SCORE = 0.3
_SYMBOLS = [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]


def text_features(text: str | None) -> list[float]:
    """Shares of symbols, capitals and digits, repetition of words and lines, and lengths."""
    text = text or ""
    codes = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(1, int(codes.sum()))
    tokens = text.split()
    n = max(1, len(tokens))
    triples = max(1, len(tokens) - 2)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        (codes[_SYMBOLS].sum() / size) ** 0.5,
        (codes[ord("|")] / size) ** 0.5,
        (codes[ord("!")] / size) ** 0.5,
        codes[65:91].sum() / size,
        (codes[48:58].sum() / size) ** 0.5,
        1 - len(set(tokens)) / n,
        1 - len(set(zip(tokens, tokens[1:], tokens[2:]))) / triples,
        min(20.0, (size - codes[[9, 10, 11, 12, 13, 32]].sum()) / n),
        float(np.log1p(len(tokens))),
        1 - len(set(lines)) / max(1, len(lines)),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t) for t in texts])


@dataclass(frozen=True)
class QualityRanker:
    """A fitted ranking: ``weights . features - cutoff`` is above 0 for accepted documents."""

    weights: np.ndarray
    cutoff: float
    base: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights - self.cutoff + self.base, -30, 30)))

    def score(self, text: Column) -> Column:
        """Quality score from 0 to 1 of a text column, computed in Arrow batches."""
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.probabilities(np.array([text_features(t) for t in texts]).reshape(len(texts), len(self.weights))))
        return F.pandas_udf(scored, "double")(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_labelled: int) -> DataFrame:
    """(doc_id, text, label) of at most ``max_labelled`` documents, chosen by a hash of their ids.

    The choice depends on ids alone, so reruns agree.  The chosen ids are
    few by construction and are broadcast; documents without a label or
    with contradicting labels are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
              .where("label = other").drop("other")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_pairwise(good: np.ndarray, bad: np.ndarray, pairs_per_document: int = 8, penalty: float = 1e-3,
                 seed: int = 7) -> np.ndarray:
    """Weights that minimise the logistic loss on differences between good and bad feature rows."""
    rng = np.random.default_rng(seed)
    n = pairs_per_document * max(len(good), len(bad))
    return minimise_logistic_loss(good[rng.permutation(n) % len(good)] - bad[rng.permutation(n) % len(bad)], penalty)


def best_quantile(scores: np.ndarray, is_good: np.ndarray) -> float:
    """The cut between two neighbouring scores that misplaces the fewest labelled documents."""
    order = np.argsort(scores, kind="stable")
    s, y = scores[order], is_good[order].astype(int)
    mistakes = np.concatenate([[0], np.cumsum(y)]) + (len(y) - y.sum()) - np.concatenate([[0], np.cumsum(1 - y)])
    edges = np.concatenate([[s[0] - 1], (s[1:] + s[:-1]) / 2, [s[-1] + 1]])
    mistakes[1:-1][s[1:] == s[:-1]] = len(y) + 1
    best = np.flatnonzero(mistakes == mistakes.min())
    return float(edges[best[len(best) // 2]])


def learn_ranker(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> QualityRanker:
    """Fit the ranking on at most ``max_labelled`` labelled documents (``labels``: doc_id, quality 0 or 1).

    Only the feature rows of that bounded sample reach the driver.
    """
    sample = (labelled_sample(docs, labels, "quality", max_labelled)
              .select("label", features("text").alias("x")).limit(2 * max_labelled).toPandas())
    x = np.array(sample["x"].tolist(), float).reshape(len(sample), len(text_features("")))
    is_good = (sample["label"] == 1).to_numpy(bool)
    if is_good.all() or not is_good.any():
        return QualityRanker(np.zeros(len(text_features(""))), 0.0, 0.0)
    spread = np.maximum(x.std(axis=0), 1e-6)
    weights = fit_pairwise(x[is_good] / spread, x[~is_good] / spread) / spread
    return QualityRanker(weights, best_quantile(x @ weights, is_good), float(np.log(ACCEPT_SCORE / (1 - ACCEPT_SCORE))))


def accepted_documents(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """The documents that reach the accepting score, all their columns unchanged."""
    return docs.where(ranker.score(F.col("text")) >= ACCEPT_SCORE)
