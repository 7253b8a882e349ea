"""The language tagger: probabilities against all labellings, held-out accuracy, mixed and odd texts."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from hirelens.llm.language_tagger import (
    CHAIN_WORDS, WordScores, fit_tagger, gram_rows, language_spans, learn_languages, posteriors, text_language)
from hirelens.llm.text import fold


def test_probabilities_equal_those_of_all_labellings():
    rng = np.random.default_rng(1)
    lengths, scores, change = np.array([4, 1, 3]), rng.normal(size=(3, 4, 3)), rng.normal(size=(3, 3))
    got, steps = posteriors(scores, lengths, change)
    wanted_steps = np.zeros((3, 3))
    for chain, n in enumerate(lengths):
        wanted, total, pairs = np.zeros((n, 3)), 0.0, np.zeros((3, 3))
        for labels in product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[chain, t, k] for t, k in enumerate(labels)) + sum(change[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            wanted[range(n), labels] += weight
            for a, b in zip(labels, labels[1:]):
                pairs[a, b] += weight
        np.testing.assert_allclose(got[chain, :n], wanted / total)
        wanted_steps += pairs / total
    np.testing.assert_allclose(steps, wanted_steps)


def test_grams_stay_inside_their_word():
    rows, starts = gram_rows(["the", "a", "the"])
    parts = np.split(rows, starts[1:])
    assert parts[0].tolist() == parts[2].tolist() and len(parts[1]) == 3 * 4
    assert np.count_nonzero(parts[1]) == 3 + 2 + 1  # letters, pairs and the triple of "^a$"


def test_slices_do_not_change_a_text(spark):
    tagger = fit_tagger([("one", ["aba", "abba", "baba"] * 4), ("two", ["xyx", "yxxy"] * 5)] * 5)
    texts = [["aba"] * 3, [], ["xyx", "baba"] * CHAIN_WORDS, ["yxxy"]]
    together = np.split(WordScores(tagger).probabilities(texts), np.cumsum([len(t) for t in texts])[:-1])
    for text, found in zip(texts, together):
        np.testing.assert_allclose(found, WordScores(tagger).probabilities([text]))


def test_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    tagger = learn_languages(docs.where(~held_out))
    right = F.avg((text_language(tagger, F.col("text"))["lang"] == F.col("lang")).cast("int"))
    assert docs.where(held_out & F.col("lang").isNotNull()).agg(right).first()[0] > 0.97
    # Made-up mixed text: a sentence of English-like words, then one of German-like ones.
    english, german = (docs.where(F.col("lang") == lang).where("length(text) between 100 and 200").first()["text"] for lang in ("en", "de"))
    mixed = spark.createDataFrame([(f"{english} {german}",)], "text string")
    spans = mixed.select(language_spans(tagger, F.col("text"))).first()[0]
    assert spans[0]["lang"] == "en" and spans[-1]["lang"] == "de"
    assert abs(next(s["start"] for s in spans if s["lang"] == "de") - len(english)) < 30


def test_odd_texts_and_labels(spark):
    rows = [("eins zwei drei", "de"), ("eins zwei drei", "de"), ("one two three", "en"), ("lost", None), (None, "fr"), ("12 ½", "de")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "text string, lang string, score double")
    tagger = learn_languages(docs)
    assert tagger.languages == ["de", "en"]
    texts = spark.createDataFrame([(None,), ("",), ("12 ½ _",), ("zwei " * 100_000,), ("数据" * 50_000,), ("ONE",)], "text string")
    got = [tuple(r[0]) for r in texts.select(text_language(tagger, F.col("text"))).collect()]
    assert got[:3] == [("und", 0.0)] * 3
    assert got[3][0] == "de" and got[4][0] in ("de", "en") and got[5][0] == "en" and all(0 < s <= 1 for _, s in got[3:])
    nothing = learn_languages(docs.where("false"))
    assert texts.select(text_language(nothing, F.col("text"))["lang"]).distinct().collect() == [("und",)]
    assert texts.select(F.size(language_spans(nothing, F.col("text")))).distinct().collect() == [(0,)]
    assert texts.where("false").select(text_language(tagger, F.col("text"))).collect() == []
