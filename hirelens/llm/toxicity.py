"""Toxicity scores from abusive terms found in context, misspellings included.

The terms come from labelled texts: whole words, and word beginnings that
stand for inflected forms.  Their trie is intersected with the Levenshtein
automata of all words one edit away, which gives one small deterministic
automaton; a batch's distinct words run through it together as a numpy
matrix.  A digit or symbol between letters counts as an edit too, so a term
disguised by one is found.  Each hit then weighs by its context window: less between quotation
marks or beside a word of reporting, more beside a direct address.  A
logistic model turns a text's weighted evidence into a score from 0 to 1.

Defined results: null, empty and blank texts have no hits and get the base
score; without toxic labels there are no terms and every text gets the same
low score; repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.llm.logistic import minimise_logistic_loss
from hirelens.llm.quality_ranker import labelled_sample
from hirelens.llm.text import let
from hirelens.sources.sinks import materialize
from hirelens.sources.workspace import new_folder

FLAG_SCORE = 0.3
_WORD = re.compile(r"[^\W\d_]+")
# Two runs of letters with one digit or symbol between them; the second run can begin the next such pair.
_BROKEN = re.compile(r"([^\W\d_]++)(?=((?:[\d_]|[^\w\s])[^\W\d_]+))")
_BROKEN_SQL = r"(?<!\p{L})(?=(\p{L}++[^\p{L}\s]\p{L}++))"
_STEM_LENGTHS = (5, 6, 7, 8, 9)
_MIN_FUZZY_LENGTH = 5
# A term in fewer labelled texts tells nothing.
_MIN_TEXTS = 4
# Texts whose words are held at a time.
_SLICE_TEXTS = 200
# Words beside a term that report it, and words that turn it on somebody.
REPORTING = frozenset("said says called quoted wrote word term phrase insult quote".split())
ADDRESSING = frozenset("you your youre u ur yourself".split())
_OPENING, _CLOSING = "\"'“”«»„‘`", "\"'“”«»’`"


class TermAutomaton:
    """Accepts lexicon terms, words one edit from the longer ones, and any word that begins with a stem.

    ``terms`` are words; one that ends in ``*`` is a stem.  Character
    classes, transitions and results are plain arrays, so that many words
    advance by one character in one indexing operation.
    """

    def __init__(self, terms: list[str]):
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        stems: dict[int, int] = {}
        fuzzy = {0}
        for number, term in enumerate(terms):
            node = 0
            path = [0]
            for c in term.rstrip("*"):
                if c not in children[node]:
                    children.append({})
                    children[node][c] = len(children) - 1
                node = children[node][c]
                path.append(node)
            (stems if term.endswith("*") else ends)[node] = number
            if not term.endswith("*") and len(term) >= _MIN_FUZZY_LENGTH:
                fuzzy.update(path)
        self.width = max([len(t) for t in terms], default=0) + 2
        alphabet = sorted({c for t in terms for c in t.rstrip("*")})
        self.classes = np.ones(0x110000, np.int16)
        self.classes[0] = 0
        for k, c in enumerate(alphabet):
            self.classes[ord(c)] = k + 2

        def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            skipped = {(child, 1) for node, errors in states if not errors
                       for child in children[node].values() if child in fuzzy}
            return frozenset(states | skipped)

        def step(states: frozenset[tuple[int, int]], c: str | None) -> frozenset[tuple[int, int]]:
            out = set()
            for node, errors in states:
                if c in children[node]:
                    out.add((children[node][c], errors))
                if not errors and node in fuzzy:
                    out.add((node, 1))
                    out.update((child, 1) for child in children[node].values() if child in fuzzy)
            return closed(out)

        start = closed({(0, 0)})
        numbers: dict[object, int] = {start: 0}
        queue: list[object] = [start]
        table: list[list[int]] = []
        results: list[tuple[int, int]] = []
        for states in queue:
            if isinstance(states, int):  # a stem was read: the rest of the word does not matter
                table.append([numbers[states]] * (len(alphabet) + 2))
                results.append((states, 0))
                continue
            row = [numbers[states]]
            for c in [None, *alphabet]:
                after: object = step(states, c)
                stem = [stems[node] for node, errors in after if not errors and node in stems]
                after = stem[0] if stem else after
                if after not in numbers:
                    numbers[after] = len(queue)
                    queue.append(after)
                row.append(numbers[after])
            table.append(row)
            found = sorted((errors, ends[node]) for node, errors in states
                           if node in ends and (not errors or node in fuzzy and len(terms[ends[node]]) >= _MIN_FUZZY_LENGTH))
            results.append((found[0][1], found[0][0]) if found else (-1, 0))
        self.table = np.array(table, np.int32)
        self.term, self.errors = np.array(results, np.int32).T

    def match(self, distinct_words: list[str]) -> dict[str, tuple[int, int]]:
        """The words that match: word -> (term number, edits)."""
        if not distinct_words:
            return {}
        codes = np.array(distinct_words, f"U{self.width}").view(np.uint32).reshape(len(distinct_words), -1)
        state = np.zeros(len(codes), np.int32)
        for column in self.classes[codes].T:
            state = self.table[state, column]
        return {distinct_words[k]: (int(self.term[state[k]]), int(self.errors[state[k]]))
                for k in np.flatnonzero(self.term[state] >= 0)}


def context_weight(text: str, start: int, end: int, window: int = 60) -> float:
    """How much a term at ``text[start:end]`` counts: 0.25 if quoted or reported, 1.5 if aimed at somebody, else 1."""
    before, after = text[max(0, start - window):start], text[end:end + window]
    quoted = before[-1:] in _OPENING and after[:1] in _CLOSING if before and after else False
    near = {*_WORD.findall(before)[-5:], *_WORD.findall(after)[:5]}
    if quoted or near & REPORTING:
        return 0.25
    return 1.5 if near & ADDRESSING else 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their evidence (log odds), words known to be harmless, and the weights of the score."""

    terms: list[str]
    evidence: np.ndarray
    harmless: frozenset[str]
    weights: np.ndarray

    def measure(self, texts: pd.Series) -> np.ndarray:
        """Per text: 1, summed evidence of its distinct terms, weighted hits, and hits per word (the last two damped)."""
        automaton = TermAutomaton(self.terms)
        parts = [self._measure_some(automaton, texts.iloc[k:k + _SLICE_TEXTS]) for k in range(0, len(texts), _SLICE_TEXTS)]
        return np.concatenate(parts or [np.zeros((0, 4))])

    def _measure_some(self, automaton: TermAutomaton, texts: pd.Series) -> np.ndarray:
        out = np.zeros((len(texts), 4))
        out[:, 0] = 1
        lowered = [t.lower() if isinstance(t, str) else "" for t in texts]
        found = [_WORD.findall(t) for t in lowered]
        known = [set(w) for w in found]
        matches = automaton.match(list(set().union(*known) - self.harmless)) if self.terms else {}
        if self.terms:
            broken = [{a + b for a, b in _BROKEN.findall(t)} for t in lowered]
            # A pair without an edit only begins with a stem, which its first run shows by itself.
            matches |= {w: m for w, m in automaton.match(list(set().union(*broken) - self.harmless)).items() if m[1]}
            known = [w | b for w, b in zip(known, broken)]
        for k, text in enumerate(lowered):
            hits = known[k] & matches.keys()
            if not hits:
                continue
            strength: dict[int, float] = {}
            mass = 0.0
            for m in re.finditer(r"(?<![^\W\d_])(?:" + "|".join(map(re.escape, sorted(hits))) + r")(?![^\W\d_])", text):
                term, errors = matches[m[0]]
                weight = context_weight(text, *m.span()) / (1 + errors)
                strength[term] = max(strength.get(term, 0.0), weight)
                mass += weight
            out[k, 1] = np.log1p(sum(weight * self.evidence[term] for term, weight in strength.items()))
            out[k, 2] = np.log1p(mass)
            out[k, 3] = (mass / len(found[k])) ** 0.5
        return out

    def score(self, text: Column) -> Column:
        """Toxicity score from 0 to 1 of a text column, computed in Arrow batches."""
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-np.clip(self.measure(texts) @ self.weights, -30, 30))))
        return F.pandas_udf(scored, T.DoubleType())(text)


def _with_stems(word: Column) -> Column:
    """A word and its beginnings, marked with a star."""
    return F.array(word, *[F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in _STEM_LENGTHS])


def term_counts(sample: DataFrame) -> DataFrame:
    """(term, toxic, clean): labelled texts of either kind that hold each word or beginning of a word."""
    tokens = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    toxic = F.col("label").cast("long")
    return (sample.where("text is not null")
            .select("label", F.explode(F.array_distinct(F.flatten(F.transform(tokens, _with_stems)))).alias("term"))
            .where("length(term) > 1").groupBy("term")
            .agg(F.sum(toxic).alias("toxic"), F.sum(1 - toxic).alias("clean")))


def term_contexts(sample: DataFrame) -> DataFrame:
    """(term, contexts): about how many different neighbours each word or beginning of a word has in toxic texts.

    The side with more of them counts, as some terms always follow the same word.
    """
    places = let(F.split(F.lower("text"), r"[^\p{L}]+"), lambda words: F.transform(words, lambda word, n: F.struct(
        word.alias("word"), F.get(words, n - 1).alias("before"), F.get(words, n + 1).alias("after"))))
    return (sample.where("label = 1 and text is not null").select(F.explode(F.array_distinct(places)).alias("place"))
            .select("place.*", F.explode(_with_stems(F.col("place.word"))).alias("term")).where("term is not null").groupBy("term")
            .agg(F.greatest(F.approx_count_distinct("before"), F.approx_count_distinct("after"), F.lit(1)).alias("contexts")))


def telling_terms(sample: DataFrame, counts: DataFrame, toxic: int, clean: int, min_odds: float, chance: float) -> DataFrame:
    """(term, toxic, clean, odds) of the terms that toxic texts hold more often than chance allows.

    Near copies of a toxic text share all its words, so a term counts no more
    often than it has contexts.  A binomial tail bound holds for all terms
    together: of a corpus without toxic terms, at most ``chance`` terms are to be expected.
    """
    share = toxic / (toxic + clean)
    odds = (F.col("toxic") + 0.25) / (F.col("clean") + 0.25) * F.lit(clean / toxic)
    # Rarer terms could not pass, so they are not tried, which keeps the bound low for the others.
    tried = counts.where(F.col("toxic") + F.col("clean") >= _MIN_TEXTS)
    able = tried.where(odds >= min_odds).withColumn("odds", odds)
    k = F.least("toxic", "contexts").cast("double")
    part = k / (k + F.col("clean"))
    excess = k * F.log(part / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - share))).otherwise(0.0)
    return (able.join(term_contexts(sample), "term")
            .where((part > share) & (excess >= math.log(max(1, tried.count()) / chance))).select("term", "toxic", "clean", "odds"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, min_odds: float = 60.0,
                   chance: float = 1.0) -> ToxicityModel:
    """Learn terms and weights from at most ``max_labelled`` labelled texts (``labels``: doc_id, toxic 0 or 1).

    A term needs smoothed odds of ``min_odds`` for toxic against clean texts,
    and more toxic texts than chance would give it (``telling_terms``).  Words of
    any length count; short ones match only as they are.  The driver gets terms and one short row a text.
    """
    spark = docs.sparkSession
    sample = materialize(spark, labelled_sample(docs, labels, "toxic", max_labelled).groupBy("doc_id", "label")
                         .agg(F.max("text").alias("text")), new_folder(spark, "toxicity-labels"))
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return ToxicityModel([], np.zeros(0), frozenset(), np.array([-3.0, 0, 0, 0]))
    different = sample.dropDuplicates(["text", "label"])
    counts = materialize(spark, term_counts(different), new_folder(spark, "toxicity-terms"))
    strong = (telling_terms(different, counts, totals[1], totals[0], min_odds, chance)
              .orderBy(F.desc("toxic"), F.length("term"), "term").collect())
    chosen: dict[str, float] = {}
    # A stem that is already chosen covers its longer stems, a word its own; words stay beside stems for their misspellings.
    for r in strong:
        word = r["term"].rstrip("*")
        covered = any(word[:n] + "*" in chosen for n in _STEM_LENGTHS if n <= len(word))
        if not (covered and r["term"].endswith("*")) and \
                not (r["term"].endswith("*") and any(t.startswith(word) for t in chosen)):
            chosen[r["term"]] = float(np.log(r["odds"]))
    terms = list(chosen)
    exact = TermAutomaton(terms)

    def near_misses(words: pd.Series) -> pd.Series:
        found = exact.match(words.tolist())
        return words.map(lambda w: found.get(w, (-1, 0))[1] > 0).astype(bool)

    broken = sample.where("label = 0").select(
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_BROKEN_SQL), F.lit(1))).alias("term")).distinct()
    harmless = (counts.where("clean > 0 and not endswith(term, '*')").select("term").union(broken)
                .where(F.pandas_udf(near_misses, T.BooleanType())("term")).select("term").collect()) if terms else []
    draft = ToxicityModel(terms, np.array(list(chosen.values())), frozenset(r[0] for r in harmless), np.zeros(4))

    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(draft.measure(texts).tolist())

    rows = sample.select("label", F.pandas_udf(measured, T.ArrayType(T.DoubleType()))("text").alias("x")).toPandas()
    signs = np.where(rows["label"] == 1, 1.0, -1.0)[:, None]
    weights = minimise_logistic_loss(np.array(rows["x"].tolist()) * signs, 1e-4)
    return ToxicityModel(draft.terms, draft.evidence, draft.harmless, weights)
