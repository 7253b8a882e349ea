"""The language of every word of a text, and of the text, by a linear-chain conditional random field.

A word is known by its affixes, its letter n-grams and the languages whose
lexicon has it; learned transitions say how likely the next word is in another
language.  Forward and backward passes give each word's probability for every
language, with its neighbours taken into account, so words that several
languages share follow the text around them.

Training needs texts in one language each.  Runs of words from different texts
are put in a row, which gives the chains their changes of language.  A bounded
sample of texts is fitted in numpy; all texts are then tagged whole, in slices.

Words are runs of letters.  Defined results: texts without a letter, null ones
included, are ``und`` with score 0, and so is every text where nothing could be learned;
ties go to the language that sorts first; repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Chains start again after so many words; what lies further away hardly counts.
CHAIN_WORDS = 64
# Letter grams have up to so many letters and hash to a table of 2**GRAM_BITS rows.
GRAM_LETTERS, GRAM_BITS = 4, 17
_SLICE_TEXTS = 256
_SLICE_WORDS = 1 << 17
_KNOWN_WORDS = 200_000
_WORD = re.compile(r"[^\W\d_]+")
_RUN_WORDS, _RUNS_OF_TEXT = 12, 8


def gram_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the gram table for the words, end to end, and where each word's begin.

    A word's ends are marked, so its first and last letters are grams of their
    own.  Every place of a word has one gram of each length; row 0 stands for
    those that would reach beyond the word.
    """
    codes = np.frombuffer(f"^{'$^'.join(words)}$".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))
    rows = np.zeros((len(codes), GRAM_LETTERS), np.int64)
    gram = np.zeros(len(codes), np.uint64)
    for k in range(GRAM_LETTERS):
        gram = gram[:len(codes) - k] * np.uint64(0x100000001B3) + codes[k:] + np.uint64(1)
        mixed = (gram ^ gram >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - GRAM_BITS)
        rows[:len(gram), k] = np.where(left[:len(gram)] > k, np.maximum(mixed, np.uint64(1)), np.uint64(0))
    return rows.ravel(), starts * GRAM_LETTERS


def posteriors(scores: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: (chain, place, language) probabilities, and expected transitions.

    ``scores`` are the words' own, by chain, place and language; places from
    ``lengths`` on are empty and their probabilities mean nothing.
    ``change[a, b]`` scores language b after a.
    """
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    change = np.exp(change - change.max())
    forward, backward = np.empty_like(own), np.ones_like(own)
    places = own.shape[1]
    for t in range(places):
        forward[:, t] = own[:, t] * (forward[:, t - 1] @ change if t else 1.0)
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    steps = np.zeros_like(change)
    for t in range(places - 2, -1, -1):
        after = own[:, t + 1] * backward[:, t + 1]
        more = (lengths > t + 1)[:, None]
        passed = after @ change.T
        total = (forward[:, t] * passed).sum(axis=1, keepdims=True)
        steps += (forward[:, t] / total * more).T @ after * change
        backward[:, t] = np.where(more, passed / passed.max(axis=1, keepdims=True), 1.0)
    found = forward * backward
    return found / found.sum(axis=2, keepdims=True), steps


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted model: languages, weights of hashed letter grams, of being in a language's lexicon, and of transitions.

    ``lexicon`` gives a word's languages by number.
    """

    languages: list[str]
    lexicon: dict[str, tuple[int, ...]]
    grams: np.ndarray
    known: np.ndarray
    change: np.ndarray

    def in_lexicons(self, words: list[str]) -> np.ndarray:
        """Word x language: 1 where the language's lexicon has the word."""
        found = np.zeros((len(words), len(self.languages)))
        for n, langs in enumerate(map(self.lexicon.get, words)):
            if langs:
                found[n, langs] = 1.0
        return found

    def word_scores(self, words: list[str]) -> np.ndarray:
        rows, starts = gram_rows(words)
        return np.add.reduceat(self.grams[rows], starts) + self.in_lexicons(words) @ self.known


class WordScores:
    """The scores of words met so far, so that a task works a repeated word out once."""

    def __init__(self, tagger: LanguageTagger):
        self.tagger = tagger
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.tagger.languages)))

    def numbers(self, words: list[str]) -> np.ndarray:
        """Rows of ``scores`` for the words."""
        found = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0).tolist()
        if missing:
            new = list(dict.fromkeys([words[n] for n in missing]))
            begin = len(self.known)
            while begin + len(new) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[begin:begin + len(new)] = self.tagger.word_scores(new)
            self.known.update(zip(new, range(begin, begin + len(new))))
            found[missing] = [self.known[words[n]] for n in missing]
        return found

    def probabilities(self, texts: list[list[str]]) -> np.ndarray:
        """(word, language) probabilities for the words of all texts, end to end."""
        if len(self.known) > _KNOWN_WORDS:
            self.clear()
        numbers = self.numbers([w for words in texts for w in words])
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        chains = -(-sizes // CHAIN_WORDS)
        place = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        chain = np.repeat(np.cumsum(chains) - chains, sizes) + place // CHAIN_WORDS
        place %= CHAIN_WORDS
        lengths = np.bincount(chain, minlength=int(chains.sum()))
        scores = np.zeros((len(lengths), int(lengths.max(initial=0)), len(self.tagger.languages)))
        scores[chain, place] = self.scores[numbers]
        return posteriors(scores, lengths, self.tagger.change)[0][chain, place] if len(numbers) else scores.reshape(0, scores.shape[2])


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, some hundred or one very long one at a time, lower-cased."""
    held, size = [], 0
    for text in texts:
        text = text.lower() if isinstance(text, str) else ""
        if held and (len(held) == _SLICE_TEXTS or size + len(text) > 6 * _SLICE_WORDS):
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _has_letter(words: list[str]) -> bool:
    """Runs of letters may consist of number signs such as a half, which are none."""
    return any(c.isalpha() for w in words for c in w)


def text_language(tagger: LanguageTagger, text: Column) -> Column:
    """A struct for each text: ``lang``, the language with the most words by probability, and ``score``, its share of them."""
    languages = np.array([*tagger.languages, UNKNOWN], object)

    def tagged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(tagger)
        for batch in batches:
            found: list[np.ndarray] = [np.zeros((0, 2))]
            for texts in _slices(batch.tolist()):
                words = [w if _has_letter(w) else [] for w in map(_WORD.findall, texts)]
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                best = np.tile([len(languages) - 1.0, 0.0], (len(words), 1))
                if sizes.any() and tagger.languages:
                    held = sizes > 0
                    sums = np.add.reduceat(scores.probabilities(words), (np.cumsum(sizes) - sizes)[held])
                    best[held, 0] = sums.argmax(axis=1)
                    best[held, 1] = np.minimum(1.0, sums.max(axis=1) / sizes[held])
                found.append(best)
            rows = np.concatenate(found)
            yield pd.DataFrame({"lang": languages[rows[:, 0].astype(int)], "score": rows[:, 1]})

    return F.pandas_udf(tagged, "lang string, score double")(text)


def language_spans(tagger: LanguageTagger, text: Column) -> Column:
    """Runs of words in one language: an array of (start, stop, lang) for each text, in characters."""
    def tagged(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = WordScores(tagger)
        for batch in batches:
            out = []
            for text in batch:
                found = [m for m in _WORD.finditer(text) if _has_letter([m[0]])] if isinstance(text, str) and tagger.languages else []
                best = scores.probabilities([[m[0].lower() for m in found]]).argmax(axis=1).tolist() if found else []
                spans: list[dict] = []
                for m, k in zip(found, best):
                    if spans and spans[-1]["lang"] == tagger.languages[k]:
                        spans[-1]["stop"] = m.end()
                    else:
                        spans.append({"start": m.start(), "stop": m.end(), "lang": tagger.languages[k]})
                out.append(spans)
            yield pd.Series(out)

    return F.pandas_udf(tagged, "array<struct<start int, stop int, lang string>>")(text)


def fit_tagger(runs: list[tuple[str, list[str]]], passes: int = 4, seed: int = 5, rate: float = 0.2,
               min_count: int = 3) -> LanguageTagger:
    """Fit on runs of words in one language each (language, words): AdaGrad on the chains' log-likelihood.

    A word is in a language's lexicon if ``min_count`` of its runs hold it.
    """
    runs = [r for r in runs if r[1]]
    languages = sorted({lang for lang, _ in runs})
    size = len(languages)
    number = {lang: k for k, lang in enumerate(languages)}
    lexicon: dict[str, tuple[int, ...]] = {}
    for (word, k), n in Counter((w, number[lang]) for lang, words in runs for w in set(words)).items():
        if n >= min_count:
            lexicon[word] = *lexicon.get(word, ()), k
    tagger = LanguageTagger(languages, lexicon, np.zeros((1 << GRAM_BITS, size), np.float32), np.zeros((size, size)),
                            np.zeros((size, size)))
    if not runs:
        return tagger

    rng = np.random.default_rng(seed)
    order = rng.permutation(len(runs)).tolist()
    vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for _, words in runs for w in words))}
    words = np.array([vocabulary[w] for r in order for w in runs[r][1]])
    langs = np.array([number[runs[r][0]] for r in order for _ in runs[r][1]])
    chains = -(-len(words) // CHAIN_WORDS)
    words, langs = (np.resize(a, (chains, CHAIN_WORDS)) for a in (words, langs))
    grams, starts = gram_rows(list(vocabulary))
    ends = np.append(starts[1:], len(grams))
    held = tagger.in_lexicons(list(vocabulary))
    squares = [np.full(w.shape, 1e-8) for w in (tagger.grams, tagger.known, tagger.change)]

    def climb(weights: np.ndarray, squares: np.ndarray, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        squares[rows] += slope ** 2
        weights[rows] += rate * slope / np.sqrt(squares[rows])

    for _ in range(passes):
        for some in np.array_split(rng.permutation(chains), -(-chains // 16)):
            types, at = np.unique(words[some], return_inverse=True)
            at = at.reshape(len(some), CHAIN_WORDS)
            sizes = ends[types] - starts[types]
            begins = np.cumsum(sizes) - sizes
            rows = grams[np.arange(sizes.sum()) + np.repeat(starts[types] - begins, sizes)]
            scores = np.add.reduceat(tagger.grams[rows], begins) + held[types] @ tagger.known
            p, steps = posteriors(scores[at], np.full(len(some), CHAIN_WORDS), tagger.change)
            gold = langs[some]
            error = -p
            np.add.at(error, (*np.indices(gold.shape), gold), 1.0)
            error = np.stack([np.bincount(at.ravel(), error[:, :, k].ravel(), len(types)) for k in range(size)], 1) / len(some)
            used, where = np.unique(rows, return_inverse=True)
            each = np.repeat(error, sizes, axis=0)
            slope = np.stack([np.bincount(where, each[:, k], len(used)) for k in range(size)], 1)
            slope[used == 0] = 0
            climb(tagger.grams, squares[0], slope, used)
            climb(tagger.known, squares[1], held[types].T @ error)
            pairs = np.zeros((size, size))
            np.add.at(pairs, (gold[:, :-1].ravel(), gold[:, 1:].ravel()), 1.0)
            climb(tagger.change, squares[2], (pairs - steps) / len(some))
    return tagger


def sample_runs(docs: DataFrame, texts_per_language: int) -> list[tuple[str, list[str]]]:
    """Runs of words from about ``texts_per_language`` different texts of every language, spread over each whole text.

    Texts are chosen by their hashes, so reruns agree, and copies count once.
    One number for each language and the runs reach the driver.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("place"))
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not totals:
        return []
    shares = F.create_map(*[F.lit(v) for lang, n in totals.items() for v in (lang, min(1.0, texts_per_language / n))])
    chosen = known.where(F.pmod("place", F.lit(1 << 31)) < F.element_at(shares, F.col("lang")) * (1 << 31))

    def runs(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = _WORD.findall(text.lower())
            pieces = [words[k:k + _RUN_WORDS] for k in range(0, len(words), _RUN_WORDS)]
            step = max(1.0, len(pieces) / _RUNS_OF_TEXT)
            out.append([pieces[int(k * step)] for k in range(min(len(pieces), _RUNS_OF_TEXT))])
        return pd.Series(out)

    rows = (chosen.select("lang", "place", F.pandas_udf(runs, "array<array<string>>")("text").alias("runs"))
            .groupBy("lang", "place").agg(F.first("runs").alias("runs")).orderBy("lang", "place").collect())
    return [(r["lang"], run) for r in rows for run in r["runs"]]


def learn_languages(docs: DataFrame, texts_per_language: int = 500) -> LanguageTagger:
    """Fit a tagger on about ``texts_per_language`` texts for each language of ``docs`` (text, lang)."""
    return fit_tagger(sample_runs(docs, texts_per_language))
