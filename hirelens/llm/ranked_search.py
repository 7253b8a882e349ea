"""Ranked lexical search: the best documents for each of many queries, by blocked matrix products.

Documents are first reduced to counts of the words that some query asks for.
A document's impact for a word grows with its occurrences and falls with the
document's length; a query's weight for a word grows with the word's rarity.
Scores are the product of the two matrices.  It is computed in tiles: a group of
queries with the few words that they ask for, times some hundred documents.
All entries are whole numbers, and tiles are cut so that no sum can reach 2**53;
float64 products (BLAS) are thus exact, whatever the order of summation.  Every
task keeps the best documents of each query, ties by id, and one window over
these picks the winners.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
only A-Z are lower-cased.

Defined results: null texts and texts without a word match nothing and count
for no average; queries without a match have no rows; rows of ``queries`` that
share an id are one query, repeated ones counting once; repeated documents each
take a rank; documents without an id come last among equal scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.sources.sinks import materialize
from hirelens.sources.workspace import new_folder

# Bytes of query text that one pass over the documents serves, about.
BLOCK_BYTES = 4 << 20
TILE_QUERIES, TILE_WORDS, TILE_DOCUMENTS = 128, 2048, 512
# An impact stays below 1,000,000, so weights of one product may add up to this.
WEIGHT_LIMIT = 2**53 // 1_000_000
_NO_ID = np.iinfo(np.int64).max
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in order."""
    return text.translate(_PLAIN).split()


def impacts(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Impact of a word that occurs ``counts`` times in a document of relative length ``lengths`` (100: the mean)."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * lengths)


def word_weight(documents: int, holding: int) -> int:
    """Weight of a word that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass(frozen=True)
class Tile:
    """Weights of a group of queries (numbers ``first`` and up) for some words: (row, column, weight) of its entries."""

    first: int
    queries: int
    words: np.ndarray
    row: np.ndarray
    column: np.ndarray
    weight: np.ndarray

    def scores(self, place: np.ndarray, documents: int, word: np.ndarray, impact: np.ndarray, vocabulary: int) -> np.ndarray:
        """Queries x documents: exact scores over the tile's words, as int64."""
        local = np.full(vocabulary, -1, np.int32)
        local[self.words] = np.arange(len(self.words))
        at = local[word]
        held = at >= 0
        right = np.zeros((len(self.words), documents))
        right[at[held], place[held]] = impact[held]
        left = np.zeros((self.queries, len(self.words)))
        left[self.row, self.column] = self.weight
        return (left @ right).astype(np.int64)


def weight_tiles(queries: list[dict[int, int]]) -> list[Tile]:
    """Tiles for queries given as {word number: weight}.

    A weight that would lift a query's sum over ``WEIGHT_LIMIT`` is continued in the next tile.
    """
    tiles = []
    start = 0
    while start < len(queries):
        words: dict[int, list[tuple[int, int]]] = {}
        stop = start
        while stop < len(queries) and stop - start < TILE_QUERIES and (stop == start or len(words) < TILE_WORDS):
            for word, weight in queries[stop].items():
                words.setdefault(word, []).append((stop - start, weight))
            stop += 1
        left = list(words.items())[::-1]
        while left:
            sums, chosen, cells = [0] * (stop - start), [], []
            full = False
            while left and len(chosen) < TILE_WORDS and not full:
                word, column = left.pop()
                rest = []
                for row, weight in column:
                    part = min(weight, WEIGHT_LIMIT - sums[row])
                    sums[row] += part
                    cells.append((row, len(chosen), part))
                    if part < weight:
                        rest.append((row, weight - part))
                chosen.append(word)
                if rest:
                    left.append((word, rest))
                    full = True
            row, column, weight = np.array(cells, np.int64).T
            tiles.append(Tile(start, stop - start, np.array(chosen), row, column, weight))
        start = stop
    return tiles


class Best:
    """The ``k`` documents with the highest scores above 0 of every query; equal scores in order of ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(queries)]
        self.least = np.ones(queries, np.int64)

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        # A document that equals the last of the k may still win by its id.
        able = scores >= self.least[first:first + len(scores), None]
        for row in np.flatnonzero(able.any(axis=1)):
            old = self.found[first + row]
            score = np.concatenate([old[0], scores[row, able[row]]])
            doc = np.concatenate([old[1], ids[able[row]]])
            order = np.lexsort((doc, -score))[:self.k]
            self.found[first + row] = score[order], doc[order]
            if len(order) == self.k:
                self.least[first + row] = score[order[-1]]


def count_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, words, counts) of every document with a word: occurrences of the vocabulary's words by number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), TILE_DOCUMENTS):
                part = batch.slice(k, TILE_DOCUMENTS)
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    data = text.as_buffer()
                    found = terms(data.to_pybytes()) if data is not None else []
                    if found:
                        held = Counter(w for w in map(vocabulary.get, found) if w is not None)
                        rows.append((doc_id, len(found), list(held), list(held.values())))
                yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())))], ["doc_id", "n_terms", "words", "counts"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_terms bigint, words array<int>, counts array<bigint>")


def best_of_tasks(counted: DataFrame, tiles: list[Tile], queries: int, vocabulary: int, documents: int, words: int,
                  k: int) -> DataFrame:
    """(query, doc_id, score): every task's best documents for the numbered queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k)
        for batch in batches:
            for begin in range(0, len(batch), TILE_DOCUMENTS):
                part = batch.slice(begin, TILE_DOCUMENTS)
                ids = part["doc_id"].fill_null(_NO_ID).to_numpy()
                place = np.repeat(np.arange(len(part)), np.diff(part["words"].offsets.to_numpy()))
                lengths = np.array([75 + 25 * n * documents // words for n in part["n_terms"].to_pylist()], np.int64)
                word = part["words"].flatten().to_numpy()
                impact = impacts(part["counts"].flatten().to_numpy(), lengths[place])
                scores = None
                for tile, following in zip(tiles, [*tiles[1:], None]):
                    product = tile.scores(place, len(part), word, impact, vocabulary)
                    scores = product if scores is None else scores + product
                    if following is None or following.first != tile.first:
                        best.offer(tile.first, scores, ids)
                        scores = None
        sizes = [len(score) for score, _ in best.found]
        doc = np.concatenate([np.zeros(0, np.int64), *[d for _, d in best.found]])
        yield pa.record_batch([np.repeat(np.arange(queries), sizes), pa.array(doc, mask=doc == _NO_ID),
                               np.concatenate([np.zeros(0, np.int64), *[s for s, _ in best.found]])], ["query", "doc_id", "score"])
    return counted.mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def _search_block(docs: DataFrame, texts: dict[object, set[str]], k: int) -> DataFrame:
    """(query, doc_id, score) of candidates for the queries, numbered in the order of ``texts``."""
    spark = docs.sparkSession
    asked = [Counter(w for text in some for w in terms(text.encode())) for some in texts.values()]
    vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for query in asked for w in query))}
    counted = materialize(spark, count_words(docs, vocabulary), new_folder(spark, "query-word-counts"))
    documents, words = counted.agg(F.count("*"), F.sum("n_terms")).first()
    holding = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    weight = {w: word_weight(documents, holding.get(n, 0)) for w, n in vocabulary.items()}
    tiles = weight_tiles([{vocabulary[w]: n * weight[w] for w, n in query.items() if vocabulary[w] in holding} for query in asked])
    return best_of_tasks(counted, tiles, len(asked), len(vocabulary), documents, words or 1, k)


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for every query of ``queries`` (item_id, text).

    Queries are taken in blocks of about ``BLOCK_BYTES``, whose words reach the
    driver and every task; each block reads the documents once.
    """
    spark = docs.sparkSession
    queries = queries.where("text is not null").select("item_id", "text").distinct()
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(blocks):
        texts: dict[object, set[str]] = {}
        for item_id, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts.setdefault(item_id, set()).add(text)
        names = spark.createDataFrame([(n, item_id) for n, item_id in enumerate(texts)],
                                      f"query bigint, item_id {queries.schema['item_id'].dataType.simpleString()}")
        hits = _search_block(docs, texts, k).join(F.broadcast(names), "query").select("item_id", "doc_id", "score")
        found = hits if found is None else found.union(hits)
    rank = F.expr("row_number() over (partition by item_id order by score desc, doc_id asc nulls last)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
