"""Ranked search against a plain computation of every score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from hirelens.llm import ranked_search
from hirelens.llm.ranked_search import WEIGHT_LIMIT, Best, search, weight_tiles

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_scores(docs, items, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [d for d in held if d[1]]
    documents, words = len(held), sum(t.total() for _, t in held)
    df = Counter(w for _, found in held for w in found)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, found in held:
            m = 75 + 25 * found.total() * documents // words
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * found[t] // (1000 * found[t] + 12 * m)) for t in terms(text) if t in found)
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, n + 1, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return out


def test_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 8000)
    rng = random.Random(3)
    words = [f"w{n}" for n in range(40)] + ["É", "é", "İx", "Café", "数据", "a_b", "x-9", " "]
    text = lambda n: " ".join(rng.choices(words, k=n)) + rng.choice([".", "\x7f", "\n", ""])
    docs = [(n, text(rng.randrange(1, 40))) for n in range(150)]
    docs += [(1000 + n, docs[7][1]) for n in range(30)] + [(2000, None), (2001, ""), (2002, "-- !"), (2003, "w1 " * 50_000)]
    items = [(n, text(rng.randrange(1, 30))) for n in range(40)] + [(90, docs[7][1]), (91, None), (92, "unseen"), (93, "w1 " * 3000)]
    rng.shuffle(docs)
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    got = search(table, spark.createDataFrame(items, "item_id long, text string"), k=7).collect()
    assert sorted(map(tuple, got)) == sorted(all_scores(docs, items, 7))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(docs.where("false"), items).collect() == []
    assert search(docs, items.where("false")).collect() == []


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "one two"), (5, "one two"), (6, "three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (1, "one"), (None, "three")], "item_id long, text string")
    got = [(r.item_id, r["rank"], r.doc_id) for r in search(docs, items).collect()]
    assert sorted(got, key=repr) == sorted([(1, 1, 5), (1, 2, 5), (1, 3, None), (None, 1, 6)], key=repr)


def test_no_product_reaches_the_limit():
    queries = [{0: 3 * WEIGHT_LIMIT + 5, 1: 7}, {1: WEIGHT_LIMIT, 2: 1}, {}]
    tiles = weight_tiles(queries)
    total = [{} for _ in queries]
    for tile in tiles:
        sums = [0] * tile.queries
        for row, column, weight in zip(tile.row.tolist(), tile.column.tolist(), tile.weight.tolist()):
            sums[row] += weight
            word = int(tile.words[column])
            total[tile.first + row][word] = total[tile.first + row].get(word, 0) + weight
        assert max(sums) * 999_999 < 2**53
    assert total == queries


def test_ties_at_the_cut_go_to_the_least_id():
    import numpy as np
    best = Best(1, 2)
    for ids in ([9, 8, 7], [3, 4], [1]):
        best.offer(0, np.full((1, len(ids)), 5), np.array(ids))
    assert best.found[0][1].tolist() == [1, 3]
