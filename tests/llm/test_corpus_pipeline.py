"""The whole corpus preparation on small tables with nulls, copies and leaks; all texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "ral ton mer sik vel dar".split()]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def write_tables(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, scratch):
    good = {k: prose(k, 60) for k in range(60)}
    junk = {k: "$$ ## WIN!! | 1234 | " * 20 for k in range(100, 120)}
    item = prose(777, 25)
    texts = good | junk | {200: good[3], 201: good[3], 202: good[4] + " More.", 300: f"{prose(300, 40)} {item} {prose(301, 40)}", 400: None, 401: ""}
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", None) for k, t in texts.items()]
    rows += [rows[5], (None, prose(500, 50), None, None, None), (None, None, None, None, None)]
    labels = [(k, int(k in good), 0) for k in [*good, *junk]] + [(None, 1, 0), (1, None, None)]
    write_tables(spark, scratch, rows, labels, [(1, item), (2, None)])
    got = corpus_pipeline.run(spark, scratch)
    assert set(got.columns) == {"doc_id", "text", "lang", "source", "n_chars", "shard", "slot"}
    ids = {r.doc_id for r in got.collect()}
    assert not ids & {*junk, 200, 201, 202, 300} and len(ids & {*good}) > 40
    slots = got.groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert slots and all(r["max(slot)"] + 1 == r["count(1)"] for r in slots)


def test_empty_tables_give_an_empty_corpus(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
