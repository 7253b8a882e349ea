"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests, the abusive ones included.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelens.llm import (
    chunk_dedup,
    decontamination,
    jaccard_join,
    jobs,
    mixing,
    quality_ranker,
    quality_rules,
    sharding,
    token_blocks,
    toxicity,
)

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce walnut willow yew".split()
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, hash string, size int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Near copies, exact copies, nulls, blanks, a repeated row, a repeated id and a long text."""
    base = prose(1, 120)
    edited = base.split()
    edited[50] = "changed"
    texts = [base, base, base.upper(), " ".join(edited), prose(2, 90), None, "", " \n\t", "one two", "one two", "word",
             prose(3, 6000), prose(4, 80) + "\n" + prose(5, 60), "intro " + prose(5, 60), "é" * 300, "a " * 400]
    out = [(k, t, None if k % 5 == 0 else "en", None if k % 4 == 3 else f"s{k % 3}") for k, t in enumerate(texts)]
    out += [out[0], (4, prose(6, 30), None, "s1"), (None, prose(7, 40), None, None), (None, None, None, None)]
    return [(*r, None, "x", "y", 1) for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def shingle_set(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(found[k:k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()


def test_similar_documents_match_all_pairs(docs, rows, empty):
    sets = [shingle_set(r[1], 4) for r in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None)
             for g in group}
    expected = sorted(((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows))), key=repr)
    found = jaccard_join.similar_documents(docs, 4, 85).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=repr) == expected
    assert jaccard_join.similar_documents(empty).count() == 0


def test_one_of_near_copies_stays(docs):
    kept = jaccard_join.without_near_copies(docs, 5, 80)
    assert kept.columns == docs.columns
    ids = [r[0] for r in kept.collect()]
    assert not {1, 2, 9} & set(ids) and {0, 4, 5, 6, 7, 8, 10, 11} <= set(ids)


def test_one_row_stays_of_copies_without_ids_and_of_repeated_rows(spark):
    one, two, three = prose(30, 100), prose(31, 100), prose(32, 100)
    rows = [(None, one), (None, one), (None, one + " end"), (7, two), (7, two), (7, three), (None, None), (None, None)]
    kept = jaccard_join.without_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), 5, 80).collect()
    assert sorted((r["text"] or "").removesuffix(" end") for r in kept) == sorted(["", "", one, two, three])


@pytest.mark.parametrize("bucket_shingles", [100, 1 << 21])
def test_near_copy_family_is_linked_like_brute_force(spark, monkeypatch, bucket_shingles):
    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", bucket_shingles)
    monkeypatch.setattr(jaccard_join, "PACKED_SHINGLES", bucket_shingles)
    base = prose(8, 150).split()
    rng = random.Random(9)
    texts = []
    for _ in range(60):
        own = list(base)
        for _ in range(rng.randrange(8)):
            own[rng.randrange(150)] = f"new{rng.randrange(10 ** 6)}"
        texts.append(" ".join(own))
    sets = [shingle_set(t, 4) for t in texts]
    group = list(range(60))
    for a, b in itertools.combinations(range(60), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 4, 85)
    assert dict(found.select("doc_id", "component_id").collect()) == dict(enumerate(group))


def test_mix_takes_its_targets(docs, empty):
    laid, pieces = mixing.mix_sources(docs, (3, 1, 2))
    taken = mixing.words_taken(laid, pieces).select("row.source", "size", "target", "taken").collect()
    assert len(taken) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in taken)
    for source in {r["source"] for r in taken}:
        own = [r for r in taken if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    mixed = mixing.mixed_documents(laid, pieces)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(r["taken"] for r in taken)
    assert mixing.words_taken(*mixing.mix_sources(empty, (1,))).count() == 0


def test_targets_are_the_weighted_shares_up_to_the_limit():
    rng = random.Random(2)
    for n in range(1, 30):
        sizes = {f"s{k:02}" if k else None: rng.choice([0, 1, 10, 1000, 10**6]) for k in range(n)}
        got = mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0)
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
        low, high = 0.0, 4.0 * sum(sizes.values()) + 1  # words for a weight of 1, found by halving
        for _ in range(200):
            middle = (low + high) / 2
            enough = sum(min(2 * sizes[s], middle * weight[s]) for s in sizes) >= 1.5 * sum(sizes.values())
            low, high = (low, middle) if enough else (middle, high)
        assert got == pytest.approx({s: min(2 * sizes[s], high * weight[s]) for s in sizes}, rel=1e-6, abs=1e-6)


def test_slots_draw_their_shards_evenly(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 500)
    slots = mixing.draw_slots(docs, [400 * 512, 1600 * 512], [400 * 512, 1600 * 512], 3).groupBy("number", "shard").count().toPandas()
    assert slots["shard"].nunique() == 5
    for number, expected in ((0, 80), (1, 320)):
        counts = slots[slots["number"] == number]["count"]
        assert counts.sum() == 5 * expected and ((counts - expected) ** 2 / expected).sum() < 20  # chi-squared, four degrees


def test_permutation_is_one_to_one(spark):
    for size in (1, 2, 7, 100):
        image = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit("seed"))).collect()
        assert sorted(r[0] for r in image) == list(range(size))


def test_shards_are_gapless_and_even(spark, docs, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int")).alias("text"))
    placed = sharding.shard_documents(many.union(many.select("doc_id", F.lit("same"))), 8).toPandas()
    sizes = placed.groupby("shard")["text"].apply(lambda t: t.str.len().sum() + len(t))
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard_documents(docs, 8).count() == docs.count()
    assert sharding.shard_documents(empty, 8).count() == 0


def test_copies_share_a_shard_however_many_parts_it_has(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_BYTES", 1 << 10)
    many = spark.range(8000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 2000).alias("text"))
    placed = sharding.shard_documents(many, 8).toPandas()
    assert placed.groupby("text")["shard"].nunique().max() == 1
    sizes = placed.groupby("shard")["text"].apply(lambda t: t.str.len().sum() + len(t))
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_repeated_passage_is_found_whatever_stands_before_it(spark, docs, empty):
    shared = prose(20, 70)
    texts = [prose(21, 50) + " " + shared, "x " + shared + " " + prose(22, 40), prose(23, 200), None, ""]
    found = chunk_dedup.repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"] for r in found} == {0, 1} and {r["doc_id"] for r in found if r["kept"]} == {0}
    for r in found:
        assert texts[r["doc_id"]].encode()[r["start"]:r["start"] + r["bytes"]].decode() in shared
    assert 15 not in {r["doc_id"] for r in chunk_dedup.repeated_spans(docs).collect()}
    assert chunk_dedup.repeated_spans(empty).count() == 0


def test_every_repeated_byte_is_kept_in_one_document(spark):
    passage, rest = prose(24, 60), prose(25, 60)
    texts = [passage, passage + " " + rest, passage + " " + rest]
    found = chunk_dedup.repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    kept = {r["doc_id"]: texts[r["doc_id"]][r["start"]:r["start"] + r["bytes"]] for r in found if r["kept"]}
    gone = {r["start"]: r["bytes"] for r in found if r["doc_id"] == 2}
    assert gone == {0: len(texts[2])} and not any(r["kept"] for r in found if r["doc_id"] == 2)
    assert kept[1].endswith(rest[100:]) and texts[1].endswith(kept[1])
    assert sum(r["bytes"] for r in found if r["doc_id"] == 1) == len(texts[1])
    assert len(kept[0]) + len(kept[1]) >= len(texts[1])


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 999).astype(np.uint32)
    packed = token_blocks.pack(ids, bits)
    assert len(packed) == -(-999 * bits // 8)
    assert (token_blocks.unpack(packed, bits, 0, 999) == ids).all()
    assert (token_blocks.unpack(packed, bits, 123, 457) == ids[123:457]).all()


def test_token_blocks_hold_the_tokenizer_output(spark, rows, docs, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_blocks.write_token_blocks(docs, file, 2, scratch + "/blocks")
    found = token_blocks.read_token_documents(spark, scratch + "/blocks").select(
        "start", "doc_id", "n_tokens", F.crc32("ids")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(file), 0
    for r, (doc_id, text) in zip(found, sorted(((r[0], r[1]) for r in rows),
                                               key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (start, doc_id, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(found) == len(rows)


def test_words_are_encoded_by_their_parts_as_the_tokenizer_does():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = token_blocks.WordEncoder(tokenizer)
    list(encoder.encode(["Heat heat. HEAT, (heat) heat's", "heat! été ÉTÉ."]))
    assert {"heat", "'s", "été"} <= set(encoder.parts.numbers) and len(encoder.parts.numbers) < 12
    # Random characters, made up for the test: every kind that the rules treat differently, and the added tokens.
    rng = random.Random(3)
    signs = [*map(chr, range(256)), *"strevmldSTREVMLD  \n\n", "İ", "Σ", "ς", "e\u0301", "東", "\u2003", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [None, "", " \n", *("".join(rng.choices(signs, k=rng.randrange(1, 40))) for _ in range(3000))]
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    # A tokenizer with other rules gets whole words.
    tokenizer.normalizer = None
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in token_blocks.WordEncoder(tokenizer).encode(texts)] == expected


def test_measures_match_brute_force(docs, rows):
    found = quality_rules.measure_documents(docs).select("n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    expected = []
    for text in (r[1] or "" for r in rows):
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        covered = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(5)} if len(w) < 1000 else set()
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        expected.append((len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)))
    assert sorted(map(tuple, found)) == sorted(expected)


def test_binomial_tail_is_exact():
    assert math.isclose(quality_rules.binomial_tail(2, 10, 0.3), sum(math.comb(10, k) * 0.3 ** k * 0.7 ** (10 - k) for k in range(3)))


def test_cutoffs_need_enough_labels(spark):
    texts = [(k, prose(k, 40) + (" ###$$$%%%" * 9 if k % 4 == 0 else "")) for k in range(1200)]
    measures = quality_rules.measure_documents(spark.createDataFrame(texts, "doc_id bigint, text string")).cache()
    labels = spark.range(1200).select(F.col("id").alias("doc_id"), (F.col("id") % 4 != 0).cast("int").alias("quality"))
    kept = quality_rules.judge_documents(measures, quality_rules.certified_cutoffs(measures, labels))
    assert {r["doc_id"] for r in kept.where("kept").collect()} == {k for k in range(1200) if k % 4}
    assert quality_rules.certified_cutoffs(measures, labels.limit(40)) == {}


def test_benchmark_item_inside_a_long_document(spark, docs, empty):
    item = prose(30, 40)
    changed = item.split()
    changed[-2] = "other"
    texts = [prose(31, 5000) + " " + item.upper() + ". " + prose(32, 500), " ".join(changed), prose(33, 300), None]
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (7, item)], "item_id bigint, text string")
    sample = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.contained_items(sample, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 7), (1, 7)}
    assert {r["doc_id"] for r in decontamination.clean_documents(sample, found).collect()} == {2, 3}
    assert decontamination.contained_items(docs, items).count() == decontamination.contained_items(empty, items).count() == 0


def test_very_long_and_very_short_items_are_found(spark, monkeypatch):
    rng = random.Random(3)
    long_item = " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(50_000))
    items = spark.createDataFrame([(1, long_item), (2, "Three small words"), (3, "ja!"), (4, "..."), (5, None)], "item_id int, text string")
    texts = ["before " + long_item + " after", "with three small, WORDS in it", "three small other words", "ja", "jar", None, ""]
    sample = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for block in (decontamination.BLOCK_HASHES, 5000):
        monkeypatch.setattr(decontamination, "BLOCK_HASHES", block)
        assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(sample, items).collect()} == {(0, 1), (1, 2), (3, 3)}


def test_items_match_a_search_through_all_pairs(spark, sf_small):
    def grams(text):
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        width = min(5, len(tokens))
        return width, {tuple(tokens[k:k + width]) for k in range(len(tokens) - width + 1)} if tokens else set()

    documents, benchmark = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "benchmark"))
    wanted = [(r.item_id, *grams(r.text)) for r in benchmark.collect()]
    assert all(width == 5 for _, width, _ in wanted)
    pairs = {(d.doc_id, i) for d in documents.collect() for held in [grams(d.text)[1]]
             for i, _, item in wanted if len(item & held) >= 0.8 * len(item)}
    found = decontamination.contained_items(documents, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == pairs != set()


def test_term_automaton_matches_edit_distance():
    found = toxicity.TermAutomaton(["grumble", "snark", "bah", "pester*"]).match(
        ["grumble", "grumbel", "grmble", "grumblee", "snurk", "snxxk", "bah", "bak", "pestering", "pest", ""])
    assert found == {"grumble": (0, 0), "grmble": (0, 1), "grumblee": (0, 1), "snurk": (1, 1), "bah": (2, 0), "pestering": (3, 0)}


def test_quoted_terms_weigh_less():
    assert toxicity.context_weight('he said "fool" to', 9, 13) < toxicity.context_weight("a fool ran", 2, 6) \
        < toxicity.context_weight("you fool", 4, 8)


def test_disguised_terms_raise_the_score(spark):
    # Labelled texts and insults made up for this test.
    texts = [(k, f"{prose(k, 20)} you shrell {prose(k + 100, 5)}" if k % 2 else f"{prose(k, 20)} shre'll do") for k in range(80)]
    corpus = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2) for k, _ in texts], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(corpus, labels)
    tried = ["a plain text", "a shr3ll text", "a sh*ell text", "so,shre_l text", "a shre'll text"]
    found = spark.createDataFrame(list(enumerate(tried)), "k int, text string").select("k", model.score(F.col("text"))).collect()
    score = [s for _, s in sorted(found)]
    assert min(score[1:4]) > score[0] == score[4]


def test_short_and_rare_terms_are_learned_but_not_words_of_near_copies(spark):
    # Labelled texts and insults made up for this test: "zog" in every toxic text, "vurkle" in few, "harmony" in copies of one.
    toxic = [f"{prose(k, 30)} zog {prose(k + 500, 5)}" + (f" vurkle {prose(k + 900, 3)}" if k % 10 == 0 else "") for k in range(100)]
    toxic += [f"{prose(7, 40)} harmony {prose(8, 40)} {k}" for k in range(30)]
    texts = list(enumerate(toxic + [prose(k + 2000, 40) for k in range(1200)]))
    labels = spark.createDataFrame([(k, int(k < 130)) for k, _ in texts], "doc_id bigint, toxic int")
    terms = toxicity.learn_toxicity(spark.createDataFrame(texts, "doc_id bigint, text string"), labels).terms
    assert {"zog", "vurkle"} <= set(terms) and not any(t.startswith("harmo") for t in terms)


def test_slices_do_not_change_scores(monkeypatch):
    model = toxicity.ToxicityModel(["blorp"], np.array([4.0]), frozenset(), np.array([-3.0, 1, 1, 1]))
    texts = pd.Series(["you blorp", None, "", "calm", "a bl0rp"] * 3)
    whole = model.measure(texts)
    monkeypatch.setattr(toxicity, "_SLICE_TEXTS", 2)
    assert (model.measure(texts) == whole).all() and len(model.measure(texts[:0])) == 0


@pytest.mark.parametrize("job, label, floor", [(jobs.document_quality, "quality", 0.95), (jobs.document_toxicity, "toxic", 0.9)])
def test_held_out_labels_are_predicted(spark, sf_mid, job, label, floor):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    held = job(spark, sf_mid).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= floor


def test_scores_without_labels_and_for_odd_texts(docs, empty, spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    ranker, model = quality_ranker.learn_ranker(docs, none), toxicity.learn_toxicity(docs, none)
    for scores in (ranker.score(F.col("text")), model.score(F.col("text"))):
        assert len({r[0] for r in docs.select(scores).collect()}) == 1


def test_groups_that_may_link_meet_without_a_broadcast(spark, capsys):
    rng = random.Random(8)
    rows = [(g, g % 7, n := rng.randrange(8, 14), n, sorted(rng.sample(range(30), n // 5 + 1))) for g in range(60)]
    placed = spark.createDataFrame(rows, "group bigint, component bigint, size int, usable int, prefix array<bigint>")
    found = jaccard_join.unconnected_groups(placed, 80)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out

    def can_link(a, b):
        first = min(set(a[4]) & set(b[4]), default=None)
        return first is not None and 180 * min(a[3] - a[4].index(first), b[3] - b[4].index(first)) >= 80 * (a[2] + b[2])
    expected = {(a[0], a[1], b[0], b[1]) for a in rows for b in rows if a[1] < b[1] and can_link(a, b)}
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_packed_slices_leave_no_arrays_in_memory():
    rng = np.random.default_rng(4)
    shingles = pa.array(rng.integers(-2**62, 2**62, 200_000))
    batch = pa.record_batch([pa.array(np.arange(200)), pa.ListArray.from_arrays(pa.array(np.arange(0, 200_001, 1000, dtype=np.int32)), shingles)],
                            ["entry", "shingles"])
    tracemalloc.start()
    try:
        slices = jaccard_join._packed_shingles(2)(iter([batch]))
        found = next(slices)
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert len(found) and held < shingles.nbytes / 2
