"""Finding short test items inside long documents by MinHash containment.

Ordinary MinHash compares sets of like size; a test item is a tiny part of
a document.  So only the items are sketched: an item's sketch holds its
smallest shingle hashes, and items are partitioned by size so that each
partition's sketch length guarantees a hit.  With at most ``(1 - t) * n`` of
an item's ``n`` shingles missing from a document, one more than that many
sketch hashes cannot all be missing: no item that is contained to the share
``t`` escapes.  Every document shingle is looked up in the sketches.  The few
documents with a hit are written with their shingles, paired with the items
they may hold, and verified by exact containment.

Shingles are runs of five words; words are lower-cased runs of letters and
digits.  An item of fewer words is one shingle, searched for as a whole; leave
such items out if they are too common to tell anything.  Defined results: null
texts and texts without words hold no item and are no item; repeated rows give one pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.text import let, window_hashes
from hirelens.sources.sinks import materialize
from hirelens.sources.workspace import new_folder

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Sketch hashes that one pass over the documents looks up, about; more items mean more passes.
BLOCK_HASHES = 50_000


def plain_words(text: Column) -> Column:
    """The lower-cased runs of letters and digits of a text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def item_shingles(items: DataFrame) -> DataFrame:
    """(item_id, width, item, item_key): the shingles of every item with words, and how many words each has."""
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    by_width = F.coalesce(*[F.when(width == k, F.array_distinct(window_hashes(F.col("words"), k))) for k in range(1, SHINGLE_WORDS + 1)])
    return (items.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
            .select("item_id", width.alias("width"), by_width.alias("item")).withColumn("item_key", F.xxhash64("item")))


def item_sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """(item_key, hash): the hashes of every item's sketch.

    The size partition of ``n`` shingles ends at the next power of two,
    which sets the sketch length of all its items.
    """
    size_class = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("item"))))
    length = F.least(F.size("item"), F.floor(size_class * (1 - min_containment) + 1e-9).cast("int") + 1)
    return items.select("item_key", F.explode(F.slice(F.array_sort("item"), F.lit(1), length)).alias("hash")).distinct()


def contained_items(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, text_hash, item_id, containment) for every item that a document holds to the given share.

    ``docs`` needs doc_id and text, ``items`` item_id and text.
    ``text_hash`` is the xxhash64 of the text, to tell documents apart
    where ids repeat or are null.
    """
    spark = docs.sparkSession
    items = materialize(spark, item_shingles(items), new_folder(spark, "item-shingles"))
    sketches = materialize(spark, item_sketches(items, min_containment), new_folder(spark, "item-sketches"))
    widths = sorted({SHINGLE_WORDS} | {r[0] for r in items.select("width").distinct().collect()})
    blocks = 1 + sketches.count() // BLOCK_HASHES
    shingles = let(plain_words(F.col("text")), lambda w: F.concat(*[window_hashes(w, k) for k in widths]))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), shingles.alias("shingles"))
    found = None
    for k in range(blocks):
        block = sketches.where(F.pmod("hash", F.lit(blocks)) == k)
        hashes = [r[0] for r in block.select("hash").distinct().collect()]
        hits = F.array_distinct(F.filter("shingles", lambda h: h.isin(hashes)))
        probes = materialize(spark, rows.withColumn("hits", hits).where(F.size("hits") > 0), new_folder(spark, "item-probes"))
        # Pairs are found without the shingles, which a document with many hits would repeat.
        pairs = probes.select("text_hash", F.explode("hits").alias("hash")).join(block, "hash").select("text_hash", "item_key").distinct()
        share = let(F.size(F.array_intersect("item", "shingles")), lambda n: n / F.size("item"))
        verified = (probes.join(pairs, "text_hash").join(items, "item_key")
                    .select("doc_id", "text_hash", "item_id", share.alias("containment"))
                    .where(F.col("containment") >= min_containment))
        found = verified if found is None else found.union(verified)
    return found.groupBy("doc_id", "text_hash", "item_id").agg(F.max("containment").alias("containment"))


def clean_documents(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents without any found item, all their columns unchanged."""
    keys = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(keys["_id"]) & (F.xxhash64(docs["text"]) == keys["_hash"])
    return docs.join(keys, same, "left_anti")
