"""Mixing the sources of a corpus to target weights.

A source's documents are laid end to end, in an order drawn from their ids, and
cut into blocks of a fixed number of words.  Every source gets a quota of
words; its slots in the mix take blocks by a pseudorandom permutation of the
block numbers, a new one for each pass over the source, and the last slot
takes only the words that are left.  Each slot draws its output shard, which
makes the number of a source's slots in a shard a multinomial count.  Blocks and
slots meet in a join on the block number.

Quotas follow weights by source but never exceed a multiple of the source's
size; what is cut off goes to the other sources by weight.  Only one row per
source reaches the driver.  Defined results: documents without a word are
never taken; documents without a source form a source of their own, the last
one; repeated rows are documents of their own; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrays import count_not_above, long_array
from hirelens.llm.text import WHITE_SPACE_PATTERN, word_count
from hirelens.sources.sinks import materialize
from hirelens.sources.workspace import new_folder

BLOCK_WORDS = 512
SHARD_SLOTS = 8192
# A source's documents are laid out in stretches of about this many, each sorted on its own.
STRETCH_DOCUMENTS = 50_000
_ROUNDS = 32


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float,
                   max_repeats: float) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words, split by the weights.

    Sources in code-point order, a null one last, take the weights in turn.
    No target exceeds ``max_repeats`` times its source's size.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    open_sources = set(order)
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total > max_repeats * sizes[s]}
        for s in full or open_sources:
            target[s] = float(max_repeats * sizes[s]) if full else left * weight[s] / total
        left -= sum(target[s] for s in full)
        open_sources = open_sources - full if full else set()
    return target


def lay_out(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """(row, source, size, start): every document with its first word's position in its source.

    ``row`` holds the document's id and its columns ``keep``.  Stretches are chosen by a
    hash, so a source with most of the documents is laid out by many tasks.
    """
    stretches = 1 + docs.count() // STRETCH_DOCUMENTS
    rows = docs.select(F.struct(*(keep if "doc_id" in keep else ["doc_id", *keep])).alias("row"), F.col("source"), word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", "text").alias("place"))
    rows = rows.withColumn("stretch", F.pmod("place", F.lit(stretches)))
    firsts = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("stretch").alias("t"),
        F.expr("sum(words) over (partition by source order by stretch) - words").alias("first"))
    within = F.expr("sum(size) over (partition by source, stretch order by place, row.doc_id "
                    "rows unbounded preceding) - size")
    return (rows.withColumn("within", within)
            .join(firsts, F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("t")))
            .select("row", "source", "size", (F.col("first") + F.col("within")).alias("start")))


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """Image of ``index`` under a pseudorandom permutation of 0 .. size-1 (a swap-or-not shuffle).

    Every round pairs each number with another and swaps the pair or not by
    a hash, so each round, and the whole, is one-to-one for any size.
    """
    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(seed, r), size) - x, size)
        return F.when(F.xxhash64(seed, r, F.greatest(x, other)) < 0, other).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index, swap)


def draw_slots(docs: DataFrame, sizes: list[int], quotas: list[int], seed: int) -> DataFrame:
    """(number, pass, block, take, shard): the slots of every source and the block each takes.

    ``number`` is the source's position in ``sizes``.  Slots come from a
    distributed range, so no source's slots are listed in one place.
    """
    # One run of slots for every pass over a source: (source, pass, words to take).
    runs = [(k, p, min(sizes[k], quota - p * sizes[k]))
            for k, quota in enumerate(quotas) if sizes[k] for p in range(-(-quota // sizes[k]))]
    ends, total = [], 0
    for _, _, quota in runs:
        total += -(-quota // BLOCK_WORDS)
        ends.append(total)
    run = count_not_above(ends, F.col("id")).cast("int")
    of = lambda values: F.get(long_array(values), F.col("run"))
    slots = (docs.sparkSession.range(total).withColumn("run", run)
             .withColumn("rank", F.col("id") - of([0, *ends[:-1]]))
             .withColumn("whole", of([sizes[k] // BLOCK_WORDS for k, _, _ in runs])))
    block = F.when(F.col("rank") < F.col("whole"),
                   permuted(F.col("rank"), F.col("whole"), F.concat_ws("/", F.lit(seed), "run")))
    return slots.select(
        of([k for k, _, _ in runs]).alias("number"), of([p for _, p, _ in runs]).alias("pass"),
        F.coalesce(block, F.col("rank")).alias("block"),
        F.least(F.lit(BLOCK_WORDS), of([q for _, _, q in runs]) - F.col("rank") * BLOCK_WORDS).alias("take"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 + total // SHARD_SLOTS)).alias("shard"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, max_repeats: float = 2.0,
                seed: int = 11, keep: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The laid-out documents and the pieces of them that the mix takes.

    ``keep`` names the columns that travel along (default: all).  Only
    ``mixed_documents`` needs the texts.

    Documents: row, number (of the source), size, start, source_size,
    target.  Pieces: number and start, which name a document with words,
    then pass, shard, block, first (word in the document, from 0) and taken.
    """
    laid = materialize(docs.sparkSession, lay_out(docs, docs.columns if keep is None else keep), new_folder(docs.sparkSession, "mix-layout"))
    by_source = {r[0]: r[1] for r in laid.groupBy("source").agg(F.sum("size")).collect()}
    targets = source_targets(by_source, weights, share, max_repeats)
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes, quotas = [by_source[s] for s in order], [round(targets[s]) for s in order]
    named = [s for s in order if s is not None]
    number = F.when(F.col("source").isNull(), len(named)).otherwise(count_not_above(named, F.col("source")) - 1)
    of = lambda values, kind: F.get(F.array(*[F.lit(v) for v in values]), "number").cast(kind)
    laid = laid.select("row", number.cast("int").alias("number"), "size", "start").withColumns(
        {"source_size": of(sizes, "bigint"), "target": of([targets[s] for s in order], "double")})

    blocks = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS))
    parts = laid.where("size > 0").select("number", "start", "size", F.explode(blocks).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * BLOCK_WORDS + F.col("take"))
    pieces = (parts.join(draw_slots(docs, sizes, quotas, seed), ["number", "block"])
              .select("number", "start", "pass", "shard", "block", (begin - F.col("start")).alias("first"),
                      (end - begin).alias("taken")).where("taken > 0"))
    return laid, pieces


def words_taken(laid: DataFrame, pieces: DataFrame) -> DataFrame:
    """The laid-out documents with ``taken``, the words that the mix takes of each, repeats counted, and the ``shards`` they go to."""
    taken = pieces.groupBy("number", "start").agg(F.sum("taken").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
    named = laid.withColumn("place", F.when(F.col("size") > 0, F.col("start"))).drop("start")
    same = (named["number"] == taken["number"]) & (named["place"] == taken["start"])
    return named.join(taken.select("number", "start", "taken", "shards"), same, "left").select(
        "row", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"))


def mixed_documents(laid: DataFrame, pieces: DataFrame) -> DataFrame:
    """The mix as documents: one row, with the document's columns, for each pass that takes words of it.

    A text taken whole is unchanged; of others the taken words follow each
    other in order, each with the white space before it.
    """
    spans = (pieces.groupBy("number", "start", "pass")
             .agg(F.sum("taken").alias("taken"), F.array_sort(F.collect_list(F.struct("first", "taken"))).alias("spans")))
    rows = laid.where("size > 0").join(spans, ["number", "start"])
    text = F.col("row.text")
    tokens = F.split(text, rf"(?<=[^\x20\x09-\x0D])(?={WHITE_SPACE_PATTERN})")
    cut = F.array_join(F.flatten(F.transform(F.array(tokens), lambda t: F.flatten(F.transform(
        "spans", lambda s: F.slice(t, s["first"].cast("int") + 1, s["taken"].cast("int")))))), "")
    mixed = F.when(F.col("taken") == F.col("size"), text).otherwise(cut)
    fields = laid.schema["row"].dataType.names
    return rows.select(*[(mixed if f == "text" else F.col("row")[f]).alias(f) for f in fields])
