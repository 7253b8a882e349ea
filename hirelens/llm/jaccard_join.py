"""Exact n-gram Jaccard join with grouped prefixes, down to connected documents.

Two texts link when their shingle sets overlap by at least ``percent`` of their
union.  The join is exact, and its work follows the texts that can link:

1. Texts equal but for case are one entry.  A shingle that only one entry has
   cannot match, and an entry with too many of those cannot link; most of a
   corpus ends here.  Hashes travel in packed arrays, one bucket of hash
   values at a time; what is frequent is recognised before the shuffle.
2. The rest is ordered by frequency, rarest first.  Linked sets share one of
   their first few shingles (the prefix).  Entries with the same size and the
   same prefix form a group, and groups pair up by shared prefix shingles and
   by the overlap that their sizes still allow.
3. Groups expand to members, whose links are verified: first those with one
   central entry for each prefix shingle, then those of all pairs of groups
   whose members are not yet connected.  So a large group of near copies costs
   its size, not its square, and no link between separate components is lost.

Defined results: texts without words have an empty set and link with nothing,
not even each other; texts shorter than a shingle are one shingle; rows
without an id take part, and a component is named by its least non-null id;
repeated rows appear once each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.components import connected_components
from hirelens.llm.text import lower_ascii, shingles, words
from hirelens.sources.sinks import materialize
from hirelens.sources.workspace import new_folder

# Shingles that one task compares at a time, about.
BUCKET_SHINGLES = 2 << 20
# Within its bucket, a shingle is known by so many bytes of its hash.  Buckets stay of one size as a
# corpus grows, so chance matches stay as rare as two in a million shingles.
HASH_BYTES = 5
# Shingles that a task packs at a time, about; some ten arrays of that length are in memory then.
PACKED_SHINGLES = 3 << 20
_ASKED, _SHARED, _SIZES = 0, 1, 2
_PACKED = "bucket int, kind int, entries binary, hashes binary"


def _entry(text: Column) -> Column:
    """Names a text, whatever the case of A-Z in it."""
    return F.xxhash64(lower_ascii(text))


def _low_bytes(hashes: np.ndarray) -> np.ndarray:
    """The ``HASH_BYTES`` low bytes of every hash, which its bucket completes."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]


def _whole_hashes(packed: pa.Buffer, bucket: int) -> np.ndarray:
    """The hashes of a bucket from their low bytes."""
    found = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(found, ((0, 0), (0, 8 - HASH_BYTES))).view("<i8").ravel() | np.int64(bucket << 8 * HASH_BYTES)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in order, with about ``PACKED_SHINGLES`` at a time."""
    for batch in batches:
        ends, begin = batch["shingles"].offsets.to_numpy(), 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + PACKED_SHINGLES, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def _packed_shingles(bits: int):
    """Packs the shingles of many entries by bucket: the top ``bits`` bits of the shortened hash.

    Rows are in order of their entries, whose repeats then compress well.
    """
    def packed(entries: np.ndarray, sets: pa.ListArray, turn: int) -> pa.RecordBatch:
        sizes = np.diff(sets.offsets.to_numpy())
        hashes = sets.flatten().to_numpy().view(np.uint64) >> np.uint64(64 - 8 * HASH_BYTES - bits)
        owner = np.repeat(entries, sizes)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        owner = owner[order]
        del sets, order
        same = hashes[1:] == hashes[:-1]
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(hashes) else same
        first = shared & ~np.concatenate([[False], same]) if len(hashes) else same
        by_owner = np.flatnonzero(shared)[np.argsort(owner[shared], kind="stable")]
        here = hash((turn, int(entries[0]) if len(entries) else 0)) % (1 << bits)
        rows = [(here, _SHARED, owner[by_owner].tobytes(), hashes[by_owner].tobytes()),
                (here, _SIZES, entries.tobytes(), sizes.astype(np.int64).tobytes())]
        # One trace of a shingle shared here tells the bucket that others share it too.
        owner[first] = -1
        asked = ~shared | first
        hashes, owner = hashes[asked], owner[asked]
        edges = np.searchsorted(hashes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(8 * HASH_BYTES)) if bits else []
        for k, (v, o) in enumerate(zip(np.split(hashes, edges), np.split(owner, edges))):
            if len(v):
                order = np.argsort(o, kind="stable")
                rows.append((k, _ASKED, o[order].tobytes(), _low_bytes(v[order]).tobytes()))
        return pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int32()),
                                pa.array([r[2] for r in rows], pa.binary()), pa.array([r[3] for r in rows], pa.binary())],
                               ["bucket", "kind", "entries", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for turn, batch in enumerate(_slices(batches), 1):
            entries = batch["entry"].to_numpy()
            new = [k for k, e in enumerate(entries.tolist()) if e not in seen and not seen.add(e)]
            # Nothing of a slice but its packed rows is in memory while the next one is packed.
            yield packed(entries[new], batch["shingles"].take(pa.array(new, pa.int64())), turn)
    return run


def _shared_of_bucket(table: pa.Table) -> pa.Table:
    """(entry, hash, size): shingles of the bucket that two entries have, and the sizes that pass through."""
    kinds = table["kind"].to_numpy()

    def joined(column: str, kind: int) -> np.ndarray:
        packed = [table[column][int(k)].as_buffer() for k in np.flatnonzero(kinds == kind)]
        if (column, kind) == ("hashes", _ASKED):
            parts = [_whole_hashes(p, table["bucket"][0].as_py()) for p in packed]
        else:
            parts = [np.frombuffer(p, np.int64) for p in packed]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    owner, hashes = joined("entries", _ASKED), joined("hashes", _ASKED)
    order = np.lexsort((owner, hashes))
    owner, hashes = owner[order], hashes[order]
    # The same entry can come from several tasks; the mark -1 stands for two entries or more.
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]) & (owner[1:] != -1)
    keep = np.concatenate([[True], ~again])[:len(hashes)]
    owner, hashes = owner[keep], hashes[keep]
    same = hashes[1:] == hashes[:-1]
    shared = (np.concatenate([[False], same]) | np.concatenate([same, [False]]))[:len(hashes)] & (owner != -1)
    found = [joined("entries", _SHARED), owner[shared]], [joined("hashes", _SHARED), hashes[shared]]
    entries, values = np.concatenate(found[0]), np.concatenate(found[1])
    sized, sizes = joined("entries", _SIZES), joined("hashes", _SIZES)
    return pa.table({"entry": np.concatenate([entries, sized]),
                     "hash": pa.array(np.concatenate([values, sizes])),
                     "is_size": np.repeat([False, True], [len(entries), len(sized)])})


def _least_overlap(n: Column, m: Column, percent: int) -> Column:
    """Fewest common shingles with which sets of n and m reach the percentage."""
    return F.ceil(percent * (n + m) / F.lit(100 + percent))


def shared_shingles(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Set sizes (entry, size) of all entries, and (entry, size, shared) of those that may link.

    ``shared`` holds the hashes that at least one other entry has.
    """
    spark = docs.sparkSession
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(64 - 8 * HASH_BYTES, int(letters // 6 // BUCKET_SHINGLES).bit_length())
    sets = docs.select(_entry(F.col("text")).alias("entry"),
                       shingles(words(lower_ascii(F.col("text"))), width).alias("shingles")).where("entry is not null")
    found = materialize(spark, sets.mapInArrow(_packed_shingles(bits), _PACKED).groupBy("bucket").applyInArrow(
        _shared_of_bucket, "entry bigint, hash bigint, is_size boolean"), new_folder(spark, "shared-shingles"))
    sizes = found.where("is_size").groupBy("entry").agg(F.max("hash").alias("size"))
    shared = found.where("not is_size").groupBy("entry").agg(F.collect_set("hash").alias("shared"))
    able = shared.join(sizes, "entry").where(100 * F.size("shared") >= percent * F.col("size"))
    return sizes, able


def grouped_entries(able: DataFrame, percent: int) -> DataFrame:
    """(entry, size, shared, usable, prefix, group): entries with their prefix, rarest shingles first.

    ``usable`` counts the shingles that another of these entries has.
    """
    rows = able.select("entry", "size", F.explode_outer("shared").alias("hash"))
    counts = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (rows.join(counts, "hash").groupBy("entry", "size")
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "hash"))), lambda x: x["hash"]).alias("shared")))
    usable = F.size("shared")
    length = F.col("size") - F.ceil(percent * F.col("size") / F.lit(100)) + 1 - (F.col("size") - usable)
    return (ordered.withColumns({"usable": usable, "length": length.cast("int")}).where("length > 0")
            .withColumn("prefix", F.slice("shared", F.lit(1), F.col("length"))).drop("length")
            .withColumn("group", F.xxhash64("size", "usable", "prefix")))


def verified_links(pairs: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of entries whose sets overlap by the percentage.

    Sets that repeat in many pairs look small when compressed, so the hints keep them from being broadcast.
    """
    left = entries.select(F.col("entry").alias("a"), F.col("size").alias("n"), F.col("shared").alias("x"))
    right = entries.select(F.col("entry").alias("b"), F.col("size").alias("m"), F.col("shared").alias("y"))
    both = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return (both.join(left.hint("merge"), "a").join(right.hint("merge"), "b")
            .where(F.size(F.array_intersect("x", "y")) >= _least_overlap(F.col("n"), F.col("m"), percent)).select("a", "b"))


def unconnected_groups(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups in different components whose members may link (group1, component1, group2, component2).

    ``placed`` has (group, component, size, usable, prefix) of every entry.  A prefix is spread over as many rows
    as it has shingles, so these rows are far larger than the table they come from: they hold no arrays, and the
    hint keeps Spark from sending them whole to every executor.
    """
    parts = placed.groupBy("group", "component").agg(*[F.first(c).alias(c) for c in ("size", "usable", "prefix")])
    keys = parts.select("group", "component", "size", "usable", F.posexplode_outer("prefix").alias("at", "hash"))
    one, two = (keys.select("hash", *[F.col(c).alias(f"{c}{k}") for c in keys.columns if c != "hash"]) for k in "12")
    # What follows a common shingle bounds the overlap if it is the first one; at later ones the bound is lower still.
    can_link = (F.least(F.col("usable1") - F.col("at1"), F.col("usable2") - F.col("at2"))
                >= _least_overlap(F.col("size1"), F.col("size2"), percent))
    return (one.join(two.hint("merge"), "hash").where(F.col("component1") < F.col("component2")).where(can_link)
            .select("group1", "component1", "group2", "component2").distinct())


def linked_entries(able: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all entries that link with another."""
    spark = able.sparkSession
    entries = materialize(spark, grouped_entries(able, percent), new_folder(spark, "prefix-groups"))
    groups = entries.groupBy("group").agg(*[F.first(c).alias(c) for c in ("size", "usable", "prefix")],
                                          F.min("entry").alias("leader"))
    keys = groups.select("group", "leader", (F.col("usable") - F.col("size")).alias("known"),
                         F.explode_outer("prefix").alias("hash"))
    centres = keys.groupBy("hash").agg(F.max_by("leader", F.struct("known", "leader")).alias("b"))
    to_centre = keys.join(centres, "hash").select("group", "b").distinct()
    links = materialize(spark, verified_links(
        entries.select("group", F.col("entry").alias("a")).join(to_centre, "group"), entries, percent),
        new_folder(spark, "centre-links"))
    joined = connected_components(links)
    placed = materialize(spark, entries.join(joined, entries["entry"] == joined["node"], "left").select(
        "group", "entry", "size", "usable", "prefix", F.coalesce("component", "entry").alias("component")),
        new_folder(spark, "group-members"))

    apart = unconnected_groups(placed, percent)
    one, two = (placed.select(F.col("group").alias(f"group{k}"), F.col("component").alias(f"component{k}"),
                              F.col("entry").alias(e)) for k, e in ("1a", "2b"))
    rest = apart.join(one, ["group1", "component1"]).join(two, ["group2", "component2"]).select("a", "b")
    return connected_components(links.union(verified_links(rest, entries, percent)))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_entry, n_shingles, component, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id that links lead to, the row's own
    included.  ``component`` tells components apart whatever their ids, and is
    null for texts without words.  ``text_entry`` is equal for texts that differ only in case.
    """
    sizes, able = shared_shingles(docs, width, percent)
    joined = linked_entries(able, percent)
    rows = docs.select("doc_id", _entry(F.col("text")).alias("text_entry"))
    known = (sizes.join(joined, sizes["entry"] == joined["node"], "left")
             .select("entry", "size", F.coalesce("component", "entry").alias("component")))
    placed = rows.join(known, rows["text_entry"] == known["entry"], "left").drop("entry")
    least = placed.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return (placed.withColumn("component", F.when(F.col("size") > 0, F.col("component")))
            .join(least, "component", "left")
            .select("doc_id", "text_entry", F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"), "component",
                    F.coalesce("least", "doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every component of linked texts, all columns unchanged.

    The row with the component's least id stays (of texts that share that id,
    the one with the least hash); null ids come last.  Of rows that repeat both
    its id and its text one stays.  Documents without words link with nothing
    and stay.
    """
    placed = similar_documents(docs, width, percent).where("n_shingles > 0")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_entry", "n")
    kept = (placed.groupBy("component", "doc_id", "text_entry").agg(F.count("*").alias("n"))
            .groupBy("component").agg(F.min(order).alias("kept"))
            .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_entry").alias("kept_entry"), "kept.n"))
    rows = docs.select(F.struct("*").alias("row"), _entry(F.col("text")).alias("entry"))
    blank = F.size(words(F.col("row.text"))) == 0

    def chosen(some: DataFrame) -> DataFrame:
        same = rows["row.doc_id"].eqNullSafe(some["kept_id"]) & (rows["entry"] == some["kept_entry"])
        return rows.where(~blank).join(some, same, "left_semi")

    repeated = (chosen(kept.where("n > 1")).groupBy(F.col("row.doc_id").alias("id"), "entry")
                .agg(F.min_by("row", "row.text").alias("row")))
    return (chosen(kept.where("n = 1")).select("row").union(repeated.select("row")).union(rows.where(blank).select("row"))
            .select("row.*"))
