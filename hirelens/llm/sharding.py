"""Splitting a corpus into shards of equal bytes by histogram sort.

Documents are ordered by a key of their text's hash, then their id's, which
shuffles the corpus for training and keeps equal texts side by side.  The
splitters between shards come from exact counts of the bytes below candidate
keys: each pass counts a histogram over the intervals where a splitter still
lies and narrows them, until every splitter is within the tolerance.  Only
then are the documents exchanged, once.

Equal texts stay in one shard unless the shards could not be of equal size
otherwise, so a text that makes up a third of a corpus is split like any other
rows.  Defined results: a null text counts as empty; every row has one byte
more than its text, so empty rows spread too; repeated rows each get a slot;
an empty table gives an empty result; an input column named ``shard`` or
``slot`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrays import count_not_above, long_array
from hirelens.sources.sinks import materialize
from hirelens.sources.workspace import new_folder

_KEY_BITS, _ID_BITS = 62, 20
_FIRST_BITS, _NEXT_BITS = 10, 6
# A shard is exchanged in parts of about this size, of which there are at most MAX_PARTS.
PART_BYTES = 64 << 20
MAX_PARTS = 1 << 14


def row_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_key(doc_id: Column, text: Column) -> Column:
    """62-bit sort key: the text's hash above 20 bits of the id's hash."""
    by_text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 22), _ID_BITS)
    return by_text.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("row")), 64 - _ID_BITS))


def find_splitters(rows: DataFrame, total: int, shards: int, per_shard: int, tolerance: float) -> list[int]:
    """Ascending keys that cut ``rows`` (key, bytes) into shards of near-equal bytes, and these into ``per_shard`` parts.

    A splitter is final once the bytes below it are within ``tolerance`` of its
    target, or when keys cannot be told apart further.  Between shards that is
    a share of a shard, and only within one a share of a part; so texts are not
    torn from their copies to make small parts even.
    """
    parts = shards * per_shard
    final: dict[int, int] = {}
    # Open splitters: number -> (first key of the interval it lies in, bytes below that key).
    where = {k: (0, 0) for k in range(1, parts)}
    width = _KEY_BITS
    while where:
        finer = max(0, width - (_FIRST_BITS if width == _KEY_BITS else _NEXT_BITS))
        intervals = sorted({low >> width for low, _ in where.values()})
        counts: dict[int, list[tuple[int, int]]] = {}
        for cell, size in (rows.where(F.shiftright("key", width).isin(intervals))
                           .groupBy(F.shiftright("key", finer)).agg(F.sum("bytes")).collect()):
            counts.setdefault(cell >> (width - finer), []).append((cell, size))
        for cells in counts.values():
            cells.sort()
        still = {}
        for k, (low, below) in where.items():
            target = total * k / parts
            for cell, size in counts[low >> width]:
                if below + size >= target:
                    break
                below += size
            before, after = target - below, below + size - target
            slack = tolerance * total / (parts if k % per_shard else shards)
            if min(before, after) <= slack or not finer:
                final[k] = (cell if before <= after else cell + 1) << finer
            else:
                still[k] = (cell << finer, below)
        where, width = still, finer
    # A border between shards may lie beyond the next small part, which is empty then.
    borders = [0, *[final[k] for k in range(per_shard, parts, per_shard)], 1 << _KEY_BITS]
    return [min(max(final[k], borders[k // per_shard]), borders[-(-k // per_shard)]) for k in range(1, parts)]


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.01) -> DataFrame:
    """``docs`` (with doc_id and text) plus ``shard`` and ``slot``: gapless from 0 in each shard, in key order."""
    spark = docs.sparkSession
    rows = materialize(spark, docs.select(shuffle_key(F.col("doc_id"), F.col("text")).alias("key"),
                                          row_bytes(F.col("text")).alias("bytes")), new_folder(spark, "shard-keys"))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    per_shard = min(max(1, MAX_PARTS // shards), 1 + total // (shards * PART_BYTES))
    splitters = find_splitters(rows, total, shards, per_shard, tolerance) if total else []
    counts = dict(rows.groupBy(count_not_above(splitters, F.col("key"))).count().collect())
    first = []
    for part in range(shards * per_shard):
        first.append(0 if part % per_shard == 0 else first[-1] + counts.get(part - 1, 0))
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = (docs.select(F.struct("*").alias("row"), shuffle_key(F.col("doc_id"), F.col("text")).alias("key"))
              .withColumn("part", count_not_above(splitters, F.col("key"))))
    return placed.select(
        *[F.col("row")[c].alias(c) for c in columns], F.floor(F.col("part") / per_shard).cast("int").alias("shard"),
        (F.get(long_array(first), F.col("part").cast("int")) - 1
         + F.expr("row_number() over (partition by part order by key, row.doc_id)")).alias("slot"))
