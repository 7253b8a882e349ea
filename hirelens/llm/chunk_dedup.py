"""Passages that repeat across documents, found by content-defined chunking.

A gear rolling hash over a text's UTF-8 bytes ends a chunk wherever its top
bits are zero.  Cuts depend only on the 32 bytes before them, so the same
passage is cut the same way wherever it stands, and an insertion shifts
nothing beyond its own chunk.  A chunk is a repeat when its digest occurs in at
least two documents; neighbouring repeats join into spans, and only spans of
``MIN_BYTES`` and more count, so stock phrases stay.

The document with the smallest id keeps a passage.  Defined results: null and
empty texts have no chunks; rows that share an id are one document; repeats
within one document are left alone; an empty table gives no spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.sources.sinks import materialize
from hirelens.sources.workspace import new_folder

CUT_BITS = 4
MIN_CHUNK, MAX_CHUNK = 16, 256
MIN_BYTES = 128
GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """``h[i] = (h[i-1] << 1) + GEAR[data[i]]`` modulo 2**32 for every byte, by doubling the window five times."""
    h = GEAR[data]
    for k in (1, 2, 4, 8, 16):
        earlier = h[:-k] << np.uint32(k)
        h = h.copy()
        h[k:] += earlier
    return h


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of a text end; never inside a character."""
    size = len(data)
    starts_character = np.ones(size, bool)
    starts_character[:-1] = (data[1:] & 0xC0) != 0x80
    cuts = np.flatnonzero((gear_hashes(data) >> np.uint32(32 - CUT_BITS) == 0) & starts_character) + 1
    ends, last = [], 0
    for cut in [*cuts.tolist(), size]:
        while cut - last > MAX_CHUNK:
            last += MAX_CHUNK
            while not starts_character[last - 1]:
                last -= 1
            ends.append(last)
        if cut - last >= MIN_CHUNK or cut == size > last:
            ends.append(cut)
            last = cut
    return ends


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), 256):
            ids, numbers, starts, sizes, digests = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"][begin:begin + 256].to_pylist(), batch["text"][begin:begin + 256]):
                data = text.as_buffer()
                if data is None or not data.size:
                    continue
                raw = memoryview(data)
                ends = chunk_ends(np.frombuffer(data, np.uint8))
                begins = [0, *ends[:-1]]
                ids += [doc_id] * len(ends)
                numbers += range(len(ends))
                starts += begins
                sizes += [e - b for b, e in zip(begins, ends)]
                digests += [xxhash.xxh3_64_intdigest(raw[b:e]) for b, e in zip(begins, ends)]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int32()),
                                   pa.array(sizes, pa.int32()), pa.array(np.array(digests, np.uint64).view(np.int64))],
                                  ["doc_id", "number", "start", "bytes", "digest"])


def chunk_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, number, start, bytes, digest) of every chunk of every text; offsets are in UTF-8 bytes."""
    return docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "text").mapInArrow(
        _chunk_batches, "doc_id bigint, number int, start int, bytes int, digest bigint")


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(doc_id, start, bytes, kept) of every passage that other documents hold too.

    ``kept`` marks what is first seen in this document.  A passage that is so in
    part gives one span for every part, and its whole length counts towards
    ``min_bytes``; what is not kept can thus go without losing any text.
    A document without an id goes by its text's hash.
    """
    chunks = materialize(docs.sparkSession, chunk_documents(docs), new_folder(docs.sparkSession, "text-chunks"))
    repeats = (chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
               .where("first < last").select("digest", "first"))
    run = F.expr("number - dense_rank() over (partition by doc_id order by number)")
    found = (chunks.join(repeats, "digest").select("doc_id", "number", "start", "bytes", "first").distinct()
             .withColumns({"run": run, "kept": F.col("first") == F.col("doc_id")}))
    part = F.expr("number - dense_rank() over (partition by doc_id, kept order by number)")
    return (found.withColumn("part", part).groupBy("doc_id", "run", "kept", "part")
            .agg(F.min("start").alias("start"), F.sum("bytes").alias("bytes"))
            .withColumn("whole", F.expr("sum(bytes) over (partition by doc_id, run)"))
            .where(F.col("whole") >= min_bytes).select("doc_id", "start", "bytes", "kept"))
