"""Token ids of a corpus in bit-packed blocks.

Every id takes the fewest bits that hold the vocabulary.  A block is one Parquet
row: the packed ids of some whole documents, the documents' ids and ends, and
the block's position.  With a fixed width, numpy unpacks a block in one go, and
any id is found by its position alone; blocks lie in ``doc_id`` order, so a
reader of a few documents skips the other row groups.  Parquet makes the
files safe against lost executors and readable from any store.

Defined results: a null text counts as empty and holds the end id only;
documents without an id come first; rows that share an id follow each other in
text order; an empty table gives an empty folder of blocks.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import compress, count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelens.llm.arrays import count_not_above, long_array
from hirelens.llm.text import pieces

BLOCK_IDS = 1 << 16
# Documents are sorted in parts of about this many bytes of text.
PART_BYTES = 8 << 20
MAX_PARTS = 1 << 14
_CACHED_WORDS = 1_000_000
# Texts whose new words are encoded in one call.
_TEXTS = 1000
# Lower-case the text, then take contractions, runs of letters, single digits and runs of other characters.
_LOWER_CASE_RULES = [
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}]
# The same split for lines of lower-case words in ASCII and Western European letters, which NFC leaves alone.
_NOT_WESTERN = r"[^\x00-\x7FÀ-ÖØ-öø-ÿ]"
_PARTS = re.compile(r"[a-zß-öø-ÿ]++|[0-9]|'(?:[stmd]|re|ve|ll)|\n|[^a-zß-öø-ÿ0-9\n]++").findall
_BLOCKS = ("part int, first bigint, ids bigint, bits int, payload binary, "
           "doc_ids array<bigint>, ends array<int>")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids, ``bits`` bits each, least significant bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    flags = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(flags.astype(np.uint8), bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block as uint32; only their own bytes are read."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", stop - start, start * bits // 8).astype(np.uint32)
    begin = start * bits // 8
    flags = np.unpackbits(np.frombuffer(payload, np.uint8, -(-stop * bits // 8) - begin, begin), bitorder="little")
    flags = flags[start * bits - 8 * begin:][:(stop - start) * bits].reshape(-1, bits)
    return flags @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def take_runs(values: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted runs of ``values`` one after the other, and their ends; run ``k`` stops before ``ends[k]``."""
    lengths = np.diff(ends, prepend=0)[wanted]
    stops = np.cumsum(lengths)
    return values[np.repeat(ends[wanted] - stops, lengths) + np.arange(lengths.sum())], stops


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, each encoded by itself, and where each word's ids end."""
    coded = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    sizes = np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))
    return np.array(coded.ids, np.uint32), np.cumsum(sizes)


class KnownIds:
    """Remembers the ids of pieces of text; ``encode`` gives the ids of new pieces and where each one's end."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        # A piece that is looked up for the first time gets the next number.
        self.numbers = defaultdict(count().__next__)
        self.ids, self.ends = np.empty(0, np.uint32), np.empty(0, np.int64)

    def number(self, pieces_: list[str]) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, pieces_), np.int32)

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered pieces, and where each one's end."""
        if len(self.numbers) > len(self.ends):
            new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.ends)))[::-1]
            ids, ends = self.encode(new)
            self.ends = np.concatenate([self.ends, len(self.ids) + ends])
            self.ids = np.concatenate([self.ids, ids])
        return take_runs(self.ids, self.ends, numbers)


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words.

    For tokenizers that never join across white space, as those that drop
    it; a text's ids are then its words' ids in order.

    A tokenizer spends more time on normalizing and splitting a new word than
    on its ids.  Where its rules are ``_LOWER_CASE_RULES``, Western European
    words are therefore lower-cased and split here, and it encodes only parts
    that are new too.  All other words go through it whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.parts_tokenizer = tokenizer, None
        rules = json.loads(tokenizer.to_str())
        # Added tokens are found before all rules, so words that hold one stay whole.
        added = [re.escape(token["content"]) for token in rules["added_tokens"]]
        self.whole = re.compile("|".join([*added, _NOT_WESTERN])).search
        if ([rules["normalizer"], rules["pre_tokenizer"]] == _LOWER_CASE_RULES
                and not any(token["normalized"] for token in rules["added_tokens"])):
            self.parts_tokenizer = Tokenizer.from_str(json.dumps(
                rules | {"normalizer": None, "pre_tokenizer": rules["pre_tokenizer"]["pretokenizers"][1]}))
            suffix = rules["model"].get("end_of_word_suffix") or "\n"
            vocabulary = tokenizer.get_vocab()
            self.last = np.zeros(1 + max(vocabulary.values(), default=0), bool)
            self.last[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.words = KnownIds(self._encode_new if self.parts_tokenizer else partial(encode_words, self.tokenizer))
        self.parts = KnownIds(self._encode_parts)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        texts = iter(texts)
        while some := list(islice(texts, _TEXTS)):
            if len(self.words.numbers) > _CACHED_WORDS:
                self.forget()
            found = [self.words.number(pieces(text or "")) for text in some]
            ids, ends = self.words.look_up(np.concatenate(found))
            stops = ends[np.cumsum([len(f) for f in found]) - 1].tolist()
            yield from (ids[start:stop] for start, stop in pairwise([0, *stops]))

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``; cheaper where the vocabulary marks the last id of every part."""
        ids = np.array(self.parts_tokenizer.encode_batch_fast([parts], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.last[ids]) + 1
        return (ids, ends) if len(ends) == len(parts) else encode_words(self.parts_tokenizer, parts)

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``, with all words split into parts but those that ``whole`` finds."""
        whole = np.fromiter(map(bool, map(self.whole, words)), bool)
        # One word a line, so that all are split at once; the line ends are no parts.
        numbers = self.parts.number(_PARTS("".join(word + "\n" for word in compress(words, ~whole)).lower()))
        line_ends = numbers == self.parts.numbers["\n"]
        ids, ends = self.parts.look_up(numbers[~line_ends])
        ends = np.concatenate([[0], ends])[np.cumsum(~line_ends)[line_ends]]
        others, other_ends = encode_words(self.tokenizer, list(compress(words, whole)))
        place = np.where(whole, len(ends) + np.cumsum(whole), np.cumsum(~whole)) - 1
        return take_runs(np.concatenate([ids, others]), np.concatenate([ends, len(ids) + other_ends]), place)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The process's encoder, so that the tasks of a Python worker share the words they have met.

    Spark runs a task on every core, so the tokenizer's own threads are off.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(Tokenizer.from_str(definition))


def write_token_blocks(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode every text, append ``end_id``, and write the blocks to ``path`` in ``doc_id`` order.

    The tokenizer is read here and sent to the executors, which need no
    file.  It must drop white space or never join across it.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    bits = max(1, max(tokenizer.get_vocab_size() - 1, end_id).bit_length())
    definition = tokenizer.to_str()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        part, first, size, ids, doc_ids, ends = None, 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            return pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([first]), pa.array([size]), pa.array([bits], pa.int32()),
                 pa.array([pack(np.concatenate(ids), bits)], pa.binary()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int32()))],
                ["part", "first", "ids", "bits", "payload", "doc_ids", "ends"])

        for batch in batches:
            rows = zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(),
                       encoder.encode(t.as_py() for t in batch["text"]))
            for now, doc_id, coded in rows:
                if size >= BLOCK_IDS or doc_ids and now != part:
                    yield block()
                    first, size, ids, doc_ids, ends = first + size, 0, [], [], []
                if now != part:
                    part, first = now, 0
                ids += [coded, np.array([end_id], np.uint32)]
                size += len(coded) + 1
                doc_ids.append(doc_id)
                ends.append(size)
        if doc_ids:
            yield block()

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(MAX_PARTS, 1 + total // PART_BYTES)
    marks = [k / parts for k in range(1, parts)]
    edges = sorted(set(docs.agg(F.percentile_approx("doc_id", marks, 10 * parts)).first()[0] or [])) if marks else []
    (docs.select(F.coalesce(count_not_above(edges, F.col("doc_id")), F.lit(0)).cast("int").alias("part"), "doc_id", "text")
     .repartition(parts, "part").sortWithinPartitions("part", "doc_id", "text")
     .mapInArrow(blocks, _BLOCKS).write.parquet(path))


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from the blocks; ``ids`` are little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before.  Blocks are read
    independently; only one total per part reaches the driver.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = row["ends"]
                begins = [0, *ends[:-1]]
                ids = unpack(row["payload"], row["bits"], 0, row["ids"]).astype("<u4").tobytes()
                yield pa.record_batch(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array([row["first"] + b for b in begins], pa.int64()),
                     pa.array([e - b for b, e in zip(begins, ends)], pa.int64()),
                     pa.array([ids[4 * b:4 * e] for b, e in zip(begins, ends)], pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(path)
    totals = dict(blocks.groupBy("part").agg(F.sum("ids")).collect())
    before = np.cumsum([0, *[totals.get(k, 0) for k in range(max(totals, default=0))]]).tolist()
    found = blocks.mapInArrow(documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return found.select("doc_id", (F.col("start") + F.get(long_array(before), "part")).alias("start"), "n_tokens", "ids")
