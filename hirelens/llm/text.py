"""Column expressions on whole texts shared by the corpus operators: words, shingles, labels' folds.

A word is a run of characters other than the six ASCII white-space
characters.  The column expressions call no Python on the executors;
``pieces`` serves operators that work in Python anyway.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null, empty or blank text."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.split(trimmed, WHITE_SPACE_PATTERN)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words, as a long."""
    return F.size(words(text)).cast("long")


def window_hashes(tokens: Column, width: int) -> Column:
    """One 64-bit hash for every run of ``width`` neighbouring tokens; empty if there are fewer."""
    return let(tokens, lambda w: F.when(
        F.size(w) >= width,
        F.transform(F.sequence(F.lit(0), F.size(w) - width),
                    lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])),
    ).otherwise(F.array().cast("array<bigint>")))


def shingles(tokens: Column, width: int) -> Column:
    """The set of hashed ``width``-word shingles; a shorter text is one shingle, an empty one has none."""
    return let(tokens, lambda w: F.when(F.size(w) >= width, F.array_distinct(window_hashes(w, width)))
               .when(F.size(w) > 0, F.array(F.xxhash64(w)))
               .otherwise(F.array().cast("array<bigint>")))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def pieces(text: str) -> list[str]:
    """The words of a text in order, with an empty string for every further white-space character."""
    for space in WHITE_SPACE[1:]:
        text = text.replace(space, " ")
    return text.split(" ")
