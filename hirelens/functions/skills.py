"""Skill-list tokenisation.

A posting's ``skills`` is one comma-separated string.  The service's rule
(kept here because rankings must match it) wraps the value in ``[`` and
``]``, splits at every comma and removes at most one leading ``[`` or
space and one trailing ``]`` from each piece.  It is not ``trim``: empty
tokens count, case is kept and other spaces survive.  ``'A, B'`` gives
``A`` and ``B``; ``' A,  B '`` gives ``' A'`` and ``' B '``; ``'A,'`` gives
``A`` and the empty string.

All helpers are Catalyst expressions, so tokenising stays inside
whole-stage code generation and never calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One leading '[' or space, or one trailing ']' at the very end of a piece.
STRIP_PATTERN = r"^[\[ ]|\]\z"

# Unicode white space plus brackets at either end of a token (normalised form).
_EDGE_SPACE_AND_BRACKETS = r"(?U)^[\s\[\]]+|[\s\[\]]+\z"
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrapped_pieces(skills: str | Column) -> Column:
    """``'[' + skills + ']'`` split at every comma (an array; null for null input)."""
    return F.split(F.concat(F.lit("["), _col(skills), F.lit("]")), ",")


def strip_piece(piece: str | Column) -> Column:
    """Remove one leading '[' or space and one trailing ']' from a piece."""
    return F.regexp_replace(_col(piece), STRIP_PATTERN, "")


def token_count(skills: str | Column) -> Column:
    """Number of tokens in a skills string: its comma count plus one (an int)."""
    s = _col(skills)
    return (F.length(s) - F.length(F.replace(s, F.lit(","), F.lit(""))) + 1).cast("int")


def fold_case(text: Column) -> Column:
    """Lower case, one character for each: no context decides on a final sigma, and a dotted I is an i."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def normalize_token(token: str | Column) -> Column:
    """Token without surrounding white space, lower-cased (variants fold together)."""
    return fold_case(F.regexp_replace(_col(token), _EDGE_SPACE, ""))


def normalize_raw_token(piece: str | Column) -> Column:
    """A raw comma piece without surrounding white space and brackets, lower-cased."""
    return fold_case(F.regexp_replace(_col(piece), _EDGE_SPACE_AND_BRACKETS, ""))


def explode_skill_tokens(df: DataFrame, skills: str = "skills", token: str = "skill",
                         position: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per skill token of each row of ``df``.

    ``keep`` names the columns carried along (default: none besides the
    token).  ``position`` adds the 1-based position of the token within
    the string.  Rows whose skills value is null produce no tokens.
    """
    keep = list(keep or [])
    pieces = wrapped_pieces(skills)
    if position:
        exploded = df.select(*keep, F.posexplode(pieces).alias("_pos", "_piece"))
        return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(position),
                               strip_piece("_piece").alias(token))
    exploded = df.select(*keep, F.explode(pieces).alias("_piece"))
    return exploded.select(*keep, strip_piece("_piece").alias(token))
