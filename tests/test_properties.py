"""Generated examples: skill tokens and CSV parsing against plain-Python references."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from hirelens.functions.skills import explode_skill_tokens, token_count
from hirelens.sources import csv_lines


def reference_tokens(skills: str) -> list[str]:
    """The service's rule, step by step: wrap, split at commas, strip one '['/space and one ']'."""
    out = []
    for piece in ("[" + skills + "]").split(","):
        start = 1 if piece.startswith("[") or piece.startswith(" ") else 0
        end = len(piece) - 1 if piece.endswith("]") else len(piece)
        out.append(piece[start:end] if end >= start else "")
    return out


def test_token_rule_on_generated_strings(spark):
    rng = random.Random(20260109)
    alphabet = ["[", "]", " ", ",", "a", "B", "é", "  "]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, skills string")
    got = {}
    for r in explode_skill_tokens(df, position="p", keep=["id"]).collect():
        got.setdefault(r.id, []).append((r.p, r.skill))
    for i, v in enumerate(values):
        assert [t for _, t in sorted(got[i])] == reference_tokens(v), v
    counts = {r.id: r.n for r in df.select("id", token_count("skills").alias("n")).collect()}
    assert all(counts[i] == v.count(",") + 1 for i, v in enumerate(values))


def test_csv_lines_round_trip_generated_fields(spark):
    rng = random.Random(7)
    pieces = ["a", "B", " ", ",", '"', "é", "ش", "x y", ""]
    lines, expected = [], []
    for i in range(3000):
        width = rng.choice([1, 3, 7, 8, 8, 8, 9, 12])
        fields = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 4))) for _ in range(width)]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                   lineterminator="").writerow(fields)
        lines.append((i, buffer.getvalue()))
        expected.append(fields)
    df = spark.createDataFrame(lines, "id int, line string")
    names = [f"c{i}" for i in range(8)]
    parsed = df.select("id", csv_lines.field_count("line").alias("n"),
                       csv_lines.parse_fields("line", names).alias("r")).collect()
    for row in parsed:
        fields = expected[row.id]
        if fields == [""]:
            continue  # an empty line is skipped as a data line, not parsed
        assert row.n == len(fields), lines[row.id]
        want = [f if f != "" else None for f in fields[:8]] + [None] * max(0, 8 - len(fields))
        assert [row.r[c] for c in names] == want, lines[row.id]
