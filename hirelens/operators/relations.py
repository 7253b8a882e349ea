"""How skills, titles and employer names relate: association rules, similar profiles, near-equal names."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hirelens.functions.skills import fold_case, strip_piece, wrapped_pieces
from hirelens.operators.frequency import check_n
from hirelens.sources.sinks import materialize
from hirelens.sources.workspace import new_folder

# Profile entries that one block of titles holds, about; two blocks meet in a task.
BLOCK_ENTRIES = 1 << 17
_TILE_SKILLS = 2048
# Sets of skills that one task of a model holds in memory, at most.
SETS_PER_TASK = 200_000


def skill_set(skills: str | Column) -> Column:
    """A posting's different non-empty skill tokens in code-point order."""
    return F.sort_array(F.array_distinct(F.filter(F.transform(wrapped_pieces(skills), strip_piece), lambda t: t != "")))


def in_parts(sets: DataFrame, total: int, most: int = SETS_PER_TASK) -> DataFrame:
    """``sets`` (``total`` rows) in partitions of about ``most`` rows at most, however well its files compress."""
    if total <= most:
        return sets
    return sets.repartition(max(sets.sparkSession.sparkContext.defaultParallelism, math.ceil(total / most)))


def association_rules(clean: DataFrame, support: float = 0.01, confidence: float = 0.3) -> DataFrame:
    """Rules from a set of skills to one more, found by FP-growth over all clean postings.

    All skills of a rule occur together in ``support`` of the postings, and in
    ``confidence`` of those that hold the antecedent.  ``lift`` compares that
    share with the consequent's among all postings.
    """
    spark = clean.sparkSession
    written = Observation()
    sets = clean.select(skill_set("skills").alias("items")).observe(written, F.count(F.lit(1)).alias("total"))
    baskets = materialize(spark, sets, new_folder(spark, "skill-sets"))
    total = written.get["total"]
    if not total:
        return spark.createDataFrame([], "antecedent array<string>, consequent string, postings bigint, confidence double, lift double")
    # The least count is exact; half a posting less keeps rounding from raising it.
    least = max(1, math.ceil(Fraction(str(support)) * total))
    # Fitting reads its input several times, so it starts from sets that are already dealt out.
    dealt = in_parts(baskets, total)
    dealt = dealt if dealt is baskets else dealt.checkpoint()
    # A fitted model finds its frequent sets anew for every use, and the rules use them twice; a saved one reads them.
    model = new_folder(spark, "skill-rules")
    FPGrowth(minSupport=(least - 0.5) / total, minConfidence=confidence).fit(dealt).save(model)
    return FPGrowthModel.load(model).associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("bigint").alias("postings"), "confidence", "lift")


def skill_profiles(clean: DataFrame) -> DataFrame:
    """(title, skills, counts): how many of the title's postings list each skill."""
    listed = clean.select("title", F.explode(skill_set("skills")).alias("skill"))
    return (listed.groupBy("title", "skill").agg(F.count(F.lit(1)).alias("n")).groupBy("title")
            .agg(F.collect_list(F.struct("skill", "n")).alias("profile"))
            .select("title", F.col("profile.skill").alias("skills"), F.col("profile.n").alias("counts")))


def _dot_products(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Products of all profiles of two blocks; whole numbers, so exact in float64."""
    sides = [(np.repeat(np.arange(len(t)), [len(s) for s in t["skills"].to_pylist()]),
              t["skills"].combine_chunks().flatten(), t["counts"].combine_chunks().flatten().to_numpy()) for t in (left, right)]
    codes = pa.concat_arrays([s[1] for s in sides]).dictionary_encode()
    number = codes.indices.to_numpy()
    numbers = number[:len(sides[0][1])], number[len(sides[0][1]):]
    out = np.zeros((len(left), len(right)))
    # Only skills on both sides matter, a tile of them at a time.
    common = np.intersect1d(*numbers)
    for begin in range(0, len(common), _TILE_SKILLS):
        place = np.full(len(codes.dictionary), -1)
        tile = common[begin:begin + _TILE_SKILLS]
        place[tile] = np.arange(len(tile))
        dense = []
        for (row, _, count), column in zip(sides, numbers):
            matrix = np.zeros((int(row.max(initial=-1)) + 1, len(tile)))
            held = place[column] >= 0
            matrix[row[held], place[column[held]]] = count[held]
            dense.append(matrix)
        out[:len(dense[0]), :len(dense[1])] += dense[0] @ dense[1].T
    return out


def _similar_in_blocks(n: int | None):
    """The most similar titles of each title of one block within another (or its own), both ways."""
    def run(table: pa.Table) -> pa.Table:
        first = table.filter(pa.compute.field("side") == 0)
        second = table.filter(pa.compute.field("side") == 1)
        same = not len(second)
        second = first if same else second
        titles, lengths = [], []
        for side in (first, second):
            titles.append(np.array(side["title"].to_pylist(), object))
            lengths.append(np.array([sum(c * c for c in row) for row in side["counts"].to_pylist()], float))
        products = _dot_products(first, second)
        shared = products > 0
        similarity = np.floor(products / np.sqrt(np.outer(*lengths)) * 1e6 + 0.5) / 1e6
        if same:
            np.fill_diagonal(shared, False)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for a, b, s, held in ((*titles, similarity, shared), (*titles[::-1], similarity.T, shared.T))[:1 if same else 2]:
            by_name = np.argsort(b, kind="stable") if len(b) else np.zeros(0, int)
            for row in np.flatnonzero(held.any(axis=1)):
                able = by_name[held[row, by_name]]
                best = able[np.argsort(-s[row, able], kind="stable")][:n]
                found.append((np.repeat(a[row:row + 1], len(best)), b[best], s[row, best]))
        columns = [np.concatenate([f[k] for f in found]) if found else [] for k in range(3)]
        return pa.table([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.float64())],
                        ["title", "related_title", "similarity"])
    return run


def related_titles(clean: DataFrame, n: int | None = 5) -> DataFrame:
    """For each title the ``n`` others with the most similar skill profiles (cosine, six decimals); -1 keeps all.

    Titles are dealt into blocks of bounded size, and each pair of blocks is one
    matrix product in a task of its own.  So a skill that most titles share
    costs no more than any other, and no list of pairs by skill is built.
    """
    spark = clean.sparkSession
    n = check_n(n)
    profiles = materialize(spark, skill_profiles(clean), new_folder(spark, "skill-profiles"))
    blocks = 1 + (profiles.agg(F.sum(F.size("skills"))).first()[0] or 0) // BLOCK_ENTRIES
    block = F.pmod(F.xxhash64("title"), F.lit(blocks))
    dealt = profiles.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    pairs = dealt.select(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                         (F.col("block") > F.col("other")).cast("int").alias("side"), "title", "skills", "counts")
    found = pairs.groupBy("a", "b").applyInArrow(_similar_in_blocks(n), "title string, related_title string, similarity double")
    if n is None:
        return found
    rank = F.expr("row_number() over (partition by title order by similarity desc, related_title)")
    return found.withColumn("rank", rank).where(F.col("rank") <= n).drop("rank")


def folded_name(name: str | Column) -> Column:
    """A name in lower case, with single spaces and none at the ends."""
    text = F.col(name) if isinstance(name, str) else name
    return fold_case(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def letter_bits(name: Column) -> Column:
    """The set of a name's characters as 64 bits, by code point."""
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.ascii(c), F.lit(64)))
    return F.aggregate(F.split(name, ""), F.lit(0).cast("bigint"), lambda bits, c: bits.bitwiseOR(bit(c)))


def _parts(length: Column, max_edits: int) -> Iterator[tuple[int, Column, Column]]:
    """(number, start from 0, length) of the ``max_edits + 1`` near-equal parts of names of a length."""
    for k in range(max_edits + 1):
        start = F.floor(length * k / F.lit(max_edits + 1)).cast("int")
        yield k, start, F.floor(length * (k + 1) / F.lit(max_edits + 1)).cast("int") - start


def similar_names(clean: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of employers whose folded names are at most ``max_edits`` single-character edits apart.

    A name cut into one part more than the edits keeps one part whole, at most
    ``max_edits`` places away.  So names meet by a part and the length of the
    shorter name, and only those pairs are compared.
    """
    names = (clean.groupBy("company").agg(F.count(F.lit(1)).alias("n")).groupBy(folded_name("company").alias("name"))
             .agg(F.sum("n").alias("postings")).where("name <> ''").withColumns({"size": F.length("name"), "letters": letter_bits(F.col("name"))}))
    names = materialize(clean.sparkSession, names, new_folder(clean.sparkSession, "employer-names"))
    kept = names.select(F.col("name").alias("short"), F.col("size").alias("length"), F.col("letters").alias("letters1"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("part"), F.substring("name", start + 1, size).alias("text"))
        for k, start, size in _parts(F.col("size"), max_edits)])).alias("p")).select("short", "length", "letters1", "p.*")
    lengths = names.select("name", "size", F.col("letters").alias("letters2"), F.explode(F.sequence(F.greatest(F.lit(1), F.col("size") - max_edits), F.col("size"))).alias("length"))

    def nearby(part: int, start: Column, size: Column) -> Column:
        places = F.sequence(F.greatest(F.lit(0), start - max_edits), F.least(F.col("size") - size, start + max_edits))
        return F.transform(places, lambda at: F.struct(F.lit(part).alias("part"), F.substring(F.col("name"), at + 1, size).alias("text")))

    probes = lengths.select(F.col("name").alias("long"), "length", "letters2", F.explode(F.array_distinct(F.flatten(F.array(
        *[nearby(*part) for part in _parts(F.col("length"), max_edits)])))).alias("p")).select("long", "length", "letters2", "p.*")
    # Many names can meet by a common part.  An edit changes at most two letters of the set, which is
    # cheap to see; the rest are compared at once, so only true pairs are shuffled on.
    meet = ["length", "part", "text"]
    tasks = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    alike = F.bit_count(F.col("letters1").bitwiseXOR(F.col("letters2"))) <= 2 * max_edits
    pairs = (kept.repartition(tasks, *meet).join(probes.repartition(tasks, *meet), meet).where((F.col("short") != F.col("long")) & alike)
             .select(F.least("short", "long").alias("name_a"), F.greatest("short", "long").alias("name_b"))
             .withColumn("edits", F.levenshtein("name_a", "name_b", max_edits)).where("edits >= 0").distinct())
    for side in "ab":
        pairs = pairs.join(names.select(F.col("name").alias(f"name_{side}"), F.col("postings").alias(f"postings_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "edits", "postings_a", "postings_b")
