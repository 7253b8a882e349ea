"""Association rules, related titles and employer names against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hirelens.operators import relations
from hirelens.operators.cleaning import clean_postings
from hirelens.plans import relations as jobs
from hirelens.plans.postings import clean
from hirelens.schema import RAW_COLUMNS
from tests.conftest import duck_rows, rows_of


def skill_sets(rows):
    """Token sets by the service's rule: brackets around the list, one leading bracket or space and one trailing bracket off."""
    out = []
    for skills in rows:
        pieces = f"[{skills}]".split(",")
        out.append({p[p[:1] in ("[", " "):].removesuffix("]") for p in pieces} - {""})
    return out


def all_rules(sets, support, confidence, longest):
    counts = {}
    for found in sets:
        for size in range(1, longest + 1):
            for some in combinations(sorted(found), size):
                counts[some] = counts.get(some, 0) + 1
    rules = []
    for some, n in counts.items():
        if len(some) > 1 and n >= support * len(sets):
            for one in some:
                rest = tuple(s for s in some if s != one)
                if n >= confidence * counts[rest]:
                    rules.append((rest, one, n, round(n / counts[rest], 9), round(n / counts[rest] * len(sets) / counts[one,], 9)))
    return sorted(rules, key=repr)


def test_rules_of_all_sizes(spark):
    rng = random.Random(4)
    groups = [["SQL", "Python", "Spark", "Git"], ["Excel", "Word", "Outlook"], ["Python", "Flask", "Git"]]
    rows = [", ".join(rng.sample(group, rng.randrange(1, len(group) + 1)) + rng.sample(["é", "a", "b"], 1) + [""] * (rng.random() < 0.2))
            for group in rng.choices(groups, k=300)]
    postings = spark.createDataFrame([(r,) for r in rows], "skills string")
    wanted = all_rules(skill_sets(rows), 0.05, 0.3, 5)
    assert rows_of(relations.association_rules(postings, 0.05, 0.3)) == wanted and max(len(r[0]) for r in wanted) >= 3
    assert relations.association_rules(postings.where("false")).collect() == []
    unknown = spark.createDataFrame([("x",) * 5 + ("null Yrs of Exp", "x", "SQL")] * 3, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    assert relations.association_rules(clean_postings(unknown)).collect() == []


def test_rules_read_saved_sets(spark, monkeypatch):
    monkeypatch.setattr(relations.in_parts, "__defaults__", (50,))
    rows = [("SQL, Git",)] * 90 + [("SQL, Java",)] * 30 + [("",)] * 7
    rules = relations.association_rules(spark.createDataFrame(rows, "skills string"), 0.1, 0.5)
    # Neither the frequent sets nor the postings are worked through again for the rules.
    assert "aggregateByKey" not in rules.rdd.toDebugString().decode()
    assert {(*r.antecedent, r.consequent): r.postings for r in rules.collect()} == {
        ("SQL", "Git"): 90, ("Git", "SQL"): 90, ("Java", "SQL"): 30}
    assert relations.association_rules(spark.createDataFrame(rows[:1] + rows[90:91], "skills string"), 1.0, 1.0).collect() == []


def test_skill_sets_are_in_code_point_order(spark):
    rows = [(0, "b, a, B, \uff5e, \U0001f600, é, a, , ]"), (1, None), (2, "")]
    got = spark.createDataFrame(rows, "n int, skills string").select("n", relations.skill_set("skills")).collect()
    assert dict(map(tuple, got)) == {0: ["B", "]", "a", "b", "é", "\uff5e", "\U0001f600"], 1: None, 2: []}


def test_rules_of_the_table(spark, sf_small):
    sets = skill_sets(r.skills for r in clean(spark, sf_small).select("skills").collect())
    got = [r for r in rows_of(jobs.skill_association_rules(spark, sf_small)) if len(r[0]) == 1]
    counts = {}
    for s in sets:
        for some in [(a,) for a in s] + [(a, b) for a in s for b in s if a != b]:
            counts[some] = counts.get(some, 0) + 1
    wanted = [((a[0],), a[1], n) for a, n in counts.items() if len(a) == 2 and n >= 0.01 * len(sets) and n >= 0.3 * counts[a[:1]]]
    assert [r[:3] for r in got] == sorted(wanted, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_related_titles_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert rows_of(jobs.related_titles(spark, tables)) == duck_rows(jobs.RELATED_TITLES_SQL, tables)


def test_blocks_do_not_change_related_titles(spark, sf_small, monkeypatch):
    whole = rows_of(jobs.related_titles(spark, sf_small))
    pairs = rows_of(jobs.related_titles(spark, sf_small, n=-1))
    monkeypatch.setattr(relations, "BLOCK_ENTRIES", 400)
    monkeypatch.setattr(relations, "_TILE_SKILLS", 7)
    assert rows_of(jobs.related_titles(spark, sf_small)) == whole
    assert rows_of(jobs.related_titles(spark, sf_small, n=-1)) == pairs
    assert {(b, a, s) for a, b, s in pairs} == set(pairs)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_every_pair_of_near_names(spark, max_edits):
    rng = random.Random(6)
    names = {"".join(rng.choices("abé ", k=rng.randrange(1, 9))) for _ in range(150)} | {"a", "ab", "Acme  Ltd", "acme ltd", "ACME Ldt", "Acme Ltd 😀", "Σας", "σας"}
    rows = [(n,) for n in sorted(names)] + [("Acme  Ltd",), ("  ",)]
    folded = {}
    for name, in rows:
        key = " ".join(name.split()).replace("Σ", "σ").lower()
        folded[key] = folded.get(key, 0) + 1
    folded.pop("", None)
    wanted = [(a, b, d, folded[a], folded[b]) for a, b in combinations(sorted(folded), 2) if (d := distance(a, b)) <= max_edits]
    assert rows_of(relations.similar_names(spark.createDataFrame(rows, "company string"), max_edits)) == sorted(wanted, key=repr)


def test_names_of_the_table(spark, sf_small):
    got = rows_of(jobs.employer_name_matches(spark, sf_small))
    names = {r[0] for r in clean(spark, sf_small).select(relations.folded_name("company")).distinct().collect()} - {""}
    assert [r[:3] for r in got] == sorted(((a, b, d) for a, b in combinations(sorted(names), 2)
                                           if abs(len(a) - len(b)) < 3 and (d := distance(a, b)) <= 2), key=repr)


def test_models_hold_few_sets_in_a_task(spark):
    sets = spark.range(1000).coalesce(1)
    sizes = [r[0] for r in relations.in_parts(sets, 1000, 50).groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 60
    assert relations.in_parts(sets, 1000, 1000) is sets
