"""Postings grouped by skills: the laws of the clusters, checked with dense vectors."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest

from hirelens.operators.skill_clusters import skill_profile_clusters, with_similarity
from hirelens.plans import postings, relations
from hirelens.schema import CANONICAL_SCHEMA


def skill_set(skills):
    return frozenset(re.sub(r"^[\[ ]|\]\Z", "", p) for p in f"[{skills}]".split(",")) - {""}


def check_laws(found, k):
    """Every law but the number of rows; ``found`` are the job's rows."""
    sets = [skill_set(r.skills) for r in found]
    column = {s: i for i, s in enumerate(sorted(set().union(*sets)))}
    x = np.zeros((len(found), len(column)))
    for i, s in enumerate(sets):
        x[i, [column[t] for t in s]] = len(s) ** -0.5
    cluster = np.array([r.cluster for r in found])
    assert set(cluster) == set(range(min(k, len(set(sets)))))
    assert len({(s, c) for s, c in zip(sets, cluster)}) == len(set(sets))
    sizes = [n for _, n in sorted(collections.Counter(cluster.tolist()).items())]
    assert sizes == sorted(sizes, reverse=True)
    means = np.stack([x[cluster == c].mean(axis=0) for c in range(len(sizes))])
    cosines = x @ (means / np.linalg.norm(means, axis=1, keepdims=True)).T
    own = cosines[np.arange(len(found)), cluster]
    assert np.allclose(own, [r.similarity for r in found])
    assert np.mean(own >= cosines.max(axis=1) - 1e-9) >= 0.95


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_postings_fit_their_cluster_best(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = relations.skill_profile_clusters(spark, tables).collect()
    check_laws(found, 10)
    assert len(found) == sum(1 for r in postings.clean(spark, tables).select("skills").collect() if skill_set(r.skills))


@pytest.mark.parametrize("kinds", [0, 1, 4, 5, 12])
def test_as_many_clusters_as_asked_for(spark, kinds):
    # Made-up postings; many share one set of skills, and some name none.
    rows = [("t", f"c{k}", "Cairo", "Full Time", "l", "1", "Egypt", f"a,s{max(0, k % 30 - 30 + kinds)}, [x]" if kinds else ",") for k in range(90)]
    found = skill_profile_clusters(spark.createDataFrame(rows, CANONICAL_SCHEMA), k=4).collect()
    assert len(found) == (90 if kinds else 0)
    if found:
        check_laws(found, 4)


def test_common_skills_do_not_gather_their_sets(spark):
    # Made-up sets that all hold one skill, in one cluster.
    placed = spark.range(400).selectExpr("array('a', concat('b', id % 40), concat('c', id)) as skill_set", "id % 3 + 1 as n", "7L as label")
    wanted = {tuple(r.skill_set): r.similarity for r in with_similarity(placed).collect()}
    assert {tuple(r.skill_set): r.similarity for r in with_similarity(placed, common=100).collect()} == pytest.approx(wanted)
    x = np.array([[1.0] + [k % 40 == b for b in range(40)] + [k == c for c in range(400)] for k in range(400)]) / 3 ** 0.5
    mean = (np.arange(400) % 3 + 1) @ x
    assert [wanted["a", f"b{k % 40}", f"c{k}"] for k in range(400)] == pytest.approx((x @ mean / np.linalg.norm(mean)).tolist())
