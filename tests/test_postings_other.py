"""Posting jobs without a plain SQL statement: checked against brute force in Python."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from hirelens.functions.skills import explode_skill_tokens
from hirelens.operators import cleaning, profile
from hirelens.plans import export as export_jobs
from hirelens.plans import postings as jobs
from hirelens.schema import CANONICAL_COLUMNS, RAW_COLUMNS
from tests.conftest import rows_of


def _clean_rows(spark, tables):
    return jobs.clean(spark, tables).collect()


def _tokens(skills: str) -> list[str]:
    out = []
    for piece in ("[" + skills + "]").split(","):
        start = 1 if piece.startswith("[") or piece.startswith(" ") else 0
        end = len(piece) - 1 if piece.endswith("]") else len(piece)
        out.append(piece[start:end])
    return out


TOKEN_CASES = [("A, B", ["A", "B"]), ("A,B", ["A", "B"]), (" A,  B ", [" A", " B "]), ("A,", ["A", ""]),
               ("A,,B", ["A", "", "B"]), ("[A],[B]", ["[A", "B]"]), ("A, [B], C", ["A", "[B", "C"]), ("", [""])]


@pytest.mark.parametrize("skills,expected", TOKEN_CASES)
def test_token_rule(spark, skills, expected):
    df = spark.createDataFrame([(skills,)], "skills string")
    assert [r.skill for r in explode_skill_tokens(df, position="p").orderBy("p").collect()] == expected
    assert _tokens(skills) == expected


@pytest.fixture(scope="module")
def clean_odd(spark, odd_dir):
    return _clean_rows(spark, odd_dir)


def test_top_skills_normalized_brute_force(spark, odd_dir, clean_odd):
    counts = Counter()
    for r in clean_odd:
        for piece in r.skills.split(","):
            norm = re.sub(r"^[\s\[\]]+|[\s\[\]]+$", "", piece).lower()
            if norm:
                counts[norm] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.skill, r.skill_count) for r in jobs.top_skills_normalized(spark, odd_dir).collect()]
    assert got == want


def test_skill_case_variants_brute_force(spark, odd_dir, clean_odd):
    spellings, mentions = {}, Counter()
    for r in clean_odd:
        for t in _tokens(r.skills):
            norm = t.strip().lower()
            if norm:
                spellings.setdefault(norm, set()).add(t)
                mentions[norm] += 1
    want = sorted((n, tuple(sorted(s)), mentions[n]) for n, s in spellings.items() if len(s) >= 2)
    got = sorted((r.normalized, tuple(r.variants), r.mentions)
                 for r in jobs.skill_case_variants(spark, odd_dir).collect())
    assert got == want


def test_heavy_hitters_meet_their_bounds(spark, sf_mid):
    counts = Counter(t for r in _clean_rows(spark, sf_mid) for t in _tokens(r.skills))
    total = sum(counts.values())
    got = {r.skill: r.approx_count for r in jobs.approx_skill_heavy_hitters(spark, sf_mid).collect()}
    for skill, n in counts.items():
        if n >= 0.01 * total:
            assert skill in got
        if n < 0.005 * total:
            assert skill not in got
    for skill, approx in got.items():
        assert abs(approx - counts[skill]) <= 0.005 * total


def test_approx_distinct_within_five_percent(spark, sf_mid):
    rows = _clean_rows(spark, sf_mid)
    exact = len({r.company for r in rows})
    got = jobs.approx_distinct_companies(spark, sf_mid).first()
    assert got.postings == len(rows) and abs(got.approx_companies - exact) <= 0.05 * exact
    per_country = {}
    for r in rows:
        per_country.setdefault(r.country, set()).add(r.company)
    for r in jobs.approx_distinct_companies_by_country(spark, sf_mid).collect():
        assert abs(r.approx_companies - len(per_country[r.country])) <= 0.05 * len(per_country[r.country])


def test_min_years_quantiles_rank_error(spark, sf_mid):
    values = sorted(int(m.group(0)) for r in _clean_rows(spark, sf_mid)
                    if (m := re.match(r"[0-9]+", r.yearsExp)))
    n = len(values)
    got = {r.quantile: r.years_min for r in jobs.approx_min_years_quantiles(spark, sf_mid).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75, 0.9]
    for q, v in got.items():
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_previews_are_sub_multisets(spark, odd_dir):
    raw = Counter(tuple(r) for r in spark.read.parquet(f"{odd_dir}/job_posts.parquet").collect())
    rows = jobs.preview_raw_rows(spark, odd_dir, 25).collect()
    assert len(rows) == 25 and not Counter(tuple(r) for r in rows) - raw
    assert jobs.preview_raw_rows(spark, odd_dir, 0).count() == 0
    objs = [json.loads(r.json) for r in jobs.preview_canonical_json(spark, odd_dir, 12).collect()]
    back = Counter(tuple(o.get(c) for c in CANONICAL_COLUMNS) for o in objs)
    assert len(objs) == 12 and not back - raw


def test_json_records_round_trip(spark, odd_dir):
    raw = Counter(tuple(r) for r in spark.read.parquet(f"{odd_dir}/job_posts.parquet").collect())
    objs = [json.loads(r.json) for r in jobs.postings_json_records(spark, odd_dir).collect()]
    assert all(None not in o.values() for o in objs)
    assert Counter(tuple(o.get(c) for c in CANONICAL_COLUMNS) for o in objs) == raw


def test_summary_profile(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/job_posts.parquet").collect()
    got = {r.summary: r for r in jobs.summary_profile(spark, odd_dir).collect()}
    assert set(got) == {"count", "mean", "stddev", "min", "25%", "50%", "75%", "max"}
    for c in RAW_COLUMNS:
        values = [getattr(r, c) for r in raw if getattr(r, c) is not None]
        assert int(got["count"][c]) == len(values)
        assert got["min"][c] == min(values) and got["max"][c] == max(values)


def test_company_lookup_is_literal(spark, scratch):
    # Made-up postings whose employer names look like SQL.
    rows = [("T", "O'Brien; DROP TABLE x", "L", "F", "E", "1 Yrs of Exp", "C", "S"),
            ("T", "Acme", "L", "F", "E", "1 Yrs of Exp", "C", "S")]
    path = f"{scratch}/t"
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS)).write.parquet(
        f"{path}/job_posts.parquet")
    got = jobs.company_postings_lookup(spark, path, "O'Brien; DROP TABLE x").collect()
    assert [r.company for r in got] == ["O'Brien; DROP TABLE x"]
    assert jobs.company_postings_lookup(spark, path, "' OR '1'='1").count() == 0


def test_cleaning_is_idempotent(spark, odd_dir):
    once = jobs.clean(spark, odd_dir)
    back = once.toDF(*RAW_COLUMNS)
    assert rows_of(cleaning.clean_postings(back)) == rows_of(once)


def test_top_n_edges(spark, odd_dir):
    assert jobs.top_companies(spark, odd_dir, 0).count() == 0
    everything = jobs.top_companies(spark, odd_dir, -1).collect()
    assert len(everything) == jobs.clean(spark, odd_dir).select("company").distinct().count()
    assert sum(r.share for r in everything) == pytest.approx(1.0)
    top3 = jobs.top_companies(spark, odd_dir, 3).collect()
    assert [r.company for r in top3] == [r.company for r in everything[:3]]
    with pytest.raises(ValueError):
        jobs.top_companies(spark, odd_dir, -2)


def test_export_writes_every_report(spark, sf_small):
    got = {r.report: r.records for r in export_jobs.postings_report_export(spark, sf_small).collect()}
    assert set(got) == set(export_jobs.REPORTS)
    clean = jobs.clean(spark, sf_small).count()
    assert got["preview"] == 10 and got["summary"] == 8 and got["top_companies"] == 10
    assert got["min_years"] == clean and got["clusters"] == clean


def test_export_counts_while_writing(spark, scratch):
    # Made-up postings: repeats, a null, line breaks and unknown experience.
    known = [(f"T{n % 7}", f"C\n{n % 5}", "L", "Full", "Junior", f"{n % 3}+ Yrs of Exp", "EG", "SQL,\r Git") for n in range(40)]
    odd = [(None,) * 8, ("T", "C", "L", "Full", "Junior", "null Yrs of Exp", "EG", "SQL"), known[0]]
    raw = spark.createDataFrame(known + odd, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    for n in (10, 0):
        found = export_jobs.export_reports(spark, raw, f"{scratch}/{n}", n)
        assert not found.inputFiles()
        lines = {name: spark.read.text(f"{scratch}/{n}/{name}").count() for name in export_jobs.REPORTS}
        assert {r.report: r.records for r in found.collect()} == lines
        assert lines["preview"] == n and lines["top_titles"] == min(n, 7) and lines["clusters"] == len(set(known))


def test_profile_reads_a_number_once(spark):
    rows = [("1",), (" 2.5 ",), ("x",), (None,), ("1",), ("",)]
    found = profile.summary_profile(spark.createDataFrame(rows, "v string"), ["v"])
    assert {r.summary: r.v for r in found.collect()} == {
        "count": "5", "mean": "1.5", "stddev": "0.8660254037844386", "min": "", "25%": "1.0", "50%": "1.0", "75%": "2.5", "max": "x"}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
