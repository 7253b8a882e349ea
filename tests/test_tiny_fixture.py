"""Every operator on a CSV small enough to check by hand.

Made-up postings: data row 2 repeats row 1, row 4 has a quoted comma and a
repeated skill, row 5 has the unknown-experience sentinel, row 6 a null
company, row 7 no leading digit and an empty skill, row 8 a case variant.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hirelens.functions.skills import explode_skill_tokens
from hirelens.operators import cleaning, clustering, postings, profile, skills
from hirelens.operators.frequency import top_with_shares, value_counts
from hirelens.sources.csv_files import read_csv_inferred

TINY_CSV = """Title,Company,Location,Type,Level,YearsExp,Country,Skills
Data Engineer,Acme,Cairo,Full Time,Experienced,3-5 Yrs of Exp,Egypt,"Python, SQL, Spark"
Data Engineer,Acme,Cairo,Full Time,Experienced,3-5 Yrs of Exp,Egypt,"Python, SQL, Spark"
Analyst,Acme,Giza,Full Time,Entry Level,0-1 Yrs of Exp,Egypt,"SQL, Excel"
Data Engineer,"Beta, Inc.",Cairo,Part Time,Manager,10+ Yrs of Exp,Egypt,"SQL, SQL"
Analyst,Cedar,Dubai,Full Time,Experienced,null Yrs of Exp,UAE,Excel
Designer,,Cairo,Full Time,Entry Level,1-2 Yrs of Exp,Egypt,Figma
Designer,Cedar,Dubai,Internship,Student,Any Yrs of Exp,UAE,"Figma,"
Data Engineer,Acme,Giza,Full Time,Experienced,2+ Yrs of Exp,Egypt,"python, Spark"
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tiny")
    path = os.path.join(folder, "tiny.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(TINY_CSV)
    return read_csv_inferred(spark, path).persist()


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_postings(raw).persist()


def pairs(df, key, count):
    return {r[key]: r[count] for r in df.collect()}


def test_cleaning_steps(raw, clean):
    assert raw.count() == 8
    assert cleaning.distinct_rows(raw).count() == 7
    assert cleaning.drop_null_rows(raw).count() == 7
    assert cleaning.drop_unknown_experience(raw, "YearsExp").count() == 7
    assert sorted(r.title + "/" + r.company for r in clean.collect()) == [
        "Analyst/Acme", "Data Engineer/Acme", "Data Engineer/Acme", "Data Engineer/Beta, Inc.", "Designer/Cedar"]


def test_summary(raw):
    got = {r.summary: r for r in profile.summary_profile(raw).collect()}
    assert got["count"]["Company"] == "7" and got["count"]["Title"] == "8"
    assert got["min"]["Title"] == "Analyst" and got["max"]["Title"] == "Designer"
    assert got["mean"]["Title"] is None and got["stddev"]["Title"] is None and got["50%"]["Title"] is None


def test_rankings(clean):
    assert pairs(postings.top_by(clean, "company", "job_count"), "company", "job_count") == \
        {"Acme": 3, "Beta, Inc.": 1, "Cedar": 1}
    assert pairs(postings.top_by(clean, "title", "job_count"), "title", "job_count") == \
        {"Data Engineer": 3, "Analyst": 1, "Designer": 1}
    assert pairs(postings.top_by(clean, "location", "location_count"), "location", "location_count") == \
        {"Cairo": 2, "Giza": 2, "Dubai": 1}
    assert pairs(skills.top_skills(clean, -1), "skill", "skillCount") == \
        {"SQL": 4, "Spark": 2, "": 1, "Excel": 1, "Figma": 1, "Python": 1, "python": 1}


def test_raw_frequencies(raw):
    assert pairs(postings.count_by(raw, "Title", "title"), "title", "count") == \
        {"Data Engineer": 4, "Analyst": 2, "Designer": 2}
    assert pairs(postings.count_by(raw, "Country", "country"), "country", "count") == {"Egypt": 6, "UAE": 2}
    assert pairs(postings.count_by(raw, "Level", "level"), "level", "count") == \
        {"Experienced": 4, "Entry Level": 2, "Manager": 1, "Student": 1}
    years = pairs(postings.count_by(raw, "YearsExp", "yearsExp"), "yearsExp", "count")
    assert years.pop("3-5 Yrs of Exp") == 2 and set(years.values()) == {1} and len(years) == 6
    assert "null Yrs of Exp" in years


def test_shares_of_top_two(clean):
    top2 = top_with_shares(value_counts(clean, "company", "job_count"), "company", "job_count", 2)
    assert [(r.company, r.share) for r in top2.collect()] == [("Acme", 0.75), ("Beta, Inc.", 0.25)]


def test_min_years_digits(clean):
    got = sorted((r.yearsExp, r.yearsExpInt) for r in postings.min_years_experience(clean).collect())
    assert [d for _, d in got] == ["0", "10", "2", "3", ""]


def test_tokens_keep_empty_and_case(clean):
    tokens = [r.skill for r in explode_skill_tokens(clean).collect()]
    assert tokens.count("") == 1 and "python" in tokens and "Python" in tokens


def test_rank_features_and_silhouette(spark, clean, tmp_path_factory):
    mapping = clustering.fit_label_mapping(spark, clean, str(tmp_path_factory.mktemp("m") / "map"))
    indexed = clustering.index_postings(clean, mapping)
    got = sorted((r.title, r.company, r.titleIndex, r.companyIndex) for r in indexed.collect())
    assert got == sorted([("Data Engineer", "Acme", 0.0, 0.0), ("Analyst", "Acme", 1.0, 0.0),
                          ("Data Engineer", "Beta, Inc.", 0.0, 1.0), ("Designer", "Cedar", 2.0, 2.0),
                          ("Data Engineer", "Acme", 0.0, 0.0)])
    labelled = indexed.withColumn("g", (F.col("title") == "Designer").cast("int"))
    score = clustering.mean_silhouette(labelled, "g", ["titleIndex", "companyIndex"]).first()
    assert score.silhouette == pytest.approx(0.66, abs=0.01)
