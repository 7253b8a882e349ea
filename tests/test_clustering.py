"""Rank features, k-means and silhouettes: SQL parity, brute force and Spark's evaluator."""

from __future__ import annotations

import itertools

import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelens.operators import clustering as ops
from hirelens.plans import clustering as jobs
from tests.conftest import duck_rows, rows_of

CASES = [
    ("category_index_mapping", jobs.CATEGORY_INDEX_MAPPING_SQL),
    ("posting_feature_index", jobs.POSTING_FEATURE_INDEX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    assert rows_of(getattr(jobs, name)(spark, tables)) == duck_rows(sql, tables)


def test_consecutive_rank_equals_row_number(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 1009).alias("b"))
    order = [F.col("a").desc(), F.col("b").asc()]
    got = ops.consecutive_rank(df.repartition(13), order, "i").select("a", "b", "i")
    want = df.withColumn("i", F.row_number().over(Window.orderBy(*order)) - 1)
    assert rows_of(got) == rows_of(want)


def _brute_silhouette(points):
    """Mean silhouette by summing over every pair of points (squared Euclidean)."""
    def d(p, q):
        return sum((a - b) ** 2 for a, b in zip(p, q))
    groups = {}
    for label, p in points:
        groups.setdefault(label, []).append(p)
    scores = []
    for label, p in points:
        own = groups[label]
        if len(own) == 1:
            scores.append(0.0)
            continue
        a = sum(d(p, q) for q in own) / (len(own) - 1)
        b = min(sum(d(p, q) for q in g) / len(g) for lab, g in groups.items() if lab != label)
        scores.append(0.0 if a == b else (b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_silhouette_matches_pairwise_brute_force(spark):
    # Small made-up points with a single-point group and repeated points.
    pts = [(0, (0.0, 0.0)), (0, (1.0, 0.0)), (0, (1.0, 0.0)), (1, (5.0, 5.0)), (1, (6.0, 4.0)),
           (2, (9.0, 0.0)), (1, (4.0, 6.0)), (0, (0.5, 2.0))]
    df = spark.createDataFrame([(lab, x, y) for lab, (x, y) in pts], "g int, x double, y double")
    got = ops.mean_silhouette(df, "g", ["x", "y"]).first()
    assert got.points == len(pts)
    assert got.silhouette == pytest.approx(_brute_silhouette(pts), abs=1e-12)


def test_silhouette_matches_spark_evaluator(spark, sf_mid):
    indexed = jobs.posting_feature_index(spark, sf_mid)
    labelled = indexed.withColumn("g", F.least(F.floor(F.col("companyIndex") / 40), F.lit(2)).cast("int"))
    ours = ops.mean_silhouette(labelled, "g", ["titleIndex", "companyIndex"]).first().silhouette
    evaluator = ClusteringEvaluator(predictionCol="g", featuresCol="v", distanceMeasure="squaredEuclidean")
    theirs = evaluator.evaluate(labelled.withColumn("v", array_to_vector("features")))
    assert ours == pytest.approx(theirs, rel=1e-9)
    assert jobs.silhouette_fixed_labels(spark, sf_mid).first().silhouette == pytest.approx(ours, rel=1e-12)


def test_single_cluster_has_null_silhouette(spark):
    df = spark.createDataFrame([(0, 1.0, 2.0), (0, 3.0, 4.0)], "g int, x double, y double")
    assert ops.mean_silhouette(df, "g", ["x", "y"]).first().silhouette is None


def test_weighted_points_score_like_repeated_points(spark):
    rows = spark.range(400).select((F.col("id") % 3).alias("g"), (F.col("id") % 7 + 20 * (F.col("id") % 3)).cast("double").alias("x"))
    once = rows.groupBy("g", "x").agg(F.count("*").alias("w"))
    want, got = ops.mean_silhouette(rows, "g", ["x"]).first(), ops.mean_silhouette(once, "g", ["x"], "w").first()
    assert got.points == want.points == 400 and got.silhouette == pytest.approx(want.silhouette, rel=1e-12)


def test_cluster_postings_keeps_every_posting(spark, sf_small):
    out = jobs.cluster_postings(spark, sf_small).collect()
    clean = jobs.posting_feature_index(spark, sf_small).count()
    assert len(out) == clean
    by_pair = {}
    for r in out:
        by_pair.setdefault((r.title, r.company), set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_pair.values())
    assert -1.0 <= out[0].silhouette <= 1.0


def test_assignment_is_nearest_centre(spark):
    pts = spark.createDataFrame([(float(x), float(y)) for x, y in itertools.product(range(6), repeat=2)],
                                "x double, y double").withColumn("features", F.array("x", "y"))
    model = ops.fit_kmeans(pts, 3, seed=1)
    centres = model.clusterCenters()
    for r in ops.assign_clusters(pts, model).collect():
        d = [(r.x - c[0]) ** 2 + (r.y - c[1]) ** 2 for c in centres]
        assert d[r.prediction] == min(d)


def test_choose_k_flags_the_best_silhouette(spark, sf_small):
    rows = jobs.choose_k_by_silhouette(spark, sf_small, k_min=2, k_max=4).collect()
    assert [r.k for r in rows] == [2, 3, 4]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].silhouette == max(r.silhouette for r in rows)
    assert all(-1.0 <= r.silhouette <= 1.0 and r.clusters <= r.k for r in rows)


def test_cluster_profile_sizes_cover_every_posting(spark, sf_small):
    rows = jobs.cluster_size_profile(spark, sf_small).collect()
    assert sum(r.size for r in rows) == jobs.posting_feature_index(spark, sf_small).count()
    assert all(1 <= len(r.top_titles) <= 3 and 1 <= len(r.top_companies) <= 3 for r in rows)


def test_feed_assignment_uses_the_saved_mapping(spark, sf_small):
    from hirelens.operators.feed import latest_snapshots, open_now
    out = jobs.assign_feed_to_clusters(spark, sf_small).collect()
    feed = spark.read.parquet(f"{sf_small}/job_post_feed.parquet")
    assert sorted(r.post_id for r in out) == sorted(r.post_id for r in open_now(latest_snapshots(feed)).collect())
    mapping = {(r.field, r.label): r.label_index for r in jobs.category_index_mapping(spark, sf_small).collect()}
    titles = sum(1 for f, _ in mapping if f == "title")
    for r in out:
        assert r.titleIndex == mapping.get(("title", r.Title), float(titles))
        assert r.prediction in (0, 1)


def test_centres_and_silhouette_of_the_fitted_clustering(spark, sf_small):
    centres = jobs.kmeans_centres(spark, sf_small).collect()
    assert [r.cluster for r in centres] == [0, 1]
    assert (centres[0].centre_title_index, centres[0].centre_company_index) <= \
        (centres[1].centre_title_index, centres[1].centre_company_index)
    score = jobs.clustering_silhouette(spark, sf_small).first()
    assert score.points == jobs.posting_feature_index(spark, sf_small).count()
    assert -1.0 <= score.silhouette <= 1.0
