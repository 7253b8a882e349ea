"""Clustering jobs: rank features, saved label mapping, k-means and silhouettes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import clustering as ops
from hirelens.operators.feed import latest_snapshots, open_now
from hirelens.plans.postings import clean
from hirelens.sources.sinks import materialize
from hirelens.sources.tables import read_job_post_feed
from hirelens.sources.workspace import new_folder


def _indexed_postings(spark: SparkSession, tables_dir: str, label_mapping: str | None = None):
    """Clean postings with their rank features, written as a table; and the saved mapping.

    The (title, company) projection of the clean postings is cached while
    the mapping is fitted and applied, so the deduplication runs once; the
    indexed points are then written out, so every k-means iteration reads
    a plain columnar table and a lost executor never forces a re-clean.
    With ``label_mapping``, the mapping saved there is used instead.
    """
    work = new_folder(spark, "features")
    postings = clean(spark, tables_dir).select("title", "company").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        mapping = (spark.read.parquet(label_mapping) if label_mapping
                   else ops.fit_label_mapping(spark, postings, f"{work}/label_mapping"))
        indexed = materialize(spark, ops.index_postings(postings, mapping, handle_unseen="keep"), f"{work}/points")
    finally:
        postings.unpersist()
    return indexed, mapping


def category_index_mapping(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The (field, label, postings, label_index) table for titles and companies, saved at ``output``."""
    return ops.fit_label_mapping(spark, clean(spark, tables_dir), output or new_folder(spark, "label_mapping"))


CATEGORY_INDEX_MAPPING_SQL = """
WITH clean AS (
  SELECT DISTINCT * FROM job_posts
  WHERE Title IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL AND Type IS NOT NULL
    AND Level IS NOT NULL AND YearsExp IS NOT NULL AND Country IS NOT NULL AND Skills IS NOT NULL
    AND YearsExp <> 'null Yrs of Exp'),
t AS (SELECT 'title' AS field, Title AS label, count(*) AS postings FROM clean GROUP BY 2),
c AS (SELECT 'company' AS field, Company AS label, count(*) AS postings FROM clean GROUP BY 2)
SELECT field, label, postings,
       CAST(row_number() OVER (PARTITION BY field ORDER BY postings DESC, label) - 1 AS DOUBLE) AS label_index
FROM (SELECT * FROM t UNION ALL SELECT * FROM c)"""


def posting_feature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean posting: title and company rank indices and the feature pair."""
    indexed, _ = _indexed_postings(spark, tables_dir)
    return indexed.select("title", "company", "titleIndex", "companyIndex", "features")


POSTING_FEATURE_INDEX_SQL = """
WITH m AS (""" + CATEGORY_INDEX_MAPPING_SQL.strip().replace("\n", "\n  ") + """),
clean AS (
  SELECT DISTINCT * FROM job_posts
  WHERE Title IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL AND Type IS NOT NULL
    AND Level IS NOT NULL AND YearsExp IS NOT NULL AND Country IS NOT NULL AND Skills IS NOT NULL
    AND YearsExp <> 'null Yrs of Exp')
SELECT Title AS title, Company AS company, t.label_index AS titleIndex, c.label_index AS companyIndex,
       [t.label_index, c.label_index] AS features
FROM clean
JOIN m t ON t.field = 'title' AND t.label = clean.Title
JOIN m c ON c.field = 'company' AND c.label = clean.Company"""


def _points(indexed: DataFrame) -> DataFrame:
    return indexed.withColumn("x", F.col("titleIndex")).withColumn("y", F.col("companyIndex"))


def silhouette_fixed_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the grouping least(floor(companyIndex / 40), 2) of clean postings."""
    indexed, _ = _indexed_postings(spark, tables_dir)
    labelled = indexed.withColumn("group", F.least(F.floor(F.col("companyIndex") / 40), F.lit(2)))
    return ops.mean_silhouette(labelled, "group", ["titleIndex", "companyIndex"])


def cluster_postings(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """k-means on clean postings' rank features: one row per posting with its cluster.

    Clusters are renumbered by centre so labels do not depend on the start;
    the silhouette of the clustering is repeated on every row.
    """
    indexed, _ = _indexed_postings(spark, tables_dir)
    model = ops.fit_kmeans(indexed, k, seed)
    assigned = ops.assign_clusters(indexed, model, renumber=True)
    score = ops.mean_silhouette(assigned, "prediction", ["titleIndex", "companyIndex"])
    return assigned.select("title", "company", "titleIndex", "companyIndex", "prediction") \
        .withColumn("silhouette", F.lit(score.select("silhouette").scalar()))


def kmeans_centres(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Fitted centres of k-means on clean postings' rank features, numbered by centre order."""
    indexed, _ = _indexed_postings(spark, tables_dir)
    model = ops.fit_kmeans(indexed, k, seed)
    centres = sorted(tuple(float(v) for v in c) for c in model.clusterCenters())
    return spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(centres)],
                                 "cluster int, centre_title_index double, centre_company_index double")


def clustering_silhouette(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the k-means clustering of clean postings."""
    indexed, _ = _indexed_postings(spark, tables_dir)
    model = ops.fit_kmeans(indexed, k, seed)
    assigned = ops.assign_clusters(indexed, model, renumber=True)
    return ops.mean_silhouette(assigned, "prediction", ["titleIndex", "companyIndex"])


def choose_k_by_silhouette(spark: SparkSession, tables_dir: str, k_min: int = 2, k_max: int = 10,
                           seed: int = 1, parallel_fits: int = 3) -> DataFrame:
    """Fit k-means for each k in [k_min, k_max]; silhouette and cost per k, best k flagged.

    The fits are independent, so up to ``parallel_fits`` of them are
    submitted at once from driver threads; each is still a distributed
    job.  Postings with the same title and company are one weighted point,
    so a fit's passes grow with the distinct pairs only.
    """
    from concurrent.futures import ThreadPoolExecutor

    indexed, _ = _indexed_postings(spark, tables_dir)
    points = materialize(spark, indexed.groupBy("titleIndex", "companyIndex").agg(F.count("*").alias("postings"))
                         .withColumn("features", F.array("titleIndex", "companyIndex")), new_folder(spark, "weighted-points"))

    def evaluate(k: int):
        # Each fit caches its own (vector, norm) instances for its iterations.
        model = ops.fit_kmeans(points, k, seed, weight_col="postings")
        assigned = ops.assign_clusters(points, model, renumber=True)
        score = ops.mean_silhouette(assigned, "prediction", ["titleIndex", "companyIndex"], "postings").first()
        return k, len(model.clusterCenters()), score["silhouette"], float(model.summary.trainingCost)

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        results = list(pool.map(evaluate, range(k_min, k_max + 1)))
    scored = [r for r in results if r[2] is not None]
    best = max(scored, key=lambda r: (r[2], -r[0]))[0] if scored else None
    return spark.createDataFrame(
        [(k, n, s, c, k == best) for k, n, s, c in results],
        "k int, clusters int, silhouette double, cost double, chosen boolean")


def cluster_size_profile(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 1,
                         top: int = 3) -> DataFrame:
    """Per fitted cluster: size, centre and its most common titles and companies."""
    indexed, _ = _indexed_postings(spark, tables_dir)
    model = ops.fit_kmeans(indexed, k, seed)
    assigned = ops.assign_clusters(indexed, model, renumber=True)
    return ops.cluster_profile(assigned, model, top)


def assign_feed_to_clusters(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 1,
                            label_mapping: str | None = None) -> DataFrame:
    """Index the feed's open postings with the label mapping and give each its nearest centre.

    ``label_mapping`` names a mapping that ``category_index_mapping`` saved;
    without it, one is fitted on the clean postings, as the model is.
    Labels that the mapping lacks get the index one past its last.
    """
    indexed, mapping = _indexed_postings(spark, tables_dir, label_mapping)
    model = ops.fit_kmeans(indexed, k, seed)
    current = open_now(latest_snapshots(read_job_post_feed(spark, tables_dir)))
    feed_points = ops.index_postings(current.select("post_id", "Title", "Company"), mapping,
                                     "Title", "Company", handle_unseen="keep")
    assigned = ops.assign_clusters(feed_points, model, renumber=True)
    return assigned.select("post_id", "Title", "Company", "titleIndex", "companyIndex", "prediction")
