"""Grouping postings by the skills they ask for: spherical k-means over sets of skills."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.skills import strip_piece, wrapped_pieces
from hirelens.operators.relations import in_parts
from hirelens.sources.sinks import materialize
from hirelens.sources.workspace import new_folder

# Places of the vectors that clusters are fitted on; a centre holds one number for each.
FEATURES = 1 << 16
# Sets of one cluster that make a skill common in it.
COMMON_SETS = 10_000


def skill_sets(postings: DataFrame) -> DataFrame:
    """Postings that name a skill, with their different skills in order as ``skill_set``."""
    tokens = F.transform(wrapped_pieces("skills"), lambda p: strip_piece(p))
    found = F.array_sort(F.array_distinct(F.filter(tokens, lambda t: t != "")))
    return postings.withColumn("skill_set", found).where(F.size("skill_set") > 0)


def with_similarity(placed: DataFrame, common: int = COMMON_SETS) -> DataFrame:
    """``placed`` (skill_set, n, label) with the cosine of each set and the mean vector of its label's postings.

    A skill that ``common`` sets of a label have would bring them all to one task.
    There are few such skills, so their weights go to the sets instead.
    """
    spark = placed.sparkSession
    # The written numbers stand for the sets, which would otherwise be repeated for each of their skills.
    placed = materialize(spark, placed.withColumn("number", F.monotonically_increasing_id()), new_folder(spark, "numbered-sets"))
    terms = placed.select("number", "label", "n", (1 / F.sqrt(F.size("skill_set"))).alias("part"), F.explode("skill_set").alias("skill"))
    sums = materialize(spark, terms.groupBy("label", "skill").agg(F.sum(F.col("part") * F.col("n")).alias("weight"), F.count("*").alias("sets")),
                       new_folder(spark, "skill-weights"))
    lengths = sums.groupBy("label").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    is_common = F.col("sets") >= common
    key, terms = ["label", "skill"], terms.drop("n")
    often = F.broadcast(sums.where(is_common).drop("sets"))
    weighted = terms.join(often, key).unionByName(terms.join(often, key, "left_anti").join(sums.where(~is_common).drop("sets"), key))
    dots = weighted.groupBy("number").agg(F.sum(F.col("part") * F.col("weight")).alias("dot"))
    return (placed.join(dots, "number").join(lengths, "label")
            .select("skill_set", "n", "label", F.least(F.lit(1.0), F.col("dot") / F.col("norm")).alias("similarity")))


def clustered_sets(sets: DataFrame, k: int, seed: int) -> DataFrame:
    """(skill_set, n, label): ``k`` labels for different sets of skills (skill_set, n), or one for each of fewer sets."""
    spark = sets.sparkSession
    total = sets.count()
    if total <= k:
        return sets.withColumn("label", F.xxhash64("skill_set"))
    vectors = HashingTF(inputCol="skill_set", outputCol="features", numFeatures=FEATURES, binary=True).transform(in_parts(sets, total))
    model = KMeans(k=k, seed=seed, maxIter=40, distanceMeasure="cosine", weightCol="n").fit(vectors)
    placed = materialize(spark, model.transform(vectors).select("skill_set", "n", F.col("prediction").cast("long").alias("label")),
                         new_folder(spark, "skill-set-labels"))
    missing = k - placed.select("label").distinct().count()
    if not missing:
        return placed
    # Clusters that came out empty take the sets that fit their own cluster least, never the last of one.
    fits = with_similarity(placed)
    best = fits.groupBy("label").agg(F.max_by("skill_set", F.struct("similarity", "skill_set")).alias("best"))
    loose = (fits.join(best, "label").where("skill_set <> best").orderBy("similarity", "skill_set").limit(missing)
             .select("skill_set", F.xxhash64("skill_set").alias("own")))
    return placed.join(loose, "skill_set", "left").select("skill_set", "n", F.coalesce("own", "label").alias("label"))


def skill_profile_clusters(postings: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """(title, company, skills, cluster, similarity) of every posting that names a skill.

    All skills of a posting weigh the same.  Postings with equal sets of skills
    share a cluster, so each set is clustered once, weighted by its
    postings.  Cluster 0 has the most postings; ``similarity`` is the cosine of the
    posting and its cluster's mean.  ``k`` is at least 2.
    """
    spark = postings.sparkSession
    rows = skill_sets(postings.select("title", "company", "skills"))
    sets = materialize(spark, rows.groupBy("skill_set").agg(F.count("*").alias("n")), new_folder(spark, "skill-sets"))
    placed = materialize(spark, with_similarity(clustered_sets(sets, k, seed)), new_folder(spark, "skill-clusters"))
    # One row for each cluster.
    sizes = placed.groupBy("label").agg(F.sum("n").alias("size"), F.min("skill_set").alias("first"))
    numbers = sizes.select("label", (F.row_number().over(Window.orderBy(F.desc("size"), "first")) - 1).alias("cluster"))
    return rows.join(placed.join(F.broadcast(numbers), "label"), "skill_set").select("title", "company", "skills", "cluster", "similarity")
