"""Frequency-rank features and k-means clustering of postings.

A posting becomes a point ``[titleIndex, companyIndex]``: each label's
0-based rank by number of postings (most common first, ties by label in
code-point order).  The features are unscaled ranks, so clusters group
postings by how *common* their title and company are, not by meaning.

Ranking does not hold the labels on the driver (as a fitted string
indexer would): labels are counted with a distributed aggregation,
range-partitioned in rank order and numbered with per-partition offsets.
The numbered mapping is written out, which both cuts the lineage (so a
recomputation can never renumber) and lets later jobs index new data
with the same mapping.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.operators.frequency import top_n_per_group, value_counts
from hirelens.sources.sinks import materialize

_PARTITION_BITS = 33


def consecutive_rank(df: DataFrame, order: list[Column], index_col: str) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without funnelling them through one task.

    Rows are range-partitioned and sorted within partitions; a row's number
    is its position in its partition plus the sizes of all earlier
    partitions.  The tagged rows are checkpointed so that the partition
    assignment (which depends on sampling) is fixed before offsets are
    computed.  Only one count per partition reaches the offset window.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_mid", _PARTITION_BITS)
    tagged = tagged.withColumn("_p", part).withColumn("_local", F.col("_mid") - F.shiftleft("_p", _PARTITION_BITS))
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per partition: a bound set by the partition count, safe to broadcast.
    numbered = tagged.join(F.broadcast(offsets.select("_p", "_offset")), "_p")
    return numbered.withColumn(index_col, F.col("_offset") + F.col("_local")).drop(
        "_mid", "_p", "_local", "_offset")


def label_ranks(df: DataFrame, column: str) -> DataFrame:
    """(label, postings, label_index) for one column; index 0 is the most common label."""
    counts = value_counts(df.select(F.col(column).alias("label")), "label", "postings")
    ranked = consecutive_rank(counts, [F.col("postings").desc(), F.col("label").asc()], "label_index")
    return ranked.select("label", "postings", F.col("label_index").cast("double"))


def fit_label_mapping(spark: SparkSession, df: DataFrame, path: str,
                      fields: tuple[str, ...] = ("title", "company")) -> DataFrame:
    """Rank the labels of each field and save the mapping at ``path``; returns it read back.

    All fields are counted in one aggregation and numbered in one range
    sort ordered by (field, postings desc, label); a field's indices are
    its global numbers minus the number of its first row.
    """
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("label"))
                                          for f in fields])).alias("p")).select("p.field", "p.label")
    counts = value_counts(pairs, ["field", "label"], "postings")
    ranked = consecutive_rank(counts, [F.col("field").asc(), F.col("postings").desc(), F.col("label").asc()],
                              "_number")
    # One row per field: a bound set by the caller's field list.
    firsts = ranked.groupBy("field").agg(F.min("_number").alias("_first"))
    mapping = ranked.join(F.broadcast(firsts), "field").select(
        "field", "label", "postings", (F.col("_number") - F.col("_first")).cast("double").alias("label_index"))
    return materialize(spark, mapping, path)


def apply_label_mapping(df: DataFrame, mapping: DataFrame, field: str, index_col: str,
                        source_col: str | None = None, handle_unseen: str = "keep",
                        size: int | None = None) -> DataFrame:
    """Add ``index_col`` by looking ``source_col`` up in the saved mapping of ``field``.

    ``handle_unseen``: ``keep`` gives unseen labels the index equal to the
    number of known labels (``size``, counted if not given), ``skip``
    drops their rows.  Spark decides by bytes whether to broadcast the
    mapping.
    """
    source_col = source_col or field
    known = mapping.where(F.col("field") == field).select(F.col("label").alias("_label"),
                                                          F.col("label_index").alias(index_col))
    size = known.count() if size is None else size
    how = "inner" if handle_unseen == "skip" else "left"
    joined = df.join(known, df[source_col] == known["_label"], how).drop("_label")
    if handle_unseen == "keep":
        joined = joined.withColumn(index_col, F.coalesce(F.col(index_col), F.lit(float(size))))
    return joined


def index_postings(df: DataFrame, mapping: DataFrame, title_col: str = "title",
                   company_col: str = "company", handle_unseen: str = "keep") -> DataFrame:
    """Add titleIndex, companyIndex and the feature array [titleIndex, companyIndex]."""
    # Labels per field: one small aggregation over the mapping, one row per field.
    sizes = {r["field"]: r["n"] for r in mapping.groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = apply_label_mapping(df, mapping, "title", "titleIndex", title_col, handle_unseen,
                              sizes.get("title", 0))
    out = apply_label_mapping(out, mapping, "company", "companyIndex", company_col, handle_unseen,
                              sizes.get("company", 0))
    return out.withColumn("features", F.array("titleIndex", "companyIndex"))


def fit_kmeans(points: DataFrame, k: int, seed: int = 1, features_col: str = "features",
               max_iter: int = 20, weight_col: str | None = None) -> KMeansModel:
    """Fit k-means (k-means|| start, Euclidean distance) on an array<double> or vector column.

    ``weight_col`` says how many equal points a row stands for.
    """
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    vector = F.col(features_col)
    if not isinstance(points.schema[features_col].dataType, VectorUDT):
        vector = array_to_vector(vector)
    means = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features")
    if weight_col is None:
        return means.fit(points.select(vector.alias("features")))
    return means.setWeightCol("weight").fit(points.select(vector.alias("features"), F.col(weight_col).alias("weight")))


def assign_clusters(points: DataFrame, model: KMeansModel, features_col: str = "features",
                    prediction_col: str = "prediction", renumber: bool = False) -> DataFrame:
    """Label each point with its nearest centre.

    With ``renumber`` clusters are numbered in ascending order of their
    centres (first coordinate, then the second), which makes the labels
    independent of the random start.
    """
    vector = F.col(features_col)
    if not isinstance(points.schema[features_col].dataType, VectorUDT):
        vector = array_to_vector(vector)
    labelled = model.copy({model.featuresCol: "_vector", model.predictionCol: prediction_col}).transform(
        points.withColumn("_vector", vector)).drop("_vector")
    if not renumber:
        return labelled
    centres = [tuple(c) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=centres.__getitem__)
    numbers = F.array(*[F.lit(order.index(k)) for k in range(len(centres))])
    return labelled.withColumn(prediction_col, F.get(numbers, F.col(prediction_col)))


def mean_silhouette(points: DataFrame, label_col: str, coords: list[str], weight_col: str | None = None) -> DataFrame:
    """Mean silhouette under squared Euclidean distance, as one row (silhouette, points).

    Closed form, no pairwise join: the mean squared distance from p to
    cluster c is ``|p|^2 - 2 p.mean(c) + mean(|q|^2 over c)``.  For p's own
    cluster of n points that mean includes p itself, so it is scaled by
    n / (n - 1).  A point alone in its cluster scores 0; with fewer than
    two non-empty clusters the silhouette is null.  ``weight_col`` says how
    many equal points a row stands for.
    """
    weight = F.lit(1) if weight_col is None else F.col(weight_col)
    sq = sum(F.col(c) * F.col(c) for c in coords)
    stats = points.groupBy(label_col).agg(
        F.sum(weight).alias("n"), F.sum(sq * weight).alias("s"),
        *[F.sum(F.col(c) * weight).alias(f"v{i}") for i, c in enumerate(coords)])
    # Sizes, means and mean squares of all clusters: k small rows.
    means = F.struct(F.col(label_col).alias("label"), "n", (F.col("s") / F.col("n")).alias("s"),
                     *[(F.col(f"v{i}") / F.col("n")).alias(f"v{i}") for i in range(len(coords))])
    clusters = stats.agg(F.collect_list(means).alias("_clusters")).first()[0]
    total = points.agg(F.coalesce(F.sum(weight), F.lit(0)).alias("points"))
    if len(clusters) < 2:
        return total.select(F.lit(None).cast("double").alias("silhouette"), "points")
    kind = points.schema[label_col].dataType
    every = {f: F.lit([c[f] for c in clusters]) for f in ("n", "s", *[f"v{i}" for i in range(len(coords))])}
    labels = F.array(*[F.lit(c["label"]).cast(kind) for c in clusters])
    own = F.array_position(labels, F.col(label_col)).cast("int") - 1
    distances = F.transform(every["s"], lambda s, k: sq + s - 2 * sum(
        F.col(c) * F.get(every[f"v{i}"], k) for i, c in enumerate(coords)))
    rows = points.select(own.alias("_own"), distances.alias("_d"), weight.alias("_w")).withColumn("_n", F.get(every["n"], F.col("_own")))
    a = F.get("_d", F.col("_own")) * F.col("_n") / (F.col("_n") - 1)
    b = F.array_min(F.filter("_d", lambda d, k: k != F.col("_own")))
    rows = rows.where("_own is not null").select("_n", "_w", F.when(F.col("_n") > 1, a).alias("_a"), b.alias("_b"))
    a, b = F.col("_a"), F.col("_b")
    score = (F.when(F.col("_n") <= 1, F.lit(0.0))
             .when(a < b, 1 - a / b).when(a > b, b / a - 1).otherwise(F.lit(0.0)))
    return rows.select(score.alias("_s"), "_w").agg((F.sum(F.col("_s") * F.col("_w")) / F.sum("_w")).alias("silhouette"),
                                                    F.sum("_w").alias("points"))


def cluster_profile(assigned: DataFrame, model: KMeansModel, top: int = 3) -> DataFrame:
    """Per cluster (numbered by centre): size, centre, and its most common titles and companies."""
    sizes = assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("size"))
    centres = sorted(tuple(float(v) for v in c) for c in model.clusterCenters())
    centre_x = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("prediction") + 1)
    centre_y = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("prediction") + 1)

    def top_labels(column: str) -> DataFrame:
        counts = value_counts(assigned, ["prediction", column], "n")
        best = top_n_per_group(counts, "prediction", column, "n", top)
        return best.groupBy("prediction").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("rank", column))),
                        lambda s: s[column]).alias(f"top_{column}s"))

    return (sizes.join(top_labels("title"), "prediction").join(top_labels("company"), "prediction")
            .select(F.col("prediction").alias("cluster"), "size", centre_x.alias("centre_title_index"),
                    centre_y.alias("centre_company_index"), "top_titles", "top_companys")
            .withColumnRenamed("top_companys", "top_companies"))
