"""Batch export of every service report as JSON records.

One run cleans the raw postings once, writes the clean table, and then
derives every report from that table, each written as a folder of
JSON-lines records (null fields left out):

``preview``, ``summary``, ``top_companies``, ``top_titles``,
``top_locations``, ``top_skills``, ``min_years`` and ``clusters`` (with
the clustering's silhouette written beside it in ``clusters_silhouette``).

The run fails if any report folder is missing its commit marker.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import cleaning, clustering, postings, profile, skills
from hirelens.sources.sinks import materialize, write_json_records
from hirelens.sources.tables import read_job_posts
from hirelens.sources.workspace import new_folder, path_exists

REPORTS = ["preview", "summary", "top_companies", "top_titles", "top_locations", "top_skills",
           "min_years", "clusters"]


def export_reports(spark: SparkSession, raw: DataFrame, output_root: str, n: int = 10, k: int = 2,
                   seed: int = 1) -> DataFrame:
    """Write every report below ``output_root``; returns (report, records) for each."""
    clean = materialize(spark, cleaning.clean_postings(raw), f"{output_root}/_clean_postings")
    mapping = clustering.fit_label_mapping(spark, clean.select("title", "company"), f"{output_root}/_label_mapping")
    indexed = clustering.index_postings(clean.select("title", "company"), mapping).persist(
        StorageLevel.MEMORY_AND_DISK)
    model = clustering.fit_kmeans(indexed, k, seed)
    assigned = clustering.assign_clusters(indexed, model, renumber=True)

    reports = {
        "preview": cleaning.canonical_columns(profile.preview(raw, n)),
        "summary": profile.summary_profile(raw),
        "top_companies": postings.top_by(clean, "company", "job_count", n),
        "top_titles": postings.top_by(clean, "title", "job_count", n),
        "top_locations": postings.top_by(clean, "location", "location_count", n),
        "top_skills": skills.top_skills(clean, n),
        "min_years": postings.min_years_experience(clean),
        "clusters": assigned.select("title", "company", "prediction"),
    }
    # Records are counted while they are written, so no report is read again.
    written = {name: Observation(name) for name in REPORTS}
    for name, df in reports.items():
        write_json_records(df.observe(written[name], F.count(F.lit(1)).alias("records")), f"{output_root}/{name}")
    silhouette = clustering.mean_silhouette(assigned, "prediction", ["titleIndex", "companyIndex"])
    write_json_records(silhouette, f"{output_root}/clusters_silhouette")
    indexed.unpersist()

    missing = [name for name in REPORTS + ["clusters_silhouette"]
               if not path_exists(spark, f"{output_root}/{name}/_SUCCESS")]
    if missing:
        raise RuntimeError(f"reports not written: {missing}")
    return spark.createDataFrame([(name, written[name].get["records"]) for name in REPORTS], "report string, records bigint")


def postings_report_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Run the whole export once and list the written reports, which are folders below ``output``."""
    return export_reports(spark, read_job_posts(spark, tables_dir), output or new_folder(spark, "reports"))
