"""The command line lists the jobs and runs one."""

from __future__ import annotations

import json
import os

from hirelens.__main__ import jobs, main


def test_every_job_takes_spark_and_tables(spark):
    names = jobs()
    assert {"top_companies", "clean_postings", "feed_dedupe_snapshots", "cluster_postings",
            "incremental_csv_ingest", "postings_report_export"} <= set(names)


def test_run_writes_the_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "top")
    assert main(["run", "top_companies", sf_small, "--param", "n=3", "--output", out, "--format", "json"]) == 0
    rows = [json.loads(line) for f in sorted(os.listdir(out)) if f.endswith(".json")
            for line in open(os.path.join(out, f), encoding="utf-8")]
    assert len(rows) == 3 and set(rows[0]) == {"company", "job_count", "share"}
