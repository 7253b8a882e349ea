"""CSV exports: line parsing against Python's csv module, quarantine, ingest restarts, file readers."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from hirelens.plans import lines as jobs
from hirelens.sources import csv_files, csv_lines, ingest
from tests.conftest import duck_rows, rows_of


@pytest.mark.parametrize("name,sql", [("repeated_csv_lines", jobs.REPEATED_CSV_LINES_SQL),
                                      ("quarantine_malformed_lines", jobs.QUARANTINE_MALFORMED_LINES_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    assert rows_of(getattr(jobs, name)(spark, tables)) == duck_rows(sql, tables)


def _python_parse(rows):
    out = []
    for r in rows:
        if r.line_number == 1 or r.line == "":
            continue
        fields = next(csv.reader([r.line]))
        values = [v if v != "" else None for v in fields[:8]] + [None] * max(0, 8 - len(fields))
        out.append((r.file_name, r.line_number, *values, r.line if len(fields) != 8 else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_positional_scan_matches_python_csv(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{tables}/job_post_lines.parquet")
    assert rows_of(jobs.csv_scan_positional(spark, tables)) == _python_parse(raw.collect())


def test_inferred_scan_uses_header_names(spark, sf_mid):
    got = jobs.csv_scan_inferred(spark, sf_mid)
    assert got.columns == ["Title", "Company", "Location", "Type", "Level", "YearsExp", "Country", "Skills"]
    positional = jobs.csv_scan_positional(spark, sf_mid).drop("file_name", "line_number", "corrupt_record")
    assert rows_of(got) == rows_of(positional)


def test_field_count_edges(spark):
    rows = [('a,"b,""c"",d",e',), ("x,,\"\",y",), ("only,two",), ("",), ('"q"',), ('a "b,c" d,e',),
            ('"x,y","",z',)]
    df = spark.createDataFrame(rows, "line string").select("line", csv_lines.field_count("line").alias("n"))
    got = [(r.line, r.n) for r in df.collect()]
    assert [n for _, n in got] == [len(next(csv.reader([line]))) if line else 1 for line, _ in got]
    assert [n for _, n in got] == [3, 4, 2, 1, 1, 3, 3]


def test_type_inference_casts_numeric_columns(spark):
    df = spark.createDataFrame([("1", "1.5", "a"), ("20", None, "b")], "x string, y string, z string")
    assert csv_lines.infer_column_types(df, ["x", "y", "z"]).dtypes == [("x", "bigint"), ("y", "double"),
                                                                         ("z", "string")]


def test_quarantine_accounts_for_every_line(spark, sf_mid, scratch):
    lines = spark.read.parquet(f"{sf_mid}/job_post_lines.parquet")
    counts = {r.outcome: r.lines for r in jobs.quarantine_lines(lines, f"{scratch}/q").collect()}
    data = lines.where((F.col("line_number") > 1) & (F.col("line") != "")).count()
    assert sum(counts.values()) == data and counts["valid"] > 0


def test_ingest_resumes_after_a_crash_and_never_repeats(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/job_post_lines.parquet")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    root = f"{scratch}/table"
    first = lines.where(F.col("file_name").isin(files[: len(files) // 2]))
    assert ingest.ingest_new_files(first, root) == len(files) // 2
    # A run that died after writing data but before its manifest leaves nothing visible.
    crashed = f"{root}/data/run=000000000000001-crashed"
    spark.createDataFrame([("ghost.csv", 2) + (None,) * 8],
                          ingest.read_postings_table(spark, root).schema).write.parquet(crashed)
    assert ingest.ingest_new_files(lines, root) == len(files) - len(files) // 2
    assert ingest.ingest_new_files(lines, root) == 0
    got = ingest.read_postings_table(spark, root)
    valid = csv_lines.parsed_postings(csv_lines.classify_lines(lines).where(F.col("reason").isNull()))
    assert rows_of(got) == rows_of(valid)


EDGE_CSV = '''Title,Company,Location,Type,Level,YearsExp,Country,Skills
"Lead ""Data"", Core",r1,L,T,V,1+ Yrs of Exp,C,"a, b"
"Quoted",r2,L,T,V,1+ Yrs of Exp,C,a
Short,r3,L
Long,r4,L,T,V,1+ Yrs of Exp,C,a,extra
Gap,r5,,T,V,1+ Yrs of Exp,C,a
Tail,r6,L,T,V,1+ Yrs of Exp,C,
Pad,r7, L ,T,"",1+ Yrs of Exp,C,a
'''


def test_file_readers_on_quoting_and_bad_widths(spark, scratch):
    path = os.path.join(scratch, "edge.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(EDGE_CSV)
    rows = {r.company: r for r in csv_files.read_csv_positional(spark, path).persist().collect()}
    assert rows["r1"].title == 'Lead "Data", Core' and rows["r1"].skills == "a, b"
    assert rows["r2"].title == "Quoted"
    assert rows["r3"].type is None and rows["r3"]._corrupt_record is not None
    assert rows["r4"].skills == "a" and rows["r4"]._corrupt_record is not None
    assert rows["r5"].location is None and rows["r5"]._corrupt_record is None
    assert rows["r6"].skills is None and rows["r6"]._corrupt_record is None
    assert rows["r7"].location == " L " and rows["r7"].level is None
    inferred = csv_files.read_csv_inferred(spark, path)
    assert inferred.columns[:8] == ["Title", "Company", "Location", "Type", "Level", "YearsExp", "Country",
                                    "Skills"]
    assert inferred.count() == 7


def test_csv_round_trip_through_files(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/job_posts.parquet")
    path = f"{scratch}/csv"
    (raw.write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = csv_files.read_csv_positional(spark, path).persist()
    assert back.where(F.col("_corrupt_record").isNotNull()).count() == 0
    # An empty text reads back as null, so compare with empty strings taken as null.
    expected = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])
    assert rows_of(back.drop("_corrupt_record")) == rows_of(expected)


def test_lines_with_very_many_fields(spark):
    wide = ['a,"b,""c""",,d,e,f,g,h' + ",x" * 30_000, "a," * 30_000, '"' + "t," * 20_000 + '",b', "a,b,c" + "y" * 30_000]
    lines = spark.createDataFrame([("f", 1, ",".join("Title Company Location Type Level YearsExp Country Skills".split()))]
                                  + [("f", n, line) for n, line in enumerate(wide, 2)], "file_name string, line_number long, line string")
    rows = lines.where("line_number > 1").collect()
    limit = csv.field_size_limit(1 << 20)
    assert rows_of(csv_lines.scan_positional(lines)) == _python_parse(rows)
    assert csv_lines.scan_with_header(lines, infer_types=False).count() == len(wide)
    csv.field_size_limit(limit)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_rankings_from_lines_and_files(spark, data_root, folder, scratch):
    tables = f"{data_root}/{folder}"
    parsed = jobs.csv_scan_inferred(spark, tables)
    parsed.coalesce(1).write.parquet(f"{scratch}/parsed")
    os.makedirs(f"{scratch}/tables")
    os.rename(next(f.path for f in os.scandir(f"{scratch}/parsed") if f.name.endswith(".parquet")), f"{scratch}/tables/job_posts.parquet")
    wanted = duck_rows(jobs.CSV_EXPORT_RANKINGS_SQL, f"{scratch}/tables")
    assert rows_of(jobs.csv_export_rankings(spark, tables)) == wanted

    rows = spark.read.parquet(f"{tables}/job_post_lines.parquet").distinct().orderBy("file_name", "line_number").collect()
    os.makedirs(f"{scratch}/exports")
    for row in rows:
        with open(f"{scratch}/exports/{row.file_name}", "a", encoding="utf-8") as out:
            out.write(row.line + "\n")
    if folder == "sf0.01":
        assert rows_of(jobs.csv_export_rankings(spark, f"csv:{scratch}/exports")) == wanted
