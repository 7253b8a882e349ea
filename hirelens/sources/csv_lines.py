"""Parsing CSV exports held as a table of physical lines.

Exports often land as raw text before anything parses them.  The table
``(file_name, line_number, line)`` keeps one row per physical line; line 1
of every file is its header.  Parsing stays on the JVM: ``from_csv``
splits a line at commas outside double quotes, removes the outer quotes
of a quoted field and turns ``""`` inside into ``"``; an empty field,
quoted or not, becomes null and spaces are kept.  The field count used to
flag malformed lines drops the content of every quoted field first and
counts the remaining commas, so quoted commas never count.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.schema import CANONICAL_COLUMNS, string_schema

CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}

# A quoted field: a double quote at the start of the line or right after a comma, then any
# characters other than a quote or doubled quotes, then the closing quote.  A quote inside an
# unquoted field is an ordinary character, as it is for Spark's CSV parser.
# Possessive runs match without recursion, however long the field.
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'

# The parser refuses lines with more fields than this.
_PARSED_FIELDS = 20_000
# One field up to the next comma; a quote that is never closed takes the rest of the line.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"|\z))?[^,]*+'


def field_count(line: str | Column = "line") -> Column:
    """Number of comma-separated fields of a CSV line, ignoring commas inside quoted fields."""
    text = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(text, _QUOTED_FIELD, "$1")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")


def parse_fields(line: str | Column, names: list[str]) -> Column:
    """A struct of the first ``len(names)`` fields of a CSV line (missing ones null)."""
    text = F.col(line) if isinstance(line, str) else line
    first = F.regexp_extract(text, f"^{_FIELD}(?:,{_FIELD}){{0,{len(names) - 1}}}", 0)
    text = F.when(F.length(text) > _PARSED_FIELDS, first).otherwise(text)
    return F.from_csv(text, string_schema(names).simpleString(), CSV_OPTIONS)


def header_names(header_line: str) -> list[str]:
    """Column names from a header line (a single short string, parsed on the driver)."""
    return next(csv.reader([header_line]))


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line except line 1 of its file and except empty lines."""
    return lines.where((F.col("line_number") > 1) & (F.col("line") != ""))


def file_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of every file: (file_name, header)."""
    return lines.where(F.col("line_number") == 1).select("file_name", F.col("line").alias("header"))


def single_header(lines: DataFrame) -> str:
    """The header line shared by all files; raises if the files disagree.

    Only distinct header texts reach the driver (at most two are fetched).
    """
    found = [r[0] for r in file_headers(lines).select("header").distinct().limit(2).collect()]
    if len(found) != 1:
        raise ValueError(f"expected one header shared by all files, found {found!r}")
    return found[0]


_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def infer_column_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast text columns whose every non-null value reads as a number (long, then double).

    One aggregation pass decides for all columns at once, as schema
    inference of a CSV reader does; other columns stay text.  A value is
    matched against a number pattern before any cast is attempted.
    """
    checks = []
    for c in columns:
        col = F.col(c)
        as_long = F.when(col.rlike(_INTEGER), col.try_cast("long"))
        as_double = F.when(col.rlike(_DECIMAL), col.try_cast("double"))
        checks.append(F.bool_and(col.isNull() | as_long.isNotNull()).alias(f"{c}__long"))
        checks.append(F.bool_and(col.isNull() | as_double.isNotNull()).alias(f"{c}__double"))
    numeric_columns = df.agg(*checks).collect()[0].asDict()
    out = []
    for c in columns:
        if numeric_columns[f"{c}__long"]:
            out.append(F.col(c).cast("long").alias(c))
        elif numeric_columns[f"{c}__double"]:
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def scan_with_header(lines: DataFrame, infer_types: bool = True) -> DataFrame:
    """Data rows of every file under the header's column names.

    A header repeated in the middle of a file is a data row here.  With
    ``infer_types`` numeric columns are cast as a CSV reader with schema
    inference would; text columns are returned as written.
    """
    names = header_names(single_header(lines))
    parsed = data_lines(lines).select(parse_fields("line", names).alias("r")).select("r.*")
    return infer_column_types(parsed, names) if infer_types else parsed


def scan_positional(lines: DataFrame, names: list[str] | None = None,
                    corrupt_col: str = "corrupt_record") -> DataFrame:
    """Data rows bound by position to eight canonical names, flagging wrong widths.

    ``corrupt_col`` holds the whole line when it has other than eight
    fields; such lines still yield their first fields (missing ones null).
    """
    names = names or CANONICAL_COLUMNS
    rows = data_lines(lines).select("file_name", "line_number", "line",
                                    parse_fields("line", names).alias("r"),
                                    field_count("line").alias("_fields"))
    return rows.select("file_name", "line_number", *[F.col(f"r.{n}").alias(n) for n in names],
                       F.when(F.col("_fields") != len(names), F.col("line")).alias(corrupt_col))


def classify_lines(lines: DataFrame, width: int = 8) -> DataFrame:
    """Every data line with the reason it is malformed, or a null reason when valid.

    Reasons: ``too_few_fields``, ``too_many_fields``, ``repeated_header``
    (the line equals its file's header).  Headers are looked up by file and
    line together, so that a file with most of the lines is no single key.
    """
    headers = file_headers(lines).distinct().select("file_name", F.col("header").alias("line"), F.lit(True).alias("is_header"))
    fields = F.col("fields")
    reason = (F.when(fields < width, F.lit("too_few_fields"))
              .when(fields > width, F.lit("too_many_fields"))
              .when(F.col("is_header"), F.lit("repeated_header")))
    return (data_lines(lines).withColumn("fields", field_count("line")).join(headers, ["file_name", "line"], "left")
            .select("file_name", "line_number", "line", reason.alias("reason")))


def parsed_postings(valid: DataFrame, names: list[str] | None = None) -> DataFrame:
    """(file_name, line_number, eight parsed fields) of valid lines."""
    names = names or CANONICAL_COLUMNS
    return valid.select("file_name", "line_number", parse_fields("line", names).alias("r")) \
        .select("file_name", "line_number", *[F.col(f"r.{n}").alias(n) for n in names])


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Data line texts occurring at least twice: occurrences and distinct files."""
    return (data_lines(lines).groupBy("line")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("file_name").alias("files"))
            .where(F.col("occurrences") >= 2))
