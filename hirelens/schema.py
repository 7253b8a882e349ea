"""Column names and types of the posting tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight posting fields under their CSV header names, in file order.
RAW_COLUMNS = ["Title", "Company", "Location", "Type", "Level", "YearsExp", "Country", "Skills"]

# The same fields under the canonical (lower camel case) names used by the analyses.
CANONICAL_COLUMNS = ["title", "company", "location", "type", "level", "yearsExp", "country", "skills"]

RAW_TO_CANONICAL = dict(zip(RAW_COLUMNS, CANONICAL_COLUMNS))

# Experience text that the job site writes when the requirement is unknown.
UNKNOWN_EXPERIENCE = "null Yrs of Exp"

# The header line of a posting CSV export.
CSV_HEADER = ",".join(RAW_COLUMNS)

# Feed snapshot columns ahead of the eight posting fields.
FEED_KEY_COLUMNS = ["post_id", "posted_at", "scraped_at", "status"]
FEED_COLUMNS = FEED_KEY_COLUMNS + RAW_COLUMNS

CLOSED = "closed"
OPEN = "open"


def string_schema(names: list[str]) -> T.StructType:
    """A schema of nullable string fields with the given names."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


RAW_SCHEMA = string_schema(RAW_COLUMNS)
CANONICAL_SCHEMA = string_schema(CANONICAL_COLUMNS)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType(), True),
        T.StructField("posted_at", T.TimestampType(), True),
        T.StructField("scraped_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
