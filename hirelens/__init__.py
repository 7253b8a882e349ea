"""Job-posting analytics on Apache Spark.

The package cleans scraped job-posting tables, ranks employers, titles,
locations and skills, parses experience requirements, follows a feed of
repeated scrapes as a stream, validates raw CSV exports and clusters
postings with k-means.  Every operator is a function from DataFrame to
DataFrame built on Spark SQL expressions, so the same code runs on a
laptop or a cluster; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
