"""Jobs: each takes a SparkSession and the folder holding the posting tables.

Every job reads whole tables (``job_posts``, ``job_post_lines``,
``job_post_feed``) and returns a lazy DataFrame, except where a job must
write (tables, checkpoints, exports) before it can answer.
"""
