"""SparkSession settings that suit the posting jobs.

The jobs run on any session.  ``build_session`` is a convenience for
scripts and tests: it turns on adaptive execution (runtime coalescing,
skew-join splitting and size-checked broadcast conversion), pins the
session time zone to UTC (the feed's timestamps are UTC instants), keeps
the web UI off and uses the RocksDB state store so that streaming state
spills to local disk and is checkpointed instead of living on the heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "hirelens",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    ``shuffle_partitions`` should be sized so that one shuffle partition
    holds roughly 128-256 MB at the target data size; adaptive execution
    coalesces small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
