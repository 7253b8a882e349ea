"""A Parquet table kept current by key, fed from ``foreachBatch``.

Streaming aggregations in *update* mode emit, per micro-batch, the new
value of every key the batch touched.  ``KeyedTable.merge`` records such
a batch; ``read`` returns, for every key, its newest row, leaving out keys
whose newest row was marked deleted.

Layout (merge-on-read):

* ``delta/version=<n>-<stream>-<batch>``: the rows of one batch of one
  stream, with a ``_deleted`` flag.  Writing a batch costs the size of the batch, not of the table.
* ``base/version=<n>``: a compacted snapshot of the whole table as of
  that version, written every ``compact_every`` batches.

A version counts only once Spark's job commit has left its ``_SUCCESS``
marker, so a merge that died half way is invisible and is redone when
the stream replays the batch; replaying a batch that was already
committed does nothing.  That makes the sink idempotent per batch id, as
``foreachBatch`` requires for exactly-once results after a restart.
Reading takes the newest base plus the later deltas and keeps the row of
the highest version per key: one partially aggregated shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.sources.workspace import list_children, path_exists

_PREFIX = "version="
_DELTA = "delta"
_BASE = "base"


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType,
                 compact_every: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    def _names(self, kind: str) -> dict[int, str]:
        """Folder names by version number, oldest first, whether committed or not."""
        return {int(n[len(_PREFIX):].split("-")[0]): n
                for n in sorted(list_children(self.spark, f"{self.root}/{kind}")) if n.startswith(_PREFIX)}

    def _committed(self, kind: str, name: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{kind}/{name}/_SUCCESS")

    def _newest_base(self, upto: int | None = None) -> int | None:
        """Version of the newest committed snapshot; older folders are not looked into."""
        return next((v for v, n in reversed(self._names(_BASE).items())
                     if (upto is None or v <= upto) and self._committed(_BASE, n)), None)

    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("_deleted", T.BooleanType(), False)])

    def _current(self, upto: int | None = None) -> DataFrame:
        """Newest row per key as of ``upto`` (default: everything committed), deleted rows dropped."""
        base = self._newest_base(upto)
        deltas = {v: n for v, n in self._names(_DELTA).items()
                  if (base is None or v > base) and (upto is None or v <= upto) and self._committed(_DELTA, n)}
        stored = self._stored_schema()
        parts = []
        for kind, versions in ((_BASE, {} if base is None else {base: self._names(_BASE)[base]}), (_DELTA, deltas)):
            parts += [self.spark.read.schema(stored).parquet(f"{self.root}/{kind}/{name}").withColumn("_version", F.lit(v))
                      for v, name in sorted(versions.items())]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        if not deltas:
            return rows.where(~F.col("_deleted")).select(*self.schema.fieldNames())
        values = [c for c in stored.fieldNames() if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "_version").alias("_row"))
        return (newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
                .where(~F.col("_deleted")).select(*self.schema.fieldNames()))

    def read(self) -> DataFrame:
        """The table as of the last committed batch."""
        return self._current()

    def merge(self, updates: DataFrame, batch: int, delete_when: Column | None = None, stream: str = "") -> None:
        """Record the rows of a stream's batch; rows matching ``delete_when`` delete their key.

        ``stream`` names the writer, by its checkpoint: batch numbers start
        again with every new checkpoint, so only the same batch of the same
        stream counts as a replay.
        """
        mark = f"-{hashlib.md5(stream.encode()).hexdigest()[:12]}-{batch}"
        known = self._names(_DELTA)
        if any(name.endswith(mark) and self._committed(_DELTA, name) for name in known.values()):
            return
        version = max(known, default=-1) + 1
        flag = F.lit(False) if delete_when is None else F.coalesce(delete_when, F.lit(False))
        (updates.select(*self.schema.fieldNames(), flag.alias("_deleted"))
         .write.mode("overwrite").parquet(f"{self.root}/{_DELTA}/{_PREFIX}{version:012d}{mark}"))
        base = self._newest_base()
        if version - (-1 if base is None else base) >= self.compact_every:
            self.compact(version)

    def compact(self, version: int) -> None:
        """Write the table as of ``version`` as a new base; later reads skip older deltas."""
        snapshot = self._current(version).withColumn("_deleted", F.lit(False))
        snapshot.write.mode("overwrite").parquet(f"{self.root}/{_BASE}/{_PREFIX}{version:012d}")
