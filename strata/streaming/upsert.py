"""A keyed table maintained by micro-batch upserts, with exactly-once batch application.

Each committed micro-batch writes a complete new version of the table into
``{root}/versions/{batch_id}`` and then appends the batch id to ``{root}/commits``.
A batch merges into the newest committed version *older than itself*, so when a
query restarts and replays a batch whose output was written but whose offsets were
not yet committed, the replay recomputes the same version from the same parent and
overwrites it: no row is lost or applied twice. Readers see the newest committed
version. Only the DataFrame API is used, so the root may be any shared file system.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: str, schema):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.order = order
        self.schema = schema

    def _version_path(self, batch_id: int) -> str:
        return os.path.join(self.root, "versions", f"{batch_id:012d}")

    def _commits_path(self) -> str:
        return os.path.join(self.root, "commits")

    def committed_before(self, batch_id: int | None = None) -> int | None:
        """Newest committed batch id (optionally strictly older than ``batch_id``)."""
        try:
            commits = self.spark.read.parquet(self._commits_path())
        except AnalysisException:
            return None
        if batch_id is not None:
            commits = commits.where(F.col("batch_id") < batch_id)
        row = commits.agg(F.max("batch_id")).first()
        return None if row[0] is None else int(row[0])

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The table as of the newest commit (older than ``batch_id`` when given)."""
        version = self.committed_before(batch_id)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(version))

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes``: per key the row with the greatest ``order`` wins.

        On equal ``order`` the stored row is kept, so an older or equal version that
        arrives later changes nothing.
        """
        cols = [f.name for f in self.schema.fields]
        payload = [c for c in cols if c not in self.keys and c != self.order]
        old = self.read(batch_id).withColumn("_stored", F.lit(1))
        new = changes.select(*cols).withColumn("_stored", F.lit(0))
        best = old.unionByName(new).groupBy(*self.keys).agg(
            F.max(F.struct(self.order, "_stored", *payload)).alias("_r")
        )
        merged = best.select(*self.keys, F.col(f"_r.{self.order}").alias(self.order),
                             *[F.col(f"_r.{c}").alias(c) for c in payload]).select(*cols)
        merged.write.mode("overwrite").parquet(self._version_path(batch_id))
        self.spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("append").parquet(
            self._commits_path()
        )


def replace_by_key(spark: SparkSession, root: str, keys: Sequence[str], schema) -> "VersionedTable":
    """A versioned table whose upserts always replace the stored row of a key.

    Used for sinks fed by a streaming aggregation in update mode, whose rows already
    carry the new full value of each changed key. Implemented by ordering on the batch
    id, which grows with every batch.
    """
    return VersionedTable(spark, root, keys, "batch_id", schema)
