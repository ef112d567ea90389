"""Shuffle a corpus into shards in two passes, each within bounded memory.

The first pass scatters records into buckets small enough for memory by seeded hashes; the
second permutes each bucket. Together they give a uniform random order without a global sort.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20


def shard_of(key: str, shards: int, seed: int) -> Column:
    """Shard with the highest seeded hash for the key. One more shard takes rows only into itself."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.col(key), F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def shuffle_into_shards(
    docs: DataFrame, shards: int = 24, seed: int = 17, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Give every record a shard and a random, gapless slot in it.

    Returns all columns of ``docs`` and ``shard`` int, ``slot`` long (columns of those names
    are replaced). The shard depends on doc_id and the number of shards only; the order inside
    a shard on the seed too, so a repeated run gives the same files. Buckets count
    ``bucket_bytes`` of text on average whatever the size of the corpus, and equal texts
    scatter like any other. Null texts keep their rows; an empty table stays empty.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0] or 0
    buckets = max(1, -(-size // (shards * bucket_bytes)))
    place = [
        shard_of("doc_id", shards, seed).alias("__shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(buckets)).alias("__bucket"),
    ]
    counts = docs.select(*place).groupBy("__shard", "__bucket").count()
    before = Window.partitionBy("__shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__shard", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))

    def permute(table: pa.Table) -> pa.Table:
        shard, bucket, start = (table.column(c)[0].as_py() for c in ("__shard", "__bucket", "__start"))
        by_id = np.argsort(table.column("doc_id").to_numpy(), kind="stable")  # the order of arrival must not matter
        order = by_id[np.random.default_rng([seed, shard, bucket]).permutation(table.num_rows)]
        slots = pa.array(start + np.arange(table.num_rows), pa.int64())
        return (
            table.select(columns)
            .take(pa.array(order))
            .append_column("shard", pa.array(np.full(table.num_rows, shard, np.int32)))
            .append_column("slot", slots)
        )

    schema = docs.select(*columns, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")).schema
    placed = docs.select(*columns, *place).join(starts, ["__shard", "__bucket"])
    return placed.groupBy("__shard", "__bucket").applyInArrow(permute, schema)


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write shuffled records as Parquet, one folder per shard, files and rows in slot order."""
    shuffled.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
