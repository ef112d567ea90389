"""Near-duplicate documents: SimHash fingerprints linked by covering bit masks.

A fingerprint summarises the word shingles of a whole text in 64 bits. Two fingerprints
within ``radius`` bits of each other always agree on at least one of the ``2**(radius+1)-1``
covering masks, so candidates need only be compared inside groups that agree on a mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import lower_ascii, staged, text_bytes
from strata.llm.components import connected_components

BITS = 64
HASH_SEED = 42
#: Distinct fingerprints up to which a group is compared directly; larger groups meet at shared neighbours.
DIRECT_GROUP = 1024


def fingerprint(words: list[bytes], shingle_words: int) -> int:
    """SimHash of the word shingles (repeats included) as a signed 64-bit number; 0 without words."""
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every document. Words are runs without ASCII white space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = lower_ascii(batch.column(1))
            prints = [fingerprint(t.as_py().split(), shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    source = docs.select(F.col("doc_id").cast("long"), text_bytes())
    return source.mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bits are all absent from at least one of them.

    Every bit position carries a non-zero label of ``radius + 1`` binary digits; mask v keeps
    the positions whose label shares an odd number of ones with v. Any ``radius`` labels have
    a common v with which each shares an even number.
    """
    vectors = 2 ** (radius + 1) - 1
    labels = [i % vectors + 1 for i in range(BITS)]
    return [
        sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(most: int) -> list[int]:
    """All bit patterns with up to ``most`` ones."""
    return [_signed(sum(1 << i for i in c)) for n in range(most + 1) for c in combinations(range(BITS), n)]


def _compare_groups(radius: int):
    """Links each member of a group to the smallest document of its component inside the group."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            nodes, roots = [], []
            for docs, prints in zip(frame["docs"], frame["prints"], strict=True):
                docs, prints = np.asarray(docs, np.int64), np.asarray(prints, np.int64).view(np.uint64)
                near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
                root, last = docs, None
                while last is None or (root != last).any():
                    last, root = root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1)
                nodes.append(docs[root != docs])
                roots.append(root[root != docs])
            yield pd.DataFrame({"a": np.concatenate(nodes), "b": np.concatenate(roots)} if nodes else {"a": [], "b": []})

    return run


def _neighbour_links(crowded: DataFrame, radius: int) -> DataFrame:
    """Links among the fingerprints of oversized groups, without comparing pairs.

    Two fingerprints are within ``radius`` bits exactly if some point is at most half that
    distance from one and the rest from the other. Each fingerprint visits a fixed number
    of points, and everyone who reaches a point is linked to one fingerprint near it.
    """

    def visits(most: int, name: str) -> DataFrame:
        flips = F.explode(F.array(*[F.lit(f) for f in _flips(most)]))
        return crowded.select(F.col("doc").alias(name), "fingerprint", flips.alias("flip")).select(
            name, F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
        )

    near = visits(radius // 2, "a").groupBy("point").agg(F.min("a").alias("a"), F.max("a").alias("other"))
    far = visits(radius - radius // 2, "b")
    return near.join(far, "point").select("a", "b").distinct().unionByName(near.selectExpr("a", "other as b"))


def link_fingerprints(nodes: DataFrame, radius: int, direct_group: int = DIRECT_GROUP) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits.

    ``nodes`` has one row (doc, fingerprint) per distinct fingerprint. The links span the
    same components as all close pairs do, without listing every pair.
    """
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in covering_masks(radius)])
    keyed = nodes.select("doc", "fingerprint", F.posexplode(masks).alias("mask", "kept"))
    sizes = keyed.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    grouped = keyed.join(sizes, ["mask", "kept"])
    direct = (
        grouped.where(F.col("members") <= direct_group)
        .groupBy("mask", "kept")
        .agg(F.collect_list(F.struct("doc", "fingerprint")).alias("m"))
        .select(F.col("m.doc").alias("docs"), F.col("m.fingerprint").alias("prints"))
        .mapInPandas(_compare_groups(radius), "a long, b long")
    )
    crowded = grouped.where(F.col("members") > direct_group).select("doc", "fingerprint").distinct()
    return direct.unionByName(_neighbour_links(crowded, radius))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, direct_group: int = DIRECT_GROUP
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns (doc_id, fingerprint long, component_id), one row per input row; component_id is
    the smallest doc_id of the group. Null and blank texts have fingerprint 0 and group like
    any other; texts shorter than a shingle count as one shingle. Columns other than doc_id
    and text are ignored. An empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, shingle_words))
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")))
    groups = connected_components(link_fingerprints(nodes, radius, direct_group))
    owners = nodes.join(groups, F.col("doc") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc").alias("component_id")
    )
    return prints.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")
