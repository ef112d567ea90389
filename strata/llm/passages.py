"""Remove passages that an earlier document already holds, word window by word window.

Each task hashes the windows of its own documents and settles repeats among them at once, so
a passage shared by very many documents reaches its hash range as one entry a task. Entries
travel in packed arrays, one row per sender and hash range; each range is settled in one place
and answers its senders the same way. Windows settled by their sender form a range of its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import text_bytes

WINDOW_WORDS = 13
#: Words a task gathers before it settles them and sends the rest on.
GATHERED_WORDS = 2_000_000
#: Text behind one hash range, on average.
RANGE_BYTES = 16 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = re.compile(rb"([\x20\x09-\x0D]+)")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Python's own 64-bit hash of each word; equal in all tasks, as Spark fixes its seed."""
    if not os.environ.get("PYTHONHASHSEED", "random").isdigit():
        raise RuntimeError("PYTHONHASHSEED must be the same number in all Python workers")
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive word hashes; never 0."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(count, np.uint64)
    for i in range(size):
        mixed = mixed * FACTOR + words[i : i + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.maximum(mixed, np.uint64(1))


def _held_earlier(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """True where an equal hash belongs to a smaller document.

    Equal hashes share their high bits, so each eighth of the hashes is sorted on its own:
    the copies that sorting needs stay small.
    """
    held = np.zeros(len(hashes), bool)
    eighth = (hashes >> np.uint64(61)).astype(np.uint8)
    for number in range(8):
        at = np.flatnonzero(eighth == number)
        if len(at):
            at = at[np.argsort(hashes[at])]
            part, owners = hashes[at], docs[at]
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            least = np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.append(starts, len(part))))
            held[at] = owners > least
    return held


def _pack(values: np.ndarray) -> bytes:
    """Bytes of the values, all lowest bytes first: high bytes repeat and compress away."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


WINDOWS = "sender long, hash_range long, docs binary, counts binary, starts binary, hashes binary"
ANSWERS = "sender long, docs binary, starts binary"


def _send_windows(size: int, ranges: int):
    """Per sender: rows (hash range, documents, windows per document, their starts, their hashes).

    Windows that a smaller document of the same task already holds are settled: their hash is
    zero, and they go to a negative range that belongs to their sender alone.
    """

    def settle(sender: int, docs: list[int], hashed: list[np.ndarray]) -> pa.RecordBatch:
        order = sorted(range(len(docs)), key=docs.__getitem__)
        docs, hashed = np.array(docs, np.int64)[order], [hashed[i] for i in order]
        lengths = np.array([len(h) for h in hashed])
        flat, owner = np.concatenate(hashed), np.repeat(np.arange(len(docs)), lengths)
        starts = np.concatenate([np.arange(n, dtype=np.uint32) for n in lengths])
        group = (flat % np.uint64(ranges)).astype(np.min_scalar_type(ranges))  # short integers sort faster
        settled = _held_earlier(flat, docs[owner])
        flat[settled], group[settled] = 0, ranges
        by_range = np.argsort(group, kind="stable")
        rows = []
        for number, at in enumerate(np.split(by_range, np.searchsorted(group[by_range], np.arange(1, ranges + 1)))):
            if len(at):
                counts = np.bincount(owner[at], minlength=len(docs))
                held = np.flatnonzero(counts)
                parts = (docs[held], counts[held].astype(np.uint32), starts[at], flat[at])
                rows.append((sender, number if number < ranges else -1 - sender, *map(_pack, parts)))
        types = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["sender", "hash_range", "docs", "counts", "starts", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, hashed, gathered = [], [], 0
        sender = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = text.as_py().split()
                if len(words) < size:
                    continue
                docs.append(doc_id)
                hashed.append(window_hashes(word_hashes(words), size))
                gathered += len(words)
                if gathered >= GATHERED_WORDS:
                    yield settle(sender, docs, hashed)
                    sender, docs, hashed, gathered = sender + 1, [], [], 0
        if docs:
            yield settle(sender, docs, hashed)

    return run


def _columns(table: pa.Table, **kinds: str) -> list[list[np.ndarray]]:
    return [[_unpack(v, kind) for v in table.column(name).to_pylist()] for name, kind in kinds.items()]


def _settle_range(table: pa.Table) -> pa.Table:
    """Answer each sender with its windows of one hash range that a smaller document holds."""
    docs, counts, starts, hashes = _columns(table, docs="<i8", counts="<u4", starts="<u4", hashes="<u8")
    ends = np.cumsum([len(s) for s in starts])
    docs = np.repeat(np.concatenate(docs), np.concatenate(counts))
    starts, hashes = np.concatenate(starts), np.concatenate(hashes)
    lost = (hashes == 0) | _held_earlier(hashes, docs)
    answers = [
        (sender, _pack(docs[begin:end][lost[begin:end]]), _pack(starts[begin:end][lost[begin:end]]))
        for sender, begin, end in zip(table.column("sender").to_pylist(), [0, *ends[:-1]], ends, strict=True)
        if lost[begin:end].any()
    ]
    return pa.table([list(c) for c in zip(*answers, strict=True)] or [[], [], []], schema=pa.schema(
        [("sender", pa.int64()), ("docs", pa.binary()), ("starts", pa.binary())]
    ))


def _by_document(table: pa.Table) -> pa.Table:
    """(doc_id, starts) from all answers to one sender."""
    docs, starts = map(np.concatenate, _columns(table, docs="<i8", starts="<u4"))
    order = np.argsort(docs, kind="stable")
    docs, starts = docs[order], starts[order]
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    blobs = [s.tobytes() for s in np.split(starts, first[1:])]
    return pa.table({"doc_id": pa.array(docs[first], pa.int64()), "starts": pa.array(blobs, pa.binary())})


def repeated_windows(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, starts): for each document, packed starts of the windows that a smaller doc_id holds too."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, size // RANGE_BYTES)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    sent = texts.mapInArrow(_send_windows(window_words, ranges), WINDOWS)
    answers = sent.groupBy("hash_range").applyInArrow(_settle_range, ANSWERS)
    return answers.groupBy("sender").applyInArrow(_by_document, "doc_id long, starts binary")


def cut_words(text: bytes, covered: np.ndarray) -> bytes:
    """``text`` without its covered words and the white space after each."""
    parts = WHITE_SPACE.split(text)  # word, space, word, ...; the first or last word may be empty
    lead = b"" if parts[0] else b"".join(parts[:2])
    parts = parts if parts[0] else parts[2:]
    return lead + b"".join(b"".join(parts[2 * i : 2 * i + 2]) for i in np.flatnonzero(~covered))


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word inside a window of ``window_words`` words that a smaller doc_id holds too.

    Windows are judged on the input, whatever is removed elsewhere; a passage that repeats
    only inside its own document stays. Returns the columns of ``docs`` with ``text`` cut and
    ``n_words``, ``n_removed`` long added (columns of those names are replaced). Texts without
    a repeated passage, null ones included, come back unchanged; rows with the same doc_id
    count as one document. An empty table stays empty.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, cuts = [], [], []
            for text, found in zip(batch.column("text").cast(pa.binary()), batch.column("__found").to_pylist(), strict=True):
                text = text.as_py()
                total = len(text.split()) if text else 0
                edges = np.zeros(total + 1, np.int64)
                for starts in found or []:
                    at = np.frombuffer(starts, np.uint32)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window_words, -1)
                covered = np.cumsum(edges)[:total] > 0
                texts.append(cut_words(text, covered) if covered.any() else text)
                totals.append(total)
                cuts.append(int(covered.sum()))
            kept = {"text": pa.array(texts, pa.binary()).cast(pa.string())}
            arrays = [kept.get(c, batch.column(i)) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(totals, pa.int64()), pa.array(cuts, pa.int64())], [*columns, "n_words", "n_removed"]
            )

    found = repeated_windows(docs, window_words).groupBy("doc_id").agg(F.collect_list("starts").alias("__found"))
    joined = docs.select(*columns).join(found, "doc_id", "left").select(*columns, "__found")
    zero = F.lit(0).cast("long")
    schema = docs.select(*columns, zero.alias("n_words"), zero.alias("n_removed")).schema
    return joined.mapInArrow(run, schema)
