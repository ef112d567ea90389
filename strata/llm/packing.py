"""Pack tokenised documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import tokenizer_file

END_ID = 1
CAPACITY = 2048
#: Documents, and bytes of text, packed together on average; the last window of such a group
#: may stay part empty. A text has at most one token per byte, so these bound a group's ids too.
GROUP_DOCS = 8192
GROUP_BYTES = 16 << 20
#: Distinct words whose ids a worker remembers.
CACHED_WORDS = 600_000

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token reaches across the start of " x", so texts may be cut there.
WORD_START = re.compile(r"(?= \S)")


class ByteTokenizer(dict):
    """Word -> little-endian 32-bit ids of a byte-level BPE vocabulary, remembered.

    The word stands without the space before it, unless it begins with a line break.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        return array("I", self.coder.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word if word[0] == "\n" else " " + word)
        if len(self) < CACHED_WORDS:  # frequent words come early
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if text.replace("\n", " ").split(" ") == text.split():
            # plain prose: every word follows one space or one line break
            first, *words = text.replace("\n", " \n").split(" ")
        else:
            first, *rest = WORD_START.split(text)
            words = (word[1:] for word in rest)
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@cache
def byte_tokenizer(ranks_path: str) -> ByteTokenizer:
    """The tokenizer of a file, kept from task to task of a worker."""
    return ByteTokenizer(ranks_path)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, tokenizer: str | None = None) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and cut it every ``capacity`` ids.

    Returns (doc_id, start, length, doc_tokens, ids), with ids as little-endian unsigned
    32-bit numbers. Null and empty texts give one piece with the end id alone. ``tokenizer``
    is a file of byte-BPE ranks, by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_tokenizer(tokenizer or tokenizer_file("byte_bpe_50k.tiktoken"))
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = coder.ids(text.as_py()) + end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        rows.append((doc_id, start, len(piece) // 4, total, piece))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def fullest_set(counts: np.ndarray, room: int) -> dict[int, int]:
    """Multiset of lengths, at most ``counts[length]`` of each, whose sum comes closest to ``room``.

    Bit s of ``reach`` tells whether some chosen multiset sums to s. Each step offers one
    batch of equal lengths; walking the steps back recovers how many of each were taken.
    """
    full, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in np.flatnonzero(counts[: room + 1])[::-1]:
        length, left, batch = int(length), min(int(counts[length]), room // int(length)), 1
        while left and not reach >> room & 1:
            batch = min(batch, left)
            steps.append((length, batch, reach))
            reach |= reach << (length * batch) & full
            left -= batch
            batch *= 2
        if reach >> room & 1:
            break
    at, taken = reach.bit_length() - 1, {}
    for length, batch, before in reversed(steps):
        if not before >> at & 1:
            taken[length] = taken.get(length, 0) + batch
            at -= length * batch
    return taken


def fill_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece, by minimum bin slack.

    Every window takes the longest piece left and the remaining lengths that fill it best;
    the same choice is repeated for as many windows as the counts allow.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    order = np.argsort(lengths, kind="stable")
    free = np.concatenate([[0], np.cumsum(counts)])[:-1]  # next unplaced piece of each length
    window, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            taken = fullest_set(counts, capacity - longest)
            counts[longest] += 1
            taken[longest] = taken.get(longest, 0) + 1
            times = min(int(counts[length]) // n for length, n in taken.items())
            at = 0
            for length, n in taken.items():
                pieces = order[free[length] : free[length] + n * times].reshape(times, n)
                window[pieces] = made + np.arange(times)[:, None]
                offset[pieces] = at + length * np.arange(n)
                at += length * n
                free[length] += n * times
                counts[length] -= n * times
            made += times
    return window, offset


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, start, length, ...) of at most ``capacity``.

    Pieces scatter into ``groups`` by a hash, each of which is packed in one task; sequences
    of different groups never share an id. All other columns are carried along.
    """

    def pack(table: pa.Table) -> pa.Table:
        # the order of arrival must not matter
        order = np.lexsort((table.column("start").to_numpy(), table.column("doc_id").to_numpy()))
        window, offset = np.empty((2, len(order)), np.int64)
        window[order], offset[order] = fill_windows(table.column("length").to_numpy()[order], capacity)
        first = table.column("__group")[0].as_py() << 32
        return (
            table.drop_columns("__group")
            .append_column("sequence_id", pa.array(first + window))
            .append_column("offset", pa.array(offset))
        )

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    return pieces.withColumn("__group", group).groupBy("__group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack a corpus: one row per piece of a document, with its ids and its place.

    Every id of every document lies in exactly one piece; documents longer than a sequence
    are cut. An empty table gives an empty result; columns other than doc_id and text are
    ignored; repeated rows are packed each on their own.
    """
    count, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    groups = max(1, count // GROUP_DOCS, (size or 0) // GROUP_BYTES)
    return pack_pieces(token_pieces(docs, capacity, tokenizer=tokenizer), groups, capacity)
