"""Token ids as compact binary files in which any single document can be read on its own.

Every document is a zstandard frame of its own. All frames share one dictionary, trained on the
id arrays of a sample, so that short documents compress well too. A folder holds

* ``dictionary``: the shared dictionary;
* ``*.ids``: a header (format, bytes per id, SHA-256 of the dictionary), the frames, an index
  (doc_id, place of the frame, number of ids; 64 bits each) and a footer (documents, place of
  the index, format), all little-endian;
* ``files``: a Parquet table with one row per file, in the order of the corpus.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import tokenizer_file
from strata.llm.packing import byte_tokenizer, token_pieces

FORMAT = b"TOKIDS01"
HEADER = "<8sI32s"
FOOTER = "<qq8s"
INDEX = np.dtype([("doc_id", "<i8"), ("place", "<i8"), ("tokens", "<i8")])
#: Stands in the index for a document without an id.
NO_ID = -(1 << 63)

END_ID = 0
LEVEL = 3
#: The dictionary is trained on the first ids of this many documents, chosen by a hash of their id.
SAMPLE_DOCS = 2000
SAMPLE_IDS = 2048
DICTIONARY_BYTES = 64 << 10
#: Bytes of text in one file: the least that is worth a task of its own, and the most.
FILE_BYTES = (1 << 20, 128 << 20)
#: Compressed bytes that a reader holds at once, beside a single longer document.
READ_BYTES = 4 << 20

FILE_ROWS = "shard int, file string, documents long, tokens long, first_id long, last_id long"


def id_type(vocabulary: int) -> str:
    """Ids take two bytes each where the vocabulary allows it."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def train_dictionary(docs: DataFrame, tokenizer: str, sample: int = SAMPLE_DOCS) -> bytes:
    """Dictionary for the id arrays of ``docs``; empty if there are too few to learn from."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    starts = token_pieces(docs.join(F.broadcast(chosen), "doc_id"), SAMPLE_IDS, END_ID, tokenizer).where("start = 0")
    kind = id_type(byte_tokenizer(tokenizer).coder.n_vocab)
    # repeated doc_ids may match more rows than were chosen
    rows = starts.select("ids").limit(sample).collect()
    arrays = sorted(np.frombuffer(r.ids, "<u4").astype(kind).tobytes() for r in rows)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


class TokenFile:
    """One ``.ids`` file, open for reading whole or document by document."""

    def __init__(self, folder: str, name: str):
        system, root = FileSystem.from_uri(folder)
        with system.open_input_stream(f"{root}/dictionary") as stored:
            dictionary = stored.read()
        self.stream = system.open_input_file(f"{root}/{name}")
        form, self.id_bytes, digest = struct.unpack(HEADER, self.stream.read_at(struct.calcsize(HEADER), 0))
        footer = struct.calcsize(FOOTER)
        count, index, end = struct.unpack(FOOTER, self.stream.read_at(footer, self.stream.size() - footer))
        if form != FORMAT or end != FORMAT or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} is not a complete token file of this folder's dictionary")
        self.index = np.frombuffer(self.stream.read_at(count * INDEX.itemsize, index), INDEX)
        self.places = np.append(self.index["place"], index)
        self.reader = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *error: object) -> None:
        self.stream.close()

    def read(self, start: int, stop: int) -> list[np.ndarray]:
        """Ids of the documents at positions ``start`` to ``stop``."""
        first, *ends = self.places[start : stop + 1].tolist()
        data = self.stream.read_at(ends[-1] - first, first)
        frames = (data[a - first : b - first] for a, b in zip([first, *ends], ends, strict=False))
        return [np.frombuffer(self.reader.decompress(f), f"<u{self.id_bytes}") for f in frames]

    def find(self, doc_id: int) -> np.ndarray | None:
        """Ids of one document, without reading the others; None if it is not in this file."""
        at = int(np.searchsorted(self.index["doc_id"], doc_id))
        found = at < len(self.index) and self.index["doc_id"][at] == doc_id
        return self.read(at, at + 1)[0] if found else None

    def blocks(self) -> Iterator[tuple[int, int]]:
        """Ranges of documents whose frames take about READ_BYTES together."""
        start, count = 0, len(self.index)
        while start < count:
            stop = int(np.searchsorted(self.places, self.places[start] + READ_BYTES, side="right")) - 1
            stop = min(max(stop, start + 1), start + 2000, count)
            yield start, stop
            start = stop


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), end it with ``END_ID``, and write all to ``folder``.

    ``folder`` must be new, and a place that all executors reach: a path or a URI that pyarrow
    opens. Files follow each other in ascending doc_id order; each task writes one, under a name
    of its own, and only the files of tasks that finished are listed. Null and empty texts
    hold the end id alone; rows without an id come first; repeated rows are kept; other columns
    are ignored. ``tokenizer`` holds byte-BPE ranks, by default ``byte_bpe_50k.tiktoken`` in
    TOKENIZER_DIR.
    """
    ranks = tokenizer or tokenizer_file("byte_bpe_50k.tiktoken")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    dictionary = train_dictionary(rows, ranks)
    system, root = FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    with system.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_tokenizer(ranks)
        kind = id_type(coder.coder.n_vocab)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=_shared(dictionary))
        shard = TaskContext.get().partitionId()
        name, index = f"{shard:06d}-{uuid.uuid4().hex}.ids", []
        system, root = FileSystem.from_uri(folder)
        with system.open_output_stream(f"{root}/{name}") as out:
            place = out.write(struct.pack(HEADER, FORMAT, int(kind[-1]), hashlib.sha256(dictionary).digest()))
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = np.append(np.frombuffer(coder.ids(text.as_py()), "<u4"), END_ID).astype(kind)
                    index.append((NO_ID if doc_id is None else doc_id, place, len(ids)))
                    place += out.write(packer.compress(ids.tobytes()))
            table = np.array(index, INDEX)
            out.write(table.tobytes())
            out.write(struct.pack(FOOTER, len(table), place, FORMAT))
        if index:
            row = (shard, name, len(index), int(table["tokens"].sum()), index[0][0], index[-1][0])
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], schema)

    names = [c.split()[0] for c in FILE_ROWS.split(", ")]
    schema = pa.schema(zip(names, [pa.int32(), pa.string(), *[pa.int64()] * 4], strict=True))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least, most = FILE_BYTES
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, min(tasks, size // least), size // most)
    in_order = rows.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    in_order.mapInArrow(write, FILE_ROWS).write.parquet(os.path.join(folder, "files"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: (doc_id, start, n_tokens, ids).

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit numbers. The driver sees one row per file.
    """
    files = spark.read.parquet(os.path.join(folder, "files")).orderBy("shard").collect()
    starts = accumulate((f.tokens for f in files), initial=0)
    listed = spark.createDataFrame([(f.file, at) for f, at in zip(files, starts, strict=False)], "file string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            with TokenFile(folder, row["file"]) as file:
                begins = row["start"] + np.cumsum(file.index["tokens"]) - file.index["tokens"]
                for start, stop in file.blocks():
                    part = file.index[start:stop]
                    ids = [i.astype("<u4").tobytes() for i in file.read(start, stop)]
                    doc_ids = pa.array(part["doc_id"].copy(), mask=part["doc_id"] == NO_ID)
                    columns = [doc_ids, pa.array(begins[start:stop]), pa.array(part["tokens"].copy()), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    spread = listed.repartition(max(1, len(files)))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[int] | None:
    """Ids of one document, from the one frame that holds it; None if no file has it."""
    files = spark.read.parquet(os.path.join(folder, "files"))
    for row in files.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).collect():
        with TokenFile(folder, row.file) as file:
            ids = file.find(doc_id)
            if ids is not None:
                return ids.tolist()
    return None
