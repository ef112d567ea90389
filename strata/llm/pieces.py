"""Encode text with a SentencePiece BPE model, and decode it, by vectorised merge rounds.

Whole batches of words are merged at once in flat numpy arrays. A round finds the best pair
of every word, joins it at its leftmost place and drops the words that have no pair left. Very
long unbroken runs would need too many rounds; they take their pairs from a heap instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import tokenizer_file

SPACE = "▁"
WORD_START = re.compile(r"(?<=[^ ])(?= )")
CACHED_WORDS = 400_000
#: Symbols of a run from which a heap is faster than merge rounds.
LONG_RUN = 256
NO_PAIR = np.iinfo(np.int64).max


class PieceModel:
    """Lookup tables of a SentencePiece BPE model with byte fallback and an added leading space."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        ids = {model.id_to_piece(i): i for i in range(size) if i not in special}
        self.unknown = model.unk_id()
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.spoken = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for i in special:
            self.spoken[i] = b" \xe2\x81\x87 " if i == self.unknown else b""
        for b, i in enumerate(self.bytes):
            if i != self.unknown:
                self.spoken[i] = bytes([b])
        # characters that only occur inside pieces get symbols beyond the vocabulary
        symbols = dict(ids)
        for char in sorted({c for piece in ids for c in piece} - set(ids)):
            symbols[char] = len(symbols) + size
        chars = sorted((ord(s), i) for s, i in symbols.items() if len(s) == 1)
        self.size, self.span = size, size + len(symbols) + 1
        self.char_codes, self.char_ids = (np.array(c, np.int64) for c in zip(*chars, strict=True))
        # order of merging: by score, equal scores share a rank
        scores = sorted({-model.get_score(i) for i in ids.values()})
        rank = {score: r for r, score in enumerate(scores)}
        pairs = sorted(
            (symbols[p[:k]] * self.span + symbols[p[k:]], i, rank[-model.get_score(i)])
            for p, i in ids.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        )
        self.pair_keys, self.pair_ids, self.pair_ranks = (np.array(c, np.int64) for c in zip(*pairs, strict=True))
        joined = {(ord(a) << 21) + ord(b) for p in ids for a, b in zip(p, p[1:], strict=False)}
        self.joined = np.array(sorted(joined), np.int64)
        self.known: dict[str, bytes] = {}

    def _find(self, keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word; words start with their spaces, written as the space symbol."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        at, known = self._find(self.char_codes, codes)
        symbol = np.where(known, self.char_ids[at], -1 - codes)  # unknown characters stay negative
        # pieces cannot hold two characters that no piece has side by side: merge those parts apart
        _, together = self._find(self.joined, (codes[:-1] << 21) + codes[1:])
        part = np.concatenate([[0], np.cumsum(~together | (owner[1:] != owner[:-1]))])
        place = np.arange(len(codes))
        done_places, done_symbols = [], []
        sizes = np.bincount(part)
        for run in np.flatnonzero(sizes > LONG_RUN):
            start, stop = np.searchsorted(part, [run, run + 1])
            places, merged = self._merge_run(symbol[start:stop].tolist())
            done_places.append(start + places)
            done_symbols.append(merged)
        short = sizes[part] <= LONG_RUN
        symbol, part, place = symbol[short], part[short], place[short]
        while len(symbol):
            left, right = symbol[:-1], symbol[1:]
            pair, hit = self._find(self.pair_keys, left * self.span + right)
            hit &= (part[1:] == part[:-1]) & (left >= 0) & (right >= 0)
            ranks = np.append(np.where(hit, self.pair_ranks[pair], NO_PAIR), NO_PAIR)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            best = np.minimum.reduceat(ranks, starts)
            each = np.repeat(best, np.diff(np.append(starts, len(symbol))))
            open_ = each != NO_PAIR
            done_places.append(place[~open_])
            done_symbols.append(symbol[~open_])
            join = np.flatnonzero((ranks == each) & open_)
            join = join[np.append(True, part[join[1:]] != part[join[:-1]])] if len(join) else join
            symbol = symbol.copy()
            symbol[join] = self.pair_ids[pair[join]] if len(join) else symbol[join]
            open_[join + 1] = False
            symbol, part, place = symbol[open_], part[open_], place[open_]
        places = np.concatenate(done_places) if done_places else np.zeros(0, np.int64)
        order = np.argsort(places)
        symbols = np.concatenate(done_symbols)[order] if done_symbols else places
        owners = owner[places[order]]
        symbols, owners = self._spell_unknown(symbols, owners, codes[places[order]])
        return np.split(symbols.astype(np.int32), np.searchsorted(owners, np.arange(1, len(words))))

    @cached_property
    def _pair_places(self) -> dict[int, int]:
        return dict(zip(self.pair_keys.tolist(), range(len(self.pair_keys)), strict=True))

    def _merge_run(self, symbols: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Places and ids of what is left of one run, joining the best and then leftmost pair first."""
        count, known = len(symbols), self._pair_places
        following, before = list(range(1, count + 1)), list(range(-1, count - 1))

        def pair(left: int, right: int) -> tuple[int, int, int, int, int] | None:
            a, b = symbols[left], symbols[right]
            at = known.get(a * self.span + b) if a >= 0 and b >= 0 else None
            return None if at is None else (int(self.pair_ranks[at]), left, a, b, int(self.pair_ids[at]))

        heap = [found for left in range(count - 1) if (found := pair(left, left + 1))]
        heapify(heap)
        while heap:
            _, left, a, b, joined = heappop(heap)
            right = following[left]
            if symbols[left] != a or right == count or symbols[right] != b:
                continue  # one side has merged since
            symbols[left], symbols[right] = joined, None
            after = following[left] = following[right]
            if after < count:
                before[after] = left
                if found := pair(left, after):
                    heappush(heap, found)
            if before[left] >= 0 and (found := pair(before[left], left)):
                heappush(heap, found)
        places = [at for at, symbol in enumerate(symbols) if symbol is not None]
        return np.array(places, np.int64), np.array([symbols[at] for at in places], np.int64)

    def _spell_unknown(self, symbols: np.ndarray, owners: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as the ids of their UTF-8 bytes."""
        odd = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        if not len(odd):
            return symbols, owners
        spelled = [self.bytes[np.frombuffer(chr(c).encode(), np.uint8)] for c in codes[odd]]
        repeats = np.ones(len(symbols), np.int64)
        repeats[odd] = [len(s) for s in spelled]
        owners, out = np.repeat(owners, repeats), np.repeat(symbols, repeats)
        out[np.repeat(np.isin(np.arange(len(symbols)), odd), repeats)] = np.concatenate(spelled)
        return out, owners

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, without the leading space that encoding adds."""
        said = b"".join(map(self.spoken.__getitem__, ids.tolist()))
        return (said[1:] if said[:1] == b" " else said).decode("utf-8", "replace")


@cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, kept with its known words from task to task of a worker."""
    return PieceModel(path)


def _encoder(model_path: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path or tokenizer_file("piece_bpe_32k.model"))
        known = model.known
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [t.replace(SPACE, " ") for t in batch.column(1).to_pylist()]
                split = [WORD_START.split(" " + t) if t else [] for t in texts]
                new = list({w for words in split for w in words if w not in known})
                if len(known) + len(new) > CACHED_WORDS:
                    known.clear()
                    new = list({w for words in split for w in words})
                ids = model.encode_words([w.replace(" ", SPACE) for w in new]) if new else []
                known.update(zip(new, (i.tobytes() for i in ids), strict=True))
                rows = [b"".join(map(known.__getitem__, words)) for words in split]
                offsets = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(rows), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return run


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, ids array<int>) of every whole text, as the SentencePiece library encodes it.

    No begin or end ids are added. Null and empty texts have no ids; an empty table gives an
    empty result; columns other than doc_id and text are ignored. ``model_path`` defaults to
    ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInArrow(_encoder(model_path), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``text``, the decoded ids, to (doc_id, ids). Null ids decode to an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path or tokenizer_file("piece_bpe_32k.model"))
        for batch in batches:
            ids = batch.column(1)
            texts = [model.decode(i.values.to_numpy()) if i.is_valid else "" for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
