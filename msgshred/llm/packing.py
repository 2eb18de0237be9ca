"""Documents packed into token windows of one length, online, by the sum of squares.

Each task packs the documents of its partition as they come. Whole windows are
cut from long documents first. What is left goes into a partly filled window, or
a new one, of that fill level for which the sum of squared counts of windows per
level grows least: so no level gets many windows that nothing fits into. The
counts are an array over all levels, and finding the best level is one comparison
of that array with itself, shifted by the document's size.

Only so many windows stay open. When there are more, and at the end, the emptiest
ones are cut up to fill the fullest. At most one partly filled window is left in
a task, and it is cut into windows whose lengths are powers of two. So every
window is full or has such a length, and none needs padding.

Nothing is shuffled. Documents with null texts consist of their end id. Null and
repeated ids are kept as they are; an empty table gives no windows. Other columns
are not read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgshred.llm.token_files import Encoder
from msgshred.llm.words import slices, text_buffer

#: Partly filled windows that a task keeps open.
OPEN_WINDOWS = 2048

#: A piece of a document: its row, the document's tokens before it, and its own tokens.
Piece = tuple[int, int, np.ndarray]

_SCHEMA = "sequence_id long, tokens binary, pieces array<struct<doc_id:long,start:long,length:long,offset:long,doc_tokens:long>>"

#: Split pattern of lower-casing word-level tokenizers: no token reaches over white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def words_apart(tokenizer: dict) -> bool:
    """Whether a tokenizer ignores white space and case, and encodes words one by one."""
    steps = (tokenizer.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    lower = {"type": "Lowercase"} in (tokenizer.get("normalizer") or {}).get("normalizers", [])
    return lower and steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("pattern", {}).get("Regex") == WORD_PATTERN


def _kinds() -> np.ndarray:
    """1 for ASCII letters, 2 for digits, 3 for other visible characters but the apostrophe, 0 for all else."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[0x21:0x7F] = 3
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
    kinds[0x30:0x3A] = 2
    kinds[ord("'")] = 0
    return kinds


_KINDS, _LOWER = _kinds(), np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_LOWER[[0x09, 0x0A, 0x0D]] = 0x20


def spelled_out(texts: pa.Array) -> pa.Array:
    """Texts as a word-level tokenizer sees them: in lower case (A-Z), with a space wherever it parts letters, digits and marks.

    Its ids stay the same, but more words look alike, and an encoder remembers those.
    """
    data, bounds = text_buffer(texts)
    kind = _KINDS[data]
    parted = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1
    parted = np.setdiff1d(parted, bounds, assume_unique=False)
    data = np.insert(_LOWER[data], parted, 0x20)
    bounds = bounds + np.searchsorted(parted, bounds)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


class WordEncoder(Encoder):
    """Encodes texts with a word-level tokenizer, each distinct word once."""

    def __init__(self, tokenizer: str, end_id: int):
        super().__init__(tokenizer, end_id)
        self.by_piece = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return super().__call__(spelled_out(texts))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, end_id: int) -> Encoder:
    """One encoder per worker process, kept with what it remembers."""
    return (WordEncoder if words_apart(json.loads(tokenizer)) else Encoder)(tokenizer, end_id)


class Windows:
    """Windows that are filled piece by piece; full ones are handed out by ``take``."""

    def __init__(self, size: int, most_open: int = OPEN_WINDOWS):
        self.size, self.most_open, self.open = size, most_open, 0
        self.count = np.zeros(size + 1, dtype=np.int64)  # partly filled windows at each level
        self.at: dict[int, list[list[Piece]]] = {}
        self.full: list[list[Piece]] = []

    def best_level(self, length: int) -> int:
        """The level (0: a new window) that a piece joins so that the sum of squared counts grows least; of equals the fullest."""
        last = self.size - length
        growth = 2 * (self.count[length:] - self.count[: last + 1]) + 2
        growth[self.count[: last + 1] == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * self.count[length] + 1  # a new window leaves no level
        if self.count[last]:
            growth[last] = 1 - 2 * self.count[last]  # a full window enters no level
        return last - int(np.argmin(growth[::-1]))

    def _put(self, window: list[Piece], level: int) -> None:
        if level == self.size:
            self.full.append(window)
        elif level:
            self.at.setdefault(level, []).append(window)
            self.count[level] += 1
            self.open += 1

    def add(self, row: int, tokens: np.ndarray) -> None:
        """Place a document."""
        whole = len(tokens) // self.size * self.size
        for start in range(0, whole, self.size):
            self.full.append([(row, start, tokens[start : start + self.size])])
        length = len(tokens) - whole
        if not length:
            return
        level = self.best_level(length)
        window = []
        if level:
            window = self.at[level].pop()
            self.count[level] -= 1
            self.open -= 1
        window.append((row, whole, tokens[whole:]))
        self._put(window, level + length)
        if self.open > self.most_open:
            self.settle()

    def settle(self) -> None:
        """Cut up the emptiest windows to fill the fullest, until one at most is partly filled."""
        waiting = [w for level in sorted(self.at, reverse=True) for w in self.at[level]]
        self.at, self.open = {}, 0
        self.count[:] = 0
        spare: list[Piece] = []
        begin, end = 0, len(waiting)
        while begin < end:
            window = waiting[begin]
            begin += 1
            room = self.size - sum(len(p[2]) for p in window)
            while room:
                if not spare:
                    if begin == end:
                        break
                    end -= 1
                    spare = waiting[end]
                row, start, tokens = spare.pop()
                window.append((row, start, tokens[:room]))
                if len(tokens) > room:
                    spare.append((row, start + room, tokens[room:]))
                room -= len(window[-1][2])
            self._put(window, self.size - room)
        if spare:  # what the last cut window still holds
            self._put(spare, sum(len(p[2]) for p in spare))

    def finish(self) -> None:
        """Close the last window by cutting it at powers of two."""
        self.settle()
        for pieces in [w for windows in self.at.values() for w in windows]:
            left = sum(len(p[2]) for p in pieces)
            while left:
                size = 1 << (left.bit_length() - 1)
                window, room = [], size
                while room:
                    row, start, tokens = pieces.pop()
                    window.append((row, start, tokens[:room]))
                    if len(tokens) > room:
                        pieces.append((row, start + room, tokens[room:]))
                    room -= len(window[-1][2])
                self.full.append(window)
                left -= size
        self.at, self.open = {}, 0
        self.count[:] = 0

    def take(self) -> list[list[Piece]]:
        full, self.full = self.full, []
        return full


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Windows of at most ``size`` tokens that hold every document of ``docs``, each followed by ``end_id``.

    The result has a row per window: ``sequence_id``; ``tokens``, its ids as
    little-endian unsigned 32-bit integers; and ``pieces``, in the order of their
    ``offset`` there: ``doc_id``, ``start`` in the document, ``length``, and the whole
    document's ``doc_tokens``. A window's id is made of its task's number and its
    own in the task, so a task that runs again writes the same windows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, number, row = Windows(size), TaskContext.get().partitionId() << 32, 0
        ids: dict[int, tuple[int | None, int, int]] = {}  # of documents not handed out in full: id, tokens, tokens left

        def rows(full: list[list[Piece]], number: int) -> pa.RecordBatch:
            tokens, pieces = [], []
            for window in full:
                tokens.append(np.concatenate([p[2] for p in window]).astype("<u4").tobytes())
                offset, own = 0, []
                for at, start, part in window:
                    doc, doc_tokens, left = ids.pop(at)
                    if left > len(part):
                        ids[at] = doc, doc_tokens, left - len(part)
                    own.append({"doc_id": doc, "start": start, "length": len(part), "offset": offset, "doc_tokens": doc_tokens})
                    offset += len(part)
                pieces.append(own)
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("doc_id", "start", "length", "offset", "doc_tokens")]))
            return pa.RecordBatch.from_arrays([pa.array(np.arange(number, number + len(full))), pa.array(tokens, pa.binary()), pa.array(pieces, kind)], names=["sequence_id", "tokens", "pieces"])

        for batch in batches:
            for part in slices(batch):
                flat, counts = _encoder(shared.value, end_id)(part.column("text"))
                for doc, own in zip(part.column("key").to_pylist(), np.split(flat, np.cumsum(counts)[:-1]), strict=True):
                    ids[row] = doc, len(own), len(own)
                    windows.add(row, own)
                    row += 1
                if full := windows.take():
                    yield rows(full, number)
                    number += len(full)
        windows.finish()
        if full := windows.take():
            yield rows(full, number)

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(pack, _SCHEMA)


def piece_checksums(windows: DataFrame) -> DataFrame:
    """A row per piece of the windows, with the CRC-32 of its ids."""
    own = F.transform("pieces", lambda p: F.struct(
        p["doc_id"].alias("doc_id"), p["start"].alias("start"), p["length"].alias("length"),
        F.crc32(F.substring("tokens", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int"))).alias("ids_crc32"),
        p["doc_tokens"].alias("doc_tokens"), F.col("sequence_id").alias("sequence_id"), p["offset"].alias("offset"),
    ))
    return windows.select(F.inline(own))
