"""Words of whole text columns, found and keyed with numpy inside Spark tasks.

A text column arrives in a task as an Arrow string array: one buffer of UTF-8
bytes plus offsets. The functions here find every word of every text in that
buffer at once and give each word a 64-bit key, so that counting, comparing and
windowing words needs no Python string per word.

A word is a maximal run of word bytes inside one text. Two definitions are in
use: ``SPACED`` (anything but a space, tab, line feed, vertical tab, form feed or
carriage return) and ``ALNUM`` (ASCII digits and letters, and every non-ASCII
character).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time; one longer text is still handled whole.
SLICE_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _spaced() -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def _alnum() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    return table


SPACED = _spaced()
ALNUM = _alnum()


@dataclass
class Words:
    """The words of some texts, in order: byte ``start`` and ``end`` in ``data``, 64-bit ``key``.

    ``first[i]:first[i + 1]`` are the words of text ``i``, whose bytes are
    ``bounds[i]:bounds[i + 1]`` of ``data``. A null text has no words.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of a common 64-bit hash); one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    if lower:
        letters[0x41:0x5B] += np.uint64(0x20)
    return mix(letters + np.uint64(0x1234567))


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers, at least, of an odd number and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        for name, base in (("up", _ODD), ("down", inverse)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def running_hash(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which ``span_keys`` takes the key of any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(lower)[data] * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_keys(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit keys of the byte spans ``start:end``: equal bytes have equal keys, wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array, and where each text begins and the last one ends."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Every word of every text; with ``lower``, the keys ignore the case of A to Z."""
    data, bounds = text_buffer(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # where one text touches the next
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    key = span_keys(running_hash(data, lower), start, end)
    return Words(data, bounds, start, end, key, np.searchsorted(start, bounds))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have at most ``limit`` bytes together, one row at least."""
    if not batch.num_rows:
        return
    _, bounds = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def window_keys(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``size`` words inside one text, and the number of each run's first word."""
    n = len(words.key)
    if n < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    last = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.arange(n) + size <= last)
    key = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        key = mix(key * _ODD + words.key[at + k])
    return key, at
