"""Exact removal of long repeated strings, with a logarithmic family of sorted arrays of sampled suffixes.

Every byte that lies in a string of ``length`` bytes which also starts earlier,
in a document with a smaller id or earlier in the same one, is removed.

A full suffix array holds every position. Here each string of ``length`` bytes
names one position inside it, the place of its smallest ``SEED``-byte hash, so
equal strings name equal places, and only the suffixes at those places, about one
in 35, are kept, in the order of a hash of their first bytes. The strings that name
one place are consecutive and form a run.

1. Each task deals its documents' suffixes out by their first bytes. Where the
   arrays of many tasks meet, each becomes a sorted level, and levels of like size
   are merged, so n arrays leave about log(n) levels. All runs are then looked up
   in them at once; a run that occurred earlier in full is removed.
2. Suffixes that begin alike but belong to different runs are the edges of
   matches. Their text is fetched, and the same levels decide string by string.
3. The removed runs of a document are united and cut out of its text.

Strings are compared by 64-bit keys. Null texts count as empty, null ids come
last. Rows that repeat an id are compared by position alone, so exact repeats of
a row are treated alike and don't remove each other. Matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgshred.llm.packed import bucket_count, pack, unpack
from msgshred.llm.tables import stored
from msgshred.llm.words import powers, running_hash, slices, span_keys, text_buffer

#: Bytes from which a suffix's key is made.
SEED = 32
#: Windows that are searched for their smallest hash at once; a position must fit in ``PLACE_BITS``.
PIECE = 1 << 22
PLACE_BITS = np.uint64(23)
#: Suffixes that a task holds before it passes them on as one sorted array.
HELD = 1_000_000


class Levels:
    """Sorted arrays of keys, each with its earliest position (document, start); about log(n) of them."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    @staticmethod
    def _sorted(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(key, kind="stable")  # goes through levels that are sorted already in one pass
        key, doc, start = key[order], doc[order], start[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        if len(first) == len(key):
            return key, doc, start
        earliest = np.minimum.reduceat(doc, first)
        there = doc == np.repeat(earliest, np.diff(np.append(first, len(key))))
        return key[first], earliest, np.minimum.reduceat(np.where(there, start, np.iinfo(start.dtype).max), first)

    def add(self, key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> None:
        level = self._sorted(key, doc, start)
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = self._sorted(*(np.concatenate(pair) for pair in zip(self.levels.pop(), level, strict=True)))
        self.levels.append(level)

    def seen_before(self, key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether each key also stands at an earlier position."""
        seen = np.zeros(len(key), dtype=bool)
        for keys, docs, starts in self.levels:
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            seen |= (keys[at] == key) & ((docs[at] < doc) | ((docs[at] == doc) & (starts[at] < start)))
        return seen


def suffix_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of strings that name the same place: the suffix's key, the run's key, its first start and its number of strings."""
    for piece in range(0, max(len(data) - length + 1, 0), PIECE):
        part = data[piece : piece + PIECE + length - 1]
        sums = running_hash(part)
        hashes = (sums[SEED:] - sums[:-SEED]) * powers(len(sums))[1][: len(sums) - SEED]
        hashes = ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        wide = length - SEED + 1  # hashes inside one string
        padded = np.full(-(-len(hashes) // wide) * wide, np.iinfo(np.uint64).max, dtype=np.uint64)
        padded[: len(hashes)] = hashes
        blocks = padded.reshape(-1, wide)
        forth = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - length + 1
        place = (np.minimum(back[:n], forth[wide - 1 : wide - 1 + n]) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        start = np.arange(n)
        end = np.repeat(bounds[1:], np.diff(np.clip(bounds, piece, piece + n)))  # of each string's text
        inside = start + piece + length <= end
        place, start = place[inside], start[inside]
        new = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])  # no place is in two texts
        count = np.diff(np.append(new, len(place)))
        first, place = start[new], place[new]
        yield span_keys(sums, place, place + SEED), span_keys(sums, first, first + count + length - 1), first + piece, count


ARRAYS = {"suffix": "<u8", "run": "<u8", "doc": "<i8", "own": "<i8", "start": "<i4", "count": "u1"}


def _matches(texts: DataFrame, length: int) -> DataFrame:
    """Runs that occurred earlier (``removed``), and those at the edges of matches, per document."""
    buckets = bucket_count(texts.sparkSession)
    names = ["bucket", *ARRAYS]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> Iterator[pa.RecordBatch]:
            joined = {k: np.concatenate([h[i] for h in held]).astype(t) for i, (k, t) in enumerate(ARRAYS.items())}
            yield from pack(joined["suffix"], buckets, **joined)

        for batch in batches:
            for part in slices(batch):
                data, bounds = text_buffer(part.column("text"))
                doc, own = part.column("doc").to_numpy(), part.column("own").to_numpy()
                for suffix, run, start, count in suffix_runs(data, bounds, length):
                    text = np.searchsorted(bounds, start, side="right") - 1
                    held.append((suffix, run, doc[text], own[text], start - bounds[text], count))
                    size += len(suffix)
                if size > HELD:
                    yield from out()
                    held, size = [], 0
        if size:
            yield from out()

    def scan(rows: pa.Table) -> pa.Table:
        levels = Levels()
        for i in range(rows.num_rows):
            levels.add(*(np.frombuffer(rows.column(c)[i].as_buffer(), dtype=ARRAYS[c]) for c in ("run", "doc", "start")))
        a = {c: unpack(rows.column(c), t) for c, t in ARRAYS.items()}
        removed = levels.seen_before(a["run"], a["doc"], a["start"])
        order = np.argsort(a["suffix"])
        suffix, run = a["suffix"][order], a["run"][order]
        first = np.flatnonzero(np.append(True, suffix[1:] != suffix[:-1]))
        differ = np.minimum.reduceat(run, first) != np.maximum.reduceat(run, first)
        edge = np.zeros(len(suffix), dtype=bool)
        edge[order] = np.repeat(differ, np.diff(np.append(first, len(suffix))))
        out = removed | edge
        table = {c: pa.array(a[c][out].astype(np.int64)) for c in ("doc", "own", "start", "count")}
        return pa.table(table | {"suffix": pa.array(a["suffix"][out].view(np.int64)), "removed": pa.array(removed[out])})

    sent = texts.mapInArrow(sample, ", ".join([f"{n} {'int' if n == 'bucket' else 'binary'}" for n in names]))
    return stored(
        sent.groupBy("bucket").applyInArrow(scan, "doc long, own long, start long, count long, suffix long, removed boolean"), "matches"
    )


def _edges(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Of the strings in ``edges``, those that occurred earlier: ``doc, own, start, stop`` of the bytes they cover."""
    buckets = bucket_count(texts.sparkSession)
    runs = edges.groupBy("doc", "own").agg(F.collect_list(F.struct("start", "count", "suffix")).alias("runs"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, bounds = text_buffer(part.column("text"))
                runs = part.column("runs")
                many, flat = np.diff(runs.offsets.to_numpy()), runs.flatten()
                text = np.repeat(np.arange(part.num_rows), many)
                begin = bounds[text] + flat.field("start").to_numpy()
                end = begin + flat.field("count").to_numpy() + length - 1
                whole = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((flat.field("suffix").to_numpy().view(np.uint64) % np.uint64(buckets)).astype(np.int32)),
                        part.column("doc").take(pa.array(text)), part.column("own").take(pa.array(text)), flat.field("start"), flat.field("count"),
                        pa.array([whole[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary()),
                    ],
                    names=["bucket", "doc", "own", "start", "count", "bytes"],
                )

    def scan(rows: pa.Table) -> pa.Table:
        levels, strings, found = Levels(), [], []
        for batch in rows.to_batches():
            doc, own, start, count = (batch.column(c).to_numpy() for c in ("doc", "own", "start", "count"))
            run = np.repeat(np.arange(len(doc)), count)
            step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            at = (np.cumsum(count + length - 1) - count - length + 1)[run] + step
            key = span_keys(running_hash(np.frombuffer(b"".join(batch.column("bytes").to_pylist()), dtype=np.uint8)), at, at + length)
            strings.append((key, doc[run], start[run] + step, own[run]))
            levels.add(*strings[-1][:3])
        for key, doc, start, own in strings:
            seen = levels.seen_before(key, doc, start)
            found.append((start[seen], own[seen], doc[seen]))
        start, own, doc = (np.concatenate(f) for f in zip(*found, strict=True))
        order = np.lexsort((start, own, doc))
        doc, own, start = doc[order], own[order], start[order]
        new = np.append(True, (start[1:] > start[:-1] + 1) | (own[1:] != own[:-1]) | (doc[1:] != doc[:-1]))[: len(doc)]
        first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[: len(new)])
        return pa.table({"doc": doc[first], "own": own[first], "start": start[first], "stop": start[last] + length})

    # all columns of the texts, as where they are cut, so that Spark deals them out once for both joins
    fetched = texts.join(runs, ["doc", "own"])
    sent = fetched.mapInArrow(fetch, "bucket int, doc long, own long, start long, count long, bytes binary")
    return sent.groupBy("bucket").applyInArrow(scan, "doc long, own long, start long, stop long")


def _identified(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.xxhash64(text).alias("own"), text.alias("text"),
    )


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc, own`` (id and text hash) and the ``spans`` to remove, for each document that has any; spans may overlap."""
    if not SEED < length < SEED + 256:
        raise ValueError(f"strings must have {SEED + 1} to {SEED + 255} bytes")
    texts = _identified(docs)
    matches = _matches(texts.select("doc", "own", "text"), length)
    whole = matches.where("removed").select("doc", "own", "start", (F.col("start") + F.col("count") + length - 1).alias("stop"))
    # earlier runs must be among the strings that later ones are compared with, so all first runs at edges take part
    found = whole.union(_edges(texts, matches.where("not removed"), length))
    return found.groupBy("doc", "own").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans`` and the ``kept`` bytes."""
    texts = _identified(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, bounds = text_buffer(part.column("text"))
                spans = part.column("spans")
                text = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy())
                start, stop = (spans.flatten().field(c).to_numpy() + bounds[text] for c in ("start", "stop"))
                order = np.argsort(start)
                text, start, stop = text[order], start[order], np.maximum.accumulate(stop[order])
                # spans that overlap or touch are one, but not across texts
                new = np.append(True, (start[1:] > stop[:-1]) | (text[1:] != text[:-1]))[: len(text)]
                text, start, stop = text[new], start[new], stop[np.append(new[1:], True)[: len(new)]]
                n = np.bincount(text, minlength=part.num_rows)
                removed = np.bincount(text, weights=stop - start, minlength=part.num_rows).astype(np.int64)
                turns = np.diff(np.column_stack([start, stop]).ravel(), prepend=0, append=len(data))
                left = data[np.repeat(np.arange(len(turns)) % 2 == 0, turns)].tobytes()
                size = np.diff(bounds)
                ends = np.cumsum(size - removed).tolist()
                kept = [left[a:b] for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(size), pa.array(removed), pa.array(n), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    joined = texts.join(repeated_spans(docs, length), ["doc", "own"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
