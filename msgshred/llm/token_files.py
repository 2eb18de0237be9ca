"""Token ids as flat binary files with 64-bit document offsets.

A token set is a folder of shards. Shard ``k`` holds three files:

* ``k.tokens``: the ids of its documents one after another, as little-endian
  unsigned integers of 16 bits, or 32 if the vocabulary needs them;
* ``k.offsets``: n + 1 little-endian 64-bit integers for n documents: where each
  begins, and the last one ends, in the token stream of the whole set;
* ``k.ids``: the documents' ids, an Arrow file with one column that may hold nulls.

Shards follow each other in ascending document id. Writing takes two passes:
tasks write the tokens and count them, then the shards' bases, prefix sums of
those counts, give every document its offset in the whole set. A reader maps
the files into memory, so it can jump to any document without reading others.

A task that is retried writes files under new names, and only the names that a
finished task reports enter the manifest, so lost executors leave no trace in
the set. Null texts have no tokens but the end id. Null document ids come last;
rows that repeat an id are documents of their own, next to each other. An empty
table gives a set without shards.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgshred.llm.tables import stored
from msgshred.llm.words import running_hash, slices, span_keys, text_buffer

#: Distinct pieces of text whose ids a task remembers.
REMEMBERED = 1_000_000
#: New pieces that are encoded as one text.
IN_A_ROW = 500


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder's URI or path, and its path there."""
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def cuts_at_spaces(tokenizer: dict) -> bool:
    """Whether ids never depend on text across a single space: byte-level BPE with the usual split pattern."""
    split = tokenizer.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
    return bool(plain and not tokenizer.get("normalizer") and tokenizer["model"]["type"] == "BPE")


def _spans(values: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Some runs of ``values``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(start - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def safe_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of the pieces that can be encoded one by one: texts, and single spaces between two visible characters.

    Characters that may be white space beyond ASCII are left inside their piece.
    """
    ascii_seen = (data > 0x20) & (data != 0x7F) & (data < 0x80)
    after = ascii_seen | ((data >= 0xC3) & (data != 0xE1) & (data != 0xE2) & (data != 0xE3))
    before = ascii_seen.copy()
    before[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    space = np.zeros(len(data), dtype=bool)
    space[1:-1] = (data[1:-1] == 0x20) & before[:-2] & after[2:]
    space[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(space)


def _byte_lengths(tokenizer: dict) -> np.ndarray:
    """How many bytes of text each id of a byte-level vocabulary stands for: one for each character of its token."""
    vocab = tokenizer["model"]["vocab"]
    sizes = np.zeros(max([*vocab.values(), *(t["id"] for t in tokenizer.get("added_tokens") or [])], default=0) + 1, dtype=np.int64)
    sizes[list(vocab.values())] = [len(token) for token in vocab]
    return sizes


class Encoder:
    """Encodes batches of texts; a piece of text that came before is looked up, not encoded again.

    New pieces that stood between two safe cuts are encoded many in a row, as one
    text, and their ids told apart by how many bytes each id stands for.
    """

    def __init__(self, tokenizer: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; other threads only get in each other's way
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(tokenizer)
        self.encoder.encode_special_tokens = True  # control strings inside a text are ordinary text
        model = json.loads(tokenizer)
        self.by_piece = cuts_at_spaces(model)
        self.byte_lengths = _byte_lengths(model) if self.by_piece else None
        self.end_id = end_id
        self._keep(np.zeros(0, dtype=np.int64))

    def _keep(self, place: np.ndarray) -> None:
        """Forget all pieces but those at some ascending places of ``keys``."""
        if not len(place):
            self.keys, self.first, self.sizes = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
            self.again, self.ids = np.zeros(0, dtype=bool), np.zeros(0, dtype=np.uint32)
            return
        self.ids = _spans(self.ids, self.first[place], self.sizes[place])
        self.keys, self.sizes = self.keys[place], self.sizes[place]
        self.first, self.again = np.cumsum(self.sizes) - self.sizes, np.zeros(len(place), dtype=bool)

    def _encode_each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = [e.ids for e in self.encoder.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, each), dtype=np.int64, count=len(each))
        return np.fromiter(chain.from_iterable(each), dtype=np.uint32, count=int(sizes.sum())), sizes

    def _encode_spans(self, data: np.ndarray, start: np.ndarray, sizes: np.ndarray, in_a_row: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some pieces of ``data``, and how many each has; ``in_a_row`` if all stood between safe cuts."""
        raw, ends = _spans(data, start, sizes).tobytes(), np.cumsum(sizes)
        if in_a_row and len(ends):
            edges = [0, *ends[IN_A_ROW - 1 : -1 : IN_A_ROW].tolist(), len(raw)]
            ids, _ = self._encode_each([raw[a:b].decode("utf-8", "replace") for a, b in pairwise(edges)])
            reached = np.cumsum(self.byte_lengths[ids])
            last = np.searchsorted(reached, ends)
            if len(reached) and reached[-1] == len(raw) and (reached[last] == ends).all():
                return ids, np.diff(last, prepend=-1)
        return self._encode_each([raw[a:b].decode("utf-8", "replace") for a, b in pairwise([0, *ends.tolist()])])

    def _learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray, bounds: np.ndarray) -> None:
        inner = np.full(len(keys), self.byte_lengths is not None)
        inner &= (bounds[np.searchsorted(bounds, start)] != start) & (bounds[np.searchsorted(bounds, end)] != end)
        order = np.concatenate([np.flatnonzero(inner), np.flatnonzero(~inner)])
        parts = [self._encode_spans(data, start[own], (end - start)[own], row) for own, row in ((np.flatnonzero(inner), True), (np.flatnonzero(~inner), False))]
        sizes = np.zeros(len(keys), dtype=np.int64)
        sizes[order] = np.concatenate([n for _, n in parts])
        first = np.zeros(len(keys), dtype=np.int64)
        first[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in parts)])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.sizes = (np.insert(old, at, new) for old, new in ((self.keys, keys), (self.first, first), (self.sizes, sizes)))
        self.again = np.insert(self.again, at, False)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and how many each text has."""
        if not self.by_piece:
            return self._ended(*self._encode_each(texts.fill_null("").to_pylist()))
        data, bounds = text_buffer(texts)
        start = safe_cuts(data, bounds) if len(data) else np.zeros(0, dtype=np.int64)
        end = np.append(start[1:], len(data)).astype(np.int64)[: len(start)]
        keys, first, which = np.unique(span_keys(running_hash(data), start, end), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:  # those that came again may do so once more
            again = np.flatnonzero(self.again)
            self._keep(again if len(again) < REMEMBERED // 2 else again[:0])
        place = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[place] == keys
        known &= place < len(self.keys)
        self.again[place[known]] = True
        if not known.all():
            new = first[~known]
            self._learn(keys[~known], data, start[new], end[new], bounds)
            place = np.searchsorted(self.keys, keys)
        place = place[which]
        sizes = self.sizes[place]
        piece = np.searchsorted(start, bounds)
        return self._ended(_spans(self.ids, self.first[place], sizes), np.diff(np.append(0, np.cumsum(sizes))[piece]))

    def _ended(self, flat: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        out = np.insert(flat, np.cumsum(counts), self.end_id)
        return out, counts + 1


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text of ``docs`` into a token set under ``folder``; returns its manifest, one row per shard.

    The tokenizer file is read once, where the job is submitted. Columns other
    than the key and the text are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    model = json.loads(tokenizer)["model"]
    width = 2 if max(end_id + 1, max(model["vocab"].values(), default=0) + 1 if isinstance(model["vocab"], dict) else len(model["vocab"])) <= 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        name, counts, ids, out, encode = uuid.uuid4().hex, [], [], None, None
        for batch in batches:
            for part in slices(batch):
                if encode is None:
                    fs.create_dir(root, recursive=True)
                    out, encode = fs.open_output_stream(f"{root}/{name}.tokens"), _encoder(shared.value, end_id)
                flat, sizes = encode(part.column("text"))
                out.write(flat.astype(f"<u{width}").tobytes())
                counts.append(sizes)
                ids.append(part.column("key"))
        if out is None:
            return
        out.close()
        sizes, keys = np.concatenate(counts), pa.chunked_array(ids)
        with fs.open_output_stream(f"{root}/{name}.counts") as f:
            f.write(sizes.astype("<i8").tobytes())
        with fs.open_output_stream(f"{root}/{name}.ids") as f, pa.ipc.new_file(f, pa.schema([("key", keys.type)])) as w:
            w.write_table(pa.table({"key": keys}))
        yield pa.RecordBatch.from_pydict({
            "shard": [name], "low": pa.array([keys[0].as_py()], pa.int64()), "high": pa.array([keys[-1].as_py()], pa.int64()),
            "n_docs": [len(sizes)], "n_tokens": [int(sizes.sum())],
        })

    ordered = (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
        .repartitionByRange(F.col("key").asc_nulls_last(), F.xxhash64("text"))
        .sortWithinPartitions(F.col("key").asc_nulls_last())
    )
    shards = stored(ordered.mapInArrow(write, "shard string, low long, high long, n_docs long, n_tokens long"), "token-shards")
    before = Window.orderBy(F.col("low").asc_nulls_last(), F.col("high").asc_nulls_last(), "shard").rowsBetween(Window.unboundedPreceding, -1)
    based = shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        for batch in batches:
            for shard, base in zip(batch.column("shard").to_pylist(), batch.column("base").to_pylist(), strict=True):
                with fs.open_input_file(f"{root}/{shard}.counts") as f:
                    sizes = np.frombuffer(f.read(), dtype="<i8")
                with fs.open_output_stream(f"{root}/{shard}.offsets") as f:
                    f.write((base + np.concatenate([[0], np.cumsum(sizes)])).astype("<i8").tobytes())
            yield batch

    manifest = one_task_each(based).mapInArrow(place, based.schema)
    return stored(manifest.withColumn("width", F.lit(width)), "token-manifest")


def one_task_each(manifest: DataFrame) -> DataFrame:
    """Deal the rows of a small list of files out to tasks of their own."""
    return manifest.coalesce(1).repartition(max(1, manifest.count()))


_encoders: dict[tuple[int, int], Encoder] = {}


def _encoder(tokenizer: str, end_id: int) -> Encoder:
    """One encoder per worker process, kept with what it remembers."""
    at = (hash(tokenizer), end_id)
    if at not in _encoders:
        _encoders.clear()
        _encoders[at] = Encoder(tokenizer, end_id)
    return _encoders[at]


def map_shard(folder: str, shard: str, width: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Document ids, offsets and tokens of a shard, mapped into memory where the folder is on a mounted disk."""
    fs, root = open_folder(folder)

    def buffer(kind: str) -> pa.Buffer:
        path = f"{root}/{shard}.{kind}"
        if isinstance(fs, pafs.LocalFileSystem):
            return pa.memory_map(path).read_buffer()
        with fs.open_input_file(path) as f:
            return f.read_buffer()

    ids = pa.ipc.open_file(buffer("ids")).read_all().column("key").combine_chunks()
    return ids, np.frombuffer(buffer("offsets"), dtype="<i8"), np.frombuffer(buffer("tokens"), dtype=f"<u{width}")


def read_token_files(manifest: DataFrame, folder: str, summary: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """Read a token set back: ``doc_id, start, n_tokens``, and the ``tokens`` themselves.

    With ``summary``, a function from a document's ids to a number, the result
    has that number as ``summary`` instead of the tokens, which then stay in the task.
    """
    kind = "summary long" if summary else "tokens array<int>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, width in zip(batch.column("shard").to_pylist(), batch.column("width").to_pylist(), strict=True):
                ids, offsets, tokens = map_shard(folder, shard, width)
                at = offsets - offsets[0]
                step = 20_000 if summary else 500
                for i in range(0, len(ids), step):
                    to = min(i + step, len(ids))
                    own = [tokens[at[d] : at[d + 1]] for d in range(i, to)]
                    last = pa.array([summary(t) for t in own], pa.int64()) if summary else pa.array([t.astype(np.int32) for t in own], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [ids[i:to], pa.array(offsets[i:to]), pa.array(np.diff(offsets[i : to + 1])), last],
                        names=["doc_id", "start", "n_tokens", "summary" if summary else "tokens"],
                    )

    return one_task_each(manifest.select("shard", "width")).mapInArrow(read, f"doc_id long, start long, n_tokens long, {kind}")


def crc32_of_ids(tokens: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(tokens.astype("<u4").tobytes())
