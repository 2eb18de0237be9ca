"""Benchmark decontamination with a distributed positional inverted index.

Indexing cuts the training texts into blocks of a few megabytes. Each block is
one row that stores, for every term in it, the ascending places where the term
stands. Phrases, cut from the benchmark's texts, are then looked up block by
block: the postings of a phrase's rarest term give the places where it could
begin, and the next rarest terms' postings, each shifted by the term's offset
in the phrase, thin those out until the exact matches are left. With ``slop``,
each term may stand that many words off its place (a proximity match).

Blocks are independent, so nothing is shuffled by term and a frequent term or
passage never meets in one task. The benchmark is handed to tasks in chunks of
bounded size, however large it is.

Terms are runs of ASCII letters (lower-cased), digits and non-ASCII characters.
Null and empty texts have no terms and match nothing. Rows that repeat a
document or an item are treated one by one. An empty benchmark matches nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgshred.llm.tables import stored
from msgshred.llm.words import ALNUM, find_words, slices, window_keys

#: Bytes of training text in a block, unless one text has more.
BLOCK_BYTES = 4 << 20
#: Bytes of benchmark text that go to the tasks at once.
CHUNK_BYTES = 16 << 20
#: Possible beginnings that a task follows at once.
FOLLOWED = 2_000_000


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the positional index of all texts; one row per block.

    ``keys`` and ``first`` hold the block's documents and the place of each one's
    first word; ``terms``, ``starts`` and ``places`` are the postings, as packed arrays.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=BLOCK_BYTES):
                words = find_words(part.column("text"), ALNUM, lower=True)
                places = np.argsort(words.key, kind="stable")
                terms, starts = np.unique(words.key[places], return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([uuid.uuid4().hex]),
                        pa.array([part.column("key").to_pylist()], pa.list_(pa.int64())),
                        pa.array([words.first], pa.list_(pa.int64())),
                        *(pa.array([a.tobytes()], pa.binary()) for a in (terms, starts.astype("<i4"), places.astype("<i4"))),
                    ],
                    names=["block", "keys", "first", "terms", "starts", "places"],
                )

    schema = "block string, keys array<long>, first array<long>, terms binary, starts binary, places binary"
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return stored(texts.mapInArrow(index, schema), "postings", compression="zstd")


class Phrases:
    """The distinct phrases of some items: all runs of ``size`` words, or the whole item if it is shorter."""

    def __init__(self, items: list[int], texts: list[str | None], size: int):
        words = find_words(pa.array(texts, pa.string()), ALNUM, lower=True)
        counts, owner = np.diff(words.first), words.text_of()
        self.by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # terms, and the items of each phrase
        ids = np.asarray(items, dtype=np.int64)
        for length in sorted({min(size, int(c)) for c in counts if c}):
            keys, at = window_keys(words, length)
            if length < size:
                own = counts[owner[at]] == length
                keys, at = keys[own], at[own]
            _, first, which = np.unique(keys, return_index=True, return_inverse=True)
            order = np.argsort(which, kind="stable")
            self.by_length.append((
                words.key[at[first][:, None] + np.arange(length)],
                ids[owner[at[order]]],
                np.searchsorted(which[order], np.arange(len(first) + 1)),
            ))


def _find(terms: np.ndarray, starts: np.ndarray, places: np.ndarray, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases begin in a block: the phrase's number and the place, for each match."""
    sizes = np.diff(np.append(starts, len(places)))
    stride = len(places) + 2 * slop + phrases.shape[1] + 1
    postings = np.repeat(np.arange(len(terms), dtype=np.int64), sizes) * stride + places  # ascending
    term = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    alive = np.flatnonzero((terms[term] == phrases).all(axis=1))
    term = term[alive]
    rarest_first = np.argsort(sizes[term], axis=1, kind="stable")
    lead = np.take_along_axis(term, rarest_first[:, :1], 1)[:, 0]
    found = []
    cuts = np.cumsum(sizes[lead]) // FOLLOWED
    for group in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(cuts)) + 1):
        many = sizes[lead[group]]
        phrase = np.repeat(group, many)
        run = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        begin = places[starts[lead[phrase]] + run].astype(np.int64) - rarest_first[phrase, 0]
        stays = (begin >= 0) & (begin + phrases.shape[1] <= len(places))
        phrase, begin = phrase[stays], begin[stays]
        for step in range(1, phrases.shape[1]):
            offset = rarest_first[phrase, step]
            wanted = term[phrase, offset] * stride + begin + offset
            near = np.searchsorted(postings, wanted - slop)
            stays = postings[np.minimum(near, len(postings) - 1)] <= wanted + slop
            stays &= near < len(postings)
            phrase, begin = phrase[stays], begin[stays]
        found.append((alive[phrase], begin))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _chunks(items: DataFrame, key: str, text: str) -> Iterator[tuple[list[int], list[str | None]]]:
    """The items in chunks of bounded size, one row at least."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col(key).cast("long"), F.col(text).cast("string")).toLocalIterator():
        ids.append(row[0] if row[0] is not None else -1)
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= CHUNK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_phrases(index: DataFrame, items: DataFrame, size: int = 10, slop: int = 0, key: str = "item_id", text: str = "text") -> DataFrame:
    """Matches of the items' phrases: ``block, number`` of the document there, the ``words`` hit, and the ``items``."""
    spark, found = index.sparkSession, []
    for ids, texts in _chunks(items, key, text):
        shared = spark.sparkContext.broadcast(Phrases(ids, texts, size))

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield _block_hits(batch.slice(row, 1), shared.value, slop)

        found.append(index.select("block", "first", "terms", "starts", "places").mapInArrow(look, "block string, number int, words array<int>, items array<long>"))
    if not found:
        return spark.createDataFrame([], "block string, number int, words array<int>, items array<long>")
    if len(found) == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    def merged(c: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(c))).alias(c)

    return every.groupBy("block", "number").agg(merged("words"), merged("items"))


def _block_hits(row: pa.RecordBatch, phrases: Phrases, slop: int) -> pa.RecordBatch:
    packed = {c: np.frombuffer(row.column(c)[0].as_buffer(), dtype=t) for c, t in (("terms", "<u8"), ("starts", "<i4"), ("places", "<i4"))}
    first = row.column("first")[0].values.to_numpy()
    hit = np.zeros(first[-1] + 1, dtype=np.int64)
    pairs = [np.zeros((0, 2), dtype=np.int64)]
    for terms, items, own in phrases.by_length if len(packed["terms"]) else []:
        phrase, begin = _find(**packed, phrases=terms, slop=slop)
        doc = np.searchsorted(first, begin, side="right") - 1
        inside = begin + terms.shape[1] <= first[doc + 1]
        phrase, begin, doc = phrase[inside], begin[inside], doc[inside]
        np.add.at(hit, begin, 1)
        np.add.at(hit, begin + terms.shape[1], -1)
        many = own[phrase + 1] - own[phrase]
        run = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        pairs.append(np.unique(np.stack([np.repeat(doc, many), items[np.repeat(own[phrase], many) + run]], axis=1), axis=0))
    words = np.flatnonzero(np.cumsum(hit[:-1]))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    docs, at = np.unique(pairs[:, 0], return_index=True)
    at = np.append(at, len(pairs))
    from_, to = np.searchsorted(words, first[docs]), np.searchsorted(words, first[docs + 1])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([row.column("block")[0].as_py()] * len(docs), pa.string()),
            pa.array(docs, pa.int32()),
            pa.array([words[a:b] - first[d] for d, a, b in zip(docs, from_, to, strict=True)], pa.list_(pa.int32())),
            pa.array([pairs[a:b, 1] for a, b in zip(at[:-1], at[1:], strict=True)], pa.list_(pa.int64())),
        ],
        names=["block", "number", "words", "items"],
    )


def contamination_report(docs: DataFrame, items: DataFrame, size: int = 10, slop: int = 0) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit`` words inside a benchmark phrase, and the ``items`` they come from."""
    index = build_index(docs)
    hits = find_phrases(index, items, size, slop)
    rows = index.select("block", "first", F.posexplode("keys").alias("number", "doc_id"))
    counted = rows.select("block", "number", "doc_id", (F.col("first")[F.col("number") + 1] - F.col("first")[F.col("number")]).alias("n_words"))
    return counted.join(hits, ["block", "number"], "left").select(
        "doc_id", "n_words", F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The documents that share no phrase with the benchmark; each text is judged by itself, whatever its id."""
    key = F.xxhash64(F.col("text").cast("string"))
    found = contamination_report(docs.withColumn("doc_id", key), items, size).where("n_hit > 0").select(F.col("doc_id").alias("_hit_key")).distinct()
    found = stored(found, "contaminated-texts")  # Spark then knows its size, and shuffles the texts only if it is large
    return docs.withColumn("_text_key", key).join(found, F.col("_text_key") == F.col("_hit_key"), "left_anti").drop("_text_key")
