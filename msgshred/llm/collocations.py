"""Phrases whose words stand together more often than their parts do, per language.

Every word of every text begins a suffix. Sorted by their first words, suffixes
that share a phrase stand together, and their number is the phrase's count:

1. All pairs of neighbouring words are counted. A longer phrase is never more
   frequent than its pairs, so suffixes that begin with an infrequent pair are
   given up, and the others end before their first infrequent pair. A table of
   fixed size marks the frequent pairs; pairs marked by chance cost time only.
2. The suffixes that are left, equal ones counted first, go to tasks by their
   leading words: by two, or by three where two are so frequent that one task
   would get too many.
3. Each task sorts its suffix pointers by multikey three-way quicksort: pointers
   are parted into less, equal and greater by one word; the equal ones go on with
   the next word, and their count is that of a phrase. Parts with fewer pointers than
   a phrase needs are given up. All parts take a step at a time, as arrays.
4. Phrases are scored by their weakest cut into two, in exact arithmetic.

Words are runs without space or tab, with A-Z as a-z; phrases never reach over
``.,;:!?`` or a line break. Null and empty texts have no words, a null language is
``und``, and repeated rows count each time. An empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgshred.llm.packed import bucket_count, pack, unpack
from msgshred.llm.tables import stored
from msgshred.llm.words import Words, find_words, mix, slices

#: Bytes of text whose words are counted at once.
TEXT_BYTES = 4 << 20
#: Bits that mark frequent pairs.
MARKS = 1 << 26
#: Pairs with more than one of so many words are dealt out by a third word.
HOT = 512

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_WORDS = ~_BREAKS & ~np.isin(np.arange(256), [0x20, 0x09])


def _pieces(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of some texts, a key for each that includes the language, and how many words its piece has from there on."""
    words = find_words(part.column("text"), _WORDS, lower=True)
    text = words.text_of()
    keys = mix(words.key + part.column("lang_key").to_numpy().view(np.uint64)[text])
    piece = np.concatenate([[0], np.cumsum(_BREAKS[words.data])])[words.start]
    ends = np.flatnonzero(np.append((piece[1:] != piece[:-1]) | (text[1:] != text[:-1]), True)[: len(keys)]) + 1
    return words, keys, ends[np.searchsorted(ends, np.arange(len(keys)), side="right")] - np.arange(len(keys)) if len(keys) else np.zeros(0, np.int64)


def _spelled(words: Words, chosen: np.ndarray) -> pa.Array:
    """The chosen words as lower-case strings."""
    start, size = words.start[chosen], (words.end - words.start)[chosen]
    offsets = np.concatenate([[0], np.cumsum(size)])
    letters = words.data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
    letters[(letters >= 0x41) & (letters <= 0x5A)] += 0x20
    strings = pa.Array.from_buffers(pa.large_string(), len(chosen), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    return strings.cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=TEXT_BYTES):
            words, keys, _ = _pieces(part)
            keys, first, times = np.unique(keys, return_index=True, return_counts=True)
            langs = part.column("lang").take(pa.array(words.text_of()[first]))
            yield pa.RecordBatch.from_arrays([langs, _spelled(words, first), pa.array(keys.view(np.int64)), pa.array(times)], names=["lang", "word", "key", "times"])


def _pair_keys(keys: np.ndarray, left: np.ndarray) -> np.ndarray:
    """A key for each word and the next one in its piece; 0 where there is none."""
    pairs = np.zeros(len(keys), dtype=np.uint64)
    pairs[:-1] = mix(keys[:-1] * _ODD + keys[1:])
    pairs[left < 2] = 0
    return pairs


def _frequent_pairs(texts: DataFrame, least: int, hot: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of all pairs that occur ``least`` times, by bucket, and the keys of those that occur ``hot`` times."""
    buckets = bucket_count(texts.sparkSession)
    size = max(MARKS // buckets // 8, 1) * 8

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=TEXT_BYTES):
                _, keys, left = _pieces(part)
                pairs, times = np.unique(_pair_keys(keys, left), return_counts=True)
                yield from pack(pairs[pairs > 0], buckets, pairs=pairs[pairs > 0], times=times[pairs > 0].astype("<u4"))

    def mark(rows: pa.Table) -> pa.Table:
        pairs, which = np.unique(unpack(rows.column("pairs"), "<u8"), return_inverse=True)
        times = np.bincount(which, weights=unpack(rows.column("times"), "<u4"))
        marks = np.zeros(size, dtype=bool)
        marks[(pairs[times >= least] // np.uint64(buckets)) % np.uint64(size)] = True
        return pa.table({"bucket": rows.column("bucket")[:1], "marks": [np.packbits(marks).tobytes()], "hot": [pairs[times >= hot].tobytes()]})

    sent = texts.mapInArrow(count, "bucket int, pairs binary, times binary")
    marked = sent.groupBy("bucket").applyInArrow(mark, "bucket int, marks binary, hot binary").toArrow()
    table = np.zeros((buckets, size // 8), dtype=np.uint8)
    for bucket, marks in zip(marked.column("bucket").to_pylist(), marked.column("marks"), strict=True):
        table[bucket] = np.frombuffer(marks.as_buffer(), dtype=np.uint8)
    return table, np.sort(unpack(marked.column("hot"), "<u8"))


def _marked(pairs: np.ndarray, table: np.ndarray) -> np.ndarray:
    buckets, size = np.uint64(len(table)), np.uint64(8 * table.shape[1])
    place = (pairs // buckets) % size
    return (pairs > 0) & ((table[pairs % buckets, place // np.uint64(8)] >> (np.uint64(7) - place % np.uint64(8)).astype(np.uint8)) & 1 > 0)


def frequent_phrases(suffixes: np.ndarray, times: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All beginnings of suffixes that occur ``least`` times: a suffix that has each, its number of words, its count.

    ``suffixes`` has a row of words per suffix, 0 after its end, and stands for ``times`` equal ones.
    """
    pointers, start = np.arange(len(suffixes)), np.array([0, len(suffixes)])
    depth, found = np.zeros(1, dtype=np.int64), []
    while len(pointers):
        # every part is split by the word that its middle pointer has at the part's depth
        size = np.diff(start)
        part = np.repeat(np.arange(len(size)), size)
        pivot = suffixes[pointers[(start[:-1] + start[1:]) // 2], depth]
        word = suffixes[pointers, depth[part]]
        side = 3 * part + 1 + (word > pivot[part]) - (word < pivot[part])
        count = np.bincount(side, weights=times[pointers], minlength=3 * len(size)).astype(np.int64)
        rows = np.bincount(side, minlength=3 * len(size))
        goes_on = count >= least
        equal = np.flatnonzero(goes_on[1::3] & (pivot > 0))
        goes_on[1::3] &= (pivot > 0) & (depth + 1 < suffixes.shape[1])
        # places after the split: those of given-up parts are left out
        kept = np.where(goes_on, rows, 0)
        begin = np.cumsum(kept) - kept
        place = np.empty(len(pointers), dtype=np.int64)
        some = np.full(3 * len(size), -1)
        for k in range(3):
            own = np.flatnonzero(side % 3 == k)
            own_rows = rows[k::3]
            place[own] = begin[side[own]] + np.arange(len(own)) - np.repeat(np.cumsum(own_rows) - own_rows, own_rows)
            some[side[own]] = pointers[own]
        found.append((some[3 * equal + 1], depth[equal] + 1, count[3 * equal + 1]))
        stays = goes_on[side]
        moved = np.empty(kept.sum(), dtype=np.int64)
        moved[place[stays]] = pointers[stays]
        pointers = moved
        depth = (np.repeat(depth, 3) + np.tile([0, 1, 0], len(size)))[goes_on]
        start = np.concatenate([[0], np.cumsum(kept[goes_on])])
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))


def _phrases(texts: DataFrame, least: int, longest: int, n_words: int) -> DataFrame:
    """``phrase, times`` for all phrases of 2 to ``longest`` words that occur ``least`` times; a phrase is an array of word keys."""
    spark = texts.sparkSession
    buckets = bucket_count(spark)
    frequent = spark.sparkContext.broadcast(_frequent_pairs(texts, least, max(least, n_words // HOT)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hot = frequent.value
        for batch in batches:
            for part in slices(batch, limit=TEXT_BYTES):
                _, keys, left = _pieces(part)
                pairs = _pair_keys(keys, left)
                marked = np.append(_marked(pairs, table), np.zeros(longest, dtype=bool))
                at = np.flatnonzero(marked)
                suffixes, goes_on = np.zeros((len(at), longest), dtype=np.uint64), np.ones(len(at), dtype=bool)
                suffixes[:, 0] = keys[at]
                for k in range(1, longest):
                    goes_on &= marked[at + k - 1]
                    suffixes[goes_on, k] = keys[at[goes_on] + k]
                same = pairs[at]
                for k in range(2, longest):
                    same = mix(same * _ODD + suffixes[:, k])
                _, first, times = np.unique(same, return_index=True, return_counts=True)
                suffixes, by = suffixes[first], pairs[at[first]]
                many = np.isin(by, hot)
                # a hot pair is counted as such in one place, and what follows it in many
                short = np.where(np.arange(longest) < 2, suffixes, np.uint64(0)) if many.any() else suffixes
                for follows, rows, routed in (
                    (0, np.where(many[:, None], short, suffixes), by),
                    (1, suffixes[many], mix(by[many] + suffixes[many, min(2, longest - 1)])),
                ):
                    own = times[many] if follows else times
                    if not follows and many.any():  # equal short suffixes are one again
                        key, one, which = np.unique(np.where(many, by, mix(same[first] + np.uint64(1))), return_index=True, return_inverse=True)
                        rows, routed, own = rows[one], routed[one], np.bincount(which, weights=own).astype(np.int64)
                    for out in pack(routed, buckets, suffixes=rows.view([("", "<u8")] * longest)[:, 0], times=own.astype("<u4")):
                        yield out.append_column("follows", pa.array(np.full(out.num_rows, follows, dtype=np.int32)))

    def count(rows: pa.Table) -> pa.Table:
        suffixes = unpack(rows.column("suffixes"), "<u8").reshape(-1, longest)
        some, size, times = frequent_phrases(suffixes, unpack(rows.column("times"), "<u4").astype(np.int64), least)
        own = size > (2 if rows.column("follows")[0].as_py() else 1)
        some, size, times = some[own], size[own], times[own]
        bounds = np.concatenate([[0], np.cumsum(size)])
        words = suffixes[some][np.arange(longest) < size[:, None]].view(np.int64)
        return pa.table({"phrase": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words)), "times": times})

    sent = texts.mapInArrow(route, "bucket int, suffixes binary, times binary, follows int")
    return stored(sent.groupBy("bucket", "follows").applyInArrow(count, "phrase array<long>, times long"), "phrases")


def find_collocations(docs: DataFrame, least: int = 30, longest: int = 4, inside: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language of ``docs`` (``lang, text``).

    With ``a`` the count of a phrase, and ``l`` and ``r`` those of the two parts that a cut
    leaves, the score is ``2,000,000 * a / (l + r)``, rounded down; of all cuts the
    lowest counts, then the first. Phrases that occur fewer than ``least`` times are left
    out, as are those inside a longer one that occurs ``inside`` percent as often, or more.
    The result has ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the language's words.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, key long, times long")
    words = stored(counted.groupBy("lang", "word").agg(F.first("key").alias("key"), F.sum("times").alias("times")), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    words = words.where(F.col("times") >= least)
    phrases = _phrases(texts, least, longest, sizes.agg(F.sum("n")).first()[0] or 0)

    known = phrases.union(words.select(F.array("key"), "times"))
    left, right = (known.select(F.col("phrase").alias(p), F.col("times").alias(n)) for p, n in (("left", "l"), ("right", "r")))
    size = F.size("phrase")
    cuts = phrases.select("phrase", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.slice("phrase", F.lit(1), F.col("cut"))).withColumn("right", F.slice("phrase", F.col("cut") + 1, size - F.col("cut")))
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.join(left, "left").join(right, "right").groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    length = F.explode(F.sequence(F.lit(2), size - 1)).alias("length")
    longer = phrases.where(size > 2).select("phrase", "times", length)
    begin = F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("begin")
    parts = longer.select("phrase", "times", "length", begin).select(F.slice("phrase", F.col("begin"), F.col("length")).alias("phrase"), "times")
    around = parts.groupBy("phrase").agg(F.max("times").alias("around"))
    scored = weakest.join(around, "phrase", "left").where(F.col("around").isNull() | (F.lit(100) * F.col("around") < F.lit(inside) * F.col("a")))

    # the best of each share of a language first, so that no task sorts a whole language
    spelled = words.select("lang", "word", "key")
    scored = scored.join(spelled.select("lang", F.col("key").alias("first")), F.col("phrase")[0] == F.col("first")).select("lang", "phrase", "a", "weakest.*")
    best = [F.desc("score"), F.desc("a")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    leading = scored.withColumn("place", F.rank().over(share)).where(F.col("place") <= top)
    letters = leading.select("*", F.posexplode("phrase").alias("at", "key")).join(spelled.select("key", "word"), "key")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    written = letters.groupBy("lang", "phrase", "a", "l", "r", "score").agg(text.alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "text")).cast("long")
    ranked = written.withColumn("rank", rank).where(F.col("rank") <= top).join(sizes, "lang")
    return ranked.select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
