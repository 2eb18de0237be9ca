"""Jaccard self-join of texts on word n-grams, by a prefix tree, for near-duplicate classes.

Two texts are linked if their sets of distinct n-grams have at least the given
similarity. The result has one row per text with the class it belongs to; a
class is a connected component of the links, found without listing its pairs.

1. Texts with equal sets are one set from here on, however many they are.
2. All n-grams get one global order: those that many texts share come last. Two
   similar sets must share one of their first ``n - ceil(t * n) + 1`` n-grams, so
   sets that share none there are never compared.
3. Pairs of sets that share such an n-gram are compared by sketches, a few bits for each n-gram,
   which show that most unlike sets differ too much. So chance meetings, which grow in number
   faster than the texts do, don't join groups. Sets that share an n-gram with very many others are not
   listed in pairs, but gathered first and compared by sketches in their groups.
4. Sets that are connected by the pairs left are joined together. Their n-grams are
   stored in a prefix tree; walking down, all other sets' overlaps with the path
   so far are kept as one vector that the branches share, and a subtree is left
   as soon as the remaining lengths can't lift any overlap to the threshold.
5. Groups with more than ``GROUP_NGRAMS`` n-grams are dealt out in parts, and each
   pair of parts is joined by a task of its own.

The order is only a matter of speed: it is drawn from a bounded list of the most
shared n-grams, and any order gives the same links.

N-grams are 64-bit keys of lower-cased (A-Z) words. A text with fewer words than
``n`` has its whole word sequence as its only n-gram; null, empty and blank texts
have none and are linked with nothing. Rows may repeat; a class is named by its
smallest document id, null only if all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgshred.llm.components import connected_components
from msgshred.llm.packed import bucket_count, pack, unpack
from msgshred.llm.tables import stored
from msgshred.llm.words import SPACED, find_words, mix, slices, window_keys

#: N-grams of a group that one task joins at once.
GROUP_NGRAMS = 3_000_000
#: Sets of a group whose sketches one task compares at once.
GROUP_SETS = 30_000
#: Bits that mark the texts to fetch again, by id or key; texts marked by chance are dropped by the join that follows.
MARKS = 1 << 24
#: Sizes that differ by less than this factor are in one band.
BAND = 0.93
#: Sets that share an n-gram and are compared pair by pair; more are linked in a row, by size.
COMPARED = 16
#: Marks the size of a set that stands for others of its band.
STANDS_FOR = np.uint32(1 << 31)
#: The most shared n-grams whose frequency steers the order.
RANKED = 2_000_000
#: N-grams below this key are counted: the smallest three tenths of all keys.
COUNTED_KEYS = np.uint64(3 * (1 << 64) // 10)
#: N-grams that a task holds before it passes them on.
HELD = 1_000_000


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct n-grams, ascending, one text after another; where each text's begin; a key for each whole set."""
    words = find_words(texts, SPACED, lower=True)
    owner, counts = words.text_of(), np.diff(words.first)
    keys, at = window_keys(words, n)
    text = owner[at]
    for length in range(1, n):
        if (counts == length).any():
            short, at = window_keys(words, length)
            own = counts[owner[at]] == length
            keys, text = np.concatenate([keys, short[own]]), np.concatenate([text, owner[at[own]]])
    order = np.argsort(keys)
    order = order[np.argsort(text[order].astype(np.uint16) if len(texts) < 1 << 16 else text[order], kind="stable")]
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    keys, text = keys[new], text[new]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(keys), dtype=np.uint64)])
    sizes = np.diff(first)
    return keys, first, mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def sketches(keys: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each set a bit per place, a power of two of them, that tells whether an odd number of its n-grams falls there.

    An n-gram that only one of two sets has changes one bit, so they differ in no more bits than n-grams.
    """
    sizes = np.diff(first)
    bits = np.left_shift(1, np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64))
    begin = np.cumsum(bits) - bits
    at = np.repeat(begin, sizes) + (keys & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(at, minlength=int(bits.sum())) & 1).astype(bool), bitorder="little").tobytes()
    return [odd[b // 8 : (b + n) // 8] for b, n in zip(begin.tolist(), bits.tolist(), strict=True)]


def may_be_similar(sketch: bytes, other: bytes, sizes: int, percent: int) -> bool:
    """Whether two sets with these sketches, and ``sizes`` n-grams together, can have the similarity."""
    x, y = sorted((sketch, other), key=len)
    least, more, bits = int.from_bytes(x, "little"), int.from_bytes(y, "little"), 8 * len(y)
    while bits > 8 * len(x):
        bits //= 2
        more = (more >> bits) ^ (more & (1 << bits) - 1)
    return (100 + percent) * (least ^ more).bit_count() <= (100 - percent) * sizes


def sketch_links(sketched: list[bytes], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets that may be similar by their sketches, as pairs of positions; never more than needed."""
    order = np.argsort(sizes, kind="stable")
    length = np.fromiter(map(len, sketched), dtype=np.int64, count=len(sketched))[order]
    label, links = np.arange(len(sketched)), []
    for least in np.unique(length).tolist():
        own = np.flatnonzero(length == least)
        others = np.flatnonzero((length >= least) & (percent * sizes[order] <= 100 * sizes[order[own[-1]]]))
        rows = []
        for i in order[others].tolist():
            row = np.frombuffer(sketched[i], "<u8")
            while 8 * len(row) > least:
                row = row[: len(row) // 2] ^ row[len(row) // 2 :]
            rows.append(row)
        table, size, name = np.stack(rows), sizes[order[others]], label[order[others]]
        ends = np.searchsorted(percent * size, 100 * size, side="right")
        for i in range(len(own)):  # the sets of this length come first, as they are smaller
            at = i + 1 + np.flatnonzero(name[i + 1 : ends[i]] != name[i])
            differ = np.bitwise_count(table[at] ^ table[i]).sum(axis=1, dtype=np.int64)
            near = at[(100 + percent) * differ <= (100 - percent) * (size[at] + size[i])]
            for other, first in zip(*(x.tolist() for x in np.unique(name[near], return_index=True)), strict=True):
                links.append((int(order[others[i]]), int(order[others[near[first]]])))
                label[label == other] = name[i]
                name[name == other] = name[i]
    return links


def _in_parts(rows: DataFrame, buckets: int) -> DataFrame:
    """Deal the sets of each ``component`` out in ``parts``, a ``bundle`` for each two of them; small components share bundles."""
    return (
        rows.withColumn("own", F.pmod("set_key", "parts").cast("int")).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("own", "turn")).withColumn("high", F.greatest("own", "turn"))
        .withColumn("bundle", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(buckets))).otherwise(F.xxhash64("component", "low", "high")))
    )


def _parts(size: Column, most: int) -> Column:
    """Parts for a group of this size, so that two of them have at most ``most``: any two of three or more are less than the whole."""
    return F.when(size <= most, 1).otherwise(F.greatest(F.lit(3), F.ceil(2 * size / most))).cast("int")


def _describe(texts: DataFrame, n: int) -> DataFrame:
    """A row per text with its set's size, key and sketch, and the ``text_key`` that came with it."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keys, first, sets = ngram_sets(part.column("text"), n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(np.diff(first)), pa.array(sets), pa.array(sketches(keys, first), pa.binary())],
                    names=["doc_id", "text_key", "size", "set_key", "sketch"],
                )

    return stored(texts.mapInArrow(describe, "doc_id long, text_key long, size long, set_key long, sketch binary"), "ngram-sets")


def _shared_ngrams(texts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The most shared n-grams, ascending, and a level for each that grows with the number of its texts.

    Only n-grams with small keys are counted, as the others are not among a set's first ones.
    """
    buckets = bucket_count(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                keys = ngram_sets(part.column("text"), n)[0]
                held.append(keys[keys < COUNTED_KEYS])
                size += len(held[-1])
                if size > HELD:
                    grams, times = np.unique(np.concatenate(held), return_counts=True)
                    yield from pack(grams, buckets, grams=grams, times=times.astype("<u4"))
                    held, size = [], 0
        if size:
            grams, times = np.unique(np.concatenate(held), return_counts=True)
            yield from pack(grams, buckets, grams=grams, times=times.astype("<u4"))

    def add(rows: pa.Table) -> pa.Table:
        grams, which = np.unique(unpack(rows.column("grams"), "<u8"), return_inverse=True)
        times = np.bincount(which, weights=unpack(rows.column("times"), "<u4")).astype(np.int64)
        return pa.table({"gram": grams[times > 1].view(np.int64), "times": times[times > 1]})

    sent = texts.mapInArrow(count, "bucket int, grams binary, times binary")
    counts = stored(sent.groupBy("bucket").applyInArrow(add, "gram long, times long"), "shared-ngrams")
    sizes = counts.groupBy(F.floor(F.log2("times") * 4).alias("level")).agg(F.count("*").alias("grams")).orderBy(F.desc("level")).collect()
    least, listed = None, 0
    for level, grams in sizes:
        listed += grams
        if listed > RANKED:
            break
        least = level
    if least is None:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint8)
    listed = counts.where(F.floor(F.log2("times") * 4) >= least).toArrow()
    grams = listed.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.minimum(np.log2(listed.column("times").to_numpy()[order]) + 1, 63).astype(np.uint8)


def _candidate_links(texts: DataFrame, rows: DataFrame, ranked: tuple[np.ndarray, np.ndarray], n: int, percent: int) -> DataFrame:
    """Links ``a, b`` between set keys that connect all similar sets; ``rows`` has their sizes and sketches."""
    spark = texts.sparkSession
    buckets, order = bucket_count(spark), spark.sparkContext.broadcast(ranked)

    def near_in_size(grams: np.ndarray, sets: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All sets but those that share an n-gram with very many others in a narrow band of sizes.

        Of these one stays, its size marked, and there are links from the others to it.
        """
        band = (np.log(sizes) / -np.log(BAND)).astype(np.int64)
        by = np.lexsort((sets, band, grams))
        by = by[np.append(True, (grams[by][1:] != grams[by][:-1]) | (sets[by][1:] != sets[by][:-1]))[: len(by)]]
        new = np.append(True, (grams[by][1:] != grams[by][:-1]) | (band[by][1:] != band[by][:-1]))[: len(by)]
        first = np.flatnonzero(new)
        members = np.diff(np.append(first, len(by)))
        many, least = np.repeat(members > COMPARED, members), np.repeat(sets[by][first], members)
        sizes = sizes.astype("<u4")
        sizes[by[new & many]] |= STANDS_FOR
        return by[new | ~many], sizes, np.stack([sets[by], least], axis=1)[~new & many]

    def links_row(links: np.ndarray) -> pa.RecordBatch:
        links = np.unique(links, axis=0)
        columns = [pa.array([links[:, i].tobytes()], pa.binary()) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), *columns, pa.array([b""], pa.binary())], names=["bucket", "grams", "sets", "sizes"])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, level = order.value
        held, size = [], 0

        def out() -> Iterator[pa.RecordBatch]:
            grams, sets, sizes = (np.concatenate([h[i] for h in held]) for i in range(3))
            chosen, sizes, links = near_in_size(grams, sets, sizes)
            if len(links):
                yield links_row(links)
            yield from pack(grams[chosen], buckets, grams=grams[chosen], sets=sets[chosen], sizes=sizes[chosen])

        for batch in batches:
            for part in slices(batch):
                keys, first, own = ngram_sets(part.column("text"), n)
                counts = np.diff(first)
                text = np.repeat(np.arange(len(own)), counts)
                rank = np.zeros(len(keys), dtype=np.uint64)
                if len(frequent):
                    near = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
                    rank = np.where(frequent[near] == keys, level[near], 0).astype(np.uint64)
                # keys ascend inside a text, so a stable sort by text and rank gives the global order
                by = np.argsort(text.astype(np.uint32) * np.uint32(64) + rank.astype(np.uint32), kind="stable") if rank.any() else np.arange(len(keys))
                place = np.arange(len(keys)) - np.repeat(first[:-1], counts)
                leading = place < np.repeat(counts - (percent * counts + 99) // 100 + 1, counts)
                held.append((keys[by][leading], own[text[leading]], counts[text[leading]]))
                size += len(held[-1][0])
                if size > HELD // 2:  # each comes with its set and size
                    yield from out()
                    held, size = [], 0
        if size:
            yield from out()

    def meet(rows: pa.Table) -> pa.Table:
        grams, sets = unpack(rows.column("grams"), "<u8"), unpack(rows.column("sets"), "<i8")
        if rows.column("bucket")[0].as_py() < 0:
            links, compared = np.stack([grams.view(np.int64), sets], axis=1), np.zeros((0, 2), dtype=np.int64)
        else:  # sets that share an n-gram, next to each other by size
            sizes = unpack(rows.column("sizes"), "<u4")
            stands, sizes = sizes >= STANDS_FOR, sizes & ~STANDS_FOR
            by = np.lexsort((sets, sizes, grams))
            by = by[np.append(True, (grams[by][1:] != grams[by][:-1]) | (sets[by][1:] != sets[by][:-1]))[: len(by)]]
            stands = np.unique(grams[stands])
            grams, sets, sizes = grams[by], sets[by], sizes[by]
            first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
            members = np.diff(np.append(first, len(grams)))
            many = np.repeat((members > COMPARED) | np.isin(grams[first], stands), members)
            # in a long row, both may stand for others of their band
            near = many[1:] & (grams[1:] == grams[:-1]) & (sizes[:-1] >= sizes[1:] * (BAND**2 * percent / 100))
            links, pairs = np.stack([sets[1:], sets[:-1]], axis=1)[near], [np.zeros((0, 2), dtype=np.int64)]
            for k in range(1, COMPARED):
                near = ~many[k:] & (grams[k:] == grams[:-k]) & (100 * sizes[:-k].astype(np.int64) >= percent * sizes[k:].astype(np.int64))
                pairs.append(np.sort(np.stack([sets[k:], sets[:-k]], axis=1)[near], axis=1))
            compared = np.unique(np.concatenate(pairs), axis=0)
        links = np.unique(links, axis=0)
        both = np.concatenate([links, compared])
        return pa.table({"a": both[:, 0], "b": both[:, 1], "crowded": np.arange(len(both)) < len(links)})

    sent = texts.mapInArrow(prefixes, "bucket int, grams binary, sets binary, sizes binary")
    # links found inside a task only need to be unpacked, so they are spread out and not gathered
    sent = sent.withColumn("spread", F.when(F.col("bucket") < 0, F.xxhash64("sets")).otherwise(0))
    met = sent.groupBy("bucket", "spread").applyInArrow(lambda rows: meet(rows), "a long, b long, crowded boolean")
    met = stored(met.groupBy("a", "b").agg(F.max("crowded").alias("crowded")), "met-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "sizes"))
            yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(x, y, size, percent) for x, y, size in zip(*columns, strict=True)], pa.bool_()))

    sets = rows.where("size > 0").groupBy("set_key").agg(F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    pairs = met.where("not crowded").select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_key").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    alike = pairs.select("a", "b", "sketch_a", "sketch_b", (F.col("size_a") + F.col("size_b")).alias("sizes")).mapInArrow(compare, "a long, b long")

    def compare_all(rows: pa.Table) -> pa.Table:
        groups: dict[tuple, list[int]] = {}
        for i, group in enumerate(zip(*(rows.column(c).to_pylist() for c in ("component", "low", "high")), strict=True)):
            groups.setdefault(group, []).append(i)
        keys, sizes, own = rows.column("set_key").to_numpy(), rows.column("size").to_numpy(), rows.column("sketch").to_pylist()
        links = [(keys[at[x]], keys[at[y]]) for at in groups.values() for x, y in sketch_links([own[i] for i in at], sizes[at], percent)]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    crowds = connected_components(met.where("crowded")).withColumnRenamed("node", "set_key")
    parts = crowds.groupBy("component").agg(_parts(F.count("*"), GROUP_SETS).alias("parts"))
    dealt = _in_parts(crowds.join(parts, "component").join(sets, "set_key"), buckets).select("bundle", "component", "low", "high", "set_key", "size", "sketch")
    return alike.unionByName(dealt.groupBy("bundle").applyInArrow(lambda rows: compare_all(rows), "a long, b long"))


def similar(overlap: np.ndarray, size: np.ndarray | int, other: np.ndarray | int, percent: int) -> np.ndarray:
    """Whether sets with this overlap and these sizes have the similarity."""
    return (100 + percent) * overlap >= percent * (size + other)


def link_groups(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Positions of the sets that can be similar to each other at all, by groups: those that share one of their rarest n-grams."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by = np.lexsort((which, times[which], owner))
    place = np.arange(len(by)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    by = by[place < np.repeat(sizes - (percent * sizes + 99) // 100 + 1, sizes)]
    by = by[times[which[by]] > 1]
    by = by[np.argsort(which[by], kind="stable")]
    same = which[by][1:] == which[by][:-1]
    a, b = owner[by][1:][same], owner[by][:-1][same]
    label = np.arange(len(sets))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        while (label != label[label]).any():
            label = label[label]
    order = np.argsort(label, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(label[order])) + 1)
    return [g for g in groups if len(g) > 1]


def tree_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets (arrays of distinct n-grams), as pairs of positions; never more than needed."""
    m = len(sets)
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=m)
    grams, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.full(len(grams), -1)
    common = np.flatnonzero(times > 1)  # an n-gram of one set adds to its size alone
    rank[common[np.argsort(-times[common], kind="stable")]] = np.arange(len(common))
    owner, which = np.repeat(np.arange(m), sizes), rank[which]
    owner, which = owner[which >= 0], which[which >= 0]
    by = np.lexsort((which, owner))
    places = owner[by] * (len(common) + 1) + which[by]  # ascending, so a search counts the n-grams that a set has from a rank on
    ends = np.cumsum(np.bincount(owner, minlength=m))
    paths = np.split(which[by].astype(">u4"), ends[:-1])
    having = owner[np.argsort(which, kind="stable")]  # for each n-gram the sets that have it
    first = np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(common)))])

    def rest_from(gram: int, others: np.ndarray) -> np.ndarray:
        return ends[others] - np.searchsorted(places, others * (len(common) + 1) + gram)

    def overlap_with(grams: np.ndarray, others: np.ndarray) -> np.ndarray:
        count = np.zeros(m, dtype=np.int64)
        for gram in grams.tolist():
            count[having[first[gram] : first[gram + 1]]] += 1
        return count[others]

    order = sorted(range(m), key=lambda i: paths[i].tobytes())
    paths = [paths[i].astype(np.int64) for i in order]
    length = np.fromiter(map(len, paths), dtype=np.int64, count=m)
    order = np.asarray(order)
    label, links = np.arange(m), []
    todo = [(0, m, 0, np.arange(m), np.zeros(m, dtype=np.int64))]
    while todo:
        low, high, depth, others, overlap = todo.pop()
        if depth < length[low]:
            rest = np.minimum(rest_from(paths[low][depth], others), length[low:high].max() - depth)
        else:
            rest = 0 if high == low + 1 else rest_from(0, others)
        reach = similar(overlap + rest, sizes[order[low:high]].min(), sizes[others], percent)
        others, overlap = others[reach], overlap[reach]
        if not len(others) or (label[others] == label[order[low]]).all() and (label[order[low:high]] == label[order[low]]).all():
            continue
        a, b = paths[low], paths[high - 1]
        least = min(len(a), len(b))
        differs = np.flatnonzero(a[depth:least] != b[depth:least])
        to = depth + int(differs[0]) if len(differs) else least
        if to > depth:
            overlap = overlap + overlap_with(a[depth:to], others)
        while low < high and length[low] == to:  # sets whose path ends here
            own = order[low]
            near = np.unique(label[others[similar(overlap, sizes[own], sizes[others], percent)]])
            for other in near[near != label[own]].tolist():
                links.append((int(own), other))
                label[label == other] = label[own]
            low += 1
        if low < high:
            turn = np.fromiter((p[to] for p in paths[low:high]), dtype=np.int64, count=high - low)
            edges = [0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), high - low]
            todo.extend((low + x, low + y, to, others, overlap) for x, y in zip(edges[:-1], edges[1:], strict=True))
    return links


def _marks(places: DataFrame) -> Broadcast:
    """A bit for each of ``MARKS`` places, set for those in ``place``, packed and sent to all tasks."""
    marks = np.zeros(MARKS, dtype=bool)
    marks[places.distinct().toArrow().column("place").to_numpy()] = True
    return places.sparkSession.sparkContext.broadcast(np.packbits(marks))


def _exact_links(texts: DataFrame, chosen: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a, b`` between similar sets; ``chosen`` has ``doc_id, set_key, size, component`` of a text for each set.

    The texts move to the tasks that join them and become sets there, as a text is smaller than its n-grams.
    """
    buckets = bucket_count(texts.sparkSession)
    counted = chosen.groupBy("component").agg(_parts(F.sum("size"), GROUP_NGRAMS).alias("parts"))
    chosen = chosen.join(counted, "component").withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    marked = _marks(chosen.select(F.pmod("doc_id", F.lit(MARKS)).cast("int").alias("place")))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, seen = np.unpackbits(marked.value).view(bool), set()
        for batch in batches:
            for part in slices(batch.filter(pa.array(places[batch.column("doc_id").to_numpy() % MARKS]))):
                own = pa.array(ngram_sets(part.column("text"), n)[2])
                new = []
                for row in zip(part.column("doc_id").to_pylist(), own.to_pylist(), strict=True):
                    new.append(row not in seen)
                    seen.add(row)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), own, part.column("text")], names=["doc_id", "set_key", "text"]).filter(pa.array(new, pa.bool_()))

    dealt = _in_parts(
        texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1))).mapInArrow(wanted, "doc_id long, set_key long, text string").join(chosen, ["doc_id", "set_key"]),
        buckets,
    )

    def join(rows: pa.Table) -> pa.Table:
        group = list(zip(*(rows.column(c).to_pylist() for c in ("component", "low", "high")), strict=True))
        keys, grams = rows.column("set_key").to_pylist(), []
        for batch in rows.to_batches():
            for part in slices(batch):
                own, first, _ = ngram_sets(part.column("text"), n)
                grams.extend(np.split(own, first[1:-1]))
        groups: dict[tuple, dict[int, int]] = {}
        for i, g in enumerate(group):
            groups.setdefault(g, {})[keys[i]] = i
        a, b = [], []
        for members in groups.values():
            own, at = list(members), list(members.values())
            sets = [grams[i] for i in at]
            for near in link_groups(sets, percent):
                for x, y in tree_links([sets[i] for i in near], percent):
                    a.append(own[near[x]])
                    b.append(own[near[y]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    columns = ["bundle", "component", "low", "high", "set_key", "text"]
    return dealt.select(*columns).groupBy("bundle").applyInArrow(join, "a long, b long")


def _text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _classed(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, text_key, size, class`` for every text."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = _describe(texts.withColumn("text_key", _text_key()), n)
    candidates = connected_components(_candidate_links(texts, rows, _shared_ngrams(texts, n), n, percent))
    one_each = rows.where("size > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"))
    chosen = stored(one_each.join(candidates.withColumnRenamed("node", "set_key"), "set_key"), "candidate-sets")
    linked = connected_components(_exact_links(texts, chosen, n, percent)).withColumnRenamed("node", "set_key")
    return rows.join(linked, "set_key", "left").withColumn("class", F.coalesce("component", "set_key")).select("doc_id", "text_key", "size", "class")


def near_duplicate_classes(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every text: its class at ``percent`` similarity of word ``n``-grams."""
    classed = _classed(docs, n, percent)
    names = classed.where("size > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    return classed.join(names, "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class: that with the smallest id, null last; texts without words all stay."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    copies = _classed(docs, n, percent).where("size > 0").groupBy("class", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    judged = copies.join(copies.groupBy("class").agg(F.min(place).alias("kept")), "class").withColumn("stays", place.eqNullSafe(F.col("kept")))
    # ids may be null or shared, so a text is found again by its id and its own key
    listed = stored(judged.where("not stays or copies > 1").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "stays"), "repeated-texts")
    keyed = docs.withColumn("_text_key", _text_key())
    # most texts are in no list: marks of a fixed size tell, so that only the others are shuffled
    marked = _marks(listed.select(F.pmod("_key", F.lit(MARKS)).cast("int").alias("place")))

    @F.arrow_udf("boolean")
    def may_be_listed(keys: pa.Array) -> pa.Array:
        return pa.array(np.unpackbits(marked.value).view(bool)[keys.to_numpy() % MARKS])

    keyed = keyed.withColumn("_marked", may_be_listed("_text_key"))
    alone, keyed = keyed.where("not _marked").drop("_text_key", "_marked"), keyed.where("_marked").drop("_marked")

    def found(rows: DataFrame) -> Column:
        return keyed["doc_id"].eqNullSafe(rows["_id"]) & (keyed["_text_key"] == rows["_key"])

    repeated = listed.where("stays")
    once = keyed.join(repeated, found(repeated), "left_semi").dropDuplicates(["doc_id", "_text_key"])
    return keyed.join(listed, found(listed), "left_anti").unionByName(once).drop("_text_key").unionByName(alone)
