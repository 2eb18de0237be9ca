"""A hierarchical Pitman-Yor language model over all texts, for scoring every text.

Words are customers. The restaurant for a context, which is the whole word before,
seats them at tables; each table is a customer of the parent restaurant that all
contexts share, whose own tables draw from a uniform choice of words. A
word's probability in a context backs off to the parent by the share of tables.

Tasks count their words by context first, and only these counts are dealt out by
word: a very common word is a few counts from each task, not all its tokens. They
are dealt out once; afterwards a batch of texts is a list of places among the
distinct dishes of each bucket. What was dealt is deleted as soon as that is done. A
dish, which is a word in a context, keeps how many tables it has of each size
rather than a seat for every customer. Seating is sampled by Gibbs steps: in every
step an eighth of each dish's customers, one at least, stand up and sit down again,
each at a table by the size it has left or at a new one by the parent's probability.
So eight steps are a sweep over all customers, however many a dish has. There are as many restaurants
as words, so no task holds them all: between passes, their totals are added up by
context, and each bucket of words gets those of the contexts that it has.
The last pass averages each dish's predictive probability over several samples and
sends it back to the batches of texts that have the dish.

Words are lower-cased (A-Z) runs of anything but white space; each text ends with
one end token. A null text is an empty one, which has just the end. Rows may
repeat; a null id counts as empty text where ids are hashed. If no text is left
for training, every word is unknown.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgshred.llm.tables import recorded, remove_stored, shuffles_removed, stored
from msgshred.llm.words import SPACED, find_words, slices

#: A dish is one number: the place of its word, then that of its context, in lists of both.
PLACE_BITS = np.uint64(32)
PLACES = np.uint64((1 << 32) - 1)
END_TOKEN = np.uint64(0x5851F42D4C957F2D)
#: Tokens that a task gathers before it counts them; texts in one batch are numbered with 16 bits.
GATHERED, MOST_TEXTS = 1_000_000, 1 << 16
#: Contexts go by the upper 40 bits of their word's key: of 100 million, one in 10,000 shares its restaurant with another.
NAME_SHIFT = np.uint64(24)
#: Bits for the size of a table, in numbers that join a dish's place and a size.
SIZE_BITS = 40
STRENGTH = 1.0
#: Gibbs steps in which every customer moves about once.
STEPS = 8
#: Dishes with fewer customers than this move one of them in a step.
FEW = 2 * STEPS
#: What describes the distinct dishes of a bucket, and which of them each batch of texts has.
DISHES, PLACES_OF_BATCHES = ("words", "runs", "names", "contexts", "counts"), ("batches", "sizes", "places")


@dataclass
class Totals:
    """What all tasks need to know of the restaurants together."""

    root_customers: int
    root_tables: int
    tokens: int
    vocabulary: int
    discount: float
    root_discount: float


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word key and text number of each token, in order, each text's end token last."""
    words = find_words(part.column("text"), SPACED, lower=True)
    text, n = words.text_of(), part.num_rows
    key, owner = np.full(len(text) + n, END_TOKEN), np.zeros(len(text) + n, dtype=np.int64)
    at = np.arange(len(text)) + text
    key[at], owner[at], owner[words.first[1:] + np.arange(n)] = words.key, text, np.arange(n)
    return key, owner


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers, compressed: the first bytes of all values, then the second ones, and so on, since high bytes are mostly alike."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _squeezed_steps(values: np.ndarray) -> bytes:
    """Unsigned numbers that mostly rise, as compressed differences; a fall wraps around."""
    return _squeezed(np.diff(values, prepend=values.dtype.type(0)))


def _numbers(value: pa.BinaryScalar, kind: str) -> np.ndarray:
    """The numbers of ``_squeezed``."""
    packed = value.as_buffer()
    planes = pa.decompress(packed.slice(8), int.from_bytes(packed.slice(0, 8).to_pybytes(), "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _all_numbers(column: pa.ChunkedArray, kind: str, steps: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows that have some, one after another, and how many each of these rows has.

    ``steps``: they were kept by ``_squeezed_steps``.
    """
    each = [_numbers(value, kind) for value in column if value.is_valid]
    each = [np.cumsum(e, dtype=kind) for e in each] if steps else each
    return np.concatenate([np.zeros(0, dtype=kind), *each]), np.array([len(e) for e in each], dtype=np.int64)


def _packed(words: np.ndarray, names: np.ndarray, dishes: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Ascending ``dishes`` of some ``words`` and contexts (``names``), with only the words and names that they have."""
    word = dishes >> PLACE_BITS
    new = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    own, context = np.unique(dishes & PLACES, return_inverse=True)
    return {
        "words": _squeezed_steps(words[word[new]]), "runs": _squeezed(np.diff(np.append(new, len(word))).astype("<u4")),
        "names": _squeezed_steps(names[own]), "contexts": _squeezed_steps(context.astype("<u4")), "counts": _squeezed(counts.astype("<i8")),
    }


def _count(texts: DataFrame, buckets: int) -> DataFrame:
    """Dishes of every batch of texts by bucket of words; and, as the ``part`` "texts", the batch's texts by dish."""
    fields = [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64())]
    schema = pa.schema([("bucket", pa.int32()), ("batch", pa.int64()), *((name, pa.binary()) for name in (*DISHES, "ids", "times", "texts")), ("part", pa.string())])

    def row(batch: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(columns["bucket"])
        columns |= {"batch": pa.array([batch] * n, pa.int64()), "part": pa.array(["texts" if "texts" in columns else "dishes"] * n)}
        return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def out(held: list[tuple[np.ndarray, ...]], known: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = uuid.uuid4().int >> 65
        key, text, trained = (np.concatenate([h[i] for h in held]) for i in range(3))
        words, place = np.unique(key, return_inverse=True)
        # the token before a text's first word is an end token, as is the last one of all
        dish = place.astype(np.uint64) << PLACE_BITS | np.roll(place, 1).astype(np.uint64)
        order = np.argsort(dish)
        dish, text, trained = dish[order], text[order], trained[order]
        first = np.flatnonzero(np.append(True, dish[1:] != dish[:-1]))
        times, counts, dish = np.diff(np.append(first, len(dish))), np.add.reduceat(trained, first, dtype=np.int64), dish[first]
        bucket = (words % np.uint64(buckets)).astype(np.int32)[dish >> PLACE_BITS]
        by = np.argsort(bucket, kind="stable")
        filled, edges = np.unique(bucket[by], return_index=True)
        dealt = [_packed(words, words >> NAME_SHIFT, dish[own], counts[own]) for own in np.split(by, edges[1:])]
        yield row(batch, {"bucket": pa.array(filled)} | {name: pa.array([d[name] for d in dealt], pa.binary()) for name in dealt[0]})
        # the texts of each dish, with the dishes in the order of their buckets
        by = np.argsort(np.repeat(bucket, times), kind="stable")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pa.schema(fields)) as stream:
            for part in known:
                stream.write(part)
        own = {"ids": sink.getvalue().to_pybytes(), "times": _squeezed(times[np.argsort(bucket, kind="stable")].astype("<u4")), "texts": _squeezed(text[by])}
        yield row(batch, {"bucket": pa.array([-1], pa.int32())} | {k: pa.array([v], pa.binary()) for k, v in own.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known, n_texts, size = [], [], 0, 0
        for batch in batches:
            for rows in slices(batch):
                for part in (rows.slice(at, MOST_TEXTS) for at in range(0, rows.num_rows, MOST_TEXTS)):
                    if held and (size > GATHERED or n_texts + part.num_rows > MOST_TEXTS):
                        yield from out(held, known)
                        held, known, n_texts, size = [], [], 0, 0
                    key, text = _tokens(part)
                    trained = ~part.column("held_out").to_numpy(zero_copy_only=False)[text]
                    held.append((key, (text + n_texts).astype("<u2"), trained))
                    lengths = pa.array(np.bincount(text, minlength=part.num_rows))
                    known.append(pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), lengths], schema=pa.schema(fields)))
                    n_texts, size = n_texts + part.num_rows, size + len(key)
        if held:
            yield from out(held, known)

    columns = "bucket int, batch long, words binary, runs binary, names binary, contexts binary, counts binary, ids binary, times binary, texts binary, part string"
    return stored(texts.mapInArrow(count, columns), "word-counts", "zstd", by="part")


class Dishes:
    """The distinct dishes of one bucket of words, ascending, with the trained tokens of each.

    ``place`` has the dish of every packed entry. ``customers`` and ``tables`` are
    the totals of the contexts in ``names``, if the rows bring them.
    """

    def __init__(self, rows: pa.Table, homes: int = 1):
        words, names = _all_numbers(rows.column("words"), "<u8", steps=True)[0], _all_numbers(rows.column("names"), "<u8", steps=True)
        self.words, word = np.unique(words, return_inverse=True)
        self.names, name = np.unique(names[0], return_inverse=True)
        context, sizes = _all_numbers(rows.column("contexts"), "<u4", steps=True)
        context = name[context + np.repeat(np.cumsum(names[1]) - names[1], sizes)]
        entries = np.repeat(word, _all_numbers(rows.column("runs"), "<u4")[0]).astype(np.uint64) << PLACE_BITS | context.astype(np.uint64)
        self.dishes, self.place = np.unique(entries, return_inverse=True)
        self.count = np.bincount(self.place, weights=_all_numbers(rows.column("counts"), "<i8")[0]).astype(np.int64)
        self.dish_word, self.context = (self.dishes >> PLACE_BITS).astype(np.int64), (self.dishes & PLACES).astype(np.int64)
        self.word_count = np.bincount(self.dish_word, weights=self.count).astype(np.int64)
        if "home" in rows.column_names:
            told = rows.select(["home", "customers", "tables"]).sort_by("home")
            self.customers, self.tables = (np.zeros(len(self.names), dtype=np.int64) for _ in range(2))
            by = self.by_home(homes)[0]
            self.customers[by], self.tables[by] = (_all_numbers(told.column(c), "<i8")[0] for c in ("customers", "tables"))

    def by_home(self, homes: int) -> tuple[np.ndarray, np.ndarray]:
        """The contexts in the order of the homes, where their totals are added up, and the home of each."""
        home = (self.names % np.uint64(homes)).astype(np.int32)
        by = np.argsort(home, kind="stable")
        return by, home[by]


def _merge(counted: DataFrame) -> DataFrame:
    """A row per bucket with its distinct dishes, their counts over all batches, and the places of each batch's dishes."""

    def merge(rows: pa.Table) -> pa.Table:
        own = Dishes(rows)
        packed = _packed(own.words, own.names, own.dishes, own.count)
        sizes = [_numbers(runs, "<u4").sum() for runs in rows.column("runs")]
        packed |= {"batches": _squeezed(rows.column("batch").to_numpy()), "sizes": _squeezed(np.array(sizes, dtype="<i8")), "places": _squeezed_steps(own.place.astype("<u4"))}
        return pa.table({"bucket": rows.column("bucket")[:1]} | {name: pa.array([value], pa.binary()) for name, value in packed.items()})

    dealt = counted.where("part = 'dishes'").select("bucket", "batch", *DISHES)
    schema = ", ".join(["bucket int", *(f"{name} binary" for name in (*DISHES, *PLACES_OF_BATCHES))])
    return stored(dealt.groupBy("bucket").applyInArrow(lambda rows: merge(rows), schema), "dishes", "zstd")


class Seating:
    """How many tables of each size many dishes have, and Gibbs steps that move customers of each."""

    def __init__(self, count: np.ndarray, discount: float, rng: np.random.Generator):
        self.tables = np.minimum(count, 1)
        self.many, self.discount, self.rng = np.flatnonzero(count > 1), discount, rng
        self.count = count[self.many]
        self.first = np.cumsum(self.count) - self.count
        # begin with one table for each dish, from which others open soon; many tables of one size would take long to part
        every = np.arange(len(self.many))
        self._keep([every], [self.count], [np.ones(len(every), dtype=np.int64)])

    def _keep(self, dish: list[np.ndarray], size: list[np.ndarray], tables: list[np.ndarray]) -> None:
        """Add up the tables of each dish and size."""
        key, tables = np.concatenate(dish) << SIZE_BITS | np.concatenate(size), np.concatenate(tables)
        order = np.argsort(key, kind="stable")  # quick, as it merges a few sorted arrays
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        tables = np.add.reduceat(tables[order], first) if len(first) else tables
        key = key[first]
        size = key & (1 << SIZE_BITS) - 1
        left = (tables > 0) & (size > 0)
        self.dish, self.size, self.of_size = key[left] >> SIZE_BITS, size[left], tables[left]
        self.up_to = np.cumsum(self.size * self.of_size)

    def _table(self, customer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table of each ``customer``, named by its first customer, and the table's size."""
        place = np.searchsorted(self.up_to, customer, side="right")
        size = self.size[place]
        return customer - (customer - self.up_to[place]) % size, size

    def step(self, opening: np.ndarray) -> None:
        """``opening``: for each dish, the weight of a new table."""
        every = np.arange(len(self.many))
        moves = np.maximum(1, self.count // STEPS)
        dish = np.repeat(every, moves)
        nth = np.arange(len(dish)) - np.repeat(np.cumsum(moves) - moves, moves)
        # customers at even distances from a random first one
        customer = ((nth + self.rng.random(len(every))[dish]) * (self.count / moves)[dish]).astype(np.int64)
        left, was = self._table(self.first[dish] + np.minimum(customer, self.count[dish] - 1))
        first = np.flatnonzero(np.append(True, left[1:] != left[:-1])[: len(left)])
        stood, leavers = left[first], np.diff(np.append(first, len(left)))
        tables = self.tables[self.many] - np.bincount(dish[first][was[first] == leavers], minlength=len(every))
        weight = opening[self.many]
        new = weight / (self.count - moves - self.discount * tables + weight)
        opens = self.rng.random(len(dish)) < new[dish]
        joined, size = np.full(len(dish), -1), np.zeros(len(dish), dtype=np.int64)
        todo = np.flatnonzero(~opens)
        while len(todo):  # a table in proportion to the customers who stayed there, less the discount
            table, full = self._table(self.first[dish[todo]] + (self.rng.random(len(todo)) * self.count[dish[todo]]).astype(np.int64))
            at = np.minimum(np.searchsorted(stood, table), len(stood) - 1)
            stayed = full - np.where(stood[at] == table, leavers[at], 0)
            sits = self.rng.random(len(todo)) * full < stayed - self.discount
            joined[todo[sits]], size[todo[sits]] = table[sits], full[sits]
            todo = todo[~sits]
        moved, sat = np.flatnonzero(joined != left), np.flatnonzero((joined != left) & ~opens)
        table, which = np.unique(np.concatenate([left[moved], joined[sat]]), return_index=True)
        change = np.zeros(len(table), dtype=np.int64)
        np.subtract.at(change, np.searchsorted(table, left[moved]), 1)
        np.add.at(change, np.searchsorted(table, joined[sat]), 1)
        of, before = np.concatenate([dish[moved], dish[sat]])[which], np.concatenate([was[moved], size[sat]])[which]
        one, alone = np.ones(len(table), dtype=np.int64), np.ones(int(opens.sum()), dtype=np.int64)
        self._keep([self.dish, of, of, dish[opens]], [self.size, before, before + change, alone], [self.of_size, -one, one, alone])
        self.tables[self.many] = tables + np.bincount(dish[opens], minlength=len(every))


def _splits(customers: int, largest: int) -> Iterator[tuple[int, ...]]:
    """All ways to seat ``customers`` at tables of ``largest`` at most: sizes of tables, descending."""
    if not customers:
        yield ()
    for size in range(min(customers, largest), 0, -1):
        yield from ((size, *rest) for rest in _splits(customers - size, size))


@dataclass
class Ways:
    """All ways to seat fewer than ``FEW`` customers, by number, and what a way becomes when one leaves or comes."""

    tables: np.ndarray
    #: For each way and customer who leaves.
    left: np.ndarray
    #: For each way, if the one who comes opens a table.
    opened: np.ndarray
    #: Number of the way plus the summed shares of its tables, up to each table; the way if that table is joined; each way's last table.
    up_to: np.ndarray
    joined: np.ndarray
    last: np.ndarray


@lru_cache(maxsize=4)
def _ways(discount: float) -> Ways:
    ways = [way for customers in range(1, FEW) for way in _splits(customers, customers)]
    number = {way: i for i, way in enumerate(ways)}

    def changed(way: tuple[int, ...], table: int, by: int) -> int:
        sizes = [size + by * (i == table) for i, size in enumerate(way)]
        return number.get(tuple(sorted(filter(None, sizes), reverse=True)), 0)

    left = np.zeros((len(ways), FEW - 1), dtype=np.int64)
    up_to, joined = [], []
    for i, way in enumerate(ways):
        left[i, : sum(way)] = np.repeat([changed(way, table, -1) for table in range(len(way))], way)
        shares = np.cumsum(np.array(way) - discount)
        up_to.append(i + shares / shares[-1])
        joined += [changed(way, table, 1) for table in range(len(way))]
    tables = np.array([len(way) for way in ways])
    return Ways(tables, left, np.array([number.get((*way, 1), 0) for way in ways]), np.concatenate(up_to), np.array(joined), np.cumsum(tables) - 1)


class FewSeating:
    """Gibbs steps like those of ``Seating``, for dishes with 2 to ``FEW - 1`` customers: their seats are one of a few hundred ways."""

    def __init__(self, count: np.ndarray, discount: float, rng: np.random.Generator):
        self.count, self.discount, self.rng, self.ways = count, discount, rng, _ways(discount)
        alone = np.flatnonzero(self.ways.tables == 1)  # all at one table, by number of customers
        self.way = alone[count - 1]
        self.tables = self.ways.tables[self.way]

    def step(self, opening: np.ndarray) -> None:
        """``opening``: for each dish, the weight of a new table."""
        ways = self.ways
        way = ways.left[self.way, (self.rng.random(len(self.way)) * self.count).astype(np.int64)]
        new = opening / (self.count - 1 - self.discount * ways.tables[way] + opening)
        chance = self.rng.random(len(way))
        table = np.searchsorted(ways.up_to, way + np.maximum(chance - new, 0) / (1 - new), side="right")
        self.way = np.where(chance < new, ways.opened[way], ways.joined[np.minimum(table, ways.last[way])])
        self.tables = ways.tables[self.way]


class AnySeating:
    """The tables of dishes with any number of customers."""

    def __init__(self, count: np.ndarray, discount: float, rng: np.random.Generator):
        self.tables = np.minimum(count, 1)
        few, many = np.flatnonzero((count > 1) & (count < FEW)), np.flatnonzero(count >= FEW)
        self.parts = [(few, FewSeating(count[few], discount, rng)), (many, Seating(count[many], discount, rng))]

    def step(self, opening: np.ndarray) -> None:
        for own, seating in self.parts:
            seating.step(opening[own])
            self.tables[own] = seating.tables


def _samples(dishes: Dishes, totals: Totals, seed: int, burn_in: int, samples: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tables of every dish, and customers and tables of every word in the parent, for each sample."""
    rng = np.random.default_rng(seed)
    seating = AnySeating(dishes.count, totals.discount, rng)
    base = 1 / (totals.vocabulary + 1)
    words = len(dishes.word_count)
    for step in range(burn_in + samples):
        customers = np.bincount(dishes.dish_word, weights=seating.tables, minlength=words)
        tables = np.minimum(customers, np.maximum(customers > 0, customers**totals.root_discount / 2))
        if step >= burn_in:
            root = AnySeating(customers.astype(np.int64), totals.root_discount, rng)
            for _ in range(STEPS):
                root.step(np.full(words, (STRENGTH + totals.root_discount * totals.root_tables) * base))
            yield seating.tables.copy(), customers, root.tables
        parent = root_probability(customers, tables, totals)
        seating.step((STRENGTH + totals.discount * dishes.tables[dishes.context]) * parent[dishes.dish_word])


def root_probability(customers: np.ndarray, tables: np.ndarray, totals: Totals) -> np.ndarray:
    new = (STRENGTH + totals.root_discount * totals.root_tables) / (totals.vocabulary + 1)
    return (np.maximum(customers - totals.root_discount * tables, 0) + new) / (STRENGTH + totals.root_customers)


def _discount(once: int, twice: int) -> float:
    """The discount that fits how many dishes were ordered once and twice."""
    return min(0.95, max(0.1, once / (once + 2 * twice) if once else 0.5))


def _add_up(merged: DataFrame, homes: int, totals: Totals | None = None, known: DataFrame | None = None, burn_in: int = 0) -> tuple[Totals, DataFrame]:
    """One pass over the dishes that gives the totals of all restaurants together, and of each for the buckets that have it.

    Without ``totals`` and those ``known`` of each restaurant, every dish has one
    table. With them, the dishes come along with the new totals, so that ``merged``
    is not needed any more.
    """
    kept = (*DISHES, *PLACES_OF_BATCHES)

    def add(rows: pa.Table) -> pa.Table:
        dishes, bucket = Dishes(rows, homes), rows.column("bucket")[0].as_py()
        tables, root = np.minimum(dishes.count, 1), None
        if totals is not None:
            tables, _, root = next(_samples(dishes, totals, bucket, burn_in, 1))
        customers = np.bincount(dishes.dish_word, weights=tables, minlength=len(dishes.word_count))
        root = np.minimum(customers, 1) if root is None else root
        whole = [tables.sum(), root.sum(), dishes.word_count.sum(), (dishes.word_count > 0).sum(), *((dishes.count == k).sum() for k in (1, 2)), *((customers == k).sum() for k in (1, 2))]
        sums = [np.bincount(dishes.context, weights=values).astype("<i8") for values in (dishes.count, tables)]
        by, home = dishes.by_home(homes)
        filled, edges = np.unique(home, return_index=True)
        parts = ([squeeze(values[own]) for own in np.split(by, edges[1:])] for squeeze, values in zip((_squeezed_steps, _squeezed, _squeezed), (dishes.names, *sums), strict=True))
        own = rows.filter(rows.column("words").is_valid())
        return pa.table({
            "bucket": pa.array([bucket] * (len(filled) + 1), pa.int32()), "home": pa.array([-1, *filled.tolist()], pa.int32()),
            **{name: pa.array([None, *part], pa.binary()) for name, part in zip(("known", "customers", "tables"), parts, strict=True)},
            "whole": pa.array([[int(x) for x in whole], *[None] * len(filled)], pa.list_(pa.int64())),
            **{name: pa.array([None if totals is None else own.column(name)[0].as_py(), *[None] * len(filled)], pa.binary()) for name in kept},
        })

    def meet(rows: pa.Table) -> pa.Table:
        names, sizes = _all_numbers(rows.column("known"), "<u8", steps=True)
        which, edges = np.unique(names, return_inverse=True)[1], np.cumsum(sizes)[:-1]
        sums = {}
        for column in ("customers", "tables"):
            total = np.bincount(which, weights=_all_numbers(rows.column(column), "<i8")[0]).astype("<i8")
            sums[column] = pa.array([_squeezed(own) for own in np.split(total[which], edges)], pa.binary())
        return pa.table({"bucket": rows.column("bucket"), "home": rows.column("home"), **sums})

    def add_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from add(pa.Table.from_batches([batch.slice(i, 1)])).to_batches()

    schema = ", ".join(["bucket int, home int, known binary, customers binary, tables binary, whole array<bigint>", *(f"{name} binary" for name in kept)])
    if known is None:  # a bucket's dishes are one row
        sums = stored(merged.mapInArrow(add_each, schema), "restaurants", "zstd")
    else:
        both = merged.unionByName(known, allowMissingColumns=True)
        sums = stored(both.groupBy("bucket").applyInArrow(lambda rows: add(rows), schema), "restaurants", "zstd")
    whole = sums.where("home < 0").select(*(F.coalesce(F.sum(F.col("whole")[i]), F.lit(0)).alias(f"sum_{i}") for i in range(8))).first()
    customers, tables, tokens, vocabulary, one, two, root_one, root_two = whole
    of_each = sums.where("home >= 0").select("home", "bucket", "known", "customers", "tables").groupBy("home")
    told = of_each.applyInArrow(lambda rows: meet(rows), "bucket int, home int, customers binary, tables binary")
    if known is not None:
        told = told.unionByName(sums.where("home < 0").select("bucket", *kept), allowMissingColumns=True)
    return Totals(customers, tables, tokens, vocabulary, _discount(one, two), _discount(root_one, root_two)), told


def _answers(known: DataFrame, homes: int, totals: Totals, burn_in: int, samples: int) -> DataFrame:
    """For each batch and bucket, the log10 probability of its dishes (``score``) and the trained tokens of its words (``seen``)."""

    def answer(rows: pa.Table) -> pa.Table:
        dishes, bucket = Dishes(rows, homes), rows.column("bucket")[0].as_py()
        full = STRENGTH + dishes.customers[dishes.context]
        back_off = (STRENGTH + totals.discount * dishes.tables[dishes.context]) / full
        mean = np.zeros(len(dishes.count))
        for tables, customers, root in _samples(dishes, totals, bucket, burn_in, samples):
            own = (dishes.count - totals.discount * tables) / full
            mean += (own + back_off * root_probability(customers, root, totals)[dishes.dish_word]) / samples
        log_p = np.log10(mean).astype("<f4")
        batches, sizes = (_all_numbers(rows.column(name), "<i8")[0] for name in ("batches", "sizes"))
        answers = {"runs": [], "score": [], "seen": []}
        for own in np.split(_all_numbers(rows.column("places"), "<u4", steps=True)[0], np.cumsum(sizes)[:-1]):
            word = dishes.dish_word[own]
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            answers["runs"].append(_squeezed(np.diff(np.append(first, len(word))).astype("<u4")))
            answers["score"].append(_squeezed(log_p[own]))
            answers["seen"].append(_squeezed(dishes.word_count[word[first]].astype("<i8")))
        return pa.table({"bucket": pa.array([bucket] * len(batches), pa.int32()), "batch": batches} | {name: pa.array(values, pa.binary()) for name, values in answers.items()})

    return known.groupBy("bucket").applyInArrow(lambda rows: answer(rows), "bucket int, batch long, runs binary, score binary, seen binary")


def score_texts(docs: DataFrame, held_out: Column, burn_in: int = 12, samples: int = 4) -> DataFrame:
    """Train on the rows where ``held_out`` is false and score all rows.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``;
    the scores are log10 probabilities of the whole text, ``base_score`` by word
    counts with one added.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    homes = max(1, buckets // 4)  # each of them exchanges a row with every bucket, and has far less to hold
    counts: list[str] = []
    passing: list[str] = []
    with shuffles_removed(docs.sparkSession):
        with recorded(counts):
            counted = _count(texts, buckets)
        with recorded(passing):
            merged = _merge(counted)
            remove_stored(docs.sparkSession, [f"{folder}/part=dishes" for folder in counts])  # read for the last time, as are those below
            first = _add_up(merged, homes)
        totals, known = _add_up(merged, homes, *first, burn_in)
        remove_stored(docs.sparkSession, passing)
    shift = float(np.log10(totals.tokens + totals.vocabulary + 1))
    all_tokens = totals.tokens

    def combine(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket")  # the batch's own row comes first
        own = pa.ipc.open_stream(rows.column("ids")[0].as_buffer()).read_all()
        texts, times = (_numbers(rows.column(c)[0], kind) for c, kind in (("texts", "<u2"), ("times", "<u4")))
        seen = np.repeat(_all_numbers(rows.column("seen"), "<i8")[0], _all_numbers(rows.column("runs"), "<u4")[0])
        score, base, known = (
            np.bincount(texts, weights=np.repeat(of_dish, times), minlength=own.num_rows)
            for of_dish in (_all_numbers(rows.column("score"), "<f4")[0], np.log10(seen + 1), seen > 0)
        )
        n = own.column("n_tokens").to_numpy()
        return pa.table({
            "doc_id": own.column("doc_id"), "held_out": own.column("held_out"), "n_tokens": n, "n_known": known.astype(np.int64),
            "train_tokens": np.full(len(n), all_tokens), "base_score": base - n * shift, "score": score,
        })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    own = counted.where("part = 'texts'").select("bucket", "batch", "ids", "times", "texts")
    both = _answers(known, homes, totals, burn_in, samples).unionByName(own, allowMissingColumns=True)
    return both.groupBy("batch").applyInArrow(lambda rows: combine(rows), schema)
