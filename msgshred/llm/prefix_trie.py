"""The trie of all conversation beginnings, from sorted conversations and their common prefixes.

A conversation is a sequence of turns. Every distinct sequence of its first
turns is a node; the conversations that start with it are the node's members.
Sorted by their turns, the members of a node stand next to each other. So:

1. Each turn becomes 16 bytes: a digest of role and text, then the text's words.
   Conversations, as strings of those, are sorted by Spark into ranges of rows;
   a frequent beginning, or a frequent whole conversation, spreads over many.
2. In each block of sorted rows, the common prefix of every two neighbours goes
   into a sparse table of range minima. Every candidate prefix then finds how far
   its members reach to the left and to the right by two binary searches of its
   own. Of candidates with the same members, that of the first member stays.
3. Only nodes that touch the edge of a block can have members in others. They are
   few, at most the turns of a block's first and last row, and are added up by
   their digest.

Null roles and texts count as empty. Conversations without turns are members of
the root alone. A null id sorts last and names a node only if no other member can.
Rows that repeat an id are conversations of their own. An empty table gives no
nodes, not even a root. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgshred.llm.tables import stored

#: Turns that a task looks at together; one longer conversation is still looked at whole.
BLOCK_TURNS = 1 << 18
#: Conversation ids in one piece of a node's list of ids.
IDS_PIECE = 2000
#: Stands for a null id while ids are compared.
NO_ID = (1 << 63) - 1

_NODES = (
    "block long, at_edge boolean, key binary, parent_key binary, first int, last int, depth long, words long, conv_id long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends array<string>"
)


def turn_lists(turns: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``conv_id, turns`` from one row per turn: the turns in order, null first; ties are ordered by role and text.

    ``by`` names other columns that tell conversations apart.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = turns.groupBy(*by or ["conv_id"]).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return listed.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def packed_turn(turn: Column) -> Column:
    """A turn as 24 hexadecimal digits of its digest and 8 of the number of words in its text."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0"))


class RangeMinimum:
    """Minima of any range of an array, from the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(values) >= 2 << (len(self.levels) - 1):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The minimum of each range ``low:high`` (not empty)."""
        out, level = np.empty(len(low), dtype=self.levels[0].dtype), np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][low[own]], self.levels[k][high[own] - (1 << int(k))])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, to the right (``step`` 1) or left (-1), are at least ``least``."""
        count = np.zeros(len(start), dtype=np.int64)
        for k in reversed(range(len(self.levels))):
            size, values = 1 << k, self.levels[k]
            at = start + count if step > 0 else start - count - size + 1
            fits = (at >= 0) & (at < len(values))
            fits[fits] = values[at[fits]] >= least[fits]
            count[fits] += size
        return count


def _common_turns(turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every row the turns that it shares with the row before it; -1 before the first and after the last row."""
    size = np.diff(first)
    least = np.minimum(size[1:], size[:-1])
    begin = np.concatenate([[0], np.cumsum(least)])
    place = np.arange(begin[-1]) - np.repeat(begin[:-1], least)
    differs = np.flatnonzero((turns[np.repeat(first[:-2], least) + place] != turns[np.repeat(first[1:-1], least) + place]).any(axis=1))
    near = np.append(differs, begin[-1])[np.searchsorted(differs, begin[:-1])]
    return np.concatenate([[-1], np.minimum(near - begin[:-1], least), [-1]])


def _chain(turns: np.ndarray) -> list[bytes]:
    """A digest for each beginning of a conversation, the empty one first."""
    state = hashlib.blake2b(digest_size=16)
    keys = [state.digest()]
    for turn in turns:
        state.update(turn.tobytes())
        keys.append(state.copy().digest())
    return keys


def block_nodes(ids: np.ndarray, turns: np.ndarray, first: np.ndarray, block: int) -> pa.RecordBatch:
    """The nodes of some sorted conversations, by first member and depth.

    ``turns`` has a row of two numbers per turn; conversation ``i`` has ``first[i]:first[i + 1]``.
    Counts of nodes at the edge leave out the other nodes at the edge.
    """
    n, size = len(ids), np.diff(first)
    common = _common_turns(turns, first)
    minima = RangeMinimum(common)
    row = np.repeat(np.arange(n), size)
    depth = np.arange(len(row)) - first[row] + 1
    left, right = row.copy(), row.copy()
    shared = np.flatnonzero(depth <= np.maximum(common[row], common[row + 1]))
    left[shared] -= minima.reach(row[shared], depth[shared], -1)
    right[shared] += minima.reach(row[shared] + 1, depth[shared], 1)

    own = np.flatnonzero(left == row)  # the first member's candidate stands for the node
    number = np.zeros(len(row) + 1, dtype=np.int64)
    number[own] = np.arange(len(own)) + 1  # the root is node 0
    before = own - 1  # the same row's candidate one turn shorter
    parent = np.where(depth[own] > 1, number[first[left[before]] + depth[own] - 2], 0)
    parent = np.concatenate([[-1], parent])
    low, high = np.concatenate([[0], left[own]]), np.concatenate([[n - 1], right[own]])
    level = np.concatenate([[0], depth[own]])
    words = np.concatenate([[0], turns[own, 1].astype(np.uint64).byteswap() & np.uint64(0xFFFFFFFF)]).astype(np.int64)

    edge = (low == 0) | (high == n - 1)
    children = np.bincount(parent[1:][~edge[1:]], minlength=len(low))
    until = np.searchsorted(low, high, side="right")  # nodes are in order of their first member, so a subtree is a run

    def subtree(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(edge, 0, values))])
        return sums[until] - sums[:-1]

    leaves, saved = subtree(children == 0), subtree((high - low) * words)
    name = RangeMinimum(ids).of(low, high + 1)
    keys: list[bytes | None] = [None] * len(low)
    chains = {0: _chain(turns[first[0] : first[1]]), n - 1: _chain(turns[first[n - 1] : first[n]])}
    for i in np.flatnonzero(edge).tolist():
        keys[i] = chains[0 if low[i] == 0 else n - 1][level[i]]

    # members that end at a node are its first ones, as a beginning sorts before what continues it
    ending = np.flatnonzero(np.append(True, (common[1:n] < size[1:]) | (size[:-1] != size[1:])))
    until_row = np.append(ending[1:], n)
    digests, lists = [hashlib.sha256().hexdigest()] * len(low), [None] * len(low)
    shown = ["null" if i == NO_ID else str(i) for i in ids.tolist()]
    for a, b in zip(ending.tolist(), until_row.tolist(), strict=True):
        node = number[first[a] + size[a] - 1] if size[a] else 0
        if edge[node]:
            lists[node] = [",".join(shown[i : min(i + IDS_PIECE, b)]) for i in range(a, b, IDS_PIECE)]
        else:
            digests[node] = hashlib.sha256(",".join(shown[a:b]).encode()).hexdigest()
    inner = parent >= 0
    inner[inner] = ~edge[parent[inner]]
    parent_key = [keys[p] if p >= 0 else None for p in parent.tolist()]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(low), block)), pa.array(edge), pa.array(keys, pa.binary()), pa.array(parent_key, pa.binary()),
            pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)), pa.array(level), pa.array(words), pa.array(name),
            pa.array(name[parent], mask=~inner), pa.array(high - low + 1), pa.array(children), pa.array(leaves), pa.array(saved),
            pa.array(digests, pa.string()), pa.array(lists, pa.list_(pa.string())),
        ],
        names=[c.split()[0] for c in _NODES.split(", ")],
    )


def _blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of all sorted conversations of a task, one block of turns after another."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32

    def nodes() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        packed = rows.column("turns").combine_chunks().cast(pa.large_binary())
        bounds = np.frombuffer(packed.buffers()[1], dtype=np.int64)[packed.offset : packed.offset + len(packed) + 1]
        raw = packed.buffers()[2]
        flat = np.frombuffer(raw, dtype=np.uint64, offset=int(bounds[0]), count=int(bounds[-1] - bounds[0]) // 8) if raw and bounds[-1] > bounds[0] else np.zeros(0, np.uint64)
        return block_nodes(rows.column("conv_id").to_numpy(), flat.reshape(-1, 2), (bounds - bounds[0]) // 16, number)

    for batch in batches:
        step = min(1000, block_turns)
        for at in range(0, batch.num_rows, step):
            held.append(batch.slice(at, step))
            size += held[-1].column("turns").nbytes // 16
            if size >= block_turns:
                yield nodes()
                held, size, number = [], 0, number + 1
    if sum(b.num_rows for b in held):
        yield nodes()


def _edge_subtrees(rows: pa.Table) -> pa.Table:
    """For the edge nodes of a block: leaves and saved tokens of the edge nodes below them that are counted in this block."""
    rows = rows.sort_by([("first", "ascending"), ("depth", "ascending")])
    until = np.searchsorted(rows.column("first").to_numpy(), rows.column("last").to_numpy(), side="right")
    sums = {}
    for name in ("leaf", "saved"):
        total = np.concatenate([[0], np.cumsum(rows.column(name).to_numpy())])
        sums[name] = total[until] - total[:-1]
    return pa.table({"key": rows.column("key"), "leaves": sums["leaf"], "saved": sums["saved"]})


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's lists of ids, which come in order; only the running digest is held."""
    key, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if own != key:
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = own, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])


def _edge_nodes(parts: DataFrame) -> DataFrame:
    """The nodes that lie at edges of blocks, added up over all blocks; with ``key`` and ``parent_key``."""
    whole = parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("block").alias("block"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("inner_children"), F.first("words").alias("words"),
    )
    below = whole.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("edge_children"))
    whole = stored(
        whole.join(below, "key", "left").withColumn("n_children", F.col("inner_children") + F.coalesce("edge_children", F.lit(0)))
        .withColumn("leaf", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")),
        "edge-nodes",
    )
    # each edge node counts in one of its blocks, where all nodes above it are present too
    counted = parts.select("block", "key", "first", "last", "depth").join(whole.select("key", "block", "leaf", "saved"), ["key", "block"], "left").fillna(0, ["leaf", "saved"])
    edge_sums = counted.groupBy("block").applyInArrow(_edge_subtrees, "key binary, leaves long, saved long")
    sums = edge_sums.union(parts.select("key", "n_leaves", "saved_tokens")).groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    lists = parts.where("ends is not null").select("key", F.col("block").alias("part"), F.posexplode("ends").alias("place", "ids"))
    digests = lists.repartition("key").sortWithinPartitions("key", "part", "place").mapInArrow(_digest_lists, "key binary, ends_sha256 string")
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (
        whole.drop("saved", "leaf").join(sums, "key").join(digests, "key", "left").join(parents, "parent_key", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    )


def prefix_nodes(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations, the empty one included, with what its members share.

    ``conversations`` has ``conv_id`` and ``turns``, an array of ``role, text``. The
    result has a row per node: ``conv_id``, its smallest member; ``depth`` in turns;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves`` and
    ``saved_tokens``, over the node and all below it: nodes without children, and the
    words that members after the first would repeat; ``ends_sha256``, a digest of the
    ids of members that end there. ``block_turns`` bounds a task's memory, not the result.
    """
    turns = F.array_join(F.transform(F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")), packed_turn), "")
    packed = stored(conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"), F.unhex(turns).alias("turns")), "packed-turns")
    ordered = packed.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = stored(ordered.mapInArrow(partial(_blocks, block_turns=block_turns), _NODES), "prefix-nodes")
    edges = stored(_edge_nodes(nodes.where("at_edge")), "edge-nodes")
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("edge_parent"))
    inner = nodes.where("not at_edge")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    settled = inner.where("parent_key is null").select(*columns)
    named = inner.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("edge_parent")).select(*columns)
    every = settled.union(named).union(edges.select(*columns))
    ids = {c: F.nullif(F.col(c), F.lit(NO_ID)) for c in ("conv_id", "parent_conv_id")}
    return every.withColumns(ids)
