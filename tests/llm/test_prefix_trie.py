"""Conversation beginnings against a plain-Python trie, on small made-up conversations."""

import hashlib
import random
import re

import pytest

from msgshred.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth long, key string"


def brute(conversations):
    nodes = {}
    for conv, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append((conv, len(turns)))
    out = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        ends = ",".join(map(str, sorted(c for c, size in members if size == len(node))))
        saved = sum((len(nodes[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        parent = min(c for c, _ in nodes[node[:-1]]) if node else None
        out.append((
            min(c for c, _ in members), len(node), parent, len(members), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in nodes if m) for n in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_up(seed, count):
    """Made-up chat turns with shared beginnings, whole copies, null and empty texts, and conversations without turns."""
    rng = random.Random(seed)
    said = [("user", "hello there"), ("assistant", "hi"), ("user", None), (None, ""), ("user", "a b\tc\n d"), ("assistant", "x " * 50)]
    rows = [(i, [rng.choice(said[: rng.choice([2, 6])]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))]) for i in range(count)]
    rows += [(count + i, [said[0], said[1], said[4]]) for i in range(count // 3)] + [(10 * count, None), (10 * count + 1, [said[0]] * 40)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [1, 40, 1 << 18])
def test_nodes_match_a_plain_trie_however_blocks_are_cut(spark, block):
    rows = made_up(block, 90)
    nodes = prefix_trie.prefix_nodes(spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA), block)
    assert sorted(map(tuple, nodes.collect()), key=str) == brute(rows)


def test_no_conversations_and_no_ids(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, [("user", "a b")], 1, ""), (5, [("user", "a b")], 1, ""), (None, [("user", "c")], 1, "")]
    got = {(r.depth, r.n_convs): r.conv_id for r in prefix_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(0, 3): 5, (1, 2): 5, (1, 1): None}


def test_turn_lists_are_in_order(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "assistant", None)]
    (row,) = prefix_trie.turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(t) for t in row.turns] == [("", "a"), ("assistant", ""), ("user", "b")]
