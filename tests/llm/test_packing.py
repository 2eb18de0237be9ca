"""Packed windows: every token once, in place, without padding."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from msgshred.llm import packing

SCHEMA = "doc_id long, text string, tokens long, pieces string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size", [64, 4096])
def test_windows_hold_every_token_once(spark, path, size):
    rng = random.Random(size)
    words = ["Don't", "étude", "é", "42x", "日本語", " y", "ΣΑΣ", "a", "́b", "naïve", "l'été", "end.\nNext", "tab\tz", "<|endoftext|>"]
    rows = [(i, rng.choice(["", " "]).join(["x", " ".join(rng.choices(words, k=rng.choice([1, 7, 30, 400])))])) for i in range(150)]
    rows += [(1000, None), (1001, ""), (1002, "  \n "), (1003, "w " * 9000)]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    windows = packing.pack_documents(spark.createDataFrame([(*r, 1, "") for r in rows], SCHEMA), path, 2, size).collect()
    got = {i: {} for i in want}
    for w in windows:
        tokens, offset = np.frombuffer(w.tokens, dtype="<u4"), 0
        assert len(tokens) == size or (len(tokens) < size and len(tokens) & (len(tokens) - 1) == 0)
        for p in w.pieces:
            assert p.offset == offset and p.doc_tokens == len(want[p.doc_id])
            got[p.doc_id][p.start] = tokens[offset : offset + p.length].tolist()
            offset += p.length
        assert offset == len(tokens)
    assert {i: [t for _, own in sorted(parts.items()) for t in own] for i, parts in got.items()} == want
    assert len({w.sequence_id for w in windows}) == len(windows)


def test_repeated_and_missing_documents(spark, path):
    docs = spark.createDataFrame([(None, "a", 1, ""), (3, "a b", 1, ""), (3, "a b", 1, "")], SCHEMA)
    pieces = packing.piece_checksums(packing.pack_documents(docs, path, 2)).collect()
    whole = {}
    for p in pieces:
        whole[p.doc_id] = whole.get(p.doc_id, 0) + p.length
    assert whole == {None: 2, 3: 6}
    assert packing.pack_documents(docs.limit(0), path, 2).count() == 0


def test_a_piece_joins_the_level_that_keeps_squares_small():
    rng = np.random.default_rng(0)
    windows = packing.Windows(20, most_open=1000)
    for row in range(2000):
        length = int(rng.integers(1, 20))
        counts = windows.count.copy()

        def squares(level, counts=counts, length=length):
            after = counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 20
            return int((after[1:20] ** 2).sum())

        levels = [h for h in range(21 - length) if h == 0 or counts[h]]
        best = min(squares(h) for h in levels)
        assert windows.best_level(length) == max(h for h in levels if squares(h) == best)
        windows.add(row, np.zeros(length))
    # a few windows per level stay open, however many documents came
    assert windows.open < 8 * 20
    windows = packing.Windows(20, most_open=10)
    for row in range(100):
        windows.add(row, np.zeros(11))
        assert windows.open <= 10
