"""Collocations against plain counting, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from msgshred.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, times long"


def brute(rows, least, top):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    phrases = {p[1:]: {} for p in counts}
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    out = []
    for lang in sizes:
        rows = []
        for (own, *p), a in candidates.items():
            if own != lang:
                continue
            inside = any(
                q[0] == lang and len(q) > len(p) + 1 and 100 * f >= 80 * a and any(list(q[i : i + len(p)]) == p for i in range(1, len(q) - len(p) + 1))
                for q, f in candidates.items()
            )
            if not inside:
                cuts = [(counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p))]
                score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, x, y, sizes[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(rows)[:top])]
    assert phrases
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 5])
def test_phrases_match_plain_counting(spark, top):
    rng = random.Random(top)
    words = ["New", "york", "é", "ß.", "a", "b,", "of\tthe", "the\n", "日本", "x", "y", "z!"]
    rows = [(" ".join(rng.choices(words, weights=range(12, 0, -1), k=rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(160)]
    rows += [(None, "en"), ("", None), ("in spite of it all " * 400, "fr"), ("one two " * 40 + "three", "en")]
    docs = spark.createDataFrame([(i, t, lang, "clash", 1) for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, collocations.find_collocations(docs, top=top).collect())) == brute(rows, 30, top)


def test_no_texts_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.find_collocations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 0


def test_sorted_pointers_count_every_beginning():
    rng = np.random.default_rng(4)
    suffixes = rng.integers(1, 6, (3000, 4)).astype(np.uint64)
    suffixes[rng.random(3000) < 0.3, 2:] = 0
    times = rng.integers(1, 4, 3000)
    want = Counter()
    for row, n in zip(suffixes.tolist(), times.tolist(), strict=True):
        for k in range(1, 5):
            if row[k - 1]:
                want[tuple(row[:k])] += n
    some, size, count = collocations.frequent_phrases(suffixes, times, 40)
    got = {tuple(suffixes[s][:k].tolist()): n for s, k, n in zip(some, size.tolist(), count.tolist(), strict=True)}
    assert len(got) == len(some) and got == {p: n for p, n in want.items() if n >= 40}
