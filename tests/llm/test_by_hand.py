"""Operators against plain Python on small made-up rows, and odd input that once broke them."""

import hashlib
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from msgshred.llm import chat_trees, mixing, pitman_yor, quality, suffix_dedup, url_rules, warc
from msgshred.llm.tables import recorded, remove_stored, stored
from msgshred.storage import exists

SPACED = r"[^\x20\x09-\x0D]+"


def test_quality_counts(spark):
    rng = random.Random(3)
    texts = ["a b c d a b c e", None, "", "x", "a a a a", "#1 | é\n\n#1 | é\n x"]
    texts += [" ".join(rng.choices(["a", "b", "ß!", "<c>", "\n"], k=rng.randint(1, 90))) for _ in range(60)]
    for r in quality.quality_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = texts[r.doc_id] or ""
        words, seen, again = re.findall(SPACED, text), set(), 0
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        for line in text.split("\n"):
            again += bool(re.search(SPACED, line)) and line in seen
            seen.add(line)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_targets_are_shared_by_weight_and_stop_at_three_times_a_source(spark):
    rows = [(i, "w " * n, s) for i, (n, s) in enumerate([(500, "a"), (30, "b"), (900, "c"), (10, "d"), (70, None), (0, "e")])]
    sizes = {"a": 500, "b": 30, "c": 900, "d": 10, "e": 0, None: 70}
    weights, target, free = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1], strict=True)), {}, sum(sizes.values())
    while over := [s for s in sizes if s not in target and free * weights[s] > 3 * sizes[s] * sum(w for t, w in weights.items() if t not in target)]:
        target |= {s: 3 * sizes[s] for s in over}
        free = sum(sizes.values()) - sum(target.values())
    left = sum(w for s, w in weights.items() if s not in target)
    target |= {s: free * w / left for s, w in weights.items() if s not in target}
    report = mixing.mixing_report(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5.0, 2.0, 1.0]).collect()
    assert {r.doc_id: pytest.approx(r.target) for r in report} == {i: target[s] for i, _, s in rows}


def test_base_scores_are_plain_word_counts(spark):
    import math
    from collections import Counter

    rng = random.Random(1)
    texts = [None, "", "Only once"] + [" ".join(rng.choices(["A", "b", "c\n", "É", "dd"], k=rng.randint(1, 30))) for _ in range(40)]
    tokens = [re.findall(SPACED, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(t for i, own in enumerate(tokens) if i % 4 for t in own)
    n = sum(counts.values())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pitman_yor.score_texts(docs, F.col("doc_id") % 4 == 0).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(base)


def test_captures_of_one_payload_revisit_the_first(spark, tmp_path):
    rows = [(i, f"http://h/{i}", [b"", b"x", b"y" * 5000][i % 3]) for i in range(20)]
    captures = spark.createDataFrame(rows, "capture_id long, url string, payload binary")
    read = warc.assemble_transactions(warc.read_records(warc.write_archives(captures, str(tmp_path)), str(tmp_path))).collect()
    for r in read:
        i = int(r.metadata.fields["captureId"])
        assert r.response.payload_bytes == len(rows[i][2]) and r.response.record_type == ("response" if i < 3 else "revisit")
        assert r.response.payload_digest == warc.base32_digest(hashlib.sha1(rows[i][2]).digest())
        assert r.metadata.fields.get("refersToCapture") == (None if i < 3 else str(i % 3))


def test_http_headers_without_values_are_read():
    block = b"HTTP/1.1 200 OK\r\nX-Empty:\r\nContent-Length:4\r\n\r\nbody"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: {len(block)}\r\n\r\n".encode()
    (record,) = warc._records(io.BytesIO(head + block + b"\r\n\r\n"), keep_payload=True)
    assert record["payload"] == b"body"


def test_relative_links_make_aliases(spark):
    pages = [
        ("http://a.b/x/y?q", '<link rel="canonical" href="/page">'), ("https://a.b", '<link rel=canonical href="//c.d/e">'),
        ("http://a.b/x/y", '<meta http-equiv="refresh" content="0; url=z">'), ("http://a.b/1", '<link rel="canonical" href="http://e.f/">'), ("http://a.b/2", None),
    ]
    links = {tuple(r) for r in url_rules.page_links(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert links == {(pages[0][0], "http://a.b/page"), (pages[1][0], "https://c.d/e"), (pages[2][0], "http://a.b/x/z"), (pages[3][0], "http://e.f/")}


def test_conversations_read_back_with_long_roles(spark):
    # made-up chat turns
    turns = [(1, 0, "r\n\\" * 20_000, "hi"), (1, 1, "assistant", "<|im_end|>\n"), (2, None, None, None)]
    trees = chat_trees.turns_as_trees(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    report = {r.tree_id: r for r in chat_trees.conversation_report(chat_trees.format_branches(trees)).collect()}
    assert report[1].turns_sha256 == hashlib.sha256(f"{turns[0][2]}\nhi\nassistant\n<|im_end|>\n\n".encode()).hexdigest()
    assert (report[1].n_turns, report[1].loss_chars, report[2].n_turns, report[2].loss_chars) == (2, 11, 1, 0)


def test_strings_beyond_the_supported_length_are_refused(spark):
    with pytest.raises(ValueError, match="bytes"):
        suffix_dedup.remove_repeats(spark.createDataFrame([(1, "a")], "doc_id long, text string"), 400)


def test_only_recorded_tables_are_removed(spark):
    kept = stored(spark.range(3), "kept")
    with recorded(folders := []):
        stored(spark.range(2), "passing")
    (folder,) = folders
    remove_stored(spark, folders)
    assert not exists(spark, folder) and kept.count() == 3
