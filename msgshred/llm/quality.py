"""Line-first cleaning: failing lines go, then documents that lose too much text.

Lines are judged one by one, by these rules:

* boilerplate: it holds a notice such as a licence or a cookie banner, and little else;
* navigation: it is a short line without an end mark, or a row of items parted by symbols;
* punctuation: it has symbols or exclamation marks after a large part of its words;
* repetition: it equals an earlier line, or many of its words repeat the word before.

A document is rejected if the failing lines hold more than a given share of its
words. Independently, it is rejected for having too few words, or too many
words inside three-word runs that occur twice or more.

Null and empty texts have no words and are rejected. Repeated rows are judged
alike. Texts are processed whole; sizes of lines and texts don't change the rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgshred.llm.words import SPACED, find_words, mix, running_hash, slices, span_keys, window_keys

#: Notices that a page's frame adds to its text.
NOTICES = [
    "all rights reserved", "licensed under", "terms of service", "terms of use", "privacy policy", "cookie policy",
    "we use cookies", "accept cookies", "enable javascript", "javascript is disabled", "subscribe to our newsletter",
    "click here to", "powered by", "lorem ipsum",
]
_NOTICE = re.compile("|".join(NOTICES).encode(), re.IGNORECASE)


@dataclass(frozen=True)
class LineRules:
    """Thresholds: words of a short line and of a notice line, and shares of a line's or a text's words."""

    short_line: int = 8
    notice_line: int = 40
    symbols: float = 0.3
    exclamations: float = 0.3
    repeats: float = 0.3
    lost_words: float = 0.5
    min_words: int = 50
    repeated_runs: float = 0.5


def _one_of(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in chars]] = True
    return table


SYMBOLS = _one_of("#*$%&|<>")
END_MARKS = _one_of(".!?:;\"')]") | (np.arange(256) >= 0x80)  # a last character beyond ASCII may be another script's end mark


def _counted(mask: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(mask)])


def judge(texts: pa.Array, rules: LineRules) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Measures and verdict for each text; then each line's text, start, end, and whether it fails."""
    words = find_words(texts, SPACED)
    data, bounds, n = words.data, words.bounds, len(texts)
    breaks = np.flatnonzero(data == 0x0A)
    in_text = np.concatenate([np.arange(n), np.searchsorted(bounds, breaks, side="right") - 1])
    start = np.concatenate([bounds[:-1], breaks + 1])
    order = np.lexsort((start, in_text))
    in_text, start = in_text[order], start[order]
    end = np.append(start[1:] - 1, len(data))
    last = np.append(in_text[1:] != in_text[:-1], True)[: len(in_text)]
    end = np.where(last, bounds[in_text + 1], end[: len(in_text)])

    line = np.searchsorted(start, words.start, side="right") - 1
    n_words = np.bincount(line, minlength=len(start))
    sums = running_hash(data)
    key = mix(span_keys(sums, start, end) + in_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    filled = np.flatnonzero(n_words)
    seen = np.ones(len(start), dtype=bool)
    seen[filled[np.unique(key[filled], return_index=True)[1]]] = False
    again = seen & (n_words > 0)

    symbols, cried = _counted(SYMBOLS[data]), _counted(data == ord("!"))
    echoed = np.zeros(len(words.key), dtype=bool)
    echoed[1:] = (words.key[1:] == words.key[:-1]) & (line[1:] == line[:-1])
    final = np.full(len(start), 0, dtype=np.int64)
    final[line] = words.end - 1  # words come in order, so the last one stays
    ended = END_MARKS[data[final]] if len(data) else np.zeros(len(start), dtype=bool)
    noticed = np.zeros(len(start), dtype=bool)
    for m in _NOTICE.finditer(data.tobytes()):
        noticed[np.searchsorted(start, m.start(), side="right") - 1] = True
    fails = (n_words > 0) & (
        again
        | (noticed & (n_words <= rules.notice_line))
        | (~ended & (n_words < rules.short_line))
        | (symbols[end] - symbols[start] > rules.symbols * n_words)
        | (cried[end] - cried[start] > rules.exclamations * n_words)
        | (np.bincount(line[echoed], minlength=len(start)) > rules.repeats * n_words)
    )

    total = np.diff(words.first)
    runs, at = window_keys(words, 3)
    runs = mix(runs + words.text_of()[at].astype(np.uint64))
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.key), dtype=bool)
    repeated[at[times[which] > 1][:, None] + np.arange(3)] = True
    letters = _counted(SPACED[data] & ((data & 0xC0) != 0x80))
    measures = {
        "n_words": total,
        "word_chars": letters[bounds[1:]] - letters[bounds[:-1]],
        "n_symbols": symbols[bounds[1:]] - symbols[bounds[:-1]],
        "n_dup_lines": np.bincount(in_text[again], minlength=n),
        "n_repeat_words": np.diff(_counted(repeated)[words.first]),
    }
    lost = np.bincount(in_text, weights=n_words * fails, minlength=n)
    failed = (total < rules.min_words) | (measures["n_repeat_words"] > rules.repeated_runs * total)
    measures["base_failed"] = failed
    measures["kept"] = ~failed & (lost <= rules.lost_words * total)
    return measures, in_text, start, end, fails


def quality_report(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Per document its measures and verdict: ``doc_id``, counts of words, characters, symbols, repeated lines and runs, ``base_failed``, ``kept``."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                measures = judge(part.column("text"), rules)[0]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, measures.values())], names=["doc_id", *measures])

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(report, f"doc_id long, {counts}, base_failed boolean, kept boolean")


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines; other columns stay as they are."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                measures, in_text, start, end, fails = judge(part.column(text), rules)
                texts = part.column(text).to_pylist()
                first = np.searchsorted(in_text, np.arange(len(texts) + 1))
                for i in np.unique(in_text[fails]).tolist():
                    if measures["kept"][i]:
                        own = slice(first[i], first[i + 1])
                        whole, zero = texts[i].encode(), start[first[i]]
                        stay = [whole[a - zero : b - zero] for a, b, f in zip(start[own], end[own], fails[own], strict=True) if not f]
                        texts[i] = b"\n".join(stay).decode("utf-8", "replace")
                at = part.schema.get_field_index(text)
                part = part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))
                yield part.filter(pa.array(measures["kept"]))

    return docs.mapInArrow(clean, docs.schema)
