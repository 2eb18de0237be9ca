"""The schema of a collection of XML documents, as a summary that can be merged.

A summary has one row per place in the documents, with the kinds of value found there
and whether it repeats. Each document gives its own rows, an ordinary aggregation adds
them up, and summaries of days or files add up the same way, so a stored collection
never has to be read again to learn its schema.

A place is the names on the way from the root's element, each after a ``/``; ``@name``
is an attribute and ``#text`` the text of an element that has attributes or children.
Kinds are Spark's type names, ``struct``, and '' for a blank value, which fits any type.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
import xml.parsers.expat as expat
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgshred.functions.numbers import DECIMAL, INTEGER, XML_SPACE
from msgshred.functions.xml import Doctype, new_parser

# Ship this module's helpers with the UDF, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY = "place string, kinds array<string>, repeated boolean"
TEXT = "#text"
#: Different rows of summaries that a task counts before it passes them on.
COUNTED = 50_000
VALUE_TYPES = {t.simpleString(): t for t in (T.LongType(), T.DoubleType(), T.BooleanType(), T.DateType(), T.TimestampType(), T.StringType())}

_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_TIMESTAMP = re.compile(_DATE.pattern + r"T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9])?")
_INTEGER, _DECIMAL = re.compile(INTEGER), re.compile(DECIMAL)


def value_kind(text: str) -> str:
    """The narrowest type that holds a value, white space around it aside."""
    value = text.strip(XML_SPACE)
    if not value:
        return ""
    if _INTEGER.fullmatch(value) and len(value) < 4000 and -(2**63) <= int(value) < 2**63:
        return "bigint"
    if _DECIMAL.fullmatch(value):
        return "double"
    if value in ("true", "false"):
        return "boolean"
    for pattern, kind, parse in ((_DATE, "date", dt.date), (_TIMESTAMP, "timestamp", dt.datetime)):
        if pattern.fullmatch(value):
            try:
                parse.fromisoformat(value)
                return kind
            except ValueError:
                return "string"
    return "string"


@lru_cache(maxsize=1 << 14)
def _short_value_kind(text: str) -> str:
    return value_kind(text)


def _kind(text: str) -> str:
    """``value_kind``, remembered for short values, which come again and again."""
    return _short_value_kind(text) if len(text) < 40 else value_kind(text)


def document_summary(document: str | None) -> list[tuple[str, list[str], bool]] | None:
    """The summary of one document; None if it isn't well-formed."""
    if not document:
        return None
    parser = new_parser()
    kinds: dict[str, set[str]] = {}
    repeated: set[str] = set()
    opened: list[tuple[str, set[str], list[str], bool]] = []  # place, names of children, pieces of text, has attributes

    def start(tag: str, attrs: dict) -> None:
        place = ""
        if opened:
            place = f"{opened[-1][0]}/{tag}"
            if tag in opened[-1][1]:
                repeated.add(place)
            opened[-1][1].add(tag)
        for name, value in attrs.items():
            kinds.setdefault(f"{place}/@{name}", set()).add(_kind(value))
        opened.append((place, set(), [], bool(attrs)))

    def end(_tag: str) -> None:
        place, children, pieces, has_attributes = opened.pop()
        kind = _kind("".join(pieces))
        if not (children or has_attributes or not opened):
            kinds.setdefault(place, set()).add(kind)
            return
        kinds.setdefault(place, set()).add("struct")
        if kind:
            kinds.setdefault(f"{place}/{TEXT}", set()).add(kind)

    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = lambda data: opened[-1][2].append(data)
    try:
        parser.Parse(document, True)
    except (expat.ExpatError, Doctype):
        return None
    return [(place, sorted(found), place in repeated) for place, found in kinds.items()]


def found_places(docs: DataFrame, text: str, *keys: str) -> DataFrame:
    """The summaries of all well-formed documents of a column, with the documents' ``keys``.

    Documents have few different rows, so each task counts equal ones: ``documents`` have that row.
    """
    schema = T.StructType([*docs.select(*keys).schema.fields, *T.StructType.fromDDL(SUMMARY).fields, T.StructField("documents", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple] = Counter()

        def rows(kinds: list[pa.DataType]) -> pa.RecordBatch:
            names = [f.name for f in schema.fields]
            columns = zip(*((*own, place, list(found), repeated, n) for (own, place, found, repeated), n in counts.items()), strict=True)
            types = [*kinds, pa.string(), pa.list_(pa.string()), pa.bool_(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        types: list[pa.DataType] = []
        for batch in batches:
            types = [batch.column(k).type for k in keys]
            owners = zip(*(batch.column(k).to_pylist() for k in keys), strict=True) if keys else repeat(())
            for own, document in zip(owners, batch.column(text)):
                for place, found, repeated in document_summary(document.as_py()) or ():
                    counts[own, place, tuple(found), repeated] += 1
                if len(counts) > COUNTED:
                    yield rows(types)
                    counts.clear()
        if counts:
            yield rows(types)

    return docs.select(*keys, text).mapInArrow(count, schema)


def all_kinds() -> Column:
    """Aggregates the kinds of many rows; documents have few different sets of them."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds")


def merge_summaries(rows: DataFrame) -> DataFrame:
    """One summary out of the rows of several."""
    return rows.groupBy("place").agg(all_kinds(), F.max("repeated").alias("repeated"))


def summarize(docs: DataFrame, text: str = "text") -> DataFrame:
    """The summary of all well-formed documents of a column."""
    return merge_summaries(found_places(docs, text))


class Form(NamedTuple):
    """What a field is in the schema: its type, that of the text in a record, whether it is an array, and its name."""

    kind: str
    text: str
    repeated: bool
    label: str


def widest(kinds: set[str]) -> str:
    """The type that holds values of all these kinds; '' if there are none."""
    found = kinds - {""}
    if len(found) <= 1:
        return next(iter(found), "string" if kinds else "")
    if found == {"bigint", "double"}:
        return "double"
    return "timestamp" if found == {"date", "timestamp"} else "string"


def forms(summary: Iterable[tuple[str, list[str], bool]]) -> dict[str, Form]:
    """The fields that a merged summary's places become.

    An element that is a record in one document and plain text in another is a record with
    ``_VALUE``. Attributes get the prefix ``_``. Spark matches names without regard to case,
    so of fields beside each other whose names differ in case alone, all but the first get ``_`` at the end.
    """
    kinds, many = {}, set()
    for place, found, repeated in summary:
        kinds.setdefault(place, set()).update(found)
        many |= {place} if repeated else set()
    for place in [p for p, found in kinds.items() if "struct" in found]:
        if plain := kinds[place] - {"struct", ""}:
            kinds.setdefault(f"{place}/{TEXT}", set()).update(plain)
    out, taken = {}, set()
    for place in sorted(kinds):
        parent, _, name = place.rpartition("/")
        label = "_VALUE" if name == TEXT else "_" + name[1:] if name.startswith("@") else name
        while (parent, label.lower()) in taken and place:
            label += "_"
        taken.add((parent, label.lower()))
        record = "struct" in kinds[place]
        out[place] = Form("struct" if record else widest(kinds[place]), widest(kinds.get(f"{place}/{TEXT}", set())), place in many, label)
    return out


def schema_of(fields: dict[str, Form]) -> T.StructType:
    """The schema that these fields make; each says in its metadata what it is called in the documents."""
    below: dict[str, list[str]] = {}
    for place in fields:
        if place:
            below.setdefault(place.rpartition("/")[0], []).append(place)

    def record(place: str) -> T.StructType:
        return T.StructType([field(p) for p in sorted(below.get(place, []), key=lambda p: fields[p].label)])

    def field(place: str) -> T.StructField:
        form = fields[place]
        value = record(place) if form.kind == "struct" else VALUE_TYPES[form.kind]
        return T.StructField(form.label, T.ArrayType(value) if form.repeated else value, True, {"xml": place.rpartition("/")[2]})

    return record("")
