"""Chosen fields of XML documents, all from one walk.

A shape says which fields a record has and where each is found, by a path of local
names below the record's element:

* ``text("A/B")``: the text of the first element there, '' if it is empty;
* ``attribute("A/B", "id")``: an attribute of the first element there;
* ``texts("A/B")``, ``attributes("A/B", "id")``: those of all elements there, in order;
* ``records("A/B", {...})``: a record for each element there, with fields of its own.

An empty path is the record's own element. What is missing is NULL or []. An element's
text is its direct text nodes, joined and untrimmed. ``xml_fields`` turns a column of
documents into structs; the paths of a shape form a tree that is walked along with
the document, so elements that no field wants cost next to nothing.
"""

from __future__ import annotations

import sys
import xml.parsers.expat as expat
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import types as T

from msgshred.functions.xml import Doctype, by_document, new_parser

# Ship this module's helpers with the UDFs, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Field:
    """One field of a shape; see the functions below."""

    kind: str
    path: str
    name: str = ""
    shape: dict | None = None


def text(path: str) -> Field:
    return Field("text", path)


def attribute(path: str, name: str) -> Field:
    return Field("attribute", path, name)


def texts(path: str) -> Field:
    return Field("texts", path)


def attributes(path: str, name: str) -> Field:
    return Field("attributes", path, name)


def records(path: str, shape: dict[str, Field]) -> Field:
    return Field("records", path, shape=shape)


def shape_type(shape: dict[str, Field]) -> T.StructType:
    """The Spark type of a shape's records."""

    def kind(field: Field) -> T.DataType:
        if field.kind == "records":
            return T.ArrayType(shape_type(field.shape))
        return T.StringType() if field.kind in ("text", "attribute") else T.ArrayType(T.StringType())

    return T.StructType([T.StructField(name, kind(f)) for name, f in shape.items()])


class _Place:
    """A place in the tree of wanted paths: the fields found there, and the places below by local name."""

    def __init__(self) -> None:
        self.fields: list[tuple[int, str, str, _Place | None, int]] = []
        self.below: dict[str, _Place] = {}


def _tree(shape: dict[str, Field]) -> _Place:
    top = _Place()
    for number, field in enumerate(shape.values()):
        place = top
        for name in field.path.split("/") if field.path else []:
            place = place.below.setdefault(name, _Place())
        inner = _tree(field.shape) if field.shape is not None else None
        place.fields.append((number, field.kind, field.name, inner, len(field.shape or ())))
    return top


_MISSING = object()  # an attribute that the first element at its path doesn't have


def read_fields(document: str | None, root: str | None, top: _Place, size: int, prefixes: bool = False) -> tuple | None:
    """The record of a document's root; None if it isn't well-formed, or has another root than ``root``.

    With ``prefixes``, the names of a shape's paths have prefixes that must match too.
    """
    if not document:
        return None
    parser = new_parser()
    opened: list[tuple[list, list] | None] = []  # per open element: wanted places with their records, and texts to add to
    found: list[list] = []

    def enter(place: _Place, record: list, attrs: dict, places: list, adding: list) -> None:
        places.append((place, record))
        for number, kind, name, inner, count in place.fields:
            if kind == "text":
                if record[number] is None:
                    record[number] = []
                    adding.append(record[number])
            elif kind == "attribute":
                if record[number] is None:
                    record[number] = attrs.get(name, _MISSING)
            else:
                if record[number] is None:
                    record[number] = []
                if kind == "texts":
                    record[number].append([])
                    adding.append(record[number][-1])
                elif kind == "attributes":
                    if name in attrs:
                        record[number].append(attrs[name])
                else:
                    record[number].append([None] * count)
                    enter(inner, record[number][-1], attrs, places, adding)

    def start(tag: str, attrs: dict) -> None:
        local, places, adding = tag.rpartition(":")[2], [], []
        if not opened:
            if root is None or local == root:
                found.append([None] * size)
                enter(top, found[0], attrs, places, adding)
        elif opened[-1] is not None:
            for place, record in opened[-1][0]:
                below = place.below.get(tag if prefixes else local)
                if below is not None:
                    enter(below, record, attrs, places, adding)
        opened.append((places, adding) if places else None)

    def end(_tag: str) -> None:
        opened.pop()

    def chars(data: str) -> None:
        if opened and opened[-1] is not None:
            for pieces in opened[-1][1]:
                pieces.append(data)

    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, chars
    try:
        parser.Parse(document, True)
    except (expat.ExpatError, Doctype):
        return None
    return _settled(found[0], top) if found else None


def _settled(record: list, top: _Place) -> tuple:
    """A record with its texts joined and what is missing filled in."""
    out, waiting = list(record), [top]
    while waiting:
        place = waiting.pop()
        waiting.extend(place.below.values())
        for number, kind, _name, inner, _count in place.fields:
            value = record[number]
            if kind == "text":
                out[number] = None if value is None else "".join(value)
            elif kind == "attribute":
                out[number] = None if value is _MISSING else value
            elif kind == "texts":
                out[number] = ["".join(v) for v in value or ()]
            elif kind == "records":
                out[number] = [_settled(v, inner) for v in value or ()]
            else:
                out[number] = value or []
    return tuple(out)


def document_fields(document: str | None, shape: dict[str, Field], root: str | None = None) -> tuple | None:
    """The fields of one document; see ``xml_fields``."""
    return read_fields(document, root, _tree(shape), len(shape))


def xml_fields(document: Column, shape: dict[str, Field], root: str | None = None, prefixes: bool = False) -> Column:
    """A struct of a document's fields; NULL if it isn't well-formed or has another root than ``root``.

    Paths are of local names, with ``prefixes`` of names as the documents write them.
    """
    top, size = _tree(shape), len(shape)
    return by_document(lambda d: read_fields(d, root, top, size, prefixes), shape_type(shape))(document)
