"""XML documents with personal values replaced by tokens.

A document is read once and written again element by element, so that parsing the
copy gives the same elements, attributes, texts and order, apart from the masked
values. Comments and processing instructions are left out, and CDATA becomes text.
"""

from __future__ import annotations

import hashlib
import hmac
import sys
import xml.parsers.expat as expat
from xml.sax.saxutils import escape, quoteattr

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import types as T

from msgshred.functions.xml import XML_SPACE, Doctype, by_document, new_parser

# Ship this module's helpers with the UDFs, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def token(value: str, key: bytes) -> str:
    """A value's token: the same for values that differ only in the white space around them, and for nothing else."""
    return "masked-" + hmac.new(key, value.strip(XML_SPACE).encode(), hashlib.sha256).hexdigest()[:40]


def masked(document: str | None, elements: frozenset[str], attributes: frozenset[str], key: bytes) -> str | None:
    """The document with the direct texts of ``elements`` and the values of ``attributes`` (local names) as tokens.

    Blank values stay. None for a document that isn't well-formed or has a DOCTYPE.
    """
    if not document:
        return None
    parser = new_parser()
    parser.ordered_attributes = True
    out: list[str] = []
    opened: list[bool] = []  # per open element, whether its texts are masked
    run: list[str] = []

    def put_text() -> None:
        if run:
            text = "".join(run)
            run.clear()
            if opened[-1] and text.strip(XML_SPACE):
                text = token(text, key)
            out.append(escape(text, {"\r": "&#13;"}))

    def start(tag: str, attrs: list[str]) -> None:
        put_text()
        out.append(f"<{tag}")
        for name, value in zip(attrs[::2], attrs[1::2], strict=True):
            hidden = name.rpartition(":")[2] in attributes and not name.startswith("xmlns") and value.strip(XML_SPACE)
            out.append(f" {name}={quoteattr(token(value, key) if hidden else value, {'\r': '&#13;', '\n': '&#10;', '\t': '&#9;'})}")
        out.append(">")
        opened.append(tag.rpartition(":")[2] in elements)

    def end(tag: str) -> None:
        put_text()
        opened.pop()
        out.append(f"</{tag}>")

    def chars(data: str) -> None:
        if opened:
            run.append(data)

    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, chars
    try:
        parser.Parse(document, True)
    except (expat.ExpatError, Doctype):
        return None
    return "".join(out)


def xml_masked(document: Column, elements: list[str], attributes: list[str], key: str = "") -> Column:
    """Masked copies of XML documents; NULL for those that aren't well-formed.

    ``key`` makes the tokens: without knowing it, nobody can tell by trying whether a
    token stands for a certain value. Use the same key for tokens that must agree.
    """
    names, secret = (frozenset(elements), frozenset(attributes)), key.encode()
    return by_document(lambda d: masked(d, *names, secret), T.StringType())(document)
