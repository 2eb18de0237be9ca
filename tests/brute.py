"""Slow, independent reference implementations for tests, built on the DOM (minidom)."""

from __future__ import annotations

import xml.dom.minidom as minidom
from xml.dom import Node

SPACE = " \t\r\n"


def parse(text):
    if not text or "<!DOCTYPE" in text:
        return None
    try:
        return minidom.parseString(text.encode("utf-8"))
    except Exception:
        return None


def local(node):
    return node.tagName.rpartition(":")[2]


def direct_texts(element):
    """XPath text nodes: maximal runs of Text/CDATA children, split by anything else."""
    runs, current = [], None
    for child in element.childNodes:
        if child.nodeType in (Node.TEXT_NODE, Node.CDATA_SECTION_NODE):
            current = (current or "") + child.data
        else:
            if current:
                runs.append(current)
            current = None
    if current:
        runs.append(current)
    return runs


def walk(element, prefix=""):
    path = f"{prefix}/{local(element)}" if prefix else local(element)
    yield path, element
    for child in element.childNodes:
        if child.nodeType == Node.ELEMENT_NODE:
            yield from walk(child, path)


def text_paths(text):
    doc = parse(text)
    if doc is None:
        return None
    return sorted({p for p, e in walk(doc.documentElement) if any(t.strip(SPACE) for t in direct_texts(e))})


def texts_at(text, path):
    doc = parse(text)
    if doc is None:
        return None
    out = []
    for p, e in walk(doc.documentElement):
        if p == path:
            out.extend(direct_texts(e))
    return out
