"""XML columns: well-formedness, element trees and text paths.

A message payload is one XML document. The helpers here parse each document
once with the standard library's expat parser (or ElementTree, for full
element records) inside Arrow-batched UDFs and hand Spark plain columns: a
flag, a set of paths, a map of texts, root child counts, records of chosen
elements, source fragments, or an array of element records. Everything after that (filtering by path, joining records to
their children, counting, grouping) is ordinary Spark work on those columns.

Conventions shared by every helper:

* A document is well-formed XML 1.0 with exactly one root element, only the
  predefined entities and numeric references, and no DOCTYPE. NULL, empty or
  malformed text gives NULL (or ``False`` for the flag), never an error.
* Element names are local names: a prefix such as ``ns2:`` is dropped and
  namespace declarations play no part in matching.
* A path is the root's local name followed by each descendant's local name,
  joined by ``/``, with no leading slash and no index; siblings with the same
  name share a path.
* A direct text node is a maximal run of character data (CDATA included,
  entities resolved) between an element's tags, child elements, comments and
  processing instructions, as in the XPath data model.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
import xml.parsers.expat as expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf

# Ship this module's parse helpers with the UDFs, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters XML counts as white space; a text made only of them is blank.
XML_SPACE = " \t\r\n"

ELEMENT_TYPE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),  # 0-based position in document order; the root is 0
        T.StructField("parent", T.IntegerType()),  # pos of the parent; -1 for the root
        T.StructField("last", T.IntegerType()),  # pos of the last descendant (itself when a leaf)
        T.StructField("depth", T.IntegerType()),  # 0 for the root
        T.StructField("nth", T.IntegerType()),  # 1-based among siblings with the same local name
        T.StructField("name", T.StringType()),  # local name
        T.StructField("path", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),  # names as written
        T.StructField("texts", T.ArrayType(T.StringType())),  # direct text nodes in order
        T.StructField("content", T.StringType()),  # all descendant text, when asked for
    ]
)

TREE_TYPE = T.StructType(
    [
        T.StructField("root_nodes", T.IntegerType()),
        T.StructField("root_elements", T.IntegerType()),
        T.StructField("elements", T.ArrayType(ELEMENT_TYPE)),
    ]
)


class Doctype(Exception):
    pass


def _reject_doctype(*_args):
    raise Doctype()


def new_parser(encoding: str | None = None):
    parser = expat.ParserCreate(encoding)
    parser.buffer_text = True
    parser.StartDoctypeDeclHandler = _reject_doctype
    return parser


def well_formed(text: str | None) -> bool:
    """True when ``text`` is a well-formed document without a DOCTYPE."""
    if not text:
        return False
    try:
        new_parser().Parse(text, True)
    except (expat.ExpatError, Doctype):
        return False
    return True


def _exact_tree(text: str | None, with_content: bool = False) -> dict | None:
    """Parse one document into element records with expat's events; None when it isn't well-formed.

    Also counts the root's child nodes: child elements, comments, processing
    instructions, CDATA sections and maximal runs of other character data.
    """
    if not text:
        return None
    parser = new_parser()
    elements: list[list] = []
    stack: list[int] = []
    run: list[str] = []
    runs: list[str] = []  # every text run in document order, for element content
    run_span: list[list[int]] = []  # per element: runs seen at its start and at its end
    root = {"nodes": 0, "elements": 0, "in_cdata": False, "text_open": False}
    sibling_counts: list[dict[str, int]] = [{}]  # per open element: children seen, by name

    def flush():
        if run:
            piece = "".join(run)
            run.clear()
            owner = stack[-1]
            elements[owner][7].append(piece)
            if with_content:
                runs.append(piece)

    def root_break(counts_node: bool):
        if len(stack) == 1:
            root["text_open"] = False
            if counts_node:
                root["nodes"] += 1

    def start(name, attrs):
        if stack:
            flush()
        if len(stack) == 1:
            root["elements"] += 1
        root_break(True)
        local = name.rpartition(":")[2]
        parent = stack[-1] if stack else -1
        path = local if parent < 0 else elements[parent][5] + "/" + local
        pos = len(elements)
        seen = sibling_counts[-1]
        seen[local] = nth = seen.get(local, 0) + 1
        elements.append([pos, parent, pos, len(stack), local, path, attrs, [], None, nth])
        run_span.append([len(runs), len(runs)])
        stack.append(pos)
        sibling_counts.append({})

    def end(_name):
        flush()
        pos = stack.pop()
        sibling_counts.pop()
        elements[pos][2] = len(elements) - 1
        run_span[pos][1] = len(runs)

    def chars(data):
        if not stack:
            return
        run.append(data)
        if len(stack) == 1 and not root["in_cdata"] and not root["text_open"]:
            root["nodes"] += 1
            root["text_open"] = True

    def marker(*_args):
        if stack:
            flush()
            root_break(True)

    def cdata_start():
        if len(stack) == 1:
            root["in_cdata"] = True
            root_break(True)

    def cdata_end():
        if len(stack) == 1:
            root["in_cdata"] = False
            root["text_open"] = False

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.CommentHandler = marker
    parser.ProcessingInstructionHandler = marker
    parser.StartCdataSectionHandler = cdata_start
    parser.EndCdataSectionHandler = cdata_end
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, Doctype):
        return None
    if with_content:
        # Runs are in document order, so an element's content is the runs seen
        # between its start tag and its end tag.
        for element, (first, last) in zip(elements, run_span):
            element[8] = "".join(runs[first:last])
    return {
        "root_nodes": root["nodes"],
        "root_elements": root["elements"],
        "elements": [
            {
                "pos": e[0],
                "parent": e[1],
                "last": e[2],
                "depth": e[3],
                "nth": e[9],
                "name": e[4],
                "path": e[5],
                "attrs": [(k, v) for k, v in e[6].items() if k != "xmlns" and not k.startswith("xmlns:")],
                "texts": e[7],
                "content": e[8],
            }
            for e in elements
        ],
    }


def text_paths(text: str | None) -> list[str] | None:
    """Sorted distinct paths of elements holding a direct text node that isn't blank."""
    if not text:
        return None
    parser = new_parser()
    stack: list[str] = []
    found: set[str] = set()

    def start(name, _attrs):
        local = name.rpartition(":")[2]
        stack.append(stack[-1] + "/" + local if stack else local)

    def end(_name):
        stack.pop()

    def chars(data):
        if stack and data.strip(XML_SPACE):
            found.add(stack[-1])

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, Doctype):
        return None
    return sorted(found)


# --- element records through ElementTree --------------------------------------
# For full element records the tree is built in C by ElementTree (comments and
# processing instructions kept, so they still split text runs) and walked once
# in Python, which is cheaper than one Python callback per parser event.
# ElementTree resolves namespaces, so a document it cannot read that way, one
# with a DOCTYPE or a CDATA section (root child nodes count CDATA on its own),
# or one with a prefixed attribute goes through the expat walk above instead;
# both give the same answer wherever both apply. The lighter helpers (paths,
# texts per path) stay on expat events, which is faster for them.

_COMMENT = ET.Comment
_PI = ET.ProcessingInstruction


def _et_root(text: str):
    if "<!DOCTYPE" in text:
        return None
    parser = ET.XMLParser(target=ET.TreeBuilder(insert_comments=True, insert_pis=True))
    try:
        parser.feed(text)
        return parser.close()
    except ET.ParseError:
        return None


def _local(tag: str) -> str:
    return tag.rpartition("}")[2]


def _direct_texts(element) -> list[str]:
    texts = [element.text] if element.text else []
    for child in element:
        if child.tail:
            texts.append(child.tail)
    return texts


class _NotForElementTree(Exception):
    pass


def _fast_tree(text: str, with_content: bool):
    """(root_nodes, root_elements, element rows) with rows in ELEMENT_TYPE order."""
    if "<![CDATA[" in text:
        return None
    root = _et_root(text)
    if root is None:
        return None
    rows: list[tuple | None] = []
    runs: list[str] = []  # every text run in document order, for element content

    def visit(element, parent, depth, path, nth, local):
        pos, first = len(rows), len(runs)
        attrs = element.items()
        for name, _ in attrs:
            if name[0] == "{":
                raise _NotForElementTree()
        texts = [element.text] if element.text else []
        rows.append(None)
        if len(element):
            runs.extend(texts)
            seen: dict[str, int] = {}
            for child in element:
                tag = child.tag
                if tag is not _COMMENT and tag is not _PI:
                    name = tag.rpartition("}")[2]
                    seen[name] = count = seen.get(name, 0) + 1
                    visit(child, pos, depth + 1, path + "/" + name, count, name)
                if child.tail:
                    texts.append(child.tail)
                    runs.append(child.tail)
            content = "".join(runs[first:]) if with_content else None
        else:
            runs.extend(texts)
            content = (element.text or "") if with_content else None
        rows[pos] = (pos, parent, len(rows) - 1, depth, nth, local, path, attrs, texts, content)

    local = _local(root.tag)
    try:
        visit(root, -1, 0, local, 1, local)
    except (_NotForElementTree, RecursionError):
        return None
    nodes = 1 if root.text else 0
    elements = 0
    for child in root:
        nodes += 1 + (1 if child.tail else 0)
        if child.tag is not _COMMENT and child.tag is not _PI:
            elements += 1
    return nodes, elements, rows


_ELEMENT_FIELDS = [f.name for f in ELEMENT_TYPE.fields]


def _tree_tuple(text: str | None, with_content: bool = False):
    """The tree as Arrow-ready tuples: (root_nodes, root_elements, [element rows])."""
    if not text:
        return None
    fast = _fast_tree(text, with_content)
    if fast is not None:
        return fast
    exact = _exact_tree(text, with_content)
    if exact is None:
        return None
    return (
        exact["root_nodes"],
        exact["root_elements"],
        [tuple(e[name] for name in _ELEMENT_FIELDS) for e in exact["elements"]],
    )


def parse_tree(text: str | None, with_content: bool = False) -> dict | None:
    """Parse one document into element records; None when it isn't well-formed.

    Also counts the root's child nodes: child elements, comments, processing
    instructions, CDATA sections and maximal runs of other character data.
    Attributes are listed under their names as written; namespace declarations
    are not attributes.
    """
    tree = _tree_tuple(text, with_content)
    if tree is None:
        return None
    nodes, elements, rows = tree
    return {
        "root_nodes": nodes,
        "root_elements": elements,
        "elements": [dict(zip(_ELEMENT_FIELDS, row)) for row in rows],
    }


def child_contents(text: str | None, name_part: str, tags: tuple[str, ...]) -> list[list[str]] | None:
    """For each child of the root whose local name contains ``name_part``: the full text of its
    first descendant with each local name in ``tags``, '' when there is none. None for a bad document."""
    tree = _tree_tuple(text, with_content=True)
    if tree is None:
        return None
    parent, last, name, content = (_ELEMENT_FIELDS.index(field) for field in ("parent", "last", "name", "content"))
    rows, found = tree[2], []
    for pos, child in enumerate(rows):
        if child[parent] == 0 and name_part in child[name]:
            first = {row[name]: row[content] for row in reversed(rows[pos + 1 : child[last] + 1])}
            found.append([first.get(tag) or "" for tag in tags])
    return found


def path_texts(text: str | None) -> list[tuple[str, list[str]]] | None:
    """For every path with at least one direct text node: its texts in document order."""
    if not text:
        return None
    parser = new_parser()
    paths: list[str] = []
    grouped: dict[str, list[str]] = {}
    run: list[str] = []

    def flush():
        if run:
            grouped[paths[-1]].append("".join(run))
            run.clear()

    def start(name, _attrs):
        if paths:
            flush()
        local = name.rpartition(":")[2]
        paths.append(paths[-1] + "/" + local if paths else local)
        grouped.setdefault(paths[-1], [])  # keeps paths in order of first appearance

    def end(_name):
        flush()
        paths.pop()

    def chars(data):
        if paths:
            run.append(data)

    def marker(*_args):
        if paths:
            flush()

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.CommentHandler = marker
    parser.ProcessingInstructionHandler = marker
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, Doctype):
        return None
    return [(path, texts) for path, texts in grouped.items() if texts]


CHILD_RECORDS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("position", T.IntegerType()),  # 1-based among the matching children
            # For each requested grandchild name: the direct text of the first such element.
            T.StructField("texts", T.MapType(T.StringType(), T.StringType())),
            # For each requested grandchild name: the attributes of the first such element.
            T.StructField("attrs", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
        ]
    )
)


def child_records(text: str | None, name: str, fields: tuple[str, ...], anywhere: bool = False, cut: bool = False) -> list | None:
    """One record per child of the root with local name ``name``, in document order.

    A record holds, for each local name in ``fields``, the direct text and the
    attributes of the first child element with that name (absent when there is
    none), and its own attributes under ``.``. With ``anywhere``, elements of that
    name count at any depth, inside each other too. None for a bad document; with
    ``cut``, the records that end before the document breaks off.
    """
    if not text:
        return [] if cut else None
    parser = new_parser()
    if cut:
        parser.StartDoctypeDeclHandler = None
    wanted = set(fields)
    opened: list[tuple | None] = []  # for each open element, its record
    captures: list[list[str] | None] = []  # and the text it collects
    records: list[tuple] = []

    def start(tag, attrs):
        local = tag.rpartition(":")[2]
        parent = opened[-1] if opened else None
        capture = record = None
        if parent is not None and local in wanted and local not in parent[0]:
            capture = parent[0][local] = []
            parent[1][local] = _declared(attrs)
        if local == name and (anywhere or len(opened) == 1):
            record = ({}, {".": _declared(attrs)}, [])
            records.append(record)
        opened.append(record)
        captures.append(capture)

    def end(_tag):
        captures.pop()
        record = opened.pop()
        if record is not None:
            record[2].append(True)

    def chars(data):
        if captures and captures[-1] is not None:
            captures[-1].append(data)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, Doctype):
        if not cut:
            return None
    complete = [(texts, attrs) for texts, attrs, ended in records if ended]
    return [
        (i + 1, [(k, "".join(v)) for k, v in texts.items()], list(attrs.items())) for i, (texts, attrs) in enumerate(complete)
    ]


def _declared(attrs: dict) -> list[tuple[str, str]]:
    return [(k, v) for k, v in attrs.items() if k != "xmlns" and not k.startswith("xmlns:")]


def root_child_counts(text: str | None) -> tuple[int, int] | None:
    """(child nodes, child elements) of the root, counted as in ``parse_tree``; None when
    the document isn't well-formed."""
    if not text:
        return None
    parser = new_parser()
    state = {"depth": 0, "nodes": 0, "elements": 0, "in_cdata": False, "text_open": False}

    def start(_name, _attrs):
        if state["depth"] == 1:
            state["nodes"] += 1
            state["elements"] += 1
            state["text_open"] = False
        state["depth"] += 1

    def end(_name):
        state["depth"] -= 1

    def chars(_data):
        if state["depth"] == 1 and not state["in_cdata"] and not state["text_open"]:
            state["nodes"] += 1
            state["text_open"] = True

    def marker(*_args):
        if state["depth"] == 1:
            state["nodes"] += 1
            state["text_open"] = False

    def cdata_start():
        if state["depth"] == 1:
            state["nodes"] += 1
            state["in_cdata"] = True
            state["text_open"] = False

    def cdata_end():
        if state["depth"] == 1:
            state["in_cdata"] = False

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.CommentHandler = marker
    parser.ProcessingInstructionHandler = marker
    parser.StartCdataSectionHandler = cdata_start
    parser.EndCdataSectionHandler = cdata_end
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, Doctype):
        return None
    return state["nodes"], state["elements"]


def root_name(text: str | None) -> str | None:
    """Local name of the root element of a well-formed document; None otherwise."""
    if not text:
        return None
    parser = new_parser()
    names: list[str] = []

    def start(name, _attrs):
        if not names:
            names.append(name.rpartition(":")[2])

    parser.StartElementHandler = start
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, Doctype):
        return None
    return names[0] if names else None


def child_fragments(text: str | None, name: str, key_path: str | None = None):
    """Source text of each child element of the root with local name ``name``, in order.

    The fragments are cut from the document as written, so parsing one gives the
    same names, attributes, texts and order. None for a bad document. With
    ``key_path`` the result is (fragments, text of the first element at that
    path or None), from the same parse.
    """
    if not text:
        return None
    data = text.encode("utf-8")
    parser = new_parser("UTF-8")
    paths: list[str] = []
    starts: list[int] = []
    spans: list[tuple[int, int]] = []
    key: dict[str, list[str]] = {}
    nothing_since_start = [False]

    def start(tag, _attrs):
        nothing_since_start[0] = True
        local = tag.rpartition(":")[2]
        paths.append(paths[-1] + "/" + local if paths else local)
        if len(paths) == 2 and local == name:
            starts.append(parser.CurrentByteIndex)
        if key_path is not None and paths[-1] == key_path and "open" not in key and "text" not in key:
            key["open"] = []

    def end(tag):
        if len(paths) == 2 and tag.rpartition(":")[2] == name:
            begin = starts.pop()
            at = parser.CurrentByteIndex
            if nothing_since_start[0] and data[at - 2 : at] == b"/>":
                # An empty-element tag: the index is already the first byte past it.
                finish = at
            else:
                # An end tag: the index is its '<'.
                finish = data.index(b">", at) + 1
            spans.append((begin, finish))
        nothing_since_start[0] = False
        if "open" in key and paths[-1] == key_path and "text" not in key:
            key["text"] = key.pop("open")
        paths.pop()

    def chars(chunk):
        nothing_since_start[0] = False
        # Only the first element at the key path collects, and only its direct text.
        if "open" in key and paths[-1] == key_path:
            key["open"].append(chunk)

    def other(*_args):
        nothing_since_start[0] = False

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.CommentHandler = other
    parser.ProcessingInstructionHandler = other
    try:
        parser.Parse(data, True)
    except (expat.ExpatError, Doctype):
        return None
    fragments = [data[a:b].decode("utf-8") for a, b in spans]
    if key_path is None:
        return fragments
    found = key.get("text")
    return fragments, None if found is None else "".join(found)


def by_document(fn, spark_type: T.DataType):
    """A function of a column of texts that applies ``fn`` to each, in Arrow batches."""
    arrow_type = _to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([fn(t) for t in texts.to_pylist()], type=arrow_type)

    # Marked non-deterministic so the optimizer never copies a parse into a
    # pushed-down filter and runs it twice; the result is still a pure function.
    return apply.asNondeterministic()


def _to_arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_to_arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(_to_arrow_type(dt.keyType), _to_arrow_type(dt.valueType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _to_arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"no Arrow type for {dt}")


#: Documents whose trees are Python objects at the same time; a tree takes many times the size of its text.
TREES_HELD = 100


@arrow_udf(TREE_TYPE)
def _trees(texts: pa.Array) -> pa.Array:
    """The trees of a column of documents, each few turned into Arrow columns before the next are parsed."""
    pieces = [texts.slice(at, TREES_HELD) for at in range(0, max(len(texts), 1), TREES_HELD)]
    return pa.concat_arrays([pa.array([_tree_tuple(t) for t in piece.to_pylist()], type=_to_arrow_type(TREE_TYPE)) for piece in pieces])


_well_formed_udf = by_document(well_formed, T.BooleanType())
_tree_udf = _trees.asNondeterministic()
_text_paths_udf = by_document(text_paths, T.ArrayType(T.StringType()))
_path_texts_udf = by_document(path_texts, T.MapType(T.StringType(), T.ArrayType(T.StringType())))
_root_name_udf = by_document(root_name, T.StringType())
_root_counts_udf = by_document(
    root_child_counts,
    T.StructType([T.StructField("nodes", T.IntegerType()), T.StructField("elements", T.IntegerType())]),
)

def decode_utf8(payload: Column) -> Column:
    """Binary to text; each ill-formed UTF-8 subsequence becomes U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def is_blank(text: Column) -> Column:
    """True for '' and for text made only of space, tab, CR and LF."""
    return F.trim(text, F.lit(" \t\r\n")) == ""


def xml_well_formed(text: Column) -> Column:
    """Boolean column, never NULL: is the text one well-formed document without DOCTYPE."""
    return _well_formed_udf(text)


def xml_tree(text: Column) -> Column:
    """Struct of root child counts and element records; NULL for bad documents."""
    return _tree_udf(text)


def xml_child_contents(text: Column, name_part: str, tags: list[str]) -> Column:
    """array<array<string>>: per root child whose name contains ``name_part``, the first full text
    of each tag in it; see ``child_contents``. NULL for bad documents."""
    wanted = tuple(tags)
    return by_document(lambda t: child_contents(t, name_part, wanted), T.ArrayType(T.ArrayType(T.StringType())))(text)


def xml_text_paths(text: Column) -> Column:
    """array<string> of the distinct paths with non-blank direct text; NULL for bad documents."""
    return _text_paths_udf(text)


def xml_path_texts(text: Column) -> Column:
    """map<path, array<string>> of the direct text nodes per path; NULL for bad documents."""
    return _path_texts_udf(text)


def xml_child_fragments(text: Column, name: str) -> Column:
    """array<string>: source text of the root's children named ``name``; NULL for bad documents."""
    return by_document(lambda t: child_fragments(t, name), T.ArrayType(T.StringType()))(text)


def xml_child_fragments_with_key(text: Column, name: str, key_path: str) -> Column:
    """struct<fragments, key>: the root's children named ``name`` as source text, and the text
    of the first element at ``key_path``, from one parse; NULL for bad documents."""
    result = T.StructType(
        [T.StructField("fragments", T.ArrayType(T.StringType())), T.StructField("key", T.StringType())]
    )
    return by_document(lambda t: child_fragments(t, name, key_path), result)(text)


def xml_root_counts(text: Column) -> Column:
    """struct<nodes, elements>: the root's child nodes and child elements; NULL for bad documents."""
    return _root_counts_udf(text)


def xml_child_records(text: Column, name: str, fields: list[str], anywhere: bool = False, cut: bool = False) -> Column:
    """array of (position, texts, attrs) for the root's children named ``name``, or all elements
    of that name; see ``child_records``. NULL for bad documents, unless ``cut``."""
    wanted = tuple(fields)
    return by_document(lambda t: child_records(t, name, wanted, anywhere, cut), CHILD_RECORDS_TYPE)(text)


def xml_root_name(text: Column) -> Column:
    """Local name of the root element; NULL for text that isn't a well-formed document."""
    return _root_name_udf(text)


def quarantine_reason(payload: Column) -> Column:
    """First reason a binary payload isn't usable XML, or NULL when it is.

    null_payload, empty_payload (no bytes or only space, tab, CR, LF),
    invalid_utf8, then malformed (not well-formed, or carrying a DOCTYPE).
    """
    raw = payload.cast("string")
    return (
        F.when(payload.isNull(), F.lit("null_payload"))
        .when(is_blank(raw), F.lit("empty_payload"))
        .when(~F.is_valid_utf8(raw), F.lit("invalid_utf8"))
        .when(~xml_well_formed(decode_utf8(payload)), F.lit("malformed"))
    )


def elements_at(tree: Column, path: str) -> Column:
    """The element records of ``tree`` at ``path``, in document order."""
    return F.filter(tree["elements"], lambda e: e["path"] == F.lit(path))


def first_text_at(tree: Column, path: str) -> Column:
    """Text of the first element at ``path`` (its direct text nodes joined); NULL if none."""
    return element_text(F.try_element_at(elements_at(tree, path), F.lit(1)))


def descendants(tree: Column, element: Column) -> Column:
    """The records below ``element``: the slice pos+1..last of the document-order array."""
    return F.slice(tree["elements"], element["pos"] + 2, element["last"] - element["pos"])


def first_child(tree: Column, element: Column, name: str) -> Column:
    """The first child of ``element`` with local name ``name``; NULL when there is none."""
    kids = F.filter(
        descendants(tree, element),
        lambda c: (c["parent"] == element["pos"]) & (c["name"] == F.lit(name)),
    )
    return F.try_element_at(kids, F.lit(1))


def children(tree: Column, element: Column, name: str) -> Column:
    """Children of ``element`` with local name ``name``, in document order."""
    return F.filter(
        descendants(tree, element),
        lambda c: (c["parent"] == element["pos"]) & (c["name"] == F.lit(name)),
    )


def element_text(element: Column) -> Column:
    """An element's direct text nodes joined; '' for an empty element, NULL for no element.

    A field of a NULL struct is NULL, so the element expression is evaluated once.
    """
    return F.array_join(element["texts"], "")
