"""JSON payloads: leaf paths and typed parsing.

Leaf paths are listed per document by a small helper inside an Arrow-batched
UDF and counted with a ``groupBy`` (partial aggregation, so the shuffle holds
one row per distinct path per task). Parsing into a record uses Spark's
``from_json``, gated by a strict check (trailing text, bare values and
non-standard constants fail it) so that text which isn't one JSON object
gives NULL.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf

# Ship this module's parse helpers with the UDFs, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAYMENT_METHOD_SCHEMA = T.StructType(
    [
        T.StructField(
            "PmtMethod",
            T.StructType([T.StructField(n, T.StringType()) for n in ("Mop", "MsgType", "ProdCode")]),
        ),
        T.StructField(
            "owner",
            T.StructType([T.StructField(n, T.StringType()) for n in ("name", "country")]),
        ),
    ]
)


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


_STRING_OR_NUMBER = re.compile(r'"(?:[^"\\]|\\.)*"|-?\d[\d.eE+-]*', re.DOTALL)


def parsed(text: str):
    """The JSON value of ``text``; ValueError if it isn't one, or is nested too deeply to be read."""
    try:
        return json.loads(text, parse_constant=_reject_constant, parse_int=str)
    except RecursionError:
        raise ValueError("nested too deeply") from None


#: Stands before a number that is kept as a string, and in strings before ``.``, for itself.
MARK = "\ue000"
_MARK_IN_STRING = re.compile(rf"(?<!\\)((?:\\\\)*)(?:{MARK}|\\u[eE]000)")


def quoted_numbers(text: str) -> str:
    """The JSON text with every number as a marked string, so that its digits stay as they are written."""

    def marked(m: re.Match) -> str:
        return _MARK_IN_STRING.sub(rf"\g<1>{MARK}.", m[0]) if m[0][0] == '"' else f'"{MARK}{m[0]}"'

    return _STRING_OR_NUMBER.sub(marked, text)


def as_written(value: Column) -> Column:
    """A value taken from a text with marked numbers: a number alone, or numbers inside an object or array, as they were."""
    inside = F.regexp_replace(value, f'"{MARK}([-0-9][^"]*)"', "$1")
    return F.replace(F.regexp_replace(inside, f"^{MARK}(?=[-0-9])", ""), F.lit(f"{MARK}."), F.lit(MARK))


def leaf_paths(text: str | None) -> list[str] | None:
    """Distinct ``$.a[0].b`` paths of a JSON value's leaves; None when the text isn't one JSON value.

    Leaves are strings, numbers, booleans, nulls, empty objects and empty arrays.
    """
    if not text:
        return None
    try:
        value = parsed(text)
    except ValueError:
        return None
    found: set[str] = set()
    stack = [("$", value)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, dict) and node:
            stack.extend((f"{path}.{key}", child) for key, child in node.items())
        elif isinstance(node, list) and node:
            stack.extend((f"{path}[{i}]", child) for i, child in enumerate(node))
        else:
            found.add(path.encode("utf-8", "replace").decode())  # a key may hold half a surrogate pair
    return sorted(found)


@arrow_udf(T.ArrayType(T.StringType()))
def _leaf_paths_udf(texts: pa.Array) -> pa.Array:
    return pa.array([leaf_paths(t) for t in texts.to_pylist()], type=pa.list_(pa.string()))


json_leaf_path_set = _leaf_paths_udf.asNondeterministic()


def is_json(text: str | None) -> bool:
    """True when the text is exactly one JSON value (white space around it allowed)."""
    if not text:
        return False
    try:
        parsed(text)
    except ValueError:
        return False
    return True


@arrow_udf(T.BooleanType())
def _is_json_udf(texts: pa.Array) -> pa.Array:
    return pa.array([is_json(t) for t in texts.to_pylist()], type=pa.bool_())


json_is_valid = _is_json_udf.asNondeterministic()


def is_object(text: str | None) -> bool:
    """True when the text is exactly one JSON object (white space around it allowed)."""
    if not text:
        return False
    try:
        return isinstance(parsed(text), dict)
    except ValueError:
        return False


@arrow_udf(T.BooleanType())
def _is_object_udf(texts: pa.Array) -> pa.Array:
    return pa.array([is_object(t) for t in texts.to_pylist()], type=pa.bool_())


json_is_object = _is_object_udf.asNondeterministic()


@arrow_udf(T.StringType())
def _quoted_numbers_udf(texts: pa.Array) -> pa.Array:
    return pa.array([quoted_numbers(t) if is_json(t) else None for t in texts.to_pylist()], type=pa.string())


json_with_quoted_numbers = _quoted_numbers_udf.asNondeterministic()


def json_leaf_paths(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per leaf path with the number of documents containing it."""
    pairs = docs.select(F.explode(json_leaf_path_set(F.col(text))).alias("path"))
    return pairs.groupBy("path").agg(F.count(F.lit(1)).alias("documents"))


def extract_paths(df: DataFrame, content: str, paths: dict[str, str], keys: list[str]) -> DataFrame:
    """``keys`` and one column per JSON path (``get_json_object``); all NULL unless the
    content is exactly one valid JSON value. The check runs in its own projection.
    Numbers keep their spelling, also inside objects and arrays."""
    checked = df.select(*keys, json_with_quoted_numbers(F.col(content)).alias("_quoted"))
    return checked.select(*keys, *[as_written(F.get_json_object("_quoted", path)).alias(name) for name, path in paths.items()])


def only_text(kind: T.DataType) -> bool:
    """Whether every leaf of a type is a string."""
    if isinstance(kind, T.StructType):
        return all(only_text(f.dataType) for f in kind.fields)
    return only_text(kind.elementType) if isinstance(kind, T.ArrayType) else isinstance(kind, T.StringType)


def texts_as_written(value: Column, kind: T.DataType) -> Column:
    """``as_written`` for every leaf of a record."""
    if isinstance(kind, T.StructType):
        fields = [texts_as_written(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda v: texts_as_written(v, kind.elementType))
    return as_written(value)


def parse_json_record(content: Column, schema: T.StructType) -> Column:
    """``from_json`` into ``schema``; NULL unless the text is exactly one JSON object.

    Keys match case-sensitively and unknown keys are ignored; a string field
    given a number, a boolean, an object or an array holds its JSON text.
    """
    if only_text(schema):
        parsed_text = texts_as_written(F.from_json(json_with_quoted_numbers(content), schema), schema)
    else:
        parsed_text = F.from_json(content, schema)
    return F.when(json_is_object(content), parsed_text)
