"""Typed records from XML: schema inference, parsing, flattening and export.

These keep to the naming rules of Spark's XML data source: attributes get the prefix
``_``, text beside attributes is ``_VALUE``, an element repeated anywhere at a path
becomes an array, and fields sort by name. Records are parsed by the fields of their schema (``msgshred.functions.xml_fields``),
because names must match exactly, and one bad number must not cost the rest of a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgshred.functions import xml as X
from msgshred.functions.numbers import to_type
from msgshred.functions.xml_fields import Field, attribute, text, texts, xml_fields
from msgshred.functions.xml_fields import records as found_records
from msgshred.operators.record_types import TEXT, forms, schema_of, summarize

# Parsed form of a queue Hit document: the fields a Hit's consumers read.
HIT_SCHEMA = T.StructType(
    [
        T.StructField("CheckDescription", T.StringType()),
        T.StructField("CheckName", T.StringType()),
        T.StructField("Explanation", T.StringType()),
        T.StructField(
            "ListId",
            T.StructType(
                [
                    T.StructField("_VALUE", T.StringType()),
                    T.StructField("_type", T.StringType()),
                    T.StructField("_version", T.StringType()),
                ]
            ),
        ),
        T.StructField("Score", T.DoubleType()),
        T.StructField(
            "State",
            T.StructType(
                [
                    T.StructField("_date", T.LongType()),
                    T.StructField("_state", T.StringType()),
                    T.StructField("_user", T.StringType()),
                ]
            ),
        ),
        T.StructField("Threshold", T.DoubleType()),
        T.StructField("_entityId", T.LongType()),
        T.StructField("_id", T.LongType()),
    ]
)

DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'


def schema_shape(schema: T.StructType) -> dict[str, Field]:
    """Where the fields of a record's schema are found in its element.

    An inferred schema says so in its fields' metadata, with the prefixes of names; for
    others the naming rules above tell.
    """

    def field(f: T.StructField) -> Field:
        path = f.metadata.get("xml")
        if path is None:
            path = TEXT if f.name == "_VALUE" else "@" + f.name[1:] if f.name.startswith("_") else f.name
        if path == TEXT:
            return text("")
        if path.startswith("@"):
            return attribute("", path[1:])
        many = isinstance(f.dataType, T.ArrayType)
        item = f.dataType.elementType if many else f.dataType
        if isinstance(item, T.StructType):
            return found_records(path, schema_shape(item))
        return texts(path) if many else text(path)

    return {f.name: field(f) for f in schema.fields}


def cast_like(col: Column, dt: T.DataType) -> Column:
    """The fields that a schema's shape gives as values of its types; leaves that don't convert become NULL.

    Numbers ignore surrounding XML white space; strings are kept as they are, but a blank text
    beside attributes is NULL, and so is an array without elements.
    """
    if isinstance(dt, T.StructType):
        fields = []
        for f in dt.fields:
            value = col[f.name]
            if isinstance(f.dataType, T.StructType):
                value = F.try_element_at(value, F.lit(1))  # of repeated elements the first
            elif f.name == "_VALUE":
                value = F.when(~X.is_blank(value), value)
            fields.append(cast_like(value, f.dataType).alias(f.name))
        return F.when(col.isNotNull(), F.struct(*fields))
    if isinstance(dt, T.ArrayType):
        return F.when(F.size(col) > 0, F.transform(col, lambda e: cast_like(e, dt.elementType)))
    return col if isinstance(dt, T.StringType) else to_type(col, dt.simpleString())


def parse_records(
    df: DataFrame,
    document: str,
    schema: T.StructType,
    keys: list[str],
    root: str | None = None,
    name: str = "parsed",
    only_parsed: bool = False,
    prefixes: bool = False,
) -> DataFrame:
    """``keys`` and the typed record ``name`` of the XML in column ``document``.

    The record is NULL when the text isn't a well-formed document (or has a root other
    than ``root``); ``only_parsed`` drops those rows instead. Names match exactly, case
    included, and with ``prefixes`` (for inferred schemas) their prefixes too. The fields are read by one walk in its own projection and then cast.
    """
    staged = df.select(*keys, xml_fields(F.col(document), schema_shape(schema), root, prefixes).alias("_fields"))
    if only_parsed:
        staged = staged.where("_fields is not null")
    return staged.select(*keys, cast_like(F.col("_fields"), schema).alias(name))


def infer_schema(docs: DataFrame, text: str = "text") -> T.StructType:
    """One merged schema over every well-formed document of a column.

    The documents are summed up by an ordinary aggregation; one row per field reaches the driver.
    """
    return schema_of(forms(summarize(docs, text).collect()))


def schema_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """(path, type) for every leaf of a schema; arrays of structs are walked into with '[]'."""
    out: list[tuple[str, str]] = []
    for field in schema.fields:
        name = f"{prefix}/{field.name}" if prefix else field.name
        dt = field.dataType
        while isinstance(dt, T.ArrayType):
            name += "[]"
            dt = dt.elementType
        if isinstance(dt, T.StructType):
            out.extend(schema_paths(dt, name))
        else:
            out.append((name, dt.simpleString()))
    return out


def flat_columns(schema: T.StructType, separator: str = "||") -> list[Column]:
    """Every nested struct field of a table's ``schema`` as a column named ``a||b||c``.

    Arrays are leaves and are not exploded, so the row count is unchanged. A
    name produced twice raises instead of silently shadowing a column.
    """
    columns: list[Column] = []
    seen: set[str] = set()

    def walk(col: Column, dt: T.DataType, name: str):
        if isinstance(dt, T.StructType) and dt.fields:
            for f in dt.fields:
                walk(col.getField(f.name), f.dataType, f"{name}{separator}{f.name}")
            return
        if name in seen:
            raise ValueError(f"flattening gives the column name {name!r} twice")
        seen.add(name)
        columns.append(col.alias(name))

    for f in schema.fields:
        walk(F.col(f"`{f.name}`"), f.dataType, f.name)
    return columns


def flatten_structs(df: DataFrame, separator: str = "||") -> DataFrame:
    """Lift every nested struct field to a top-level column (``flat_columns``)."""
    return df.select(*flat_columns(df.schema, separator))


def struct_expand(df: DataFrame, column: str = "parsed") -> DataFrame:
    """One level of a struct column as top-level columns, without a prefix."""
    return df.select(f"`{column}`.*")


def drop_empty_structs(col: Column, dt: T.DataType) -> Column:
    """NULL in place of nested structs whose fields are all NULL (bottom-up)."""
    if not isinstance(dt, T.StructType):
        return col
    values = [drop_empty_structs(col[f.name], f.dataType) for f in dt.fields]
    if not values:
        return F.lit(None).cast(dt)
    rebuilt = F.struct(*[v.alias(f.name) for v, f in zip(values, dt.fields)])
    any_set = F.lit(False)
    for v in values:
        any_set = any_set | v.isNotNull()
    return F.when(col.isNotNull() & any_set, rebuilt)


def to_json_text(parsed: Column, dt: T.StructType) -> Column:
    """JSON object text of a record; NULL fields and all-NULL nested objects left out."""
    fields = [drop_empty_structs(parsed[f.name], f.dataType).alias(f.name) for f in dt.fields]
    return F.when(parsed.isNotNull(), F.to_json(F.struct(*fields)))


def to_pretty_xml(parsed: Column, root: str) -> Column:
    """An indented UTF-8 XML document with a declaration: '_' fields become attributes,
    ``_VALUE`` the text beside them, other fields child elements in schema order."""
    body = F.to_xml(parsed, {"rowTag": root, "attributePrefix": "_", "valueTag": "_VALUE"})
    return F.when(parsed.isNotNull(), F.concat(F.lit(DECLARATION + "\n"), body))
