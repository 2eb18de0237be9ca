"""Numbers written as text in documents, converted with built-in expressions.

Surrounding XML white space is ignored. Only plain decimal notation counts as
a number: an optional sign, digits with an optional fraction (or a fraction
alone) and an optional exponent. Anything else, including the suffixes and
hexadecimal forms a general-purpose cast would accept, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

XML_SPACE = " \t\r\n"
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(XML_SPACE))


def to_double(text: Column) -> Column:
    """A decimal number as a double; NULL for text that isn't one."""
    value = _trimmed(text)
    return F.when(value.rlike(DECIMAL), value.try_cast("double"))


def to_long(text: Column) -> Column:
    """An integer as a bigint (leading zeros allowed); NULL for text that isn't one or overflows."""
    value = _trimmed(text)
    return F.when(value.rlike(INTEGER), value.try_cast("bigint"))


def to_type(text: Column, type_name: str) -> Column:
    """Text converted to a simple Spark type: integers and decimals as above, booleans as
    true/false, anything else by ``try_cast`` of the trimmed text."""
    if type_name in ("bigint", "int", "smallint", "tinyint"):
        return to_long(text).try_cast(type_name)
    if type_name in ("double", "float") or type_name.startswith("decimal"):
        return to_double(text).try_cast(type_name)
    value = _trimmed(text)
    if type_name == "boolean":
        return F.when(value.isin("true", "false"), value == F.lit("true"))
    return value.try_cast(type_name)
