"""One flat typed table of XML records, kept day by day while the records change.

A stored table (``msgshred.sinks.parts``) holds two parts for each day: its rows, with a
typed column per field, and the summary of its schema (``msgshred.operators.record_types``).
The summaries of all days give the schema of the table. A new field only adds a column,
which older rows don't have. Where a field changes its type, becomes an array or a record,
the days that have it are written again in the same step, from the messages' own text,
which the table keeps for that: a number that becomes text is then spelled as it was
written. So the table never depends on the order in which days were stored.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgshred.functions.text import utc_date
from msgshred.functions.xml import xml_root_name
from msgshred.functions.xml_fields import xml_fields
from msgshred.operators.record_types import SUMMARY, all_kinds, forms, found_places, merge_summaries, schema_of, summarize
from msgshred.operators.records import cast_like, flat_columns, schema_shape
from msgshred.sinks import parts

KEYS = "topic string, id int, timestamp timestamp"
MESSAGE = f"{KEYS}, text string"  # a stored row without the columns of its fields
_COLUMNS = ["topic", "id", "timestamp", "text"]


def _days(version: parts.Version) -> list[str]:
    return [p.removeprefix("types-") for p in version.parts if p.startswith("types-")]


def _types(spark: SparkSession, table: str, version: parts.Version, days: Iterable[str]) -> DataFrame:
    return parts.read(spark, table, f"day string, {SUMMARY}", [f"types-{d}" for d in days], version)


def _merged(types: DataFrame) -> list[tuple]:
    """The summary of some days, one row per field."""
    return [tuple(r) for r in merge_summaries(types).collect()]


def _schema(spark: SparkSession, table: str, version: parts.Version) -> T.StructType:
    """The schema that the summaries of all days make."""
    return schema_of(forms(_merged(_types(spark, table, version, _days(version)))))


@lru_cache(maxsize=2)
def _columns(schema: str) -> tuple[Column, Column, list[Column]]:
    """For a schema in JSON: the fields found in a text, the record that they make, and its columns.

    They are hundreds of expressions, which the days of a table share.
    """
    record = T.StructType.fromJson(json.loads(schema))
    keys = T.StructType.fromDDL(MESSAGE)
    found = xml_fields(F.col("text"), schema_shape(record), prefixes=True).alias("_fields")
    return found, cast_like(F.col("_fields"), record).alias("parsed"), flat_columns(keys.add("parsed", record))


def _flat(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Messages with a column for each field, those of records named ``parsed||a||b``; arrays stay whole."""
    found, parsed, flat = _columns(schema.json())
    return messages.select(*_COLUMNS, found).select(*_COLUMNS, parsed).select(*flat)


def learn_days(messages: DataFrame, table: str, root: str) -> dict[str, bool]:
    """Take the fields of all UTC days of ``messages`` that are new to the table into its schema, in one pass.

    Returns the days that have records, and whether each was learned. Store those with
    ``learned``: their columns have types that hold the values of all of them, so no day
    is written again for the sake of a later one. Until then the table has their columns alone.
    """
    dated = messages.select(utc_date(F.col("timestamp")).cast("string").alias("day"), "text").where("day is not null")
    places = found_places(dated.where(xml_root_name(F.col("text")) == root), "text", "day")
    types = places.groupBy("day", "place").agg(all_kinds(), F.max("repeated").alias("repeated")).persist()
    learned: dict[str, bool] = {}

    def new_parts(base: parts.Version) -> tuple[DataFrame, list[str]]:
        known = _days(base)
        learned.update({r["day"]: r["day"] not in known for r in types.select("day").distinct().collect()})
        new = [day for day, is_new in learned.items() if is_new]
        return types.where(F.col("day").isin(new)).withColumn(parts.PART, F.concat(F.lit("types-"), "day")), [f"types-{d}" for d in new]

    try:
        parts.change(messages.sparkSession, table, new_parts)
        return learned
    finally:
        types.unpersist()


def store_day(messages: DataFrame, table: str, day: str, root: str, learned: bool = False) -> bool:
    """Store the records of a UTC day (``2026-03-02``), in place of what the table has of it.

    ``messages`` have ``topic, id, timestamp`` and ``text``. Those of other days are left
    out, and texts that aren't well-formed or have another root than ``root``. Repeated
    rows are kept. ``learned``: ``learn_days`` took the day's fields from these messages.
    """
    spark = messages.sparkSession
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    in_day = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1)))
    found = messages.where(in_day).select(*_COLUMNS).where(xml_root_name(F.col("text")) == root)
    if learned:
        return parts.change(spark, table, lambda base: (_flat(found, _schema(spark, table, base)).withColumn(parts.PART, F.lit(f"rows-{day}")), [f"rows-{day}"]))
    found.persist()
    own = [tuple(r) for r in summarize(found).collect()]  # one row per field

    def new_parts(base: parts.Version) -> tuple[DataFrame, list[str]]:
        others = _types(spark, table, base, [d for d in _days(base) if d != day])
        rest = _merged(others)
        replaced = _merged(_types(spark, table, base, [day])) if day in _days(base) else []
        before, after = forms([*rest, *replaced]), forms([*rest, *own])
        changed = [place for place, _kinds, _repeated in rest if before[place] != after[place]]
        stale = [r[0] for r in others.where(F.col("place").isin(changed)).select("day").distinct().collect()] if changed else []
        again = parts.read(spark, table, MESSAGE, [f"rows-{d}" for d in stale], base)
        part = F.concat(F.lit("rows-"), utc_date(F.col("timestamp")).cast("string"))
        rows = _flat(found.unionByName(again), schema_of(after)).withColumn(parts.PART, part)
        types = spark.createDataFrame([(day, *row) for row in own], f"day string, {SUMMARY}").withColumn(parts.PART, F.lit(f"types-{day}"))
        return rows.unionByName(types, allowMissingColumns=True), [f"rows-{d}" for d in [day, *stale]] + [f"types-{day}"]

    try:
        return parts.change(spark, table, new_parts)
    finally:
        found.unpersist()


def read_records(spark: SparkSession, table: str) -> DataFrame:
    """Every stored row: ``topic, id, timestamp`` and a typed column for each field that any day has."""
    version = parts.current(spark, table)
    columns = _flat(spark.createDataFrame([], MESSAGE), _schema(spark, table, version)).schema
    stored = T.StructType([f for f in columns.fields if f.name != "text"])
    return parts.read(spark, table, stored, [p for p in version.parts if p.startswith("rows-")], version)
