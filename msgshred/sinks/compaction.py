"""Topic messages published in many small batches, kept by day for those who read them all.

Batches lie in a message store (``msgshred.sinks.store``), which streams read. Compacting
copies the rows of new batches into a table with one part per UTC day
(``msgshred.sinks.parts``), whose version also names the batches it has taken. Readers take
that table and the batches it doesn't name, so they see each message once, whatever is
compacted meanwhile. Batches stay where they are: a stream finds the ones it has read, and
those it hasn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgshred import storage
from msgshred.functions.text import utc_date
from msgshred.sinks import parts
from msgshred.sources.messages import TOPIC_COLUMNS, TOPIC_ENVELOPE


def _new_batches(spark: SparkSession, store: str, version: parts.Version) -> list[str]:
    return sorted({n for n in storage.list_names(spark, store) if n[0] not in "_."} - set(version.taken))


def _batches(spark: SparkSession, store: str, names: list[str]) -> DataFrame:
    rows = spark.read.schema(TOPIC_ENVELOPE).parquet(*[f"{store}/{n}" for n in names]) if names else spark.createDataFrame([], TOPIC_ENVELOPE)
    return rows.select(*TOPIC_COLUMNS, utc_date(rows["timestamp"]).alias("day"))


def read_messages(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Every published message once, with the UTC ``day`` it belongs to."""
    version = parts.current(spark, table)
    stored = parts.read(spark, table, TOPIC_ENVELOPE, version=version)
    return stored.select(*TOPIC_COLUMNS, utc_date(stored["timestamp"]).alias("day")).unionByName(_batches(spark, store, _new_batches(spark, store, version)))


def compact(spark: SparkSession, store: str, table: str) -> bool:
    """Take new batches into the table by day; False if there are none.

    Only days that get messages are rewritten, late ones too. A run that stops changes
    nothing, and of two at once one starts again.
    """
    while True:
        base = parts.current(spark, table)
        new = _new_batches(spark, store, base)
        if not new:
            return False
        rows = _batches(spark, store, new)
        rows = rows.withColumn(parts.PART, rows["day"].cast("string")).drop("day").fillna("none", [parts.PART])
        days = parts.part_names(rows)
        old = parts.read(spark, table, TOPIC_ENVELOPE, days, base)
        every = old.withColumn(parts.PART, utc_date(old["timestamp"]).cast("string")).fillna("none", [parts.PART]).unionByName(rows)
        if parts.put(every, table, base, days, taken=new):
            return True
