"""Message tables: topic and queue envelopes, read as tables or as streams.

A message table is Parquet: either one file of a folder of tables (read with a
file-name filter) or a message store folder that publishers append batches to
(see ``msgshred.sinks.store``). Schemas are fixed and given explicitly, never
inferred, so a stream can start on an empty folder and every reader agrees on
column types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgshred.functions.xml import decode_utf8

TOPIC_ENVELOPE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

QUEUE_ENVELOPE = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("content", "correlationId", "jmsType", "messageId", "queue")
    ]
)

QUEUE_COLUMNS = [f.name for f in QUEUE_ENVELOPE.fields]
TOPIC_COLUMNS = [f.name for f in TOPIC_ENVELOPE.fields]

ACK_LOG = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("messageId", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("acked_at", T.TimestampType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of the table ``name`` stored as ``<folder>/<name>.parquet``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the table ``name`` of ``folder``: ``<name>.parquet`` and what is added later as
    ``<name>-<anything>.parquet``, each file read once, in arrival order. Each may be one
    file or a folder of part files.

    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")


def queue_destination(queue: str) -> str:
    """Destination text of a queue name, as stored in the ``queue`` column."""
    if not queue:
        raise ValueError("a queue name is required")
    return f"queue://{queue}"


def on_queue(queue: str) -> Column:
    """Predicate for rows stored for ``queue``; exact and case-sensitive, pushed to the scan."""
    return F.col("queue") == F.lit(queue_destination(queue))


def decoded(messages: DataFrame, name: str = "text") -> DataFrame:
    """Add the payload decoded as UTF-8 (ill-formed bytes become U+FFFD)."""
    return messages.withColumn(name, decode_utf8(F.col("payload")))


PARSE_PARTITIONS = "spark.msgshred.parsePartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` out to as many tasks as the session setting ``spark.msgshred.parsePartitions`` names.

    Parsing documents is CPU work per row, and a table stored as a few large row
    groups parses on a few cores. Dealing rows out costs a shuffle of their text,
    so it happens only where the setting asks for it, whatever the table's size.
    """
    wanted = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted and not df.isStreaming else df
