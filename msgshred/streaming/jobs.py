"""Structured Streaming jobs over message tables.

Every job reads its table as a file stream with the fixed envelope schema and
keeps a checkpoint, so a stopped job resumes after the last committed
micro-batch. Outputs are written one of two ways:

* Spark's file sink, which is exactly-once through its own commit log, for
  plain appends;
* ``foreachBatch`` into a message store (``msgshred.sinks.store``), whose
  folder per (publisher, batch id) is the replay guard: a batch id that was
  already published, before or after a restart, publishes nothing.

Each job returns the running ``StreamingQuery``; ``drain`` runs a job until it
has consumed everything available and stops.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from msgshred import storage
from msgshred.functions import xml as X
from msgshred.functions.text import row_text
from msgshred.operators import quality, records, xml_paths
from msgshred.operators.screening import UNIQUE_ID
from msgshred.sinks import store
from msgshred.sources.messages import (
    QUEUE_COLUMNS,
    QUEUE_ENVELOPE,
    TOPIC_ENVELOPE,
    decoded,
    on_queue,
    queue_destination,
    read_table_stream,
    spread,
)

ENVELOPE_KEYS = ["topic", "id", "timestamp"]


def drain(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Run a stream until it has processed all data available now, then stop."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stateful stream with ``partitions`` state partitions (default: the cluster's cores).

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint; later restarts reuse that number. The setting is changed only
    while the query starts.
    """
    wanted = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def topic_stream(spark: SparkSession, folder: str, topic: str | None = None, max_files: int | None = None) -> DataFrame:
    """The topic table as a stream; ``topic`` keeps one topic (exact, case-sensitive)."""
    stream = read_table_stream(spark, folder, "topic_messages", TOPIC_ENVELOPE, max_files)
    if topic is not None:
        stream = stream.where(F.col("topic") == F.lit(topic))
    return stream


def append_to_files(df: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet folder through Spark's exactly-once file sink."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return drain(writer, output)


# --- scans and projections ----------------------------------------------------


def topic_scan(spark: SparkSession, folder: str, topic: str, output: str, checkpoint: str) -> StreamingQuery:
    """One topic's messages, unchanged, appended to ``output``."""
    return append_to_files(topic_stream(spark, folder, topic), output, checkpoint)


def print_rows(rows: Iterator[Row], width: int | None = None) -> None:
    """Print rows as ``a|b`` lines, each value cut to ``width`` characters if given."""
    for row in rows:
        print("|".join("NULL" if v is None else str(v)[:width] for v in row))


def console(
    spark: SparkSession,
    folder: str,
    preview: str,
    checkpoint: str,
    truncate: bool = True,
) -> StreamingQuery:
    """Print every decoded row of each micro-batch (values cut to 20 characters when
    ``truncate``) from the tasks, and append the rows to a Parquet preview that can be queried."""
    stream = decoded(topic_stream(spark, folder)).select("topic", "text")
    publisher = "console"

    def show_and_keep(batch: DataFrame, batch_id: int) -> None:
        batch.foreachPartition(partial(print_rows, width=20 if truncate else None))
        store.publish(batch, preview, publisher, batch_id)

    writer = stream.writeStream.foreachBatch(show_and_keep).option("checkpointLocation", checkpoint)
    return drain(writer)


def statement_rows(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """The stream of a ``statement``'s rows over the decoded topic stream, which it reads as ``messages``.

    Each call registers that view in a session of its own, so two queries running at
    once never share it.
    """
    own = spark.newSession()
    stream = decoded(topic_stream(own, folder)).select(*ENVELOPE_KEYS, F.col("text").alias("payload"))
    stream.createOrReplaceTempView("messages")
    return own.sql(statement)


def sql_over_stream(
    spark: SparkSession,
    folder: str,
    statement: str,
    output: str,
    checkpoint: str,
) -> StreamingQuery:
    """Run ``statement`` over the decoded topic stream (``statement_rows``), appending its rows to ``output``."""
    return append_to_files(statement_rows(spark, folder, statement), output, checkpoint)


# --- XML shredding ------------------------------------------------------------


def xml_shred(
    spark: SparkSession, folder: str, topic: str, paths: list[str], output: str, checkpoint: str
) -> StreamingQuery:
    """One topic's payloads shredded by a path list fixed when the stream starts."""
    stream = decoded(topic_stream(spark, folder, topic))
    shredded = xml_paths.shred_by_paths(stream, paths, ENVELOPE_KEYS)
    return append_to_files(shredded, output, checkpoint)


def single_xpath(spark: SparkSession, folder: str, topic: str, path: str, output: str, checkpoint: str) -> StreamingQuery:
    """The texts at one element path of each of one topic's payloads."""
    stream = decoded(topic_stream(spark, folder, topic))
    return append_to_files(xml_paths.extract_path(stream, path, ENVELOPE_KEYS), output, checkpoint)


def infer_flatten(
    spark: SparkSession,
    folder: str,
    topic: str | None,
    snapshot: str,
    flat_store: str,
    checkpoint: str,
    max_files: int | None = 64,
) -> StreamingQuery:
    """Per micro-batch: infer a schema, parse, overwrite the JSON snapshot and flatten.

    Each batch may have its own schema. The snapshot (``snapshot_folder``) has
    only the last non-empty batch (rows ``{"parsed": ...}``, NULL fields left out). The
    flattened table of each batch is stored in long form (batch, message keys,
    column, value) so batches with different schemas share one table. ``max_files``
    bounds each micro-batch, the first one over a backlog too.
    """
    stream = decoded(topic_stream(spark, folder, topic, max_files))
    written: list[str] = []

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        docs = spread(batch).where(X.xml_root_name(F.col("text")).isNotNull()).persist()
        try:
            if docs.isEmpty():
                return
            schema = records.infer_schema(docs)
            # Parsed once and kept: the snapshot and the flattened rows both read it.
            parsed = records.parse_records(docs, "text", schema, ENVELOPE_KEYS, prefixes=True).persist()
            put_snapshot(parsed.select("parsed"), snapshot, batch_id, written)
            flat = records.flatten_structs(parsed)
            value_columns = [c for c in flat.columns if c not in ENVELOPE_KEYS]
            as_text = flat.select(
                *ENVELOPE_KEYS,
                *[
                    (F.to_json(F.col(f"`{c}`")) if flat.schema[c].dataType.typeName() == "array" else F.col(f"`{c}`").cast("string")).alias(c)
                    for c in value_columns
                ],
            )
            long = as_text.unpivot(ENVELOPE_KEYS, value_columns, "column", "value").where(F.col("value").isNotNull())
            store.publish(long.withColumn("batch_id", F.lit(batch_id).cast("bigint")), flat_store, "flat", batch_id)
            parsed.unpersist()
        finally:
            docs.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return drain(writer)


def snapshot_folder(spark: SparkSession, snapshot: str) -> str:
    """Where the latest snapshot under ``snapshot`` lies; the folder itself before the first one."""
    names = [n for n in storage.list_names(spark, snapshot) if n.startswith("snapshot-")]
    return "/".join([snapshot.rstrip("/"), *names[-1:]])


def put_snapshot(parsed: DataFrame, snapshot: str, batch_id: int, earlier: list[str]) -> None:
    """Write a micro-batch's records as the latest snapshot, in one step; a replayed batch changes nothing.

    ``earlier`` names the snapshots that this run has written; they are deleted then, the
    last one kept for those who still read it.
    """
    spark, final = parsed.sparkSession, f"{snapshot.rstrip('/')}/snapshot-{batch_id:012d}"
    staged = f"{snapshot.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    parsed.write.json(staged)
    if storage.rename(spark, staged, final):
        earlier.append(final)
    while len(earlier) > 2:
        storage.remove(spark, earlier.pop(0))


def json_snapshot(
    spark: SparkSession, folder: str, topic: str | None, snapshot: str, checkpoint: str, max_files: int | None = 64
) -> StreamingQuery:
    """Replace the snapshot under ``snapshot`` with each non-empty micro-batch's parsed
    records as JSON lines; an empty batch leaves the last snapshot in place.
    ``max_files`` bounds each micro-batch."""
    stream = decoded(topic_stream(spark, folder, topic, max_files))
    written: list[str] = []

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        docs = spread(batch).where(X.xml_root_name(F.col("text")).isNotNull()).persist()
        try:
            if docs.isEmpty():
                return
            parsed = records.parse_records(docs, "text", records.infer_schema(docs), [], prefixes=True)
            put_snapshot(parsed, snapshot, batch_id, written)
        finally:
            docs.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return drain(writer)


# --- validation, paths and dedup ---------------------------------------------------


def xml_quarantine(
    spark: SparkSession, folder: str, valid_store: str, quarantine_store: str, checkpoint: str
) -> StreamingQuery:
    """Valid XML messages to one store, quarantined messages with their reason to another."""
    stream = topic_stream(spark, folder)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = quality.with_reason(spread(batch)).persist()
        try:
            store.publish(flagged.where(F.col("valid")), valid_store, "valid", batch_id)
            store.publish(flagged.where(~F.col("valid")), quarantine_store, "quarantine", batch_id)
        finally:
            flagged.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return drain(writer)


def path_discovery(
    spark: SparkSession, folder: str, published: str, checkpoint: str, partitions: int | None = None
) -> StreamingQuery:
    """Running documents-per-path counts in checkpointed aggregation state.

    After each micro-batch the whole updated path set (one row per path) is
    published as a new version; readers take the newest.
    """
    stream = decoded(topic_stream(spark, folder))
    counts = xml_paths.leaf_paths(stream)

    def publish_set(batch: DataFrame, batch_id: int) -> None:
        store.publish(batch.withColumn("version", F.lit(batch_id).cast("bigint")), published, "paths", batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish_set)
        .option("checkpointLocation", checkpoint)
    )
    with state_partitions(spark, partitions):
        return drain(writer)


def message_key() -> list:
    """Identity of a topic message: topic, id and a digest of the payload bytes.

    The SHA-256 digest (with the length and a NULL marker) stands in for the
    payload so deduplication state holds 40 bytes per message, not the body.
    """
    payload = F.col("payload")
    return [
        F.col("topic"),
        F.col("id"),
        F.coalesce(F.sha2(payload, 256), F.lit("null")).alias("_digest"),
        F.coalesce(F.octet_length(payload), F.lit(-1)).alias("_size"),
    ]


def dedup_redelivered(
    spark: SparkSession, folder: str, output: str, checkpoint: str, partitions: int | None = None
) -> StreamingQuery:
    """Pass each distinct (topic, id, payload) once, however late or far apart its copies arrive.

    The key set is kept in the checkpointed state store (RocksDB when the
    session uses it), without a watermark: any copy, however old, is dropped.
    """
    stream = topic_stream(spark, folder)
    keyed = stream.select("*", *message_key())
    deduped = keyed.dropDuplicates(["topic", "id", "_digest", "_size"]).select(*[f.name for f in TOPIC_ENVELOPE.fields])
    with state_partitions(spark, partitions):
        return append_to_files(deduped, output, checkpoint)


# --- publishing ---------------------------------------------------------------------


def republish_topic(
    spark: SparkSession, folder: str, source_topic: str, target_topic: str, topic_store: str, checkpoint: str
) -> StreamingQuery:
    """Republish one topic's messages to another topic, payload bytes unchanged."""
    stream = topic_stream(spark, folder, source_topic)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            # Packet ids are assigned by the publisher: 1..65535, wrapping.
            (F.pmod(F.monotonically_increasing_id(), F.lit(65535)) + 1).cast("int").alias("id"),
            F.lit(target_topic).alias("topic"),
            "payload",
            F.current_timestamp().alias("timestamp"),
        )
        store.publish(out, topic_store, "republish", batch_id)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return drain(writer)


def rows_to_queue(
    spark: SparkSession,
    source: DataFrame,
    queue: str | None,
    queue_store: str,
    checkpoint: str,
    publisher: str = "rows",
) -> StreamingQuery:
    """Publish each row of a stream as one text message ``[v1,v2,...]`` to ``queue``."""
    destination = queue_destination(queue or "")
    columns = [F.col(f"`{c}`") for c in source.columns]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            row_text(*columns).alias("content"),
            F.lit(None).cast("string").alias("correlationId"),
            F.lit(None).cast("string").alias("jmsType"),
            store.message_ids(publisher, batch_id).alias("messageId"),
            F.lit(destination).alias("queue"),
        )
        store.publish(out, queue_store, publisher, batch_id)

    writer = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return drain(writer)


def hits_to_queue(spark: SparkSession, folder: str, queue_store: str, checkpoint: str) -> StreamingQuery:
    """Publish each Hit of each screening result as one message on the hits queue."""
    stream = decoded(topic_stream(spark, folder).where(F.col("topic").startswith("screening/")))
    publisher = "hits"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = spread(batch).select(X.xml_child_fragments_with_key(F.col("text"), "Hit", UNIQUE_ID).alias("_doc"))
        hits = parsed.select(
            F.explode("_doc.fragments").alias("content"),
            F.col("_doc.key").alias("correlationId"),
        )
        out = hits.select(
            "content",
            "correlationId",
            F.lit("Hit").alias("jmsType"),
            store.message_ids(publisher, batch_id).alias("messageId"),
            F.lit(queue_destination("SCREENING.HITS")).alias("queue"),
        )
        store.publish(out, queue_store, publisher, batch_id)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return drain(writer)


# --- durable subscription -----------------------------------------------------------


#: Delivered messages, each with its acknowledgement.
DELIVERED = "content string, correlationId string, jmsType string, messageId string, queue string, client_id string, acked_at timestamp"


def own_acks(spark: SparkSession, delivered: str) -> DataFrame:
    """The acknowledgements that durable subscriptions left with what they delivered, as rows of an acknowledgement log."""
    rows = store.read_store(spark, delivered, DELIVERED)
    return rows.select("client_id", "messageId", F.replace("queue", F.lit("queue://"), F.lit("")).alias("queue"), "acked_at")


def durable_subscription(
    spark: SparkSession,
    folder: str,
    client_id: str,
    queue: str,
    acks: DataFrame,
    delivered: str,
    checkpoint: str,
    max_files: int | None = 64,
    schema=None,
) -> StreamingQuery:
    """Deliver ``client_id``'s unacknowledged messages on ``queue`` once each, and acknowledge them.

    ``acks`` is the acknowledgement log as it stands. A micro-batch is published to the
    store ``delivered`` in one step, and its rows are messages and acknowledgements in
    one (``own_acks``). So a stop at any point leaves a message either delivered and
    acknowledged or neither. Redelivered copies, and messages seen again after a
    restart, even with a new checkpoint, are filtered out. ``max_files`` bounds each
    micro-batch.
    """
    if schema is not None:
        raise ValueError("the queue envelope schema is fixed; a user schema is not accepted")
    if not client_id or not queue:
        raise ValueError("a client id and a queue are required")
    stream = read_table_stream(spark, folder, "queue_messages", QUEUE_ENVELOPE, max_files).where(on_queue(queue))
    publisher = f"sub-{client_id}-{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:12]}"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        known = acks.unionByName(own_acks(spark, delivered)).where(F.col("client_id") == F.lit(client_id)).select("messageId")
        fresh = batch.dropDuplicates(["messageId"]).join(known, "messageId", "left_anti")
        rows = fresh.select(*QUEUE_COLUMNS, F.lit(client_id).alias("client_id"), F.current_timestamp().alias("acked_at"))
        store.publish(rows, delivered, publisher, batch_id)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return drain(writer)
