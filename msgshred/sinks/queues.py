"""Publishing rows to queues, consuming with acknowledgement and replaying dead letters.

All three append to message stores (``msgshred.sinks.store``): each call is
one published batch with stored message ids, so readers see it whole, and a
batch that was already published is not published again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgshred import storage
from msgshred.functions import xml as X
from msgshred.functions.text import row_text
from msgshred.operators.queues import pending_messages
from msgshred.sinks import store
from msgshred.sources.messages import ACK_LOG, QUEUE_COLUMNS, QUEUE_ENVELOPE, on_queue, queue_destination


def publish_rows(df: DataFrame, queue: str | None, queue_store: str, mode: str = "append", publisher: str | None = None) -> str:
    """Publish each row of ``df`` as one text message ``[v1,v2,...]`` on ``queue``.

    Save mode ``overwrite`` is refused (a queue only grows); every other mode
    appends. Returns the folder of the published batch.
    """
    if not queue:
        raise ValueError("a queue name is required")
    if mode == "overwrite":
        raise ValueError("a queue cannot be overwritten; publish appends only")
    publisher = publisher or f"rows-{uuid.uuid4().hex[:12]}"
    out = df.select(
        row_text(*[F.col(f"`{c}`") for c in df.columns]).alias("content"),
        F.lit(None).cast("string").alias("correlationId"),
        F.lit(None).cast("string").alias("jmsType"),
        store.message_ids(publisher, 0).alias("messageId"),
        F.lit(queue_destination(queue)).alias("queue"),
    )
    store.publish(out, queue_store, publisher, 0)
    return store.batch_folder(queue_store, publisher, 0)


def consume(
    spark: SparkSession,
    messages: DataFrame,
    acks: DataFrame,
    client_id: str | None,
    queue: str | None,
    acknowledge: bool,
    ack_store: str,
    output_store: str,
) -> DataFrame:
    """A subscriber's pending messages on ``queue``; with ``acknowledge`` they are consumed.

    ``acks`` is the recorded log; this library's own acknowledgements live in
    ``ack_store`` and count too. Without ``acknowledge`` nothing is written and
    a second read returns the same rows. With it, the result is written first
    and one acknowledgement per written message is appended after.
    """
    if not client_id or not queue:
        raise ValueError("a client id and a queue are required")
    known = acks.unionByName(store.read_store(spark, ack_store, ACK_LOG))
    pending = pending_messages(messages, known, client_id, queue)
    if not acknowledge:
        return pending
    batch = f"consume-{uuid.uuid4().hex[:12]}"
    store.publish(pending, output_store, batch, 0)
    written = spark.read.schema(QUEUE_ENVELOPE).parquet(store.batch_folder(output_store, batch, 0))
    store.publish(
        written.select(
            F.lit(client_id).alias("client_id"),
            "messageId",
            F.lit(queue).alias("queue"),
            F.current_timestamp().alias("acked_at"),
        ),
        ack_store,
        batch,
        0,
    )
    return written


def intact_hit(content) -> F.Column:
    """True when the body, trimmed of XML white space, is a well-formed document with root Hit."""
    trimmed = F.trim(content, F.lit(" \t\r\n"))
    return F.coalesce(X.xml_root_name(trimmed) == F.lit("Hit"), F.lit(False))


def replay_dead_letters(
    spark: SparkSession,
    messages: DataFrame,
    dead_letter_queue: str,
    target_queue: str,
    queue_store: str,
    replayed_store: str,
    quarantine_store: str,
) -> DataFrame:
    """Replay intact dead letters to ``target_queue`` once each; quarantine broken ones.

    Each run first writes its replay log (new message, source id) under the
    queue store's hidden ``_replay_log``; the log is the record of what was
    replayed, so a rerun skips those letters, and a run that stopped between
    logging and publishing is finished by the next one. Replayed ids are also
    listed in ``replayed_store`` and broken letters in ``quarantine_store``,
    which a rerun skips too. Returns the messages published by this run.
    """
    log_root = f"{queue_store.rstrip('/')}/_replay_log"
    _finish_logged_replays(spark, log_root, queue_store, replayed_store)
    logged = store.read_store(spark, log_root, _REPLAY_LOG).select(F.col("_source_id").alias("messageId"))
    quarantined = store.read_store(spark, quarantine_store, _REPLAYED).select("messageId")
    letters = (
        messages.where(on_queue(dead_letter_queue))
        .dropDuplicates(["messageId"])
        .join(logged.unionByName(quarantined), "messageId", "left_anti")
        .withColumn("_intact", intact_hit(F.col("content")))
    )
    run = f"replay-{uuid.uuid4().hex[:12]}"
    flagged_folder = f"{queue_store.rstrip('/')}/_flagged/{run}"
    letters.write.mode("overwrite").parquet(flagged_folder)
    flagged = spark.read.parquet(flagged_folder)
    out = flagged.where(F.col("_intact")).select(
        "content",
        "correlationId",
        "jmsType",
        store.message_ids(run, 0).alias("messageId"),
        F.lit(queue_destination(target_queue)).alias("queue"),
        F.col("messageId").alias("_source_id"),
    )
    store.publish(out, log_root, run, 0)
    _finish_logged_replays(spark, log_root, queue_store, replayed_store)
    store.publish(
        flagged.where(~F.col("_intact")).select("messageId", "content", "queue"), quarantine_store, run, 0
    )
    return spark.read.schema(QUEUE_ENVELOPE).parquet(store.batch_folder(queue_store, run, 0))


def _finish_logged_replays(spark: SparkSession, log_root: str, queue_store: str, replayed_store: str) -> None:
    """Publish every logged replay batch that is not yet on the queue (same folder name)."""
    for name in storage.list_names(spark, log_root):
        if name.startswith(("_", ".")):
            continue
        publisher, _, label = name.rpartition("-")
        logged = spark.read.schema(_REPLAY_LOG).parquet(f"{log_root}/{name}")
        store.publish(logged.select(*QUEUE_COLUMNS), queue_store, publisher, label)
        store.publish(logged.select(F.col("_source_id").alias("messageId")), replayed_store, publisher, label)


_REPLAY_LOG = "content string, correlationId string, jmsType string, messageId string, queue string, _source_id string"
_REPLAYED = "messageId string"
