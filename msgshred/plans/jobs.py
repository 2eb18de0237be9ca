"""Jobs that stream, publish or merge, run once over a folder of message tables.

Each job takes the session and the tables' folder, gets a fresh run folder under
the session's checkpoint root (``msgshred.session.run_folder``) for its
checkpoints, message stores and ledgers, runs to completion and returns what
it produced, read back from storage. Library users who need restarts call the
functions in ``msgshred.streaming.jobs`` and ``msgshred.sinks`` with folders of
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgshred import storage
from msgshred.functions.masking import xml_masked
from msgshred.functions.text import utc_date
from msgshred.functions import xml as X
from msgshred.operators import queues, xml_paths
from msgshred.operators.drift import field_types_by_day
from msgshred.plans import batch as B
from msgshred.session import run_folder
from msgshred.sinks import hits, merges, parts, purge, record_table, store
from msgshred.sinks import queues as queue_sinks
from msgshred.sources.messages import ACK_LOG, QUEUE_ENVELOPE, TOPIC_ENVELOPE, read_table, read_table_stream
from msgshred.streaming import jobs as S
from msgshred.streaming import wide

ENVELOPE_KEYS = B.ENVELOPE_KEYS


def _parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


# --- streams --------------------------------------------------------------------


def topic_stream_scan(spark: SparkSession, folder: str, topic: str = B.DEFAULT_TOPIC) -> DataFrame:
    """One topic's messages read as a stream, as stored after the stream caught up."""
    run = run_folder(spark, "topic_stream_scan")
    S.topic_scan(spark, folder, topic, f"{run}/out", f"{run}/checkpoint")
    return _parquet(spark, f"{run}/out", TOPIC_ENVELOPE)


def console_sink(spark: SparkSession, folder: str, truncate: bool = True) -> DataFrame:
    """The decoded topic stream printed per micro-batch; returns the queryable preview."""
    run = run_folder(spark, "console_sink")
    S.console(spark, folder, f"{run}/preview", f"{run}/checkpoint", truncate=truncate)
    return store.read_store(spark, f"{run}/preview", "topic string, text string")


def sql_over_stream(
    spark: SparkSession,
    folder: str,
    statement: str = "SELECT topic, id, timestamp FROM messages WHERE topic LIKE 'alerts/%'",
) -> DataFrame:
    """A SQL statement over the decoded topic stream, registered under a unique view name."""
    run = run_folder(spark, "sql_over_stream")
    S.sql_over_stream(spark, folder, statement, f"{run}/out", f"{run}/checkpoint")
    return _parquet(spark, f"{run}/out", S.statement_rows(spark, folder, statement).schema)


def stream_xml_shred(
    spark: SparkSession, folder: str, topic: str = B.DEFAULT_TOPIC, sample: str = B.DEFAULT_SAMPLE
) -> DataFrame:
    """One topic streamed and shredded by the paths of a sample document fixed at start."""
    paths = xml_paths.document_paths(B.sample_document(spark, folder, sample))
    run = run_folder(spark, "stream_xml_shred")
    S.xml_shred(spark, folder, topic, paths, f"{run}/out", f"{run}/checkpoint")
    return _parquet(spark, f"{run}/out", "topic string, id int, timestamp timestamp, path string, matches array<string>")


PAYMENT = "ScreeningResult/InputData/FilterRequest/Payment"
#: Columns of the wide table that its report shows.
SHOWN_PATHS = {"purpose": f"{PAYMENT}/Purpose", "address": f"{PAYMENT}/Bnf/AdrLine", "scores": "ScreeningResult/Hit/Score", "alerts": "Alert/Text"}


def wide_path_table(spark: SparkSession, folder: str, shown: dict[str, str] | None = None, state: str | None = None) -> DataFrame:
    """The topic stream as a table with a column per element path: how many each message fills, and some of them.

    With ``state``, a folder kept between calls, a later call adds what is new since.
    """
    kept = state or run_folder(spark, "wide_path_table")
    wide.shred_to_columns(spark, folder, f"{kept}/table", f"{kept}/checkpoint")
    rows, columns = wide.read_wide(spark, f"{kept}/table")
    filled = F.size(F.filter(F.array(*[F.size(c) for c in columns.values()]).cast("array<int>"), lambda n: n > 0))
    none = F.array().cast("array<string>")
    fields = [(F.col(columns[path]) if path in columns else none).alias(name) for name, path in (shown or SHOWN_PATHS).items()]
    return rows.select(*ENVELOPE_KEYS, filled.alias("filled"), *fields)


REQUEST_FIELDS = "parsed||InputData||ns2:FilterRequest||Payment"
#: Columns of the record table that its report shows.
SHOWN_FIELDS = {"value_date": f"{REQUEST_FIELDS}||ValueDate", "purpose": f"{REQUEST_FIELDS}||Purpose"}


def wide_record_table(spark: SparkSession, folder: str, root: str = "ScreeningResult", shown: dict[str, str] | None = None) -> DataFrame:
    """Screening results stored a UTC day at a time in one flat typed table: how many fields each row fills, and some of them."""
    table = f"{run_folder(spark, 'wide_record_table')}/records"
    texts = B.topic_texts(spark, folder, F.col("topic").startswith("screening/"))
    for day, learned in sorted(record_table.learn_days(texts, table, root).items()):
        record_table.store_day(texts, table, day, root, learned)
    rows = record_table.read_records(spark, table)
    parsed = [c for c in rows.columns if c not in ENVELOPE_KEYS]
    filled = sum((F.col(f"`{c}`").isNotNull().cast("int") for c in parsed), F.lit(0))
    fields = [(F.col(f"`{c}`") if c in parsed else F.lit(None)).cast("string").alias(name) for name, c in (shown or SHOWN_FIELDS).items()]
    return rows.select(*ENVELOPE_KEYS, filled.alias("filled"), *fields)


def stream_single_xpath(
    spark: SparkSession,
    folder: str,
    topic: str = B.DEFAULT_TOPIC,
    path: str = "ScreeningResult/FilterData/Entity/Field",
) -> DataFrame:
    """One topic streamed, with the texts at one element path per message."""
    run = run_folder(spark, "stream_single_xpath")
    S.single_xpath(spark, folder, topic, path, f"{run}/out", f"{run}/checkpoint")
    return _parquet(spark, f"{run}/out", "topic string, id int, timestamp timestamp, matches array<string>")


def stream_infer_flatten(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Per micro-batch inference, parsing, JSON snapshot and flattening; the flat rows in long form."""
    run = run_folder(spark, "stream_infer_flatten")
    S.infer_flatten(spark, folder, topic, f"{run}/snapshot", f"{run}/flat", f"{run}/checkpoint")
    return store.read_store(
        spark,
        f"{run}/flat",
        "topic string, id int, timestamp timestamp, column string, value string, batch_id bigint",
    )


def json_snapshot_sink(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """The JSON snapshot left by the last non-empty micro-batch, one line per record."""
    run = run_folder(spark, "json_snapshot_sink")
    S.json_snapshot(spark, folder, topic, f"{run}/snapshot", f"{run}/checkpoint")
    return spark.read.text(S.snapshot_folder(spark, f"{run}/snapshot")).withColumnRenamed("value", "json")


def stream_xml_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous validation: valid and quarantined sinks, reported together."""
    run = run_folder(spark, "stream_xml_quarantine")
    S.xml_quarantine(spark, folder, f"{run}/valid", f"{run}/quarantine", f"{run}/checkpoint")
    schema = "id int, topic string, payload binary, timestamp timestamp, reason string, valid boolean"
    both = store.read_store(spark, f"{run}/valid", schema).unionByName(store.read_store(spark, f"{run}/quarantine", schema))
    return both.select(*ENVELOPE_KEYS, "valid", "reason")


def stream_path_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published running path set of the topic stream."""
    run = run_folder(spark, "stream_path_discovery")
    S.path_discovery(spark, folder, f"{run}/paths", f"{run}/checkpoint")
    published = store.read_store(spark, f"{run}/paths", "path string, documents bigint, version bigint")
    latest = published.agg(F.max("version").alias("version"))
    return published.join(latest, "version").select("path", "documents")


def stream_dedup_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct topic message once, as passed by the deduplicating stream."""
    run = run_folder(spark, "stream_dedup_redelivered")
    S.dedup_redelivered(spark, folder, f"{run}/out", f"{run}/checkpoint")
    return _parquet(spark, f"{run}/out", TOPIC_ENVELOPE)


def topic_stream_sink(
    spark: SparkSession,
    folder: str,
    topic: str = B.DEFAULT_TOPIC,
    target: str = "archive/screening/eu/instant",
) -> DataFrame:
    """One topic republished to another; the target topic's stored messages."""
    run = run_folder(spark, "topic_stream_sink")
    S.republish_topic(spark, folder, topic, target, f"{run}/topics", f"{run}/checkpoint")
    return store.read_store(spark, f"{run}/topics", TOPIC_ENVELOPE)


def queue_stream_sink(spark: SparkSession, folder: str, queue: str = "EXPORT.ROWS") -> DataFrame:
    """The acknowledgement log streamed to a queue as text messages; the queue's stored messages."""
    run = run_folder(spark, "queue_stream_sink")
    source = read_table_stream(spark, folder, "queue_acks", ACK_LOG).select("client_id", "messageId", "queue")
    S.rows_to_queue(spark, source, queue, f"{run}/queues", f"{run}/checkpoint", publisher="acks")
    return store.read_store(spark, f"{run}/queues", QUEUE_ENVELOPE)


def stream_hits_to_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Every Hit of every screening result published to the hits queue."""
    run = run_folder(spark, "stream_hits_to_queue")
    S.hits_to_queue(spark, folder, f"{run}/queues", f"{run}/checkpoint")
    return store.read_store(spark, f"{run}/queues", QUEUE_ENVELOPE)


def durable_subscription_scan(spark: SparkSession, folder: str, client_id: str = "review-desk-1", state: str | None = None) -> DataFrame:
    """A durable subscriber's unacknowledged messages, delivered once and then acknowledged.

    With ``state``, a folder kept between calls, a later call returns only what no earlier
    one has returned: also what a call that stopped before its end had delivered.
    """
    subscribers = read_table(spark, folder, "subscribers")
    queue = queues.client_queue(subscribers, client_id)
    kept = (state or run_folder(spark, "durable_subscription_scan")).rstrip("/")
    S.durable_subscription(spark, folder, client_id, queue, B.queue_acks(spark, folder), f"{kept}/delivered", f"{kept}/checkpoint")
    returned = set(storage.list_names(spark, f"{kept}/returned"))
    new = [n for n in storage.list_names(spark, f"{kept}/delivered") if n[0] != "_" and n not in returned]
    for name in new:
        storage.write_text(spark, f"{kept}/returned/{name}", "")
    if not new:
        return spark.createDataFrame([], QUEUE_ENVELOPE)
    return spark.read.schema(QUEUE_ENVELOPE).parquet(*[f"{kept}/delivered/{n}" for n in new])


# --- batch writes -------------------------------------------------------------------


def queue_consume_ack(
    spark: SparkSession, folder: str, client_id: str = "archiver-01", acknowledge: bool = False, state: str | None = None
) -> DataFrame:
    """A subscriber's pending messages, optionally consumed with acknowledgements kept in ``state``."""
    subscribers = read_table(spark, folder, "subscribers")
    queue = queues.client_queue(subscribers, client_id)
    run = run_folder(spark, "queue_consume_ack")
    kept = state or run
    return queue_sinks.consume(
        spark,
        B.queue_messages(spark, folder),
        B.queue_acks(spark, folder),
        client_id,
        queue,
        acknowledge,
        f"{kept}/acks",
        f"{run}/delivered",
    )


def queue_batch_sink(spark: SparkSession, folder: str, queue: str = "EXPORT.ROWS") -> DataFrame:
    """The acknowledgement log published to a queue, one text message per row."""
    run = run_folder(spark, "queue_batch_sink")
    rows = B.queue_acks(spark, folder).select("client_id", "messageId", "queue")
    published = queue_sinks.publish_rows(rows, queue, f"{run}/queues")
    return _parquet(spark, published, QUEUE_ENVELOPE)


def replay_dead_letters(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Intact dead letters replayed to the hits queue once each; once in all calls that share ``state``."""
    run = state or run_folder(spark, "replay_dead_letters")
    return queue_sinks.replay_dead_letters(
        spark,
        B.queue_messages(spark, folder),
        "DLQ.SCREENING",
        "SCREENING.HITS",
        f"{run}/queues",
        f"{run}/replayed",
        f"{run}/quarantine",
    )


def topic_xml_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and quarantined topic messages written as two tables in one pass, reported together.

    One write partitioned by the flag computes every row's reason once; the two
    partition folders are then moved to ``valid`` and ``quarantine``.
    """
    run = run_folder(spark, "topic_xml_quarantine")
    flagged = B.topic_xml_quarantine_flags(spark, folder)
    flagged.write.partitionBy("valid").mode("overwrite").parquet(f"{run}/split")
    schema = "id int, topic string, payload binary, timestamp timestamp, reason string"
    tables = {}
    for flag, name in (("true", "valid"), ("false", "quarantine")):
        part = f"{run}/split/valid={flag}"
        if storage.exists(spark, part):
            storage.rename(spark, part, f"{run}/{name}")
        tables[name] = store.read_store(spark, f"{run}/{name}", schema).withColumn("valid", F.lit(name == "valid"))
    both = tables["valid"].unionByName(tables["quarantine"])
    return both.select(*ENVELOPE_KEYS, "valid", "reason")


def topic_dedup_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated topic table, written and read back."""
    run = run_folder(spark, "topic_dedup_redelivered")
    B.topic_dedup_redelivered_table(spark, folder).write.mode("overwrite").parquet(f"{run}/dedup")
    return spark.read.parquet(f"{run}/dedup")


def xml_pretty_export(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed Hit records exported as indented XML documents, one text file line set per record."""
    run = run_folder(spark, "xml_pretty_export")
    B.xml_pretty_export_rows(spark, folder).write.mode("overwrite").parquet(f"{run}/documents")
    documents = spark.read.parquet(f"{run}/documents")
    documents.select("xml").write.mode("overwrite").option("lineSep", "\n").text(f"{run}/xml")
    return documents


def screening_hits_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table of hits that loading all screening traffic gives."""
    table = f"{run_folder(spark, 'screening_hits_table')}/hits"
    hits.load_hits(B.topics(spark, folder), table)
    return hits.read_hits(spark, table)


#: Elements and attributes of screening messages that hold personal values.
PERSONAL_ELEMENTS, PERSONAL_ATTRIBUTES = ["Nm", "AdrLine", "Id", "AccNb", "Field", "Explanation"], ["text", "user"]


def masked_topic_copy(spark: SparkSession, folder: str, key: str = "") -> DataFrame:
    """Screening messages with tokens in place of personal values, written as a message table; ``key`` makes the tokens."""
    copy = f"{run_folder(spark, 'masked_topic_copy')}/topic_messages.parquet"
    texts = B.topic_texts(spark, folder, F.col("topic").startswith("screening/"))
    payload = xml_masked(F.col("text"), PERSONAL_ELEMENTS, PERSONAL_ATTRIBUTES, key).cast("binary")
    texts.select("id", "topic", payload.alias("payload"), "timestamp").write.parquet(copy)
    return spark.read.schema(TOPIC_ENVELOPE).parquet(copy).select(*ENVELOPE_KEYS, F.col("payload").cast("string").alias("payload"))


def queue_purge_consumed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored queue messages that are left once those that every subscriber has acknowledged are purged."""
    table = f"{run_folder(spark, 'queue_purge_consumed')}/messages"
    purge.store_messages(B.queue_messages(spark, folder), table)
    purge.purge_consumed(spark, table, B.queue_acks(spark, folder), read_table(spark, folder, "subscribers"))
    return parts.read(spark, table, QUEUE_ENVELOPE)


def ack_ledger_merge(spark: SparkSession, folder: str, batches: int = 4, buckets: int = 8) -> DataFrame:
    """The acknowledgement log merged into the ledger in several batches (one re-merged).

    Take as many ``buckets`` as make each a few hundred megabytes.
    """
    run = run_folder(spark, "ack_ledger_merge")
    log = B.queue_acks(spark, folder)
    part = F.pmod(F.xxhash64("client_id", "messageId", "acked_at"), F.lit(batches))
    for b in [*range(batches), 0]:
        merges.merge_acks(spark, f"{run}/ledger", log.where(part == b), buckets)
    return merges.ledger_view(spark, f"{run}/ledger")


def path_catalog_merge(spark: SparkSession, folder: str, buckets: int = 1) -> DataFrame:
    """The path catalogue built by merging topic traffic one UTC day at a time, one day twice.

    The topic table is parsed once into per-(day, path) contributions, written
    to the run folder; each day's contribution is then merged on its own, in
    day order, and the first day is merged again to show a re-merge replaces
    rather than adds. A catalogue has few rows, so one of the ``buckets`` will do.
    """
    run = run_folder(spark, "path_catalog_merge")
    docs = B.topic_texts(spark, folder).withColumn("day", utc_date(F.col("timestamp")))
    day_contributions(docs).write.mode("overwrite").parquet(f"{run}/contributions")
    contributions = spark.read.schema(merges.CONTRIBUTION).parquet(f"{run}/contributions")
    days = sorted(r["day"] for r in contributions.select("day").distinct().collect())
    for day in [*days, *days[:1]]:
        merges.merge_path_day(spark, f"{run}/catalogue", contributions.where(F.col("day") == F.lit(day)), [day], buckets)
    return merges.catalogue_view(spark, f"{run}/catalogue")


def day_contributions(docs: DataFrame) -> DataFrame:
    """Per (day, path): first and last time seen and the documents containing it."""
    pairs = docs.select("day", "timestamp", F.explode(X.xml_text_paths(F.col("text"))).alias("path"))
    return pairs.groupBy("day", "path").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("documents"),
    )


def merge_day(spark: SparkSession, catalogue: str, day_docs: DataFrame, days: list) -> None:
    """Merge the path contribution of some days' messages (with a ``day`` column) into the catalogue."""
    merges.merge_path_day(spark, catalogue, day_contributions(day_docs), days)


def schema_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: the leaf paths and inferred types of that day's screening payloads."""
    docs = B.topic_texts(spark, folder, F.col("topic").startswith("screening/"))
    return field_types_by_day(docs.withColumn("day", utc_date(F.col("timestamp"))))
