"""Batch jobs over a folder of message tables.

Each job takes the session and the folder holding the tables
(``topic_messages``, ``queue_messages``, ``queue_acks``, ``sample_documents``,
``subscribers``) plus its own parameters, and returns a DataFrame. Jobs that
parse payloads spread small inputs over the cluster's cores first (see
``msgshred.sources.messages.spread``); large inputs are already split finer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgshred.functions import text as TX
from msgshred.functions import xml as X
from msgshred.functions.topics import topic_filter
from msgshred.operators import cases, quality, queues, records, results, screening, xml_paths
from msgshred.operators.json_paths import json_leaf_paths as _json_leaf_paths
from msgshred.operators.json_paths import PAYMENT_METHOD_SCHEMA, extract_paths, parse_json_record
from msgshred.operators.reshape import first_n_columns as _first_n_columns
from msgshred.session import checkpoint_root
from msgshred.sources.messages import (
    ACK_LOG,
    QUEUE_ENVELOPE,
    TOPIC_ENVELOPE,
    decoded,
    on_queue,
    read_table,
    spread,
)

ENVELOPE_KEYS = ["topic", "id", "timestamp"]
DEFAULT_TOPIC = "screening/eu/instant"
DEFAULT_SAMPLE = "full_result.xml"
HIT_QUEUES = ["SCREENING.HITS", "SCREENING.REVIEW", "DLQ.SCREENING"]


def topics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages", TOPIC_ENVELOPE)


def queue_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "queue_messages", QUEUE_ENVELOPE)


def queue_acks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "queue_acks", ACK_LOG)


def topic_texts(spark: SparkSession, folder: str, where=None) -> DataFrame:
    """Topic messages (optionally filtered at the scan) with the payload decoded as ``text``."""
    messages = topics(spark, folder)
    if where is not None:
        messages = messages.where(where)
    return decoded(spread(messages.select(*ENVELOPE_KEYS, "payload"))).drop("payload")


def sample_document(spark: SparkSession, folder: str, name: str = DEFAULT_SAMPLE) -> str:
    """The text of one named sample document (a small, fixed parameter table)."""
    rows = (
        read_table(spark, folder, "sample_documents")
        .where(F.col("name") == F.lit(name))
        .select("document")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"no single sample named {name!r}")
    return rows[0]["document"]


# --- scans and projections -------------------------------------------------


def topic_wildcard_scan(spark: SparkSession, folder: str, pattern: str = "screening/+/instant") -> DataFrame:
    """Messages of every topic matching an MQTT topic filter."""
    return topics(spark, folder).where(topic_filter(F.col("topic"), pattern))


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope keys and the payload decoded as UTF-8."""
    messages = topics(spark, folder)
    return messages.select(*ENVELOPE_KEYS, X.decode_utf8(F.col("payload")).alias("payload"))


def message_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages as a durable topic subscriber receives them: the queue envelope."""
    messages = topics(spark, folder)
    return messages.select(
        X.decode_utf8(F.col("payload")).alias("content"),
        F.lit(None).cast("string").alias("correlationId"),
        F.lit(None).cast("string").alias("jmsType"),
        F.concat(F.lit("ID:topic-"), F.monotonically_increasing_id().cast("string")).alias("messageId"),
        F.concat(F.lit("topic://"), F.col("topic")).alias("queue"),
    )


def first_n_columns(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The first ``n`` columns of the queue message table."""
    return _first_n_columns(queue_messages(spark, folder), n=n)


def cast_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Text forms of the id, the UTC timestamp and the (id, topic, timestamp) struct."""
    messages = topics(spark, folder)
    id_text = F.col("id").cast("string")
    ts_text = TX.utc_text(F.col("timestamp"))
    return messages.select(
        "topic",
        id_text.alias("id_text"),
        ts_text.alias("ts_text"),
        TX.struct_text(id_text, F.col("topic"), ts_text).alias("struct_text"),
    )


def row_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each queue message row rendered as a message body."""
    messages = queue_messages(spark, folder)
    return messages.select(TX.row_text(*[F.col(c) for c in messages.columns]).alias("text"))


def queue_batch_scan(
    spark: SparkSession, folder: str, queue: str | None = "SCREENING.HITS", schema=None
) -> DataFrame:
    """All messages stored for one named queue.

    ``schema`` is accepted and ignored: a queue table always has the five
    string columns of the queue envelope.
    """
    return queues.queue_scan(queue_messages(spark, folder), queue)


# --- XML paths and shredding ----------------------------------------------


def xml_leaf_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct element paths with non-blank text over all topic payloads, with document counts."""
    return xml_paths.leaf_paths(topic_texts(spark, folder))


def path_documents_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per (topic, path)."""
    return xml_paths.leaf_paths(topic_texts(spark, folder), by=["topic"]).select("topic", "path", "documents")


def sample_path_gaps(spark: SparkSession, folder: str, sample: str = DEFAULT_SAMPLE) -> DataFrame:
    """Paths of a sample document against the paths of screening traffic."""
    sample_paths = xml_paths.document_paths(sample_document(spark, folder, sample))
    traffic = xml_paths.leaf_paths(topic_texts(spark, folder, F.col("topic").startswith("screening/")))
    in_sample = spark.createDataFrame([(p, True) for p in sample_paths], "path string, in_sample boolean")
    return traffic.join(in_sample, "path", "full").select(
        "path",
        F.coalesce("in_sample", F.lit(False)).alias("in_sample"),
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
    )


def xpath_extract(spark: SparkSession, folder: str, path: str = "ScreeningResult/Hit/CheckName") -> DataFrame:
    """Texts at one element path of every topic payload."""
    return xml_paths.extract_path(topic_texts(spark, folder), path, ENVELOPE_KEYS)


def dotted_path_select(
    spark: SparkSession, folder: str, dotted: str = "ScreeningResult.FilterData.Entity.Field.@id=[4]"
) -> DataFrame:
    """Texts selected by a dotted path with an optional attribute test."""
    return xml_paths.dotted_path_select(topic_texts(spark, folder), dotted, ENVELOPE_KEYS)


def xml_auto_shred(spark: SparkSession, folder: str, sample: str = DEFAULT_SAMPLE) -> DataFrame:
    """Every topic payload shredded by the paths of a sample document."""
    paths = xml_paths.document_paths(sample_document(spark, folder, sample))
    return xml_paths.shred_by_paths(topic_texts(spark, folder), paths, ENVELOPE_KEYS)


def batch_xml_shred(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic payload shredded by the paths found in the topic data itself."""
    checkpoint_root(spark)
    return xml_paths.shred_by_discovered_paths(topic_texts(spark, folder), ENVELOPE_KEYS)


# --- validation and profiles -----------------------------------------------


def xml_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formedness flag per topic message."""
    return quality.validate(spread(topics(spark, folder)), ENVELOPE_KEYS)


def topic_xml_quarantine_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope keys, payload, ``valid`` and the quarantine ``reason`` per topic message."""
    return quality.with_reason(spread(topics(spark, folder)))


def malformed_rate_by_topic_day(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and quarantined messages per topic and UTC day, by reason."""
    return quality.malformed_rate_by_topic_day(spread(topics(spark, folder)))


def payload_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and approximate median and 99th-percentile payload sizes per topic."""
    return quality.payload_size_profile(topics(spark, folder))


def xml_child_count(spark: SparkSession, folder: str) -> DataFrame:
    """Child nodes and child elements of each payload's root."""
    return screening.child_counts(topic_texts(spark, folder), ENVELOPE_KEYS)


def xml_tag_lookup(
    spark: SparkSession,
    folder: str,
    name_part: str = "Hit",
    tags: dict[str, str] | None = None,
) -> DataFrame:
    """Per root child whose name contains ``name_part``: the first text of several tags inside it."""
    tags = tags or {"list_id": "ListId", "check_name": "CheckName", "score": "Score"}
    return screening.tag_lookup(topic_texts(spark, folder), name_part, tags, ENVELOPE_KEYS)


# --- screening results --------------------------------------------------------


def payment_fields_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Main payment fields of each screening result."""
    return screening.payment_fields(topic_texts(spark, folder), ENVELOPE_KEYS)


def entity_fields_flat(spark: SparkSession, folder: str) -> DataFrame:
    """One row per matched entity field of each screening result."""
    return screening.entity_fields(topic_texts(spark, folder), ENVELOPE_KEYS)


def approx_distinct_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and estimated distinct screening requests per topic and UTC day."""
    return screening.unique_ids_by_topic_day(topic_texts(spark, folder))


def hit_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile hit score per check."""
    return screening.hit_score_quantiles(topic_texts(spark, folder, F.col("topic").startswith("screening/")))


def hit_counts_by_list_day(spark: SparkSession, folder: str) -> DataFrame:
    """Screening hits per watch list and UTC day."""
    return screening.hit_counts_by_list_day(topic_texts(spark, folder, F.col("topic").startswith("screening/")))


def hit_states_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Screening hits per review state and UTC day."""
    return screening.hit_states_by_day(topic_texts(spark, folder, F.col("topic").startswith("screening/")))


def payment_volume_by_currency_day(spark: SparkSession, folder: str) -> DataFrame:
    """Screened payment counts and amounts per instructed currency and UTC day."""
    return screening.payment_volume_by_currency_day(
        topic_texts(spark, folder, F.col("topic").startswith("screening/"))
    )


def threshold_backtest(spark: SparkSession, folder: str, thresholds: list[Decimal] | None = None) -> DataFrame:
    """Hits and stopped messages that each score threshold would leave, per check; by default for 0.50 to 1.00."""
    return results.threshold_counts(topics(spark, folder), thresholds or [Decimal(t) / 100 for t in range(50, 101, 5)])


def missed_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Party names that passed although a close name was flagged in another message."""
    return results.missed_names(topics(spark, folder))


def payment_links(spark: SparkSession, folder: str) -> DataFrame:
    """How many payments lie between each party and the names in the sample screening results."""
    return results.payment_links(topics(spark, folder), read_table(spark, folder, "sample_documents"))


# --- queues ------------------------------------------------------------------


def queue_pending_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Per durable subscriber: messages on its queue, acknowledged and pending."""
    subscribers = read_table(spark, folder, "subscribers")
    return queues.pending_depth(queue_messages(spark, folder), queue_acks(spark, folder), subscribers)


def queue_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Queue messages stored more than once."""
    return queues.redelivery_report(queue_messages(spark, folder))


def queue_content_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct ids and NULL or blank bodies per queue and message type."""
    return queues.content_profile(queue_messages(spark, folder))


def reply_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Root and depth of each review reply's correlation chain."""
    checkpoint_root(spark)
    return queues.reply_chain_roots(queue_messages(spark, folder))


def review_case_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every review case with its hit, its replies and the decisions that still stand."""
    return cases.case_report(queue_messages(spark, folder))


def topic_dedup_redelivered_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct topic messages with their earliest receipt time and copy count."""
    return queues.dedup_topic_messages(topics(spark, folder))


def redelivery_delay_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered topic messages per topic with the spread between first and last receipt."""
    return queues.redelivery_delays(topics(spark, folder))


# --- JSON ---------------------------------------------------------------------


def payment_method_messages(spark: SparkSession, folder: str) -> DataFrame:
    return queue_messages(spark, folder).where(on_queue("PAYMENT.METHODS"))


def json_path_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-method fields of JSON queue messages by JSON path."""
    paths = {"mop": "$.PmtMethod.Mop", "msg_type": "$.PmtMethod.MsgType", "prod_code": "$.PmtMethod.ProdCode"}
    return extract_paths(payment_method_messages(spark, folder), "content", paths, ["messageId"])


def json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """JSON queue messages parsed into the payment-method record."""
    return payment_method_messages(spark, folder).select(
        "messageId", parse_json_record(F.col("content"), PAYMENT_METHOD_SCHEMA).alias("parsed")
    )


def json_leaf_paths(spark: SparkSession, folder: str, topic: str = "payments/methods") -> DataFrame:
    """Leaf paths of the JSON payloads of a topic, with document counts."""
    return _json_leaf_paths(topic_texts(spark, folder, F.col("topic") == F.lit(topic)))


# --- typed records ----------------------------------------------------------


def hit_records(spark: SparkSession, folder: str, only_parsed: bool = False) -> DataFrame:
    """Queue Hit messages with their parsed record (NULL when not a well-formed Hit).

    ``only_parsed`` keeps just the messages that parse.
    """
    messages = queue_messages(spark, folder).where(
        F.col("queue").isin([f"queue://{q}" for q in HIT_QUEUES])
    )
    return records.parse_records(
        spread(messages), "content", records.HIT_SCHEMA, ["messageId"], root="Hit", only_parsed=only_parsed
    )


def xml_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Queue Hit documents parsed into the pinned Hit record."""
    return hit_records(spark, folder)


def flatten_structs(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed Hit records with every nested field lifted to a column named ``parsed||a||b``."""
    return records.flatten_structs(hit_records(spark, folder))


def struct_expand(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed Hit record's top-level fields as columns."""
    return records.struct_expand(hit_records(spark, folder))


def xml_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Queue Hit documents as JSON text through the parsed record."""
    parsed = hit_records(spark, folder)
    return parsed.select("messageId", records.to_json_text(F.col("parsed"), records.HIT_SCHEMA).alias("json"))


def xml_pretty_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed Hit records as indented XML documents with a declaration."""
    parsed = hit_records(spark, folder, only_parsed=True)
    return parsed.select("messageId", records.to_pretty_xml(F.col("parsed"), "Hit").alias("xml"))


def xml_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The merged schema of all well-formed topic payloads, one row per leaf path and type."""
    schema = records.infer_schema(topic_texts(spark, folder))
    return spark.createDataFrame(records.schema_paths(schema), "path string, type string")
