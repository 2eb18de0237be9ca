"""Fields, records and statistics of payment-screening results.

A screening result is an XML document with root ``ScreeningResult``: the
filter request (payment, fraud-request segment), matched entities under
``FilterData`` and zero or more ``Hit`` children. Each document is parsed once,
for just the fields that the job needs. Records are then picked apart with Spark's array functions, which work inside the row, so
pulling a Hit's children needs no join or shuffle. Counting and quantiles are
ordinary aggregations with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgshred.functions import xml as X
from msgshred.functions.numbers import to_double, to_long
from msgshred.functions.text import utc_date
from msgshred.functions.xml_fields import attribute, records, text, xml_fields

ROOT = "ScreeningResult"
REQUEST = "InputData/FilterRequest"
UNIQUE_ID = f"{ROOT}/{REQUEST}/FraudRequestSegment/UniqueId"

PAYMENT = {
    "unique_id": text(f"{REQUEST}/FraudRequestSegment/UniqueId"),
    "currency": text(f"{REQUEST}/Payment/InstructedAmount/Currency"),
    "amount": text(f"{REQUEST}/Payment/InstructedAmount/Amount"),
    "value_date": text(f"{REQUEST}/Payment/ValueDate"),
    "sender_bic": text(f"{REQUEST}/Payment/SenderBank/BankId"),
    "receiver_bic": text(f"{REQUEST}/Payment/ReceiverBank/BankId"),
}
ENTITY_FIELD = {"id": attribute("", "id"), "path": attribute("", "path"), "type": attribute("", "type"), "text": text("")}
ENTITIES = {
    "unique_id": PAYMENT["unique_id"],
    "entities": records("FilterData/Entity", {"id": attribute("", "id"), "extraction": attribute("", "extraction"), "fields": records("Field", ENTITY_FIELD)}),
}
HIT = {"list_id": text("ListId"), "check_name": text("CheckName"), "score_text": text("Score"), "state": attribute("State", "state")}


def number(value) -> F.Column:
    """A text as a double, ignoring surrounding XML white space; NULL when not a number."""
    return to_double(value)


def whole_number(value) -> F.Column:
    """A text as a bigint, ignoring surrounding XML white space; NULL when not an integer."""
    return to_long(value)


def payment_fields(docs: DataFrame, keys: list[str], document: str = "text") -> DataFrame:
    """One row per screening result: request id, currency, amount, value date and bank ids."""
    parsed = docs.select(*keys, xml_fields(F.col(document), PAYMENT, ROOT).alias("_payment")).where("_payment is not null")
    return parsed.select(*keys, "_payment.*").withColumn("amount", number(F.col("amount")))


def entity_fields(docs: DataFrame, keys: list[str], document: str = "text") -> DataFrame:
    """One row per matched entity field, with its entity, positions and the request id.

    The field rows are built inside each row with array functions and only then turned
    into rows, so no row carries more than its own field.
    """
    parsed = docs.select(*keys, xml_fields(F.col(document), ENTITIES, ROOT).alias("_doc"))

    def field_record(entity, entity_index, field, field_index):
        return F.struct(
            (entity_index + 1).cast("int").alias("entity_pos"),
            (field_index + 1).cast("int").alias("field_pos"),
            whole_number(entity["id"]).alias("entity_id"),
            entity["extraction"].alias("extraction"),
            whole_number(field["id"]).alias("field_id"),
            field["path"].alias("field_path"),
            whole_number(field["type"]).alias("field_type"),
            field["text"].alias("text"),
        )

    per_entity = F.transform(F.col("_doc.entities"), lambda e, i: F.transform(e["fields"], lambda f, j: field_record(e, i, f, j)))
    with_fields = parsed.select(*keys, F.col("_doc.unique_id").alias("unique_id"), F.flatten(per_entity).alias("_fields"))
    return with_fields.select(*keys, "unique_id", F.inline("_fields"))


def hit_records(document) -> F.Column:
    """Records of the root's ``Hit`` children: the texts of their first ListId, CheckName and Score, and their state."""
    return xml_fields(document, {"hits": records("Hit", HIT)})["hits"]


def hits(docs: DataFrame, keys: list[str], document: str = "text") -> DataFrame:
    """One row per ``Hit`` child of a document's root, with the texts of its first
    ``ListId``, ``CheckName`` and ``Score`` children (NULL when missing)."""
    parsed = docs.select(*keys, hit_records(F.col(document)).alias("_hits"))
    found = parsed.select(*keys, F.posexplode("_hits").alias("_at", "_hit"))
    return found.select(*keys, (F.col("_at") + 1).alias("position"), "_hit.list_id", "_hit.check_name", "_hit.score_text")


def _hits_by_day(messages: DataFrame, value_of_hit, column: str) -> DataFrame:
    """Hits per (value, UTC day) and the messages carrying them, for a per-Hit value.

    Each message's hits are grouped by value inside the row first, so the only
    shuffle is the final (value, day) aggregation, partial on the map side.
    """
    parsed = messages.select(utc_date(F.col("timestamp")).alias("day"), hit_records(F.col("text")).alias("_hits"))
    values = F.transform(F.col("_hits"), value_of_hit)
    with_values = parsed.select("day", values.alias("_values"))
    per_value = with_values.select("day", "_values", F.explode(F.array_distinct("_values")).alias(column))
    counted = per_value.select(
        column, "day", F.size(F.filter("_values", lambda x: x.eqNullSafe(F.col(column)))).alias("_hits")
    )
    return counted.groupBy(column, "day").agg(
        F.sum("_hits").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("messages")
    )


def hit_counts_by_list_day(messages: DataFrame) -> DataFrame:
    """Hits per watch list (text of the Hit's first ListId) and UTC day, and the messages carrying them."""
    return _hits_by_day(messages, lambda h: h["list_id"], "list_id")


def hit_states_by_day(messages: DataFrame) -> DataFrame:
    """Hits per review state (attribute state of the Hit's first State child) and UTC day."""
    return _hits_by_day(messages, lambda h: h["state"], "state")


def payment_volume_by_currency_day(docs: DataFrame) -> DataFrame:
    """Screened payments per instructed currency and UTC day: count, amounts that are
    numbers, their sum, and the largest amount."""
    fields = payment_fields(docs.withColumn("day", utc_date(F.col("timestamp"))), ["day"])
    return fields.groupBy("currency", "day").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count("amount").alias("priced"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def hit_score_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hits and scored hits per check, with approximate median and 90th-percentile scores.

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/accuracy)
    and merges sketches across tasks, so a check present in most hits costs no
    more memory than a rare one.
    """
    per_hit = hits(messages, [])
    score = number(F.col("score_text"))
    return (
        per_hit.select("check_name", score.alias("score"))
        .groupBy("check_name")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count("score").alias("scored"),
            F.percentile_approx("score", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_q"),
        )
        .select(
            "check_name",
            "hits",
            "scored",
            F.col("_q")[0].alias("score_p50"),
            F.col("_q")[1].alias("score_p90"),
        )
    )


def unique_ids_by_topic_day(messages: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Messages and an estimate of distinct request ids per topic and UTC day (HyperLogLog++)."""
    wanted = xml_fields(F.col("text"), {"unique_id": PAYMENT["unique_id"]}, ROOT)
    parsed = messages.select("topic", utc_date(F.col("timestamp")).alias("day"), wanted.alias("_doc"))
    return (
        parsed.where("_doc is not null")
        .groupBy("topic", "day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.approx_count_distinct("_doc.unique_id", relative_sd).cast("double").alias("unique_ids_est"),
        )
    )


def tag_lookup(docs: DataFrame, name_part: str, tags: dict[str, str], keys: list[str], document: str = "text") -> DataFrame:
    """One row per root child whose local name contains ``name_part``, in document order.

    For each output column in ``tags`` (column -> tag), the full text content of
    the child's first descendant with that local name, or '' when there is none.
    """
    # Only the texts asked for leave the parse: whole trees of a batch of documents take many times their size.
    found = docs.select(*keys, X.xml_child_contents(F.col(document), name_part, list(tags.values())).alias("_found"))
    records = F.transform(
        "_found",
        lambda texts, i: F.struct((i + 1).cast("int").alias("position"), *[texts[n].alias(column) for n, column in enumerate(tags)]),
    )
    return found.select(*keys, records.alias("_rows")).select(*keys, F.inline("_rows"))


def child_counts(docs: DataFrame, keys: list[str], document: str = "text") -> DataFrame:
    """Child nodes and child elements of each document's root; NULL for bad documents."""
    parsed = docs.select(*keys, X.xml_root_counts(F.col(document)).alias("_counts"))
    return parsed.select(*keys, F.col("_counts.nodes").alias("nodes"), F.col("_counts.elements").alias("elements"))
