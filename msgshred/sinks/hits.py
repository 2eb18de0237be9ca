"""One stored table of screening hits, loaded from topic traffic again and again without copies.

A load adds the messages that the table doesn't have yet, by a digest of topic, id
and payload. Their hits, the messages it rejects, and what was received when are
written as parts of one stored table (``msgshred.sinks.parts``), in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgshred.functions.numbers import to_double, to_long
from msgshred.functions.xml import decode_utf8
from msgshred.functions.xml_fields import attribute, attributes, records, text, texts, xml_fields
from msgshred.operators.results import REQUEST, ROOT, UNIQUE_ID, distinct_messages
from msgshred.session import run_folder
from msgshred.sinks import parts
from msgshred.sources.messages import spread

HIT = {
    "hit_id": attribute("", "id"), "entity_id": attribute("", "entityId"), "list_id": text("ListId"), "check_name": text("CheckName"),
    "score": text("Score"), "matched": attributes("Matches/Field", "text"),
}
RESULT = {
    "unique_id": text(UNIQUE_ID), "currency": text(f"{REQUEST}/Payment/InstructedAmount/Currency"),
    "amount": text(f"{REQUEST}/Payment/InstructedAmount/Amount"), "hits": records("Hit", HIT),
    "entities": records("FilterData/Entity", {"id": attribute("", "id"), "screened": texts("Field")}),
}

HITS = (
    "key string, topic string, id int, unique_id string, currency string, amount double, position int, hit_id long, entity_id long, "
    "list_id string, check_name string, score double, matched array<string>, screened array<string>"
)
RECEIPTS = "key string, received_at timestamp"
REJECTED = "key string, topic string, id int, payload binary"


def _table(spark: SparkSession, table: str, kind: str, schema: str, version: parts.Version | None = None) -> DataFrame:
    version = version or parts.current(spark, table)
    return parts.read(spark, table, schema, [p for p in version.parts if p.startswith(f"{kind}-")], version)


def read_hits(spark: SparkSession, table: str) -> DataFrame:
    """One row per hit, with its payment, the texts it matched and those screened, and the earliest receipt of its message."""
    received = _table(spark, table, "receipts", RECEIPTS).groupBy("key").agg(F.min("received_at").alias("received_at"))
    hits = _table(spark, table, "hits", HITS).join(received, "key")
    return hits.select("topic", "id", "received_at", *[c.split()[0] for c in HITS.split(", ")[3:]])


def read_rejected(spark: SparkSession, table: str) -> DataFrame:
    """Screening messages that are no well-formed screening results, each once."""
    return _table(spark, table, "rejected", REJECTED).drop("key")


def load_hits(messages: DataFrame, table: str) -> bool:
    """Add the screening messages that ``table`` doesn't have; False if there are none."""
    spark = messages.sparkSession
    staged = f"{run_folder(spark, 'hits-load')}/messages"

    def new_parts(base: parts.Version):
        known = _table(spark, table, "receipts", RECEIPTS, base)
        first = known.groupBy("key").agg(F.min("received_at").alias("known_at"))
        arrived = distinct_messages(messages).join(first, "key", "left").where("known_at is null or received_at < known_at")
        # a known message that turns out to have come earlier only gets a receipt
        payload = F.when(F.col("known_at").isNull(), F.col("payload"))
        parsed = spread(arrived.select("key", "topic", "id", "received_at", "known_at", payload.alias("payload")))
        folder = f"{staged}-{base.number}-{uuid.uuid4().hex}"
        parsed.withColumn("result", xml_fields(decode_utf8(F.col("payload")), RESULT, ROOT)).write.parquet(folder)
        rows = spark.read.parquet(folder)
        if rows.isEmpty():
            return None
        new, load = rows.where("known_at is null"), f"{base.number + 1:08d}"
        entity = to_long(F.col("hit.entity_id"))
        own = F.filter("entities", lambda e: to_long(e["id"]) == F.col("entity_id"))
        hits = (
            new.select("key", "topic", "id", "result.*").select("*", F.posexplode("hits").alias("at", "hit"))
            .select("*", entity.alias("entity_id"))
            .select(
                "key", "topic", "id", "unique_id", "currency", to_double(F.col("amount")).alias("amount"), (F.col("at") + 1).alias("position"),
                to_long(F.col("hit.hit_id")).alias("hit_id"), "entity_id", "hit.list_id", "hit.check_name", to_double(F.col("hit.score")).alias("score"),
                "hit.matched", F.coalesce(F.flatten(F.transform(own, lambda e: e["screened"])), F.array().cast("array<string>")).alias("screened"),
                F.lit(f"hits-{load}").alias(parts.PART),
            )
        )
        rejected = new.where("result is null").select("key", "topic", "id", "payload", F.lit(f"rejected-{load}").alias(parts.PART))
        receipts = rows.select("key", "received_at", F.lit(f"receipts-{load}").alias(parts.PART))
        every = hits.unionByName(rejected, allowMissingColumns=True).unionByName(receipts, allowMissingColumns=True)
        return every, [f"{kind}-{load}" for kind in ("hits", "rejected", "receipts")]

    return parts.change(spark, table, new_parts)
