"""Screening results as distinct messages, and what their hits and party names say.

A redelivered message is the same topic, id and payload again; it counts once here,
with the earliest time it was received.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgshred.functions.numbers import DECIMAL, XML_SPACE, to_double
from msgshred.functions.xml import decode_utf8
from msgshred.functions.xml_fields import Field, attribute, attributes, records, text, texts, xml_fields
from msgshred.session import checkpoint_root
from msgshred.sources.messages import spread

ROOT, REQUEST = "ScreeningResult", "InputData/FilterRequest"
UNIQUE_ID = f"{REQUEST}/FraudRequestSegment/UniqueId"

#: Where a screening result names people: the parties of its payment, and the names that its hits matched.
NAMES = {
    "unique_id": text(UNIQUE_ID), "org": texts(f"{REQUEST}/Payment/Org/Nm"), "bnf": texts(f"{REQUEST}/Payment/Bnf/Nm"),
    "flagged": attributes("Hit/Matches/Field", "text"),
}


def message_key() -> Column:
    """A digest of what makes a topic message one message: its topic, id and payload."""
    payload = F.coalesce(F.sha2("payload", 256), F.lit("null"))
    return F.sha2(F.concat_ws("|", F.col("id").cast("string"), payload, "topic").cast("binary"), 256)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """``key, topic, id, payload, received_at`` of every screening message, copies as one."""
    screening = messages.where(F.col("topic").startswith("screening/"))
    return screening.groupBy(message_key().alias("key")).agg(
        F.first("topic").alias("topic"), F.first("id").alias("id"), F.first("payload").alias("payload"), F.min("timestamp").alias("received_at")
    )


def result_fields(messages: DataFrame, shape: dict[str, Field]) -> DataFrame:
    """``key, topic, id`` and the fields of ``shape`` for every distinct message that is a screening result."""
    parsed = spread(distinct_messages(messages)).select("key", "topic", "id", xml_fields(decode_utf8(F.col("payload")), shape, ROOT).alias("result"))
    return parsed.where("result is not null").select("key", "topic", "id", "result.*")


def threshold_counts(messages: DataFrame, thresholds: list[Decimal]) -> DataFrame:
    """Per check and threshold: hits that score at least that much, the messages that have any, and the hits' states.

    A message's hits are counted inside its row, so the only shuffle is the last
    aggregation, partial before it.
    """
    hits = {"hits": records("Hit", {"check_name": text("CheckName"), "score": text("Score"), "state": attribute("State", "state")})}
    found = result_fields(messages, hits).where(F.size("hits") > 0).select("hits", F.explode(F.array_distinct("hits.check_name")).alias("check_name"))
    own = F.filter("hits", lambda h: h["check_name"].eqNullSafe(F.col("check_name")))
    every = F.explode(F.array(*[F.lit(t).cast("decimal(3,2)") for t in thresholds])).alias("threshold")
    rows = found.select("check_name", own.alias("hits")).select("check_name", "hits", every)

    def reached(hit: Column) -> Column:
        score = F.trim(hit["score"], F.lit(XML_SPACE))
        exact = F.when(score.rlike(DECIMAL), score.try_cast("decimal(38,30)"))
        return F.coalesce(exact >= F.col("threshold"), to_double(score) >= F.col("threshold"), F.lit(False))

    rows = rows.select("check_name", "threshold", F.filter("hits", reached).alias("hits"))

    def in_state(state: str) -> Column:
        return F.sum(F.size(F.filter("hits", lambda h: h["state"] == state))).alias(state.lower())

    return rows.groupBy("check_name", "threshold").agg(
        F.sum(F.size("hits")).alias("hits"), F.count_if(F.size("hits") > 0).alias("messages"), in_state("ESCALATED"), in_state("FALSE_POSITIVE"),
    ).withColumnRenamed("false_positive", "false_positives")


def plain_name(name: Column) -> Column:
    """A name as names are compared: in lower case (A-Z), with single spaces inside and none around."""
    letters = F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(letters, f"[{XML_SPACE}]+", " "))


def _plain(names: str) -> Column:
    return F.filter(F.array_distinct(F.transform(names, plain_name)), lambda n: n != "")


def _close(a: Column, b: Column) -> Column:
    return F.levenshtein(a, b, 1) >= 0


def _variants(name: str) -> Column:
    """Keys of a name and of all that is left of it when one character goes: close names share one."""
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    return F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(name)), without))).alias("variant")


def missed_names(messages: DataFrame) -> DataFrame:
    """Party names that went unflagged in their message but are close to a name flagged in another.

    Close names are at most one inserted, deleted or replaced character apart. They are
    found by keys that they share, and then compared, so no name meets all others.
    """
    named = result_fields(messages, NAMES)

    def as_party(party: str) -> Column:
        return F.transform(_plain(party.lower()), lambda name: F.struct(F.lit(party).alias("party"), name.alias("name")))

    checkpoint_root(messages.sparkSession)
    plain = named.select("topic", "id", "key", "unique_id", _plain("flagged").alias("flags"), F.concat(as_party("Org"), as_party("Bnf")).alias("parties")).checkpoint()
    unflagged = plain.select("topic", "id", "key", "unique_id", "flags", F.inline("parties")).where(~F.exists("flags", lambda f: _close(f, F.col("name")))).drop("flags")
    flagged = plain.select(F.explode("flags").alias("flagged")).distinct()
    near = unflagged.select("name").distinct().select("name", _variants("name")).join(flagged.select("flagged", _variants("flagged")), "variant")
    near = near.where(_close(F.col("name"), F.col("flagged"))).select("name", "flagged").distinct()
    return unflagged.join(near, "name").select("topic", "id", "unique_id", "party", "name", "flagged")


def payment_links(messages: DataFrame, samples: DataFrame) -> DataFrame:
    """Per party name: the payments that name it, and how few lead to it from a name in the sample results.

    ``samples`` has texts in ``document``. Names that one payment gives are one step apart.
    Every round goes one step further from the names that the last one reached first,
    until it reaches none that is new; ``steps`` is NULL for names that are never reached.
    """
    checkpoint_root(messages.sparkSession)
    named = result_fields(messages, NAMES).select("key", F.explode(F.array_union(_plain("org"), _plain("bnf"))).alias("name")).checkpoint()
    given = samples.select(xml_fields(F.col("document"), NAMES, ROOT).alias("sample")).select("sample.*")
    starts = given.select(F.explode(F.array_union(F.array_union(_plain("org"), _plain("bnf")), _plain("flagged"))).alias("name")).distinct()
    names = named.groupBy("name").agg(F.count("*").alias("payments")).checkpoint()
    # payments that name one party only lead nowhere
    shared = named.join(named.groupBy("key").count().where("count > 1"), "key", "left_semi").checkpoint()
    steps, last = 0, names.select("name").join(starts, "name", "left_semi").withColumn("steps", F.lit(0)).checkpoint()
    reached = last
    while not last.isEmpty():
        steps += 1
        payments = shared.join(last.select("name"), "name", "left_semi").select("key").distinct()
        further = shared.join(payments, "key", "left_semi").select("name").distinct().join(reached.select("name"), "name", "left_anti")
        last = further.withColumn("steps", F.lit(steps)).checkpoint()
        reached = reached.union(last)
        if steps % 16 == 0:  # keeps the plan short on long ways
            reached = reached.checkpoint()
    return names.join(reached, "name", "left").select("name", "payments", "steps")
