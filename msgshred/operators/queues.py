"""Queue message tables: scans, pending messages, depths, redeliveries and reply chains.

A queue message is identified by its ``messageId``; a redelivery is the same
row again. Acknowledgements live in a separate log keyed by subscriber and
message id, so "pending" is an anti-join, and a depth report is a join and an
aggregation. Spark picks the join strategy; the acknowledgement side is
usually small enough for adaptive execution to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgshred.functions.xml import is_blank
from msgshred.sources.messages import QUEUE_COLUMNS, on_queue, queue_destination
from msgshred.session import checkpoint_root


def queue_scan(messages: DataFrame, queue: str | None) -> DataFrame:
    """All rows stored for ``queue`` with the five envelope columns; the filter reaches the scan."""
    if not queue:
        raise ValueError("a queue name is required")
    return messages.where(on_queue(queue)).select(*QUEUE_COLUMNS)


def pending_messages(messages: DataFrame, acks: DataFrame, client_id: str | None, queue: str | None) -> DataFrame:
    """Distinct messages on ``queue`` that ``client_id`` has not acknowledged."""
    if not client_id:
        raise ValueError("a client id is required")
    on = queue_scan(messages, queue).dropDuplicates(["messageId"])
    mine = acks.where(F.col("client_id") == F.lit(client_id)).select("messageId")
    return on.join(mine, "messageId", "left_anti").select(*QUEUE_COLUMNS)


def client_queue(subscribers: DataFrame, client_id: str | None) -> str:
    """The queue a durable subscriber reads (one row of the small subscriptions table)."""
    if not client_id:
        raise ValueError("a client id is required")
    rows = subscribers.where(F.col("client_id") == F.lit(client_id)).select("queue").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"unknown subscriber {client_id!r}")
    return rows[0]["queue"]


def pending_depth(messages: DataFrame, acks: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per subscriber: distinct messages on its queue, how many it acknowledged, how many are pending."""
    subs = subscribers.select("client_id", "queue", F.concat(F.lit("queue://"), "queue").alias("_dest"))
    on_queue_ids = messages.select(F.col("queue").alias("_dest"), "messageId").distinct()
    acked = acks.select("client_id", "messageId").distinct()
    # messages are counted once per queue, and only acknowledged ones are matched per subscriber
    totals = on_queue_ids.groupBy("_dest").agg(F.count(F.lit(1)).alias("messages"))
    matched = acked.join(subs, "client_id").join(on_queue_ids, ["_dest", "messageId"], "left_semi")
    counts = matched.groupBy("client_id").agg(F.count(F.lit(1)).alias("acknowledged"))
    return (
        subs.join(totals, "_dest", "left").join(counts, "client_id", "left")
        .select(
            "client_id",
            "queue",
            F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
            F.coalesce("acknowledged", F.lit(0)).cast("bigint").alias("acknowledged"),
        )
        .withColumn("pending", F.col("messages") - F.col("acknowledged"))
    )


def redelivery_report(messages: DataFrame) -> DataFrame:
    """(queue, messageId) pairs stored more than once, with their delivery counts."""
    return (
        messages.groupBy("queue", "messageId")
        .agg(F.any_value("jmsType").alias("jms_type"), F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def content_profile(messages: DataFrame) -> DataFrame:
    """Rows, distinct ids and NULL or blank bodies per queue and message type."""
    return messages.groupBy("queue", F.col("jmsType").alias("jms_type")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("messageId").alias("distinct_ids"),
        F.count_if(F.col("content").isNull()).alias("null_content"),
        F.count_if(is_blank(F.col("content"))).alias("blank_content"),
    )


def reply_chain_roots(messages: DataFrame, queue: str = "REPLIES.REVIEW") -> DataFrame:
    """For each distinct message on ``queue``: the root of its correlation chain and the depth.

    The parent of a message is the message whose id equals its correlationId.
    Chains are followed by pointer doubling: every round replaces each
    message's ancestor by that ancestor's ancestor, so a chain of length L
    resolves in about log2(L) rounds of one join each, however long it is.
    Rounds end when no pointer can move; if a round resolves nothing while
    some pointers still move, those messages lead into a loop and get NULL.
    Each round's join is checkpointed to the session's checkpoint folder, so
    the plan stays short and the round is computed once.
    """
    checkpoint_root(messages.sparkSession)
    nodes = messages.select("messageId", "correlationId", "queue").dropDuplicates(["messageId"])
    ids = nodes.select(F.col("messageId").alias("correlationId"))
    edges = nodes.where(F.col("correlationId").isNotNull()).join(ids, "correlationId", "left_semi")
    state = edges.select(
        F.col("messageId").alias("id"), F.col("correlationId").alias("anc"), F.lit(1).alias("depth")
    ).checkpoint()
    looping = None
    previous = None
    while True:
        nxt = state.alias("t").select(
            F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("depth").alias("depth2")
        )
        # Materialised once: the count below and the next state both read it.
        joined = state.join(nxt, "anc", "left").checkpoint()
        moving = joined.where(F.col("anc2").isNotNull()).count()
        if moving == 0:
            break
        if moving == previous:
            looping = joined.where(F.col("anc2").isNotNull()).select("id")
            break
        previous = moving
        state = joined.select(
            "id",
            F.coalesce("anc2", "anc").alias("anc"),
            (F.col("depth") + F.coalesce("depth2", F.lit(0))).alias("depth"),
        )
    if looping is not None:
        state = state.join(looping.withColumn("_loop", F.lit(True)), "id", "left").select(
            "id",
            F.when(F.col("_loop").isNull(), F.col("anc")).alias("anc"),
            F.when(F.col("_loop").isNull(), F.col("depth")).alias("depth"),
            F.col("_loop").isNotNull().alias("_loop"),
        )
    else:
        state = state.withColumn("_loop", F.lit(False))
    replies = nodes.where(F.col("queue") == F.lit(queue_destination(queue))).select(
        F.col("messageId"), F.col("queue").alias("_own_queue")
    )
    roots = nodes.select(F.col("messageId").alias("anc"), F.col("queue").alias("_root_queue"))
    resolved = (
        replies.join(state.withColumnRenamed("id", "messageId"), "messageId", "left")
        .join(roots, "anc", "left")
    )
    is_root = F.col("_loop").isNull()
    return resolved.select(
        "messageId",
        F.when(is_root, F.col("messageId")).otherwise(F.col("anc")).alias("root_id"),
        F.when(is_root, F.col("_own_queue")).otherwise(F.col("_root_queue")).alias("root_queue"),
        F.when(is_root, F.lit(0)).otherwise(F.col("depth")).cast("int").alias("depth"),
    )


def dedup_topic_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct (topic, id, payload): earliest timestamp and number of copies."""
    return messages.groupBy("topic", "id", "payload").agg(
        F.min("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("copies")
    )


def redelivery_delays(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: messages delivered more than once, their extra copies, and approximate
    median and 99th-percentile seconds between a message's first and last receipt.

    Copies are grouped by (topic, id, payload) with partial aggregation, so a
    message redelivered very many times collapses on the map side.
    """
    per_message = messages.groupBy("topic", "id", "payload").agg(
        F.count(F.lit(1)).alias("_copies"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / F.lit(1_000_000)).alias("_delay"),
    )
    return (
        per_message.where(F.col("_copies") > 1)
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("redelivered"),
            F.sum(F.col("_copies") - 1).cast("bigint").alias("extra_copies"),
            F.percentile_approx("_delay", F.array(F.lit(0.5), F.lit(0.99)), accuracy).alias("_q"),
        )
        .select(
            "topic",
            "redelivered",
            "extra_copies",
            F.col("_q")[0].alias("delay_p50_seconds"),
            F.col("_q")[1].alias("delay_p99_seconds"),
        )
    )
