"""A stored queue table that drops messages once every subscriber has acknowledged them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgshred.session import checkpoint_root
from msgshred.sinks import parts
from msgshred.sources.messages import QUEUE_COLUMNS, QUEUE_ENVELOPE

#: Parts of a message table, by message id.
BUCKETS = 64


def store_messages(messages: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Add queue messages to a stored table; only the parts that get some are rewritten."""
    spark, part = messages.sparkSession, parts.bucket("messageId", buckets=buckets).alias(parts.PART)
    rows = messages.select(*QUEUE_COLUMNS)
    touched = parts.part_names(rows.select(part))
    parts.change(spark, table, lambda base: (parts.read(spark, table, QUEUE_ENVELOPE, touched, base).unionByName(rows).withColumn(parts.PART, part), touched))


def consumed_messages(messages: DataFrame, acks: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Ids of messages on queues with subscribers that each of these, by client id, has acknowledged.

    A message's acknowledgements by subscribers of its queue are counted and compared
    with the number of subscribers, so no message is ever paired with all of them.
    """
    subscribed = subscribers.select("client_id", F.concat(F.lit("queue://"), "queue").alias("queue")).distinct()
    needed = subscribed.groupBy("queue").agg(F.count("*").alias("needed"))
    places = messages.select("messageId", "queue").distinct()
    acked = acks.select("client_id", "messageId").distinct().join(subscribed, "client_id").join(places, ["messageId", "queue"], "left_semi")
    counted = acked.groupBy("messageId", "queue").agg(F.count("*").alias("acked"))
    return counted.join(needed, "queue").where(F.col("acked") == F.col("needed")).select("messageId").distinct()


def purge_consumed(spark: SparkSession, table: str, acks: DataFrame, subscribers: DataFrame, buckets: int = BUCKETS) -> bool:
    """Drop all consumed messages from a stored table, copies included; True if there were any.

    Parts without consumed messages are left alone. The table changes in one step, so
    a purge that stops before it has removed nothing, and none removes messages that
    were added meanwhile.
    """
    part = parts.bucket("messageId", buckets=buckets).alias(parts.PART)
    checkpoint_root(spark)

    def without_consumed(base: parts.Version):
        consumed = consumed_messages(parts.read(spark, table, QUEUE_ENVELOPE, version=base), acks, subscribers).select("messageId", part).checkpoint()
        touched = parts.part_names(consumed)
        stays = parts.read(spark, table, QUEUE_ENVELOPE, touched, base).join(consumed.select("messageId"), "messageId", "left_anti")
        return stays.select(*QUEUE_COLUMNS, part), touched

    return parts.change(spark, table, without_consumed)
