"""Keyed tables that merge batches idempotently: the acknowledgement ledger and the path catalogue.

Both are stored in parts (``msgshred.sinks.parts``), so a merge rewrites only the
parts that its batch touches, in one step:

* the ledger is kept in buckets of its key, next to the distinct acknowledgement
  rows it is computed from, so merging a batch again adds nothing;
* the catalogue has one row per path, which keeps what each day contributes; a day
  that is merged again replaces its earlier contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgshred.sinks import parts
from msgshred.sources.messages import ACK_LOG

#: Hash buckets of a merged table; each holds a like share of the keys.
BUCKETS = 64

LEDGER = "client_id string, messageId string, queue string, first_acked_at timestamp, last_acked_at timestamp, acks bigint"
ACK_KEYS = ["client_id", "messageId"]


def merge_acks(spark: SparkSession, ledger: str, batch: DataFrame, buckets: int = BUCKETS) -> None:
    """Upsert an acknowledgement log batch into the ledger keyed by (client_id, messageId).

    Every aggregate is a plain grouped aggregation over rows, so a message that is
    acknowledged very many times is spread over tasks like any other. ``buckets``
    must stay the same for a ledger.
    """
    bucket = parts.bucket(*ACK_KEYS, buckets=buckets)
    rows = batch.select(*ACK_LOG.names)
    touched = parts.part_names(rows.select(bucket.alias(parts.PART)))

    def with_batch(base: parts.Version):
        acks = parts.read(spark, ledger, ACK_LOG, [f"acks-{b}" for b in touched], base).unionByName(rows).distinct()
        keyed = acks.groupBy(*ACK_KEYS).agg(
            F.max(F.struct("acked_at", "queue"))["queue"].alias("queue"),
            F.min("acked_at").alias("first_acked_at"),
            F.max("acked_at").alias("last_acked_at"),
            F.count_distinct("acked_at").alias("acks"),
        )
        both = [df.withColumn(parts.PART, F.concat(F.lit(f"{kind}-"), bucket)) for kind, df in (("acks", acks), ("ledger", keyed))]
        return both[0].unionByName(both[1], allowMissingColumns=True), [f"{kind}-{b}" for kind in ("acks", "ledger") for b in touched]

    parts.change(spark, ledger, with_batch)


def ledger_view(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger: queue of the latest ack, first and last ack time and the number of distinct ack times."""
    version = parts.current(spark, ledger)
    return parts.read(spark, ledger, LEDGER, [p for p in version.parts if p.startswith("ledger-")], version)


CONTRIBUTION = "day date, path string, first_seen timestamp, last_seen timestamp, documents bigint"
CATALOGUE = "path string, days array<struct<day:date,first_seen:timestamp,last_seen:timestamp,documents:bigint>>"


def merge_path_day(spark: SparkSession, catalogue: str, contribution: DataFrame, days: list, buckets: int = 1) -> None:
    """Replace the contribution of ``days`` in the catalogue with ``contribution``.

    ``contribution`` holds (day, path, first_seen, last_seen, documents) for
    exactly those days; other days' contributions are kept as they are. ``buckets``
    must stay the same for a catalogue; its rows are few, so one will mostly do.
    """
    part = parts.bucket("path", buckets=buckets).alias(parts.PART)
    replaced = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    new = contribution.groupBy("path").agg(F.collect_list(F.struct("day", "first_seen", "last_seen", "documents")).alias("new_days"))

    def with_days(base: parts.Version):
        old = parts.read(spark, catalogue, CATALOGUE, version=base)
        # a path that a replaced day had and has no more changes, too
        had = old.where(F.exists("days", lambda d: F.array_contains(replaced, d["day"])))
        touched = parts.part_names(had.select(part).union(new.select(part))) if buckets > 1 else ["0"]
        kept = F.filter(F.coalesce("days", F.array()), lambda d: ~F.array_contains(replaced, d["day"]))
        rows = parts.read(spark, catalogue, CATALOGUE, touched, base).join(new, "path", "full")
        every = F.concat(kept, F.coalesce("new_days", F.array()))
        return rows.select("path", every.alias("days"), part).where(F.size("days") > 0), touched

    parts.change(spark, catalogue, with_days)


def catalogue_view(spark: SparkSession, catalogue: str) -> DataFrame:
    """One row per path over every merged day."""
    return parts.read(spark, catalogue, CATALOGUE).select(
        "path", F.array_min("days.first_seen").alias("first_seen"), F.array_max("days.last_seen").alias("last_seen"),
        F.aggregate("days.documents", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("documents"),
    )
