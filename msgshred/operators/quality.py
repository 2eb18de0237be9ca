"""Validation, quarantine and size profiles of topic messages.

A bad payload never fails a job: each row gets a quarantine reason (or NULL)
from cheap built-in checks first and a parse only when those pass, and the
reason decides which table a row lands in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgshred.functions import xml as X
from msgshred.functions.text import utc_date

REASONS = ["null_payload", "empty_payload", "invalid_utf8", "malformed"]


def with_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (first that applies, NULL when valid) and ``valid``."""
    flagged = messages.withColumn("reason", X.quarantine_reason(F.col("payload")))
    return flagged.withColumn("valid", F.col("reason").isNull())


def validate(messages: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``valid``: is the payload, decoded as UTF-8, one well-formed document."""
    text = X.decode_utf8(F.col("payload"))
    return messages.select(*keys, X.xml_well_formed(text).alias("valid"))


def split_valid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows and quarantined rows of a ``with_reason`` table; every row lands in one."""
    return flagged.where(F.col("valid")), flagged.where(~F.col("valid"))


def malformed_rate_by_topic_day(messages: DataFrame) -> DataFrame:
    """Rows per topic and UTC day, split into valid and each quarantine reason."""
    flagged = with_reason(messages.select("topic", "timestamp", "payload"))
    counts = [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REASONS]
    return (
        flagged.groupBy("topic", utc_date(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("valid")).alias("valid"), *counts)
    )


def payload_size_profile(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Rows, NULL payloads and approximate median and 99th-percentile payload bytes per topic."""
    size = F.octet_length(F.col("payload"))
    return (
        messages.select("topic", size.alias("_bytes"))
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_bytes").isNull()).alias("null_rows"),
            F.percentile_approx("_bytes", F.array(F.lit(0.5), F.lit(0.99)), accuracy).alias("_q"),
        )
        .select(
            "topic",
            "rows",
            "null_rows",
            F.col("_q")[0].cast("bigint").alias("p50_bytes"),
            F.col("_q")[1].cast("bigint").alias("p99_bytes"),
        )
    )
