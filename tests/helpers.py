"""Small DataFrames built by tests."""

import datetime as dt

from msgshred.sources.messages import QUEUE_ENVELOPE, TOPIC_ENVELOPE

T0 = dt.datetime(2026, 3, 2, 23, 59, 59)


def topic_frame(spark, rows):
    """rows: (id, topic, payload bytes or None, timestamp or None)."""
    full = [(i, t, p, ts or T0) for i, t, p, ts in rows]
    return spark.createDataFrame(full, TOPIC_ENVELOPE)


def queue_frame(spark, rows):
    return spark.createDataFrame(rows, QUEUE_ENVELOPE)
