"""Merged tables equal a one-shot computation, whatever the batches and repeats."""

import datetime as dt
import os

from pyspark.sql import functions as F

from msgshred.plans import batch, jobs
from msgshred.sinks import merges


def ledger_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ack_ledger_is_independent_of_batching(spark, sf001, scratch):
    log = batch.queue_acks(spark, sf001)
    one = os.path.join(scratch, "one")
    merges.merge_acks(spark, one, log)
    split = os.path.join(scratch, "split")
    part = F.pmod(F.xxhash64("messageId", "acked_at"), F.lit(3))
    for b in [2, 0, 1, 2, 0]:
        merges.merge_acks(spark, split, log.where(part == b))
    assert ledger_rows(merges.ledger_view(spark, one)) == ledger_rows(merges.ledger_view(spark, split))


def test_ledger_counts_distinct_times_and_keeps_latest_queue(spark, scratch):
    t1, t2 = dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 2, 2)
    rows = [("c", "m", "A", t1), ("c", "m", "A", t1), ("c", "m", "B", t2), ("c", "m", "C", t2)]
    log = spark.createDataFrame(rows, "client_id string, messageId string, queue string, acked_at timestamp")
    merges.merge_acks(spark, scratch, log)
    (row,) = merges.ledger_view(spark, scratch).collect()
    assert (row["queue"], row["first_acked_at"], row["last_acked_at"], row["acks"]) == ("C", t1, t2, 2)


def test_path_catalogue_equals_leaf_paths(spark, sf001):
    catalogue = {r["path"]: r["documents"] for r in jobs.path_catalog_merge(spark, sf001).collect()}
    whole = {r["path"]: r["documents"] for r in batch.xml_leaf_paths(spark, sf001).collect()}
    assert catalogue == whole


def test_merging_a_day_again_replaces_it(spark, sf001, scratch):
    from msgshred.functions.text import utc_date

    docs = batch.topic_texts(spark, sf001).withColumn("day", utc_date(F.col("timestamp")))
    days = sorted(r[0] for r in docs.select("day").distinct().collect())[:2]
    catalogue = os.path.join(scratch, "catalogue")
    for day in [days[0], days[1], days[0]]:
        jobs.merge_day(spark, catalogue, docs.where(F.col("day") == F.lit(day)), [day])
    got = {r["path"]: r["documents"] for r in merges.catalogue_view(spark, catalogue).collect()}
    two_days = docs.where(F.col("day").isin(days))
    from msgshred.operators.xml_paths import leaf_paths

    assert got == {r["path"]: r["documents"] for r in leaf_paths(two_days).collect()}
