"""Tables changed part by part: stops, changes at once, and what a small change writes."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import queue_frame
from msgshred import storage
from msgshred.plans import batch, jobs
from msgshred.sinks import merges, parts, purge, store
from msgshred.sources.messages import QUEUE_ENVELOPE, read_table

ROWS = "k long, v string"


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, ROWS).withColumn(parts.PART, F.col("k").cast("string"))


def files(table):
    return {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


def test_a_change_is_seen_whole_or_not_at_all(spark, scratch, monkeypatch):
    parts.change(spark, scratch, lambda _b: (rows(spark, (1, "a"), (2, "b")), ["1", "2"]))

    def stop(*_args):
        raise OSError("stopped before the version was written")

    with monkeypatch.context() as m:
        m.setattr(storage, "write_text", stop)
        with pytest.raises(OSError):
            parts.change(spark, scratch, lambda _b: (rows(spark, (1, "new")), ["1"]))
    assert {tuple(r) for r in parts.read(spark, scratch, ROWS).collect()} == {(1, "a"), (2, "b")}
    parts.change(spark, scratch, lambda _b: (rows(spark), ["1"]))
    assert {tuple(r) for r in parts.read(spark, scratch, ROWS).collect()} == {(2, "b")}
    with pytest.raises(ValueError):
        parts.change(spark, scratch, lambda _b: (rows(spark, (5, "x")), ["1"]))


def test_of_two_changes_at_once_neither_is_lost(spark, scratch):
    turns = []

    def add(key):
        def rewrite(base):
            turns.append(key)
            if turns == ["a"]:  # another change comes first
                assert parts.change(spark, scratch, add("b"))
            old = parts.read(spark, scratch, ROWS, version=base)
            return old.union(spark.createDataFrame([(1, key)], ROWS)).withColumn(parts.PART, F.lit("1")), ["1"]

        return rewrite

    assert parts.change(spark, scratch, add("a"))
    assert sorted(r.v for r in parts.read(spark, scratch, ROWS).collect()) == ["a", "b"] and turns == ["a", "b", "a"]


def test_nothing_is_published_or_moved_over_something_else(spark, scratch):
    one, two = spark.range(3), spark.range(5)
    assert store.publish(one, scratch, "p", 1) and not store.publish(two, scratch, "p", 1)
    two.write.parquet(f"{scratch}/_other")
    assert not storage.rename(spark, f"{scratch}/_other", f"{scratch}/p-000000000001")
    assert store.read_store(spark, scratch, "id long").count() == 3


def test_a_merge_of_one_key_writes_one_bucket(spark, sf001, scratch):
    log = batch.queue_acks(spark, sf001)
    merges.merge_acks(spark, scratch, log)
    before = files(scratch)
    merges.merge_acks(spark, scratch, log.limit(1).withColumn("queue", F.lit("NEW")))
    new = files(scratch) - before
    assert len({f.rpartition("part=")[2].split("/")[0].partition("-")[2] for f in new}) == 1 and len(new) == 2
    assert merges.ledger_view(spark, scratch).count() == log.select("client_id", "messageId").distinct().count()


def test_purge_keeps_what_someone_has_not_acknowledged(spark, scratch):
    messages = [("x", None, None, m, f"queue://{q}") for m, q in [("1", "A"), ("1", "A"), ("2", "A"), ("3", "B"), ("4", "none"), ("5", "a")]]
    subscribers = spark.createDataFrame([("c", "s", "A"), ("d", "s", "A"), ("e", "t", "B")], "client_id string, subscription string, queue string")
    acked = [("c", "1"), ("d", "1"), ("d", "1"), ("c", "2"), ("c", "2"), ("e", "2"), ("c", "3"), ("c", "4"), ("d", "4"), ("c", "9"), ("c", "5"), ("d", "5")]
    acks = spark.createDataFrame(acked, "client_id string, messageId string")
    purge.store_messages(queue_frame(spark, messages[:3]), scratch)
    purge.store_messages(queue_frame(spark, messages[3:]), scratch)
    assert purge.purge_consumed(spark, scratch, acks, subscribers)
    assert sorted(r.messageId for r in parts.read(spark, scratch, QUEUE_ENVELOPE).collect()) == ["2", "3", "4", "5"]
    assert not purge.purge_consumed(spark, scratch, acks, subscribers)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_purge_over_tables(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    messages = [tuple(r) for r in batch.queue_messages(spark, folder).collect()]
    acks = {(r.client_id, r.messageId) for r in batch.queue_acks(spark, folder).collect()}
    clients = {}
    for r in read_table(spark, folder, "subscribers").collect():
        clients.setdefault(f"queue://{r.queue}", set()).add(r.client_id)
    stays = [m for m in messages if m[4] not in clients or any((c, m[3]) not in acks for c in clients[m[4]])]
    assert sorted(map(str, map(tuple, jobs.queue_purge_consumed(spark, folder).collect()))) == sorted(map(str, stays))
    assert len(stays) < len(messages)


def test_a_subscriber_gets_what_a_stopped_call_had_delivered(spark, sf001, scratch, monkeypatch):
    whole = jobs.durable_subscription_scan(spark, sf001).count()

    def stop(*_args):
        raise OSError("stopped before anything was returned")

    with monkeypatch.context() as m:
        m.setattr(storage, "write_text", stop)
        with pytest.raises(OSError):
            jobs.durable_subscription_scan(spark, sf001, state=scratch)
    assert jobs.durable_subscription_scan(spark, sf001, state=scratch).count() == whole > 0
    assert jobs.durable_subscription_scan(spark, sf001, state=scratch).count() == 0
