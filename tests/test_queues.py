"""Queue jobs against their reference SQL over the sf0.01 tables, plus hand-built chains."""

import os

import duckdb
import pytest

from helpers import queue_frame
from msgshred.operators import queues
from msgshred.plans import batch
from msgshred.plans.reference import reference_sql

TABLES = ["topic_messages", "queue_messages", "queue_acks", "subscribers"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def same_rows(df, con, sql):
    def norm(row):
        return tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in row)

    got = sorted((norm(r) for r in df.collect()), key=repr)
    want = sorted((norm(r) for r in con.execute(sql).fetchall()), key=repr)
    return got == want


@pytest.mark.parametrize(
    "job,sql",
    [
        (batch.queue_pending_depth, "queue_pending_depth"),
        (batch.queue_redelivery_report, "queue_redelivery_report"),
        (batch.queue_content_profile, "queue_content_profile"),
        (batch.reply_chain_roots, "reply_chain_roots"),
        (batch.row_to_text, "row_to_text"),
        (batch.first_n_columns, "first_n_columns"),
        (batch.queue_batch_scan, "queue_batch_scan"),
        (batch.json_path_extract, "json_path_extract"),
    ],
)
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert same_rows(job(spark, sf001), duck(sf001), reference_sql(sql))


def test_odd_tables_match_reference_sql(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.exists(os.path.join(odd, "queue_messages.parquet")):
        pytest.skip("no odd tables next to the scale folders")
    con = duck(odd)
    for job, sql in [(batch.queue_pending_depth, "queue_pending_depth"), (batch.reply_chain_roots, "reply_chain_roots")]:
        assert same_rows(job(spark, odd), con, reference_sql(sql))


def test_reply_chains_with_loops_unknown_parents_and_long_chains(spark):
    # Made-up message ids for the test: a 40-step chain, a loop, an unknown parent, a self loop.
    rows = [("root", None, None, "m0", "queue://SCREENING.REVIEW")]
    rows += [("r", f"m{i - 1}", None, f"m{i}", "queue://REPLIES.REVIEW") for i in range(1, 41)]
    rows += [("r", "b", None, "a", "queue://REPLIES.REVIEW"), ("r", "a", None, "b", "queue://REPLIES.REVIEW")]
    rows += [("r", "c", None, "into-loop", "queue://REPLIES.REVIEW"), ("r", "a", None, "c", "queue://OTHER")]
    rows += [("r", "nobody", None, "orphan", "queue://REPLIES.REVIEW"), ("r", "self", None, "self", "queue://REPLIES.REVIEW")]
    rows += [("r", "m0", None, "m1", "queue://REPLIES.REVIEW")]  # a redelivered copy
    got = {r["messageId"]: (r["root_id"], r["root_queue"], r["depth"]) for r in queues.reply_chain_roots(queue_frame(spark, rows)).collect()}
    assert got["m40"] == ("m0", "queue://SCREENING.REVIEW", 40)
    assert got["m1"] == ("m0", "queue://SCREENING.REVIEW", 1)
    assert got["a"] == got["b"] == got["into-loop"] == got["self"] == (None, None, None)
    assert got["orphan"] == ("orphan", "queue://REPLIES.REVIEW", 0)
    assert len(got) == 45


def test_pending_and_scan_need_names(spark):
    df = queue_frame(spark, [("x", None, None, "1", "queue://Q")])
    with pytest.raises(ValueError):
        queues.queue_scan(df, None)
    with pytest.raises(ValueError):
        queues.pending_messages(df, df.select("messageId").withColumn("client_id", df.messageId), None, "Q")


def test_consume_with_and_without_acknowledgement(spark, sf001, scratch):
    import os

    from msgshred.sinks import queues as sinks

    messages, acks = batch.queue_messages(spark, sf001), batch.queue_acks(spark, sf001)
    args = (spark, messages, acks, "archiver-01", "SCREENING.HITS")
    stores = (os.path.join(scratch, "acks"), os.path.join(scratch, "out"))
    first = sinks.consume(*args, False, *stores).count()
    assert sinks.consume(*args, False, *stores).count() == first > 0
    taken = sinks.consume(*args, True, *stores)
    assert taken.count() == first == taken.select("messageId").distinct().count()
    assert sinks.consume(*args, True, *stores).count() == 0
    assert sinks.consume(*args, False, *stores).count() == 0
    with pytest.raises(ValueError):
        sinks.consume(spark, messages, acks, None, "SCREENING.HITS", False, *stores)


def test_publish_refuses_overwrite_and_a_missing_queue(spark, scratch):
    from msgshred.sinks import queues as sinks

    rows = spark.createDataFrame([("a", None, "x,y")], "p string, q string, r string")
    with pytest.raises(ValueError):
        sinks.publish_rows(rows, "Q", scratch, mode="overwrite")
    with pytest.raises(ValueError):
        sinks.publish_rows(rows, None, scratch)
    folder = sinks.publish_rows(rows.union(rows), "Q", scratch)
    published = spark.read.parquet(folder).collect()
    assert [r["content"] for r in published] == ["[a,null,x,y]", "[a,null,x,y]"]
    assert len({r["messageId"] for r in published}) == 2 and published[0]["queue"] == "queue://Q"


def test_replay_dead_letters_once(spark, scratch):
    import os

    from msgshred.sinks import queues as sinks
    from msgshred.sinks import store
    from msgshred.sources.messages import QUEUE_ENVELOPE

    # Made-up dead letters for the test: intact, padded, cut off, another root, empty, NULL, a copy.
    rows = [
        ("<Hit id='1'/>", "c1", "Hit", "d1", "queue://DLQ.SCREENING"),
        ("\\n  <Hit id='2'><Score>1</Score></Hit>\\r\\n", None, None, "d2", "queue://DLQ.SCREENING"),
        ("<Hit id='3'><Score>", "c3", "Hit", "d3", "queue://DLQ.SCREENING"),
        ("<Other/>", None, "Hit", "d4", "queue://DLQ.SCREENING"),
        ("", None, None, "d5", "queue://DLQ.SCREENING"),
        (None, None, None, "d6", "queue://DLQ.SCREENING"),
        ("<Hit id='1'/>", "c1", "Hit", "d1", "queue://DLQ.SCREENING"),
        ("<Hit id='9'/>", None, None, "h9", "queue://SCREENING.HITS"),
    ]
    rows = [(c.replace("\\n", "\n").replace("\\r", "\r") if c else c, *rest) for c, *rest in rows]
    messages = queue_frame(spark, rows)
    paths = [os.path.join(scratch, n) for n in ("queues", "replayed", "quarantine")]
    first = sinks.replay_dead_letters(spark, messages, "DLQ.SCREENING", "SCREENING.HITS", *paths).collect()
    assert sorted(r["correlationId"] or "" for r in first) == ["", "c1"]
    assert {r["queue"] for r in first} == {"queue://SCREENING.HITS"}
    again = sinks.replay_dead_letters(spark, messages, "DLQ.SCREENING", "SCREENING.HITS", *paths).collect()
    assert again == []
    assert store.read_store(spark, paths[0], QUEUE_ENVELOPE).count() == 2
    quarantined = store.read_store(spark, paths[2], "messageId string").collect()
    assert sorted(r[0] for r in quarantined) == ["d3", "d4", "d5", "d6"]


def test_redelivery_delays(spark):
    import datetime as dt

    from helpers import topic_frame

    t = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [
        (1, "a", b"x", t), (1, "a", b"x", t + dt.timedelta(seconds=30)), (1, "a", b"x", t + dt.timedelta(seconds=90)),
        (2, "a", b"y", t), (2, "a", b"z", t + dt.timedelta(seconds=5)),
        (3, "a", None, t), (3, "a", None, t + dt.timedelta(seconds=10)),
        (4, "b", b"w", t),
    ]
    got = {r["topic"]: r for r in queues.redelivery_delays(topic_frame(spark, rows)).collect()}
    assert set(got) == {"a"}
    a = got["a"]
    assert (a["redelivered"], a["extra_copies"]) == (2, 3)
    assert a["delay_p50_seconds"] == 10.0 and a["delay_p99_seconds"] == 90.0
