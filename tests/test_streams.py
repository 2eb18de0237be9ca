"""Streaming jobs: restarts lose and repeat nothing, replayed batches publish nothing."""

import collections
import os
from concurrent.futures import ThreadPoolExecutor

import brute
import helpers
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from msgshred.plans import batch, jobs
from msgshred.sinks import store
from msgshred.sources.messages import QUEUE_ENVELOPE, TOPIC_ENVELOPE
from msgshred.streaming import jobs as S


def test_topic_stream_resumes_without_loss_or_repeat(spark, sf001, scratch):
    # Two runs over one checkpoint: the second run sees a second file and adds only its rows.
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    table = pq.read_table(os.path.join(sf001, "topic_messages.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(live, "topic_messages.parquet"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    S.topic_scan(spark, live, "screening/eu/instant", out, ck)
    first = spark.read.parquet(out).count()
    # More rows arrive as a new file of the table; the restarted stream adds only those.
    pq.write_table(table.slice(half), os.path.join(live, "topic_messages-0002.parquet"))
    S.topic_scan(spark, live, "screening/eu/instant", out, ck)
    S.topic_scan(spark, live, "screening/eu/instant", out, ck)
    got = spark.read.parquet(out)
    expected = batch.topics(spark, sf001).where(F.col("topic") == "screening/eu/instant")
    assert first > 0
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_publish_skips_a_batch_already_written(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    target = os.path.join(scratch, "store")
    assert store.publish(df, target, "w", 5)
    assert not store.publish(df.union(df), target, "w", 5)
    assert store.read_store(spark, target, "x int").count() == 2
    assert store.read_store(spark, os.path.join(scratch, "none"), "x int").count() == 0


def test_dedup_stream_passes_each_message_once_across_restarts(spark, sf001, scratch):
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    table = pq.read_table(os.path.join(sf001, "topic_messages.parquet"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    pq.write_table(table, os.path.join(live, "topic_messages.parquet"))
    S.dedup_redelivered(spark, live, out, ck)
    # The same rows arrive again in a new file: every one is a redelivery.
    pq.write_table(table, os.path.join(live, "topic_messages-0002.parquet"))
    S.dedup_redelivered(spark, live, out, ck)
    got = spark.read.schema(TOPIC_ENVELOPE).parquet(out)
    distinct = batch.topics(spark, sf001).select("topic", "id", "payload").distinct().count()
    assert got.count() == distinct
    assert got.select("topic", "id", "payload").distinct().count() == distinct


def test_durable_subscription_delivers_once_and_acknowledges(spark, sf001, scratch):
    acks = batch.queue_acks(spark, sf001)
    args = dict(acks=acks, delivered=os.path.join(scratch, "out"))
    S.durable_subscription(spark, sf001, "review-desk-2", "SCREENING.REVIEW", checkpoint=os.path.join(scratch, "ck"), **args)
    delivered = store.read_store(spark, args["delivered"], QUEUE_ENVELOPE)
    expected = (
        batch.queue_messages(spark, sf001)
        .where(F.col("queue") == "queue://SCREENING.REVIEW")
        .dropDuplicates(["messageId"])
        .join(acks.where(F.col("client_id") == "review-desk-2"), "messageId", "left_anti")
    )
    assert delivered.count() == expected.count() == delivered.select("messageId").distinct().count()
    assert S.own_acks(spark, args["delivered"]).where("client_id = 'review-desk-2' and queue = 'SCREENING.REVIEW'").count() == delivered.count()
    # A second subscription run with a new checkpoint re-reads everything but delivers nothing.
    S.durable_subscription(spark, sf001, "review-desk-2", "SCREENING.REVIEW", checkpoint=os.path.join(scratch, "ck2"), **args)
    assert store.read_store(spark, args["delivered"], QUEUE_ENVELOPE).count() == delivered.count()


def test_durable_subscription_refuses_a_schema(spark, sf001, scratch):
    import pytest

    with pytest.raises(ValueError):
        S.durable_subscription(
            spark, sf001, "c", "Q", batch.queue_acks(spark, sf001), scratch, scratch, schema=QUEUE_ENVELOPE
        )


def test_hits_to_queue_publishes_each_hit_as_its_source_text(spark, sf001, scratch):
    import xml.dom.minidom as minidom

    S.hits_to_queue(spark, sf001, os.path.join(scratch, "q"), os.path.join(scratch, "ck"))
    published = store.read_store(spark, os.path.join(scratch, "q"), QUEUE_ENVELOPE).collect()
    expected = 0
    ids = collections.Counter()
    for row in pq.read_table(os.path.join(sf001, "topic_messages.parquet")).to_pylist():
        if not row["topic"].startswith("screening/") or row["payload"] is None:
            continue
        text = row["payload"].decode("utf-8", "replace")
        if "<!DOCTYPE" in text:
            continue
        try:
            root = minidom.parseString(text.encode("utf-8")).documentElement
        except Exception:
            continue
        hits = sum(1 for c in root.childNodes if c.nodeType == c.ELEMENT_NODE and c.localName == "Hit")
        expected += hits
        uid = None
        for segment in root.getElementsByTagNameNS("*", "UniqueId"):
            uid = "".join(n.data for n in segment.childNodes if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE))
            break
        ids[uid] += hits
    assert len(published) == expected
    assert collections.Counter(r["correlationId"] for r in published) == ids
    assert len({r["messageId"] for r in published}) == expected
    for r in published[:200]:
        assert minidom.parseString(r["content"].encode("utf-8")).documentElement.tagName.endswith("Hit")
        assert (r["jmsType"], r["queue"]) == ("Hit", "queue://SCREENING.HITS")


def test_path_counts_survive_a_restart(spark, sf001, scratch):
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    table = pq.read_table(os.path.join(sf001, "topic_messages.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(live, "topic_messages.parquet"))
    published, ck = os.path.join(scratch, "paths"), os.path.join(scratch, "ck")
    S.path_discovery(spark, live, published, ck)
    pq.write_table(table.slice(half), os.path.join(live, "topic_messages-0002.parquet"))
    S.path_discovery(spark, live, published, ck)
    versions = store.read_store(spark, published, "path string, documents bigint, version bigint")
    latest = versions.agg(F.max("version")).first()[0]
    got = {r["path"]: r["documents"] for r in versions.where(F.col("version") == latest).collect()}
    whole = {r["path"]: r["documents"] for r in batch.xml_leaf_paths(spark, sf001).collect()}
    assert got == whole


def test_quarantine_stream_writes_every_row_once_across_restarts(spark, sf001, scratch):
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    table = pq.read_table(os.path.join(sf001, "topic_messages.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(live, "topic_messages.parquet"))
    valid, bad, ck = (os.path.join(scratch, n) for n in ("valid", "bad", "ck"))
    S.xml_quarantine(spark, live, valid, bad, ck)
    pq.write_table(table.slice(half), os.path.join(live, "topic_messages-0002.parquet"))
    S.xml_quarantine(spark, live, valid, bad, ck)
    S.xml_quarantine(spark, live, valid, bad, ck)
    schema = "id int, topic string, payload binary, timestamp timestamp, reason string, valid boolean"
    good = store.read_store(spark, valid, schema)
    broken = store.read_store(spark, bad, schema)
    assert good.count() + broken.count() == table.num_rows
    assert good.where("reason is not null").count() == 0 and broken.where("reason is null").count() == 0


def test_json_snapshot_keeps_only_the_last_non_empty_batch(spark, sf001, scratch):
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    table = pq.read_table(os.path.join(sf001, "topic_messages.parquet"))
    first = table.filter([t == "alerts/eu" for t in table.column("topic").to_pylist()])
    second = table.filter([t == "heartbeat/mq-node-1" for t in table.column("topic").to_pylist()])
    snapshot, ck = os.path.join(scratch, "snap"), os.path.join(scratch, "ck")
    pq.write_table(first, os.path.join(live, "topic_messages.parquet"))
    S.json_snapshot(spark, live, None, snapshot, ck)
    assert spark.read.text(S.snapshot_folder(spark, snapshot)).count() == first.num_rows
    pq.write_table(second, os.path.join(live, "topic_messages-0002.parquet"))
    S.json_snapshot(spark, live, None, snapshot, ck)
    after_second = sorted(r[0] for r in spark.read.text(S.snapshot_folder(spark, snapshot)).collect())
    assert len(after_second) <= second.num_rows and all("_node" in line or line == '{"parsed":{}}' for line in after_second)
    pq.write_table(second.slice(0, 0), os.path.join(live, "topic_messages-0003.parquet"))
    S.json_snapshot(spark, live, None, snapshot, ck)
    assert sorted(r[0] for r in spark.read.text(S.snapshot_folder(spark, snapshot)).collect()) == after_second


def test_each_batch_is_flattened_by_its_own_schema(spark, scratch):
    live, snapshot, flat, ck = (os.path.join(scratch, n) for n in ("live", "snapshot", "flat", "ck"))
    os.makedirs(live)
    # made-up messages: numbers in one batch, text and an array in the next; one isn't XML
    batches = [["<r k='v'><a>1.50</a><b><c>7</c></b></r>", "<r><a>2</a></r>", "{}"], ["<r><a>high</a><b><c>8</c></b><b/></r>"]]
    for n, texts in enumerate(batches):
        rows = [{"id": i, "topic": "t", "payload": t.encode(), "timestamp": helpers.T0} for i, t in enumerate(texts)]
        schema = pa.schema({"id": pa.int32(), "topic": pa.string(), "payload": pa.binary(), "timestamp": pa.timestamp("us", "UTC")})
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(live, f"topic_messages{'-2' * n}.parquet"))
        S.infer_flatten(spark, live, None, snapshot, flat, ck)
    rows = store.read_store(spark, flat, "topic string, id int, column string, value string, batch_id bigint").collect()
    assert sorted((r.batch_id, r.id, r.column, r.value) for r in rows) == [
        (0, 0, "parsed||_k", "v"), (0, 0, "parsed||a", "1.5"), (0, 0, "parsed||b||c", "7"), (0, 1, "parsed||a", "2.0"),
        (1, 0, "parsed||a", "high"), (1, 0, "parsed||b", '[{"c":8},{}]'),
    ]
    assert [r[0] for r in spark.read.text(S.snapshot_folder(spark, snapshot)).collect()] == ['{"parsed":{"a":"high","b":[{"c":8},{}]}}']


def test_two_statements_over_one_stream_at_once(spark, sf001, scratch):
    messages = pq.read_table(os.path.join(sf001, "topic_messages.parquet")).to_pylist()
    wanted = {"alerts": ("SELECT id, payload FROM messages WHERE topic LIKE 'alerts/%'", "alerts/"), "beats": ("SELECT id, payload FROM messages WHERE topic LIKE 'heartbeat/%'", "heartbeat/")}
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda n: S.sql_over_stream(spark, sf001, wanted[n][0], f"{scratch}/{n}", f"{scratch}/{n}-ck"), wanted))
    for name, (_, start) in wanted.items():
        got = collections.Counter((r.id, r.payload) for r in spark.read.parquet(f"{scratch}/{name}").collect())
        texts = ((r["id"], None if r["payload"] is None else r["payload"].decode("utf-8", "replace")) for r in messages if r["topic"].startswith(start))
        assert got == collections.Counter(texts)


def test_durable_subscription_across_batches_with_copies(spark, sf001, scratch):
    # The queue table arrives as three files, the last repeating rows of the first.
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    table = pq.read_table(os.path.join(sf001, "queue_messages.parquet"))
    third = table.num_rows // 3
    pq.write_table(table.slice(0, third), os.path.join(live, "queue_messages.parquet"))
    pq.write_table(table.slice(third), os.path.join(live, "queue_messages-0002.parquet"))
    pq.write_table(table.slice(0, third), os.path.join(live, "queue_messages-0003.parquet"))
    acks = batch.queue_acks(spark, sf001)
    args = dict(acks=acks, delivered=os.path.join(scratch, "out"))
    S.durable_subscription(spark, live, "archiver-01", "SCREENING.HITS", checkpoint=os.path.join(scratch, "ck"), max_files=1, **args)
    delivered = store.read_store(spark, args["delivered"], QUEUE_ENVELOPE)
    expected = (
        batch.queue_messages(spark, sf001)
        .where(F.col("queue") == "queue://SCREENING.HITS")
        .dropDuplicates(["messageId"])
        .join(acks.where(F.col("client_id") == "archiver-01"), "messageId", "left_anti")
    )
    assert delivered.count() == expected.count() == delivered.select("messageId").distinct().count()
    assert len([n for n in os.listdir(args["delivered"]) if not n.startswith("_")]) == 3


def test_shredding_streams_match_the_dom_over_two_files_and_a_restart(spark, sf001, scratch):
    live, topic = os.path.join(scratch, "live"), "screening/eu/instant"
    os.makedirs(live)
    table = pq.read_table(os.path.join(sf001, "topic_messages.parquet"))
    half = table.num_rows // 2
    paths = ["ScreeningResult/Hit/ListId", "ScreeningResult/InputData/FilterRequest/FraudRequestSegment/UniqueId", "no/such"]
    out, one, ck = (os.path.join(scratch, n) for n in ("out", "one", "ck"))
    for name, part in (("topic_messages", table.slice(0, half)), ("topic_messages-0002", table.slice(half))):
        pq.write_table(part, os.path.join(live, f"{name}.parquet"))
        S.xml_shred(spark, live, topic, paths, out, ck)
        S.single_xpath(spark, live, topic, paths[0], one, ck + "-one")
    expected, single = collections.Counter(), collections.Counter()
    for row in table.to_pylist():
        if row["topic"] != topic:
            continue
        text = None if row["payload"] is None else row["payload"].decode("utf-8", "replace")
        for path in paths:
            texts = brute.texts_at(text, path)
            expected[row["id"], path, str(texts)] += 1
            single[row["id"], str(texts)] += path == paths[0]
    assert sum(expected.values()) > 100 and any("[]" not in k[2] for k in expected)
    assert collections.Counter((r["id"], r["path"], str(r["matches"])) for r in spark.read.parquet(out).collect()) == expected
    assert collections.Counter((r["id"], str(r["matches"])) for r in spark.read.parquet(one).collect()) == +single


def test_republished_messages_keep_their_payloads(spark, sf001):
    source = batch.topics(spark, sf001).where("topic = 'screening/eu/instant'").select("payload")
    sent = jobs.topic_stream_sink(spark, sf001, "screening/eu/instant", "archive/x")
    assert sent.select("payload").exceptAll(source).count() == 0 and source.exceptAll(sent.select("payload")).count() == 0
    assert [r[0] for r in sent.select("topic").distinct().collect()] == ["archive/x"]
    assert sent.where("id not between 1 and 65535").count() == 0


def test_a_subscriber_with_kept_state_gets_nothing_twice(spark, sf001, scratch):
    state = os.path.join(scratch, "state")
    assert jobs.durable_subscription_scan(spark, sf001, state=state).count() > 0
    assert jobs.durable_subscription_scan(spark, sf001, state=state).count() == 0
    assert jobs.durable_subscription_scan(spark, sf001).count() > 0


def test_every_row_of_a_batch_is_printed(capsys):
    S.print_rows(iter([(i, "x" * 30, None) for i in range(50)]), 20)
    assert capsys.readouterr().out.splitlines() == [f"{i}|{'x' * 20}|NULL" for i in range(50)]


def test_acknowledgements_reach_a_queue_as_texts(spark, sf001):
    acks = pq.read_table(f"{sf001}/queue_acks.parquet").to_pylist()
    shown = ["null" if v is None else v for r in acks for v in (r["client_id"], r["messageId"], r["queue"])]
    expected = sorted(f"[{a},{b},{c}]" for a, b, c in zip(shown[::3], shown[1::3], shown[2::3], strict=True))
    sent = jobs.queue_stream_sink(spark, sf001, "EXPORT.X").collect()
    assert sorted(r["content"] for r in sent) == expected
    assert {r["queue"] for r in sent} == {"queue://EXPORT.X"} and len({r["messageId"] for r in sent}) == len(sent)


def table_in_parts(scratch):
    """A topic table that is a folder of two part files."""
    live = os.path.join(scratch, "live")
    os.makedirs(os.path.join(live, "topic_messages.parquet"))
    schema = pa.schema({"id": pa.int32(), "topic": pa.string(), "payload": pa.binary(), "timestamp": pa.timestamp("us", "UTC")})
    for part in (1, 2):
        rows = [{"id": 10 * part + i, "topic": topic, "payload": f"<a><b>{part}</b></a>".encode(), "timestamp": i} for i, topic in enumerate(["alerts/x", "news"])]
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(live, "topic_messages.parquet", f"part-{part}.parquet"))
    return live


def test_json_snapshot_of_a_table_in_parts(spark, scratch):
    assert sorted(r["json"] for r in jobs.json_snapshot_sink(spark, table_in_parts(scratch)).collect()) == ['{"parsed":{"b":1}}'] * 2 + ['{"parsed":{"b":2}}'] * 2


def test_a_statement_over_a_table_in_parts(spark, scratch):
    assert sorted(r["id"] for r in jobs.sql_over_stream(spark, table_in_parts(scratch)).collect()) == [10, 20]


def test_one_path_of_a_table_in_parts(spark, scratch):
    found = jobs.stream_single_xpath(spark, table_in_parts(scratch), "news", "a/b").collect()
    assert sorted((r["id"], r["matches"]) for r in found) == [(11, ["1"]), (21, ["2"])]


def test_shredding_a_table_in_parts(spark, scratch):
    live = table_in_parts(scratch)
    pq.write_table(pa.table({"name": ["s"], "document": ["<a><b>x</b><c>y</c></a>"]}), os.path.join(live, "sample_documents.parquet"))
    found = jobs.stream_xml_shred(spark, live, "news", "s").collect()
    assert sorted((r["id"], r["path"], r["matches"]) for r in found) == [(11, "a/b", ["1"]), (11, "a/c", []), (21, "a/b", ["2"]), (21, "a/c", [])]


def empty_table(scratch):
    live = os.path.join(scratch, "empty")
    os.makedirs(os.path.join(live, "topic_messages.parquet"))
    return live


def test_a_statement_over_a_table_without_messages(spark, scratch):
    found = jobs.sql_over_stream(spark, empty_table(scratch), "SELECT id, length(payload) AS n FROM messages")
    assert (found.dtypes, found.count()) == ([("id", "int"), ("n", "int")], 0)


def test_one_path_of_a_table_without_messages(spark, scratch):
    found = jobs.stream_single_xpath(spark, empty_table(scratch))
    assert (found.columns, found.count()) == (["topic", "id", "timestamp", "matches"], 0)


def test_shredding_a_table_without_messages(spark, scratch):
    live = empty_table(scratch)
    pq.write_table(pa.table({"name": ["s"], "document": ["<a><b>x</b></a>"]}), os.path.join(live, "sample_documents.parquet"))
    found = jobs.stream_xml_shred(spark, live, "news", "s")
    assert (found.columns, found.count()) == (["topic", "id", "timestamp", "path", "matches"], 0)
