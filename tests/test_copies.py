"""Masked copies and compacted message tables."""

import os
import xml.dom.minidom as minidom

import pytest

from helpers import topic_frame
from msgshred.functions.masking import masked
from msgshred.plans import batch, jobs
from msgshred.sinks import compaction, parts, store
from msgshred.sources.messages import TOPIC_ENVELOPE

ELEMENTS, ATTRIBUTES = frozenset(jobs.PERSONAL_ELEMENTS), frozenset(jobs.PERSONAL_ATTRIBUTES)


def events(document):
    """Elements, attributes and texts of a document in order, each text with where it stands."""
    out = []

    def walk(element):
        local = element.tagName.rpartition(":")[2]
        out.append(("open", element.tagName, False))
        out.extend((a.name, a.value, a.name.rpartition(":")[2] in ATTRIBUTES) for a in element.attributes.values())
        text = ""
        for c in [*element.childNodes, None]:
            if c is not None and c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE):
                text += c.data
            elif c is None or c.nodeType == c.ELEMENT_NODE:
                if text:
                    out.append(("text", text, local in ELEMENTS))
                text = ""
                if c is not None:
                    walk(c)

    try:
        doc = minidom.parseString(document.encode())
    except Exception:
        return None
    if doc.doctype is not None:
        return None
    walk(doc.documentElement)
    return out


def check_copy(document, copy, tokens):
    old = events(document or "")
    assert (copy is None) == (old is None)
    for (kind, value, personal), (kind2, value2, _) in zip(old or [], events(copy) if copy else [], strict=True):
        assert kind == kind2
        if personal and value.strip(" \t\r\n"):
            assert value2 != value and tokens.setdefault(value.strip(" \t\r\n"), value2) == value2
        else:
            assert value == value2


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_masked_messages_differ_in_personal_values_only(spark, data_dir, tables):
    folder, tokens = os.path.join(data_dir, tables), {}
    texts = {(r.topic, r.id, r.timestamp, len(r.text or "")): r.text for r in batch.topic_texts(spark, folder).where("topic like 'screening/%'").collect()}
    copies = jobs.masked_topic_copy(spark, folder).collect()
    assert len(copies) == batch.topics(spark, folder).where("topic like 'screening/%'").count()
    by_key = {}
    for (topic, i, when, _), text in texts.items():
        by_key.setdefault((topic, i, when), []).append(text)
    for r in copies:
        if len(by_key[r.topic, r.id, r.timestamp]) == 1:
            check_copy(by_key[r.topic, r.id, r.timestamp][0], r.payload, tokens)
    assert len(set(tokens.values())) == len(tokens) > 0


def test_masking_odd_documents():
    document = '<a:Nm xmlns:a="u" text=" x&#10;" user=" "> x <!--c-->y<Id/><Id>  </Id><b>&lt;&amp;]]&gt;&#13;</b><![CDATA[<z>]]></a:Nm>'
    check_copy(document, masked(document, ELEMENTS, ATTRIBUTES, b"k"), {})
    assert masked("<Id>x</Id>", ELEMENTS, ATTRIBUTES, b"k") != masked("<Id>x</Id>", ELEMENTS, ATTRIBUTES, b"other")
    assert masked("<!DOCTYPE a><a/>", ELEMENTS, ATTRIBUTES, b"") is None is masked("<a>", ELEMENTS, ATTRIBUTES, b"")


def test_compacting_keeps_every_message_once(spark, sf001, scratch, monkeypatch):
    messages, folders = batch.topics(spark, sf001), (f"{scratch}/store", f"{scratch}/days")
    pieces = [messages.where(f"id % 3 = {i}") for i in range(3)]

    def stream():
        source = spark.readStream.schema(TOPIC_ENVELOPE).option("recursiveFileLookup", "true").parquet(folders[0])
        query = source.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/seen")
        query.awaitTermination()
        return spark.read.schema(TOPIC_ENVELOPE).parquet(f"{scratch}/seen")

    def same(rows, expected):
        rows = rows.select(*expected.columns)
        return rows.exceptAll(expected).count() == 0 == expected.exceptAll(rows).count()

    for i in (0, 1):
        store.publish(pieces[i], folders[0], "p", i)
    assert same(compaction.read_messages(spark, *folders), pieces[0].union(pieces[1]))
    assert same(stream(), pieces[0].union(pieces[1]))
    with monkeypatch.context() as m:
        m.setattr(parts.storage, "write_text", lambda *_a: False if not m.undo() else None)
        assert compaction.compact(spark, *folders)  # the first try meets another change
    store.publish(pieces[2], folders[0], "p", 2)
    assert same(compaction.read_messages(spark, *folders), messages) and same(stream(), messages)
    assert compaction.compact(spark, *folders) and not compaction.compact(spark, *folders)
    rows = compaction.read_messages(spark, *folders)
    assert same(rows, messages) and same(stream(), messages)
    assert set(parts.current(spark, folders[1]).parts) == {str(r.day) for r in rows.select("day").distinct().collect()}


def test_messages_without_a_time_are_kept(spark, scratch):
    store.publish(topic_frame(spark, [(1, "t", b"x", None)]).selectExpr("id", "topic", "payload", "cast(null as timestamp) timestamp"), f"{scratch}/s", "p", 0)
    assert compaction.compact(spark, f"{scratch}/s", f"{scratch}/d") and compaction.read_messages(spark, f"{scratch}/s", f"{scratch}/d").count() == 1
