"""The wide path table against a DOM walk, over batches in which paths appear."""

import os
import xml.dom.minidom as minidom
from collections import Counter

import pyarrow.parquet as pq
import pytest

from msgshred import storage
from msgshred.plans import batch, jobs
from msgshred.streaming import wide


def texts_by_path(payload):
    """Direct text nodes per path; CDATA joins the text around it."""
    try:
        doc = minidom.parseString((payload or b"").decode("utf-8", "replace").encode())
    except Exception:
        return None
    found = {}

    def walk(element, path):
        path, run = (f"{path}/" if path else "") + element.tagName.rpartition(":")[2], ""
        for c in [*element.childNodes, None]:
            if c is not None and c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE):
                run += c.data
                continue
            if run:
                order.append((path, run))
            run = ""
            if c is not None and c.nodeType == c.ELEMENT_NODE:
                walk(c, path)

    order = []
    if doc.doctype is None:
        walk(doc.documentElement, "")
        for path, text in order:
            found.setdefault(path, []).append(text)
        return found
    return None


def expected(rows):
    parsed = [(r, t) for r in rows if (t := texts_by_path(r["payload"])) is not None]
    exists = {p for _, t in parsed for p, texts in t.items() if any(x.strip(" \t\r\n") for x in texts)}
    return Counter(
        str((r["topic"], r["id"], sum(p in exists for p in t), *[t.get(p, []) if p in exists else [] for p in jobs.SHOWN_PATHS.values()])) for r, t in parsed
    )


def got(df):
    return Counter(str((r.topic, r.id, r.filled, r.purpose, r.address, r.scores, r.alerts)) for r in df.collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_whole_tables(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    assert got(jobs.wide_path_table(spark, folder)) == expected(pq.read_table(f"{folder}/topic_messages.parquet").to_pylist())


def test_paths_appear_and_a_stopped_stream_resumes(spark, sf001, scratch, monkeypatch):
    live, state = os.path.join(scratch, "live"), os.path.join(scratch, "state")
    os.makedirs(live)
    table = pq.read_table(os.path.join(sf001, "topic_messages.parquet")).slice(0, 300)
    # made up: a path whose text is blank at first, and two that differ in case
    odd = [b"<Alert> <Text> </Text></Alert>", b"<Alert><Text>now</Text><text>other</text></Alert>"]
    first, second = (table.slice(i, 1).set_column(2, "payload", [[p]]) for i, p in enumerate(odd))
    pq.write_table(first, f"{live}/topic_messages.parquet")
    assert [r.filled for r in jobs.wide_path_table(spark, live, state=state).collect()] == [0]
    pq.write_table(second, f"{live}/topic_messages-2.parquet")
    pq.write_table(table, f"{live}/topic_messages-3.parquet")

    rename = storage.rename

    def stop(session, source, target):
        if "/rows/" in target:
            raise OSError("stopped between the two writes")
        return rename(session, source, target)

    with monkeypatch.context() as m:
        m.setattr(storage, "rename", stop)
        with pytest.raises(Exception, match="stopped"):
            jobs.wide_path_table(spark, live, state=state)
    rows = [*first.to_pylist(), *second.to_pylist(), *table.to_pylist()]
    assert got(jobs.wide_path_table(spark, live, state=state)) == expected(rows)
    assert {"Alert/Text", "Alert/text"} <= wide.read_catalogue(spark, f"{state}/table").keys()


def test_sample_gaps_count_the_messages_with_each_path(spark, sf001):
    def filled(payload):
        return {p for p, texts in (texts_by_path(payload) or {}).items() if any(t.strip(" \t\r\n") for t in texts)}

    messages = pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist()
    counts = Counter(p for r in messages if r["topic"].startswith("screening/") for p in filled(r["payload"]))
    (sample,) = (filled(r["document"].encode()) for r in pq.read_table(f"{sf001}/sample_documents.parquet").to_pylist() if r["name"] == "full_result.xml")
    got = {r.path: (r.in_sample, r.documents) for r in batch.sample_path_gaps(spark, sf001).collect()}
    assert got == {p: (p in sample, counts[p]) for p in counts.keys() | sample}
