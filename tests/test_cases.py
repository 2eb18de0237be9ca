"""Review cases against following every parent by hand."""

import os
import xml.dom.minidom as minidom

import pytest

from helpers import queue_frame
from msgshred.operators.cases import case_report
from msgshred.plans import batch

CASE, REPLY, OTHER = "queue://SCREENING.REVIEW", "queue://REPLIES.REVIEW", "queue://X"


def child(content, name):
    try:
        root = minidom.parseString((content or "").strip(" \t\r\n").encode()).documentElement
    except Exception:
        return None
    for c in root.childNodes:
        if c.nodeType == c.ELEMENT_NODE and c.tagName.rpartition(":")[2] == name:
            return "".join(t.data for t in c.childNodes if t.nodeType in (t.TEXT_NODE, t.CDATA_SECTION_NODE))
    return None


def brute(rows):
    by_id = {r[3]: r for r in rows}
    answered = {r[1] for r in by_id.values() if r[4] == REPLY}
    report = {i: [child(r[0], "ListId"), child(r[0], "CheckName"), 0, 0, []] for i, r in by_id.items() if r[4] == CASE}
    for i, r in by_id.items():
        if r[4] != REPLY:
            continue
        seen, at, steps = {i}, r[1], 1
        while at in by_id and by_id[at][4] != CASE and at not in seen:
            seen.add(at)
            at, steps = by_id[at][1], steps + 1
        if at in by_id and by_id[at][4] == CASE:
            case = report[at]
            case[2], case[3] = case[2] + 1, max(case[3], steps)
            decision = child(r[0], "State")
            if i not in answered and decision is not None:
                case[4] = sorted([*case[4], decision])
    return {i: tuple(v) for i, v in report.items()}


def got(df):
    return {r.messageId: (r.list_id, r.check_name, r.replies, r.longest, r.decisions) for r in df.collect()}


def test_cases_by_hand(spark):
    hit = " <Hit><ListId> L </ListId><CheckName/><ListId>2</ListId></Hit>\n"
    done = "<Decision><State>{}</State><State>no</State></Decision>"
    rows = [(hit, None, None, "c1", CASE), (None, "c1", None, "c2", CASE), ("<bad", "gone", None, "c3", CASE)]
    rows += [(done.format("b"), "c1", None, "r1", REPLY), (done.format("a"), "r1", None, "r2", REPLY), (done.format("a"), "x", None, "r3", REPLY), (None, "r1", None, "x", OTHER)]
    rows += [(done.format("z"), "c2", None, "r4", REPLY), (done.format("z"), "c2", None, "r4", REPLY), ("<a/>", "c2", None, "r5", REPLY)]
    rows += [(done.format("l"), "l2", None, "l1", REPLY), (done.format("l"), "l1", None, "l2", REPLY), (done.format("l"), "l1", None, "l3", REPLY), ("", "c9", None, "r9", REPLY)]
    rows += [(done.format(i), f"s{i - 1}" if i else "c3", None, f"s{i}", REPLY) for i in range(1000)]
    report = got(case_report(queue_frame(spark, rows)))
    assert report == brute(rows)
    assert report["c1"] == (" L ", "", 3, 3, ["a", "a"]) and report["c3"] == (None, None, 1000, 1000, ["999"])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cases_over_tables(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    rows = [tuple(r) for r in batch.queue_messages(spark, folder).collect()]
    assert got(batch.review_case_report(spark, folder)) == brute(rows)
