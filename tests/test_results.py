"""Screening results read by the library against a DOM walk over whole tables, odd ones too, and by hand."""

import os
import re
import xml.dom.minidom as minidom
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from helpers import topic_frame
from msgshred.operators import results
from msgshred.plans import batch, jobs
from msgshred.sinks import hits
from msgshred.sources.messages import read_table

TABLES = pytest.mark.parametrize("tables", ["sf0.01", "odd"])
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parsed(text, root="ScreeningResult"):
    try:
        doc = minidom.parseString(text.encode())
    except Exception:
        return None
    top = doc.documentElement
    return top if doc.doctype is None and top.tagName.rpartition(":")[2] == root else None


def at(element, path):
    found = [element]
    for name in path.split("/"):
        found = [c for e in found for c in e.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName.rpartition(":")[2] == name]
    return found


def text(element):
    return "".join(c.data for c in element.childNodes if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE))


def first(element, path):
    found = at(element, path)
    return text(found[0]) if found else None


def attr(element, name):
    return element.getAttribute(name) if element.hasAttribute(name) else None


def number(value, kind=float):
    value = (value or "").strip(" \t\r\n")
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" if kind is not int else r"[+-]?[0-9]+"
    return kind(value) if re.fullmatch(pattern, value) else None


def messages_of(spark, folder):
    """Each distinct screening message with its earliest time, and its root element or None."""
    received = {}
    for r in batch.topics(spark, folder).where("topic like 'screening/%'").collect():
        key = (r.topic, r.id, None if r.payload is None else bytes(r.payload))
        received[key] = min(received.get(key, r.timestamp), r.timestamp)
    return {k: (when, parsed((k[2] or b"").decode("utf-8", "replace"))) for k, when in received.items()}


REQUEST = "InputData/FilterRequest"


@TABLES
def test_hits_table(spark, data_dir, tables):
    folder, want = os.path.join(data_dir, tables), []
    for (topic, i, _), (when, top) in messages_of(spark, folder).items():
        for position, hit in enumerate(at(top, "Hit") if top else [], 1):
            entity = number(attr(hit, "entityId"), int)
            screened = [text(f) for e in at(top, "FilterData/Entity") if entity is not None and number(attr(e, "id"), int) == entity for f in at(e, "Field")]
            want.append((
                topic, i, when, first(top, f"{REQUEST}/FraudRequestSegment/UniqueId"), first(top, f"{REQUEST}/Payment/InstructedAmount/Currency"),
                number(first(top, f"{REQUEST}/Payment/InstructedAmount/Amount")), position, number(attr(hit, "id"), int), entity, first(hit, "ListId"),
                first(hit, "CheckName"), number(first(hit, "Score")), [attr(f, "text") for f in at(hit, "Matches/Field") if attr(f, "text") is not None], screened,
            ))
    got = jobs.screening_hits_table(spark, folder)
    assert Counter(map(str, map(tuple, got.collect()))) == Counter(map(str, want)) and want


def test_loading_again_adds_nothing(spark, sf001, scratch):
    topics = batch.topics(spark, sf001)
    early, late = topics.where("id % 3 = 0"), topics.where("id % 3 < 2")
    assert hits.load_hits(late, scratch) and hits.load_hits(early, scratch) is False
    assert hits.load_hits(topics, scratch) and not hits.load_hits(topics, scratch)
    whole = jobs.screening_hits_table(spark, sf001)
    got = hits.read_hits(spark, scratch)
    assert got.exceptAll(whole).count() == 0 == whole.exceptAll(got).count()
    bad = sum(top is None for _, top in messages_of(spark, sf001).values())
    assert hits.read_rejected(spark, scratch).count() == bad > 0


@TABLES
def test_thresholds(spark, data_dir, tables):
    folder, want = os.path.join(data_dir, tables), defaultdict(lambda: [0, 0, 0, 0])
    for _, top in messages_of(spark, folder).values():
        own = defaultdict(list)
        for hit in at(top, "Hit") if top else []:
            state = at(hit, "State")
            own[first(hit, "CheckName")].append((number(first(hit, "Score"), Decimal), attr(state[0], "state") if state else None))
        for check, found in own.items():
            for t in range(50, 101, 5):
                states = [s for score, s in found if score is not None and score >= Decimal(t) / 100]
                for i, n in enumerate([len(states), bool(states), states.count("ESCALATED"), states.count("FALSE_POSITIVE")]):
                    want[check, Decimal(t) / 100][i] += n
    got = batch.threshold_backtest(spark, folder).collect()
    assert {(r.check_name, r.threshold): list(r)[2:] for r in got} == want and len(got) == len(want)


def plain(names):
    return {n for n in (re.sub("[ \t\r\n]+", " ", x.translate(LETTERS)).strip(" ") for x in names) if n}


def close(a, b):
    if a == b or len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def parties(top):
    return {p: plain(text(e) for e in at(top, f"{REQUEST}/Payment/{p}/Nm")) for p in ("Org", "Bnf")}


def flags(top):
    return plain(attr(f, "text") or "" for f in at(top, "Hit/Matches/Field"))


@TABLES
def test_missed_names(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    tops = {k: top for k, (_, top) in messages_of(spark, folder).items() if top}
    flagged = set().union(*map(flags, tops.values()))
    near = {n: {f for f in flagged if abs(len(f) - len(n)) < 2 and close(f, n)} for top in tops.values() for names in parties(top).values() for n in names}
    want = Counter(
        (k[0], k[1], first(top, f"{REQUEST}/FraudRequestSegment/UniqueId"), p, n, f)
        for k, top in tops.items() for p, names in parties(top).items() for n in names if not near[n] & flags(top) for f in near[n]
    )
    assert Counter(map(tuple, batch.missed_name_matches(spark, folder).collect())) == want


@TABLES
def test_payment_links(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    payments = [set().union(*parties(top).values()) for _, top in messages_of(spark, folder).values() if top]
    start = set()
    for r in read_table(spark, folder, "sample_documents").collect():
        if top := parsed(r.document or ""):
            start |= flags(top).union(*parties(top).values())
    check_links(batch.payment_links(spark, folder), payments, start)


def check_links(got, payments, start):
    steps, last = dict.fromkeys(start, 0), start
    while last:
        last = set().union(*(p for p in payments if p & last)) - steps.keys()
        steps |= dict.fromkeys(last, max(steps.values()) + 1)
    want = {n: (sum(n in p for p in payments), steps.get(n)) for n in set().union(*payments)}
    assert {r.name: (r.payments, r.steps) for r in got.collect()} == want


def test_long_ways_and_circles_between_payments(spark):
    def payment(a, b, flagged=""):
        hit = f'<Hit><Matches><Field text="{flagged}"/></Matches></Hit>'
        return f"<ScreeningResult><InputData><FilterRequest><Payment><Org><Nm>{a}</Nm></Org><Bnf><Nm>{b}</Nm></Bnf></Payment></FilterRequest></InputData>{hit}</ScreeningResult>"

    pairs = [(f"n{i}", f"N{i + 1} ") for i in range(20)] + [("n3", "n0"), ("x", "y"), ("y", "x"), ("alone", "")]
    messages = topic_frame(spark, [(i, "screening/a", payment(*p).encode(), None) for i, p in enumerate(pairs)])
    samples = spark.createDataFrame([(payment("q", "q", " N0"),), ("<bad",), (None,)], "document string")
    check_links(results.payment_links(messages, samples), [plain(p) for p in pairs], {"n0", "q"})
    one = topic_frame(spark, [(1, "screening/a", payment("Anna Smith", "bob", "zzzz").encode(), None), (2, "screening/a", payment("xx", "yy", "ana smith").encode(), None), (3, "screening/b", payment("anna smith", "xx", "anna smiths").encode(), None)])
    assert {(r.id, r.name, r.flagged) for r in results.missed_names(one).collect()} == {(1, "anna smith", "ana smith"), (1, "anna smith", "anna smiths")}


