"""XML jobs over the sf0.01 topic table against a DOM walk of every payload."""

import collections
import datetime

import pyarrow.parquet as pq
import pytest
from xml.dom import Node

import brute
from msgshred.plans import batch


@pytest.fixture(scope="module")
def payloads(sf001):
    table = pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist()
    return [(r["topic"], r["id"], None if r["payload"] is None else r["payload"].decode("utf-8", "replace")) for r in table]


def test_leaf_paths(spark, sf001, payloads):
    expected = collections.Counter()
    for _, _, text in payloads:
        expected.update(brute.text_paths(text) or [])
    got = {r["path"]: r["documents"] for r in batch.xml_leaf_paths(spark, sf001).collect()}
    assert got == dict(expected)


def test_xpath_extract(spark, sf001, payloads):
    path = "ScreeningResult/Hit/CheckName"
    expected = collections.Counter((t, i, None if m is None else tuple(m)) for t, i, m in
                                   ((t, i, brute.texts_at(x, path)) for t, i, x in payloads))
    got = collections.Counter((r["topic"], r["id"], None if r["matches"] is None else tuple(r["matches"]))
                              for r in batch.xpath_extract(spark, sf001).collect())
    assert got == expected


def root_counts(text):
    doc = brute.parse(text)
    if doc is None:
        return None, None
    root = doc.documentElement
    nodes, elements, in_text = 0, 0, False
    for child in root.childNodes:
        if child.nodeType == Node.TEXT_NODE:
            if not in_text:
                nodes += 1
            in_text = True
            continue
        in_text = False
        nodes += 1
        elements += child.nodeType == Node.ELEMENT_NODE
    return nodes, elements


def test_child_counts(spark, sf001, payloads):
    expected = collections.Counter((t, i) + root_counts(x) for t, i, x in payloads)
    got = collections.Counter((r["topic"], r["id"], r["nodes"], r["elements"]) for r in batch.xml_child_count(spark, sf001).collect())
    assert got == expected


def test_hit_counts(spark, sf001, payloads):
    expected = collections.Counter()
    for topic, _, text in payloads:
        if not topic.startswith("screening/"):
            continue
        doc = brute.parse(text)
        if doc is None:
            continue
        for hit in [c for c in doc.documentElement.childNodes if c.nodeType == Node.ELEMENT_NODE and brute.local(c) == "Hit"]:
            ids = [c for c in hit.childNodes if c.nodeType == Node.ELEMENT_NODE and brute.local(c) == "ListId"]
            expected[None if not ids else "".join(brute.direct_texts(ids[0]))] += 1
    got = collections.Counter()
    for r in batch.hit_counts_by_list_day(spark, sf001).collect():
        got[r["list_id"]] += r["hits"]
    assert got == expected


def reason_of(payload):
    if payload is None:
        return "null_payload"
    if not payload.strip(b" \t\r\n"):
        return "empty_payload"
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    return None if brute.parse(text) is not None else "malformed"


def test_quarantine_reasons(spark, sf001):
    table = pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist()
    expected = collections.Counter((r["topic"], r["id"], reason_of(r["payload"])) for r in table)
    got = collections.Counter((r["topic"], r["id"], r["reason"]) for r in batch.topic_xml_quarantine_flags(spark, sf001).collect())
    assert got == expected


def first_at(doc, path):
    for p, e in brute.walk(doc.documentElement):
        if p == path:
            return "".join(brute.direct_texts(e))
    return None


def test_payment_fields(spark, sf001, payloads):
    base = "ScreeningResult/InputData/FilterRequest/Payment/"
    expected = collections.Counter()
    for topic, i, text in payloads:
        doc = brute.parse(text)
        if doc is None or brute.local(doc.documentElement) != "ScreeningResult":
            continue
        expected[(topic, i, first_at(doc, "ScreeningResult/InputData/FilterRequest/FraudRequestSegment/UniqueId"),
                  first_at(doc, base + "InstructedAmount/Currency"), first_at(doc, base + "ValueDate"),
                  first_at(doc, base + "SenderBank/BankId"), first_at(doc, base + "ReceiverBank/BankId"))] += 1
    got = collections.Counter((r["topic"], r["id"], r["unique_id"], r["currency"], r["value_date"], r["sender_bic"], r["receiver_bic"])
                              for r in batch.payment_fields_extract(spark, sf001).collect())
    assert got == expected


def test_estimates_stay_within_their_bounds(spark, sf001):
    exact = collections.defaultdict(set)
    for r in pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist():
        text = None if r["payload"] is None else r["payload"].decode("utf-8", "replace")
        doc = brute.parse(text)
        if doc is None or brute.local(doc.documentElement) != "ScreeningResult":
            continue
        key = (r["topic"], r["timestamp"].astimezone(datetime.timezone.utc).date())
        uid = first_at(doc, "ScreeningResult/InputData/FilterRequest/FraudRequestSegment/UniqueId")
        exact.setdefault(key, set())
        if uid is not None:
            exact[key].add(uid)
    rows = batch.approx_distinct_unique_ids(spark, sf001).collect()
    assert {(r["topic"], r["day"]) for r in rows} == set(exact)
    for r in rows:
        n = len(exact[(r["topic"], r["day"])])
        assert abs(r["unique_ids_est"] - n) <= 0.05 * n
    sizes = collections.defaultdict(list)
    for r in pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist():
        if r["payload"] is not None:
            sizes[r["topic"]].append(len(r["payload"]))
    for r in batch.payload_size_profile(spark, sf001).collect():
        values = sorted(sizes[r["topic"]])
        for q, est in ((0.5, r["p50_bytes"]), (0.99, r["p99_bytes"])):
            if not values:
                assert est is None
                continue
            assert est in values
            frac = sum(v <= est for v in values) / len(values)
            smallest = next(v for v in values if sum(x <= v for x in values) / len(values) >= q)
            assert abs(frac - q) <= 0.01 or est == smallest


def root_hits(doc):
    return [c for c in doc.documentElement.childNodes if c.nodeType == Node.ELEMENT_NODE and brute.local(c) == "Hit"]


def child_text(element, name):
    kids = [c for c in element.childNodes if c.nodeType == Node.ELEMENT_NODE and brute.local(c) == name]
    return None if not kids else "".join(brute.direct_texts(kids[0]))


def test_hit_score_quantiles_within_one_percent(spark, sf001, payloads):
    scores = collections.defaultdict(list)
    hits = collections.Counter()
    for topic, _, text in payloads:
        doc = brute.parse(text) if topic.startswith("screening/") else None
        if doc is None:
            continue
        for hit in root_hits(doc):
            name = child_text(hit, "CheckName")
            hits[name] += 1
            try:
                scores[name].append(float(child_text(hit, "Score").strip(" \t\r\n")))
            except (AttributeError, ValueError):
                pass
    for r in batch.hit_score_quantiles(spark, sf001).collect():
        values = sorted(scores[r["check_name"]])
        assert (r["hits"], r["scored"]) == (hits[r["check_name"]], len(values))
        for q, est in ((0.5, r["score_p50"]), (0.9, r["score_p90"])):
            exact = next(v for v in values if sum(x <= v for x in values) / len(values) >= q)
            assert abs(est - exact) <= 0.01 * abs(exact)


def content(node):
    if node.nodeType in (Node.TEXT_NODE, Node.CDATA_SECTION_NODE):
        return node.data
    if node.nodeType != Node.ELEMENT_NODE:
        return ""
    return "".join(content(c) for c in node.childNodes)


def first_descendant(element, name):
    for child in element.childNodes:
        if child.nodeType == Node.ELEMENT_NODE:
            if brute.local(child) == name:
                return child
            found = first_descendant(child, name)
            if found is not None:
                return found
    return None


def test_tag_lookup(spark, sf001, payloads):
    expected = collections.Counter()
    for topic, i, text in payloads:
        doc = brute.parse(text)
        if doc is None:
            continue
        kids = [c for c in doc.documentElement.childNodes if c.nodeType == Node.ELEMENT_NODE and "Hit" in brute.local(c)]
        for pos, kid in enumerate(kids, 1):
            vals = []
            for tag in ("ListId", "CheckName", "Score"):
                found = first_descendant(kid, tag)
                vals.append("" if found is None else content(found))
            expected[(topic, i, pos, *vals)] += 1
    got = collections.Counter((r["topic"], r["id"], r["position"], r["list_id"], r["check_name"], r["score"])
                              for r in batch.xml_tag_lookup(spark, sf001).collect())
    assert got == expected


def number_or_none(text, kind):
    try:
        return kind(text.strip(" \t\r\n")) if text is not None and text.strip(" \t\r\n").lstrip("+-").isdigit() else None
    except ValueError:
        return None


def test_entity_fields(spark, sf001, payloads):
    expected = collections.Counter()
    for topic, i, text in payloads:
        doc = brute.parse(text)
        if doc is None or brute.local(doc.documentElement) != "ScreeningResult":
            continue
        uid = first_at(doc, "ScreeningResult/InputData/FilterRequest/FraudRequestSegment/UniqueId")
        entities = [e for p, e in brute.walk(doc.documentElement) if p == "ScreeningResult/FilterData/Entity"]
        for epos, entity in enumerate(entities, 1):
            fields = [c for c in entity.childNodes if c.nodeType == Node.ELEMENT_NODE and brute.local(c) == "Field"]
            for fpos, field in enumerate(fields, 1):
                def attr(el, name):
                    return el.getAttribute(name) if el.hasAttribute(name) else None
                expected[(topic, i, uid, epos, fpos, number_or_none(attr(entity, "id"), int), attr(entity, "extraction"),
                          number_or_none(attr(field, "id"), int), attr(field, "path"), number_or_none(attr(field, "type"), int),
                          "".join(brute.direct_texts(field)))] += 1
    got = collections.Counter(tuple(r) for r in batch.entity_fields_flat(spark, sf001).drop("timestamp").collect())
    assert got == expected


def test_dotted_path_select(spark, sf001, payloads):
    expected = collections.Counter()
    for topic, i, text in payloads:
        doc = brute.parse(text)
        if doc is None:
            expected[(topic, i, None)] += 1
            continue
        found = []
        for p, e in brute.walk(doc.documentElement):
            if p == "ScreeningResult/FilterData/Entity/Field" and e.getAttribute("id") == "4" and e.hasAttribute("id"):
                found.extend(brute.direct_texts(e))
        expected[(topic, i, tuple(found))] += 1
    got = collections.Counter((r["topic"], r["id"], None if r["matches"] is None else tuple(r["matches"]))
                              for r in batch.dotted_path_select(spark, sf001).collect())
    assert got == expected


def test_hit_states(spark, sf001, payloads):
    expected = collections.Counter()
    for topic, _, text in payloads:
        if not topic.startswith("screening/"):
            continue
        doc = brute.parse(text)
        if doc is None:
            continue
        for hit in root_hits(doc):
            states = [c for c in hit.childNodes if c.nodeType == Node.ELEMENT_NODE and brute.local(c) == "State"]
            expected[states[0].getAttribute("state") if states and states[0].hasAttribute("state") else None] += 1
    got = collections.Counter()
    for r in batch.hit_states_by_day(spark, sf001).collect():
        got[r["state"]] += r["hits"]
    assert got == expected


def test_payload_decode(spark, sf001, payloads):
    got = collections.Counter((r["topic"], r["id"], r["payload"]) for r in batch.payload_decode(spark, sf001).collect())
    assert got == collections.Counter(payloads)


def test_message_envelope(spark, sf001, payloads):
    rows = batch.message_envelope(spark, sf001).collect()
    expected = collections.Counter((f"topic://{topic}", text) for topic, _, text in payloads)
    assert collections.Counter((r["queue"], r["content"]) for r in rows) == expected
    assert len({r["messageId"] for r in rows}) == len(rows)
    assert all(r["correlationId"] is None and r["jmsType"] is None for r in rows)
