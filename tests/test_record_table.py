"""The flat record table against a DOM walk, and days stored in any order."""

import datetime as dt
import os
import xml.dom.minidom as minidom
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from msgshred.operators import records
from msgshred.operators.record_types import value_kind
from msgshred.plans import jobs
from msgshred.sinks import parts, record_table


def values_by_place(payload):
    """Every place of a document, with the values of each element or attribute there; None for one of a record."""
    try:
        doc = minidom.parseString((payload or b"").decode("utf-8", "replace").encode())
    except Exception:
        return None
    if doc.doctype is not None or doc.documentElement.tagName != "ScreeningResult":
        return None
    found = defaultdict(list)

    def walk(element, place):
        inner = [c for c in element.childNodes if c.nodeType == c.ELEMENT_NODE]
        own = "".join(c.data for c in element.childNodes if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE))
        for name, value in element.attributes.items():
            found[(*place, f"_{name}")].append(value)
        record = inner or element.attributes.length
        if place:
            found[place].append(None if record else own)
        if record and own.strip():
            found[(*place, "_VALUE")].append(own)
        for child in inner:
            walk(child, (*place, child.tagName))

    walk(doc.documentElement, ())
    return found, repeated(doc.documentElement, ())


def repeated(element, place):
    inner = [c for c in element.childNodes if c.nodeType == c.ELEMENT_NODE]
    names = Counter(c.tagName for c in inner)
    here = {(*place, n) for n, count in names.items() if count > 1}
    return here.union(*[repeated(c, (*place, c.tagName)) for c in inner])


def test_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    messages = pq.read_table(f"{folder}/topic_messages.parquet").to_pylist()
    parsed = [(r, v) for r in messages if r["topic"].startswith("screening/") and (v := values_by_place(r["payload"]))]
    arrays = set().union(*[many for _, (_, many) in parsed])
    values = defaultdict(list)
    for _, (found, _) in parsed:
        for place, here in found.items():
            values[place] += here
    opened = [p for p in values if not any(p[:i] in arrays for i in range(1, len(p)))]
    columns = [p for p in opened if p in arrays or None not in values[p]]
    is_text = {p for p in columns if any(value_kind(v or "") == "string" for v in values[p]) or not any((v or "").strip() for v in values[p])}

    def filled(found):
        return sum(bool(found.get(p)) and (p in arrays or p in is_text or bool(found[p][0].strip())) for p in columns)

    def one(found, name):
        here = found.get(("InputData", "ns2:FilterRequest", "Payment", name))
        return here[0] if here else None

    expected = Counter((r["topic"], r["id"], filled(f), one(f, "ValueDate"), one(f, "Purpose")) for r, (f, _) in parsed)
    got = jobs.wide_record_table(spark, folder).collect()
    assert Counter((r.topic, r.id, r.filled, r.value_date, r.purpose) for r in got) == expected


# made-up messages whose fields change from day to day
DAYS = {
    "2026-03-02": ["<R><n>1.50</n><one>7</one><x>5</x><s a='1'/></R>", "<R><n> 2 </n><n2/></R>", "<Other/>", "<R>", None],
    "2026-03-03": ["<R><n>high</n><one>8</one><one>9</one><x k='v'>6</x></R>"],
    "2026-03-04": ["<R><N>4</N><s a='b'>t</s><p:n xmlns:p='u'>3</p:n></R>"] * 2,
}


def day_frame(spark, days):
    rows = [("t", i, dt.datetime.fromisoformat(f"{d}T23:59:59.999999+00:00"), text) for d in days for i, text in enumerate(DAYS[d])]
    return spark.createDataFrame(rows, record_table.MESSAGE)


def contents(spark, table):
    rows = record_table.read_records(spark, table)
    names = sorted(set(rows.columns) - {"topic"})
    return names, sorted(str([r[n] for n in names]) for r in rows.collect())


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0, 1]])
def test_days_in_any_order_give_one_table(spark, scratch, order):
    table, messages = os.path.join(scratch, "records"), day_frame(spark, DAYS)
    for i in order:
        assert record_table.store_day(messages, table, list(DAYS)[i], "R")
    rows = record_table.read_records(spark, table)
    types = dict(rows.dtypes)
    assert types["parsed||one"] == "array<bigint>" and types["parsed||x||_VALUE"] == "bigint" and types["parsed||s||_a"] == "string"
    assert types["parsed||N"] == "bigint" and types["parsed||n_"] == "string" and types["parsed||p:n||_VALUE"] == "bigint"
    first, blank, second, *third = sorted(rows.collect(), key=lambda r: (r.timestamp, r.id))
    assert (first["parsed||n_"], first["parsed||one"], first["parsed||x||_VALUE"], first["parsed||s||_a"]) == ("1.50", [7], 5, "1")
    assert (blank["parsed||n_"], blank["parsed||n2"], blank["parsed||one"]) == (" 2 ", "", None)
    assert (second["parsed||n_"], second["parsed||one"], second["parsed||x||_k"]) == ("high", [8, 9], "v")
    assert [(r["parsed||N"], r["parsed||p:n||_VALUE"], r["parsed||s||_VALUE"]) for r in third] == [(4, 3, "t")] * 2


def test_a_day_stored_again_is_replaced_with_its_schema(spark, scratch):
    table, messages = os.path.join(scratch, "records"), day_frame(spark, DAYS)
    for day in list(DAYS)[:2]:
        record_table.store_day(messages, table, day, "R")
    record_table.store_day(messages.where("false"), table, "2026-03-03", "R")
    alone = os.path.join(scratch, "alone")
    record_table.store_day(messages, alone, "2026-03-02", "R")
    assert contents(spark, table) == contents(spark, alone)
    assert dict(record_table.read_records(spark, table).dtypes)["parsed||n"] == "double"


def test_days_learned_first_are_written_once(spark, scratch):
    table, messages = os.path.join(scratch, "records"), day_frame(spark, DAYS)
    learned = record_table.learn_days(messages, table, "R")
    assert learned == dict.fromkeys(DAYS, True)
    written = []
    for day in DAYS:
        assert record_table.store_day(messages, table, day, "R", learned[day])
        written.append(parts.current(spark, table).parts)
    assert all(later[p] == folder for now, later in zip(written, written[1:]) for p, folder in now.items())
    one_by_one = os.path.join(scratch, "one-by-one")
    for day in DAYS:
        record_table.store_day(messages, one_by_one, day, "R")
    assert contents(spark, table) == contents(spark, one_by_one)
    assert record_table.learn_days(messages, table, "R") == dict.fromkeys(DAYS, False)


def test_inferred_schema_of_no_documents(spark):
    assert records.infer_schema(spark.createDataFrame([(None,), ("<r>",)], "text string")).fields == []
