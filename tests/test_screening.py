"""Screening records, hit statistics and validation on small tables."""

import datetime as dt

from helpers import topic_frame
from pyspark.sql import functions as F

from msgshred.functions import xml as X
from msgshred.operators import quality, screening
from msgshred.sources.messages import decoded

# Made-up screening results for the test.
RESULT = (
    '<ScreeningResult><InputData><ns2:FilterRequest xmlns:ns2="urn:r"><Payment xmlns="urn:p">'
    "<ValueDate>2026-03-09</ValueDate><InstructedAmount><Currency>EUR</Currency><Amount> 0012.50 </Amount></InstructedAmount>"
    "<SenderBank><BankId>S1</BankId></SenderBank><ReceiverBank><BankId/></ReceiverBank></Payment>"
    "<FraudRequestSegment><UniqueId>U1</UniqueId></FraudRequestSegment></ns2:FilterRequest></InputData>"
    '<FilterData><Entity id=" 2 " extraction="BIC"><Field id="7" path="Bnf/Nm" type="2">Ann &amp; Bo</Field>'
    '<Field id="x">z</Field></Entity><Entity id="3"/></FilterData>'
    "<Hit><ListId>L1</ListId><CheckName>Name</CheckName><Score>0.5</Score></Hit>"
    "<Hit><ListId>L1</ListId><CheckName>Name</CheckName><Score>n/a</Score></Hit>"
    "<Hit><CheckName>Bank</CheckName><Score> 0.9 </Score></Hit></ScreeningResult>"
)
DAY1 = dt.datetime(2026, 3, 2, 10, 0)
DAY2 = dt.datetime(2026, 3, 3, 0, 0)


def frame(spark):
    rows = [
        (1, "screening/eu/instant", RESULT.encode(), DAY1),
        (2, "screening/eu/instant", RESULT.encode(), DAY2),
        (3, "screening/eu/card", b"<ScreeningResult><Hit><ListId>L2</ListId></Hit>", DAY1),
        (4, "alerts/eu", b"<Alert/>", DAY1),
        (5, "screening/eu/card", None, DAY1),
    ]
    return decoded(topic_frame(spark, rows))


def test_payment_fields(spark):
    rows = {r["id"]: r for r in screening.payment_fields(frame(spark), ["id"]).collect()}
    assert set(rows) == {1, 2}
    r = rows[1]
    assert (r["unique_id"], r["currency"], r["amount"], r["value_date"], r["sender_bic"], r["receiver_bic"]) == (
        "U1", "EUR", 12.5, "2026-03-09", "S1", "")


def test_entity_fields(spark):
    rows = sorted(screening.entity_fields(frame(spark), ["id"]).where("id = 1").collect(), key=lambda r: r["field_pos"])
    assert [(r["entity_pos"], r["field_pos"], r["entity_id"], r["field_id"], r["field_type"], r["text"]) for r in rows] == [
        (1, 1, 2, 7, 2, "Ann & Bo"),
        (1, 2, 2, None, None, "z"),
    ]
    assert rows[0]["unique_id"] == "U1" and rows[0]["extraction"] == "BIC"


def test_hit_counts_by_list_day(spark):
    got = {(r["list_id"], str(r["day"])): (r["hits"], r["messages"]) for r in screening.hit_counts_by_list_day(frame(spark)).collect()}
    assert got == {("L1", "2026-03-02"): (2, 1), (None, "2026-03-02"): (1, 1), ("L1", "2026-03-03"): (2, 1), (None, "2026-03-03"): (1, 1)}


def test_hit_score_quantiles(spark):
    got = {r["check_name"]: r for r in screening.hit_score_quantiles(frame(spark)).collect()}
    assert (got["Name"]["hits"], got["Name"]["scored"], got["Name"]["score_p50"]) == (4, 2, 0.5)
    assert got["Bank"]["score_p90"] == 0.9


def test_unique_ids_and_child_counts(spark):
    got = {(r["topic"], str(r["day"])): (r["messages"], r["unique_ids_est"]) for r in screening.unique_ids_by_topic_day(frame(spark)).collect()}
    assert got == {("screening/eu/instant", "2026-03-02"): (1, 1.0), ("screening/eu/instant", "2026-03-03"): (1, 1.0)}
    counts = {r["id"]: (r["nodes"], r["elements"]) for r in screening.child_counts(frame(spark), ["id"]).collect()}
    assert counts[1] == (5, 5) and counts[3] == (None, None) and counts[4] == (0, 0)


def test_tag_lookup_takes_full_text_of_first_descendant(spark):
    df = decoded(topic_frame(spark, [(1, "t", b"<r><MyHit><a><ListId>L<b>2</b></ListId></a><ListId>L3</ListId></MyHit><Other/><Hit/></r>", None)]))
    rows = screening.tag_lookup(df, "Hit", {"list_id": "ListId", "score": "Score"}, ["id"]).collect()
    assert [(r["position"], r["list_id"], r["score"]) for r in rows] == [(1, "L2", ""), (2, "", "")]


def test_only_the_texts_asked_for_leave_the_parse(spark):
    text = "<r><x:Hit xmlns:x='u'><a><b>1<c>2</c></b></a><b>3</b></x:Hit><Other><b>4</b></Other><HitList/></r>"
    docs = spark.createDataFrame([(1, text), (2, "<r>"), (3, None)], "id int, text string")
    found = docs.select("id", X.xml_child_contents(F.col("text"), "Hit", ["b", "c", "d"]).alias("found"))
    assert {r["id"]: r["found"] for r in found.collect()} == {1: [["12", "2", ""], ["", "", ""]], 2: None, 3: None}


def test_tag_lookup_of_repeated_and_odd_rows(spark):
    hit = "<r><Hit>a<!--k--><b>1<?pi v?>2<![CDATA[]]></b> <b>3</b></Hit>\n<Hit><b/></Hit></r>"
    plain = "<r><Hit>a<!--k--><b>1<?pi v?>2<c>&amp;</c><b>4</b>5</b> <b>3</b></Hit></r>"
    docs = spark.createDataFrame([(1, hit), (1, hit), (None, plain), (2, None), (3, ""), (4, "<r/>"), (5, plain + "x")], "id int, text string")
    rows = screening.tag_lookup(docs, "Hit", {"b": "b", "hit": "Hit"}, ["id"]).collect()
    assert sorted((r["id"] or 0, r["position"], r["b"], r["hit"]) for r in rows) == [
        (0, 1, "12&45", ""), (1, 1, "12", ""), (1, 1, "12", ""), (1, 2, "", ""), (1, 2, "", ""),
    ]


def test_quarantine_reasons_in_order(spark):
    rows = [
        (1, "t", None, None),
        (2, "t", b" \r\n\t", None),
        (3, "t", b"<a>\xff</a>", None),
        (4, "t", b"<a>", None),
        (5, "t", b"<!DOCTYPE a><a/>", None),
        (6, "t", b"<a/>", None),
        (7, "t", b"", None),
    ]
    got = {r["id"]: (r["valid"], r["reason"]) for r in quality.with_reason(topic_frame(spark, rows)).collect()}
    assert got == {
        1: (False, "null_payload"), 2: (False, "empty_payload"), 3: (False, "invalid_utf8"),
        4: (False, "malformed"), 5: (False, "malformed"), 6: (True, None), 7: (False, "empty_payload"),
    }
    rate = quality.malformed_rate_by_topic_day(topic_frame(spark, rows)).collect()[0]
    assert (rate["rows"], rate["valid"], rate["malformed"]) == (7, 1, 2)
    flags = {r["id"]: r["valid"] for r in quality.validate(topic_frame(spark, rows), ["id"]).collect()}
    assert flags == {1: False, 2: False, 3: True, 4: False, 5: False, 6: True, 7: False}


def test_hit_states_and_payment_volume(spark):
    states = {(r["state"], str(r["day"])): (r["hits"], r["messages"]) for r in screening.hit_states_by_day(frame(spark)).collect()}
    assert states == {(None, "2026-03-02"): (3, 1), (None, "2026-03-03"): (3, 1)}
    volume = {(r["currency"], str(r["day"])): (r["payments"], r["priced"], r["total_amount"]) for r in screening.payment_volume_by_currency_day(frame(spark)).collect()}
    assert volume == {("EUR", "2026-03-02"): (1, 1, 12.5), ("EUR", "2026-03-03"): (1, 1, 12.5)}
