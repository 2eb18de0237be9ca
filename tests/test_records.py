"""Typed Hit records: parsing rules, JSON text, pretty XML round trip, flattening."""

import json

import pytest
from pyspark.sql import functions as F

from msgshred.operators import records

# Made-up Hit documents for the test.
HITS = [
    '<Hit entityId="1" id="0042"><ListId type="SAN" version="">L1</ListId><CheckName> Name </CheckName>'
    "<CheckDescription/><Threshold> 0.80 </Threshold><Score>n/a</Score><Explanation>\nline &amp; more\n</Explanation>"
    '<State state="OPEN" user="u1" date="20260305"/></Hit>',
    "<Hit><Score>1.5</Score></Hit>",
    "<Other><Score>1</Score></Other>",
    "<Hit><Score>1</Score>",
    None,
]


def parsed(spark):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(HITS)], "i int, content string")
    return records.parse_records(df, "content", records.HIT_SCHEMA, ["i"], root="Hit")


def test_parse_keeps_text_and_nulls_only_bad_fields(spark):
    rows = {r["i"]: r["parsed"] for r in parsed(spark).collect()}
    first = rows[0]
    assert first["CheckName"] == " Name " and first["CheckDescription"] == ""
    assert first["Threshold"] == 0.8 and first["Score"] is None and first["_id"] == 42
    assert first["Explanation"] == "\nline & more\n" and first["State"]["_date"] == 20260305
    assert rows[1]["Score"] == 1.5 and rows[1]["State"] is None
    assert rows[2] is None and rows[3] is None and rows[4] is None


def test_comments_do_not_split_a_value(spark):
    text = "<Hit><CheckName>L<!-- <Score>2</Score> -->M</CheckName><Explanation><![CDATA[a<!--b-->c]]></Explanation></Hit>"
    df = spark.createDataFrame([(0, text)], "i int, content string")
    row = records.parse_records(df, "content", records.HIT_SCHEMA, ["i"], root="Hit").first()["parsed"]
    assert (row["CheckName"], row["Explanation"], row["Score"]) == ("LM", "a<!--b-->c", None)


def test_names_match_exactly_and_first_elements_count(spark):
    text = '<Hit ID="7"><score>9</score><Score>1</Score><Score>2</Score><state state="x"/><State date="1"> </State><ListId/></Hit>'
    row = records.parse_records(spark.createDataFrame([(text,)], "content string"), "content", records.HIT_SCHEMA, [], root="Hit").first()["parsed"]
    assert (row["Score"], row["_id"], row["State"]["_date"], row["State"]["_state"]) == (1.0, None, 1, None)
    assert row["ListId"]["_VALUE"] is None and row["ListId"]["_type"] is None


def test_json_leaves_out_nulls_and_empty_objects(spark):
    df = parsed(spark).select("i", records.to_json_text(F.col("parsed"), records.HIT_SCHEMA).alias("json"))
    got = {r["i"]: r["json"] for r in df.collect()}
    assert json.loads(got[1]) == {"Score": 1.5}
    assert json.loads(got[0])["ListId"] == {"_VALUE": "L1", "_type": "SAN", "_version": ""}
    assert got[2] is None


def test_pretty_xml_parses_back_to_the_same_record(spark):
    df = parsed(spark).where("parsed is not null")
    xml = df.select("i", "parsed", records.to_pretty_xml(F.col("parsed"), "Hit").alias("xml"))
    again = records.parse_records(xml, "xml", records.HIT_SCHEMA, ["i"], root="Hit", name="again")
    back = xml.join(again, "i")
    for row in back.collect():
        assert row["xml"].startswith('<?xml version="1.0" encoding="UTF-8"?>\n<Hit')
        assert "\n    <" in row["xml"]
        assert row["again"] == row["parsed"], row["xml"]


def test_flatten_and_expand(spark):
    df = parsed(spark)
    flat = records.flatten_structs(df)
    assert "parsed||ListId||_VALUE" in flat.columns and "parsed||State||_date" in flat.columns
    assert flat.count() == df.count()
    expanded = records.struct_expand(df)
    assert expanded.columns == [f.name for f in records.HIT_SCHEMA.fields]
    clash = spark.createDataFrame([((1,), 2)], "a struct<b:int>, `a||b` int")
    with pytest.raises(ValueError):
        records.flatten_structs(clash)


def test_schema_inference_merges_all_rows(spark):
    df = spark.createDataFrame([("<r><a>1</a></r>",), ("<r><a>x</a><b>2</b><b>3</b></r>",), ("bad",)], "text string")
    paths = dict(records.schema_paths(records.infer_schema(df)))
    assert paths["a"] == "string" and paths["b[]"] == "bigint"
