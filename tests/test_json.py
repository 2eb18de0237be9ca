"""JSON leaf paths against a direct walk, and typed parsing."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from msgshred.operators import json_paths


def walk(value, path="$"):
    if isinstance(value, dict) and value:
        for k, v in value.items():
            yield from walk(v, f"{path}.{k}")
    elif isinstance(value, list) and value:
        for i, v in enumerate(value):
            yield from walk(v, f"{path}[{i}]")
    else:
        yield path


leaves = st.none() | st.booleans() | st.integers(-5, 5) | st.text(max_size=3)
values = st.recursive(leaves, lambda c: st.lists(c, max_size=3) | st.dictionaries(st.sampled_from(["a", "B", "c d"]), c, max_size=3), max_leaves=8)


@settings(max_examples=100, deadline=None)
@given(values)
def test_leaf_paths_match_a_walk(value):
    assert json_paths.leaf_paths(json.dumps(value)) == sorted(set(walk(value)))


def test_bad_json_has_no_paths():
    for bad in [None, "", "{", '{"a": NaN}', "[1,]", "<x/>"]:
        assert json_paths.leaf_paths(bad) is None


def test_leaf_paths_count_documents(spark):
    rows = [('{"a": {"b": 1}, "c": []}',), ('{"a": {"b": null}}',), ("{bad",), (None,), ('{"a": {"b": 2}}',)]
    df = spark.createDataFrame(rows, "text string")
    got = {r["path"]: r["documents"] for r in json_paths.json_leaf_paths(df).collect()}
    assert got == {"$.a.b": 3, "$.c": 1}


def test_parse_json_record(spark):
    rows = [('{"PmtMethod": {"Mop": "ACH", "MsgType": 8, "ProdCode": null}, "x": 1}',), ('{"pmtmethod": {}}',), ("[1]",), ("{",), ("",), (None,)]
    df = spark.createDataFrame(rows, "c string")
    got = [r["p"] for r in df.select(json_paths.parse_json_record(F.col("c"), json_paths.PAYMENT_METHOD_SCHEMA).alias("p")).collect()]
    assert got[0]["PmtMethod"]["MsgType"] == "8" and got[0]["PmtMethod"]["ProdCode"] is None
    assert got[1]["PmtMethod"] is None
    assert got[2:] == [None, None, None, None]


def test_parse_rejects_trailing_text(spark):
    rows = [('{"PmtMethod": {"Mop": "A"}} x',), ('  {"PmtMethod": {"Mop": "A"}}\n',), ("null",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r["p"] for r in df.select(json_paths.parse_json_record(F.col("c"), json_paths.PAYMENT_METHOD_SCHEMA).alias("p")).collect()]
    assert got[0] is None and got[1]["PmtMethod"]["Mop"] == "A" and got[2] is None


def test_odd_json_neither_fails_nor_vanishes():
    assert json_paths.leaf_paths('{"a": ' + "7" * 5000 + "}") == ["$.a"]
    assert json_paths.is_json("[" * 100_000 + "]" * 100_000) in (True, False)
    for path in json_paths.leaf_paths('{"\\ud800": 1}'):
        path.encode("utf-8")


def test_numbers_keep_their_spelling(spark):
    # made up: numbers alone, inside an object, in texts, and the character that marks numbers
    text = '{"PmtMethod": {"Mop": 1.50, "MsgType": {"a": [1.50, "2.0", true], "b": -1e2}, "ProdCode": "3.0"}, "owner": {"name": "\ue0007 \\ue0008", "country": null}}'
    df = spark.createDataFrame([(text,)], "c string")
    p = df.select(json_paths.parse_json_record(F.col("c"), json_paths.PAYMENT_METHOD_SCHEMA).alias("p")).first()["p"]
    assert (p["PmtMethod"]["Mop"], p["PmtMethod"]["ProdCode"], p["owner"]["country"]) == ("1.50", "3.0", None)
    assert p["PmtMethod"]["MsgType"] == '{"a":[1.50,"2.0",true],"b":-1e2}' and p["owner"]["name"] == "\ue0007 \ue0008"
    paths = {"m": "$.PmtMethod.Mop", "t": "$.PmtMethod.MsgType", "b": "$.PmtMethod.MsgType.b", "n": "$.owner.name", "x": "$.x"}
    assert tuple(json_paths.extract_paths(df, "c", paths, []).first()) == ("1.50", '{"a":[1.50,"2.0",true],"b":-1e2}', "-1e2", "\ue0007 \ue0008", None)
