"""Built-in-expression helpers: topic filters, text forms, column selection."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from msgshred.functions.text import row_text, utc_text
from msgshred.functions.topics import topic_filter
from msgshred.operators.reshape import first_n_columns

TOPICS = ["a", "a/b", "a/b/c", "a//c", "A/b", "a/b/", "/a", ""]


def match(spark, pattern):
    df = spark.createDataFrame([(t,) for t in TOPICS] + [(None,)], "topic string")
    return sorted(r[0] for r in df.where(topic_filter(F.col("topic"), pattern)).collect())


@pytest.mark.parametrize(
    "pattern,expected",
    [
        ("a/+", ["a/b"]),
        ("a/#", ["a", "a//c", "a/b", "a/b/", "a/b/c"]),
        ("+/+/+", ["a//c", "a/b/", "a/b/c"]),
        ("#", sorted(TOPICS)),
        ("a/b", ["a/b"]),
        ("+", ["", "a"]),
    ],
)
def test_topic_filters(spark, pattern, expected):
    assert match(spark, pattern) == sorted(expected)


def test_bad_filters_are_refused():
    for bad in ["a/#/b", "a/b#", "a+/b"]:
        with pytest.raises(ValueError):
            topic_filter(F.col("topic"), bad)


def test_utc_text_ignores_session_zone(spark):
    ts = [dt.datetime(2026, 3, 2, 1, 2, 3), dt.datetime(2026, 3, 2, 1, 2, 3, 450000), dt.datetime(1969, 12, 31, 23, 59, 59, 1)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(utc_text(F.col("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2026-03-02 01:02:03", "2026-03-02 01:02:03.45", "1969-12-31 23:59:59.000001"]
    assert shifted.count() == 3


def test_row_text_writes_null_and_keeps_values(spark):
    df = spark.createDataFrame([("a,b", None, "", "x\ny")], "p string, q string, r string, s string")
    assert df.select(row_text(*[F.col(c) for c in df.columns])).first()[0] == "[a,b,null,,x\ny]"


def test_first_n_columns_takes_exactly_one_table(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert first_n_columns(df).columns == ["a", "b"]
    assert first_n_columns(df, n=9).columns == ["a", "b", "c"]
    with pytest.raises(ValueError):
        first_n_columns(df, df)
    with pytest.raises(ValueError):
        first_n_columns()


def test_numbers_accept_only_plain_decimal_text(spark):
    from msgshred.functions.numbers import to_double, to_long

    texts = [" 0012.50 ", "1e3", ".5", "-7", "n/a", "1.5d", "0x10", "NaN", "Infinity", "", None, "\t42\n", "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(to_double(F.col("t")).alias("d"), to_long(F.col("t")).alias("l")).collect()
    assert [r["d"] for r in rows] == [12.5, 1000.0, 0.5, -7.0, None, None, None, None, None, None, None, 42.0, 1e20]
    assert [r["l"] for r in rows] == [None, None, None, -7, None, None, None, None, None, None, None, 42, None]
