"""Parsing, quarantining and encoding wire messages."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hotgrid.functions.numbers import parse_number
from hotgrid.operators.messages import classify_messages, encode_message, parse_messages


def _classify(spark, values, keep_commas=False):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, value STRING")
    rows = classify_messages(df, keep_commas=keep_commas).orderBy("id").collect()
    return [(r.x, r.y, r.text, r.reason) for r in rows]


def test_parse_cases(spark):
    got = _classify(
        spark,
        [
            "1932.9, 988.0, a fever b",
            "1, 2, fe, ver",
            "1, 2, dry, cough",
            "1, 2, a,b fever",
            "1, 2",
            "1e2, -5.5, headache",
            "abc, 2, fine",
            "1,2,fever",
            "1",
            None,
            "",
            "1, abc, x",
            "  3.5 , +7, text with  blanks ",
            "1, , ",
        ],
    )
    assert got[0] == (1932.9, 988.0, "a fever b", None)
    assert got[1] == (1.0, 2.0, "fever", None)
    assert got[2] == (1.0, 2.0, "drycough", None)
    assert got[3] == (1.0, 2.0, "a,b fever", None)
    assert got[4] == (1.0, 2.0, "", None)
    assert got[5] == (100.0, -5.5, "headache", None)
    assert got[6][3] == "bad_x"
    assert got[7][3] == "too_few_fields"
    assert got[8][3] == "too_few_fields"
    assert got[9][3] == "null_payload"
    assert got[10][3] == "too_few_fields"
    assert got[11][3] == "bad_y"
    assert got[12] == (3.5, 7.0, "text with  blanks ", None)
    assert got[13][3] == "bad_y"


def test_keep_commas(spark):
    got = _classify(spark, ["1, 2, fe, ver", "1, 2", "1, 2, a, b, c"], keep_commas=True)
    assert [g[2] for g in got] == ["fe, ver", "", "a, b, c"]


@pytest.mark.parametrize(
    "text,value",
    [
        ("12", 12.0),
        ("-3.5", -3.5),
        ("+7", 7.0),
        ("1e2", 100.0),
        ("1.2E8", 1.2e8),
        ("  692.46", 692.46),
        ("5.", 5.0),
        (".5", 0.5),
        ("NaN", float("nan")),
        ("Infinity", float("inf")),
        ("-Infinity", float("-inf")),
        ("abc", None),
        ("N/A", None),
        ("12,5", None),
        ("--3.1", None),
        ("+-3.1", None),
        ("", None),
        ("1d", None),
        ("0x1p3", None),
        ("inf", None),
        ("1e", None),
    ],
)
def test_number_forms(spark, text, value):
    got = spark.createDataFrame([(text,)], "s STRING").select(parse_number(F.col("s")).alias("v")).first().v
    if value is None:
        assert got is None
    elif math.isnan(value):
        assert math.isnan(got)
    else:
        assert got == value


def test_messages_with_line_breaks_and_unicode(spark):
    # Made-up posts for the test.
    got = _classify(spark, ["10, 20, line one\nline two", "10, 20, café \U0001f642 fièvre"])
    assert got[0][2] == "line one\nline two"
    assert got[1][2] == "café \U0001f642 fièvre"


def test_encode_round_trip(spark):
    points = [(1.0, 2.0), (1e7, -0.5), (float("nan"), 3.0), (float("inf"), float("-inf")), (562.1881586442994, 1e-7)]
    df = spark.createDataFrame([(i, x, y, "t, ext") for i, (x, y) in enumerate(points)], "id INT, x DOUBLE, y DOUBLE, text STRING")
    encoded = df.select("id", encode_message("x", "y", "text").alias("value"))
    back = parse_messages(encoded).orderBy("id").collect()
    assert len(back) == len(points)
    for (x, y), r in zip(points, back):
        assert (math.isnan(x) and math.isnan(r.x)) or r.x == x
        assert r.y == y
        assert r.text == "text"


def test_encode_null_is_null(spark):
    df = spark.createDataFrame([(None, 2.0, "a")], "x DOUBLE, y DOUBLE, text STRING")
    assert df.select(encode_message("x", "y", "text").alias("v")).first().v is None
