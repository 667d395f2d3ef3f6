"""The line rule, UTF-8 repair and line formats, on rows built here."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronoline.functions import decode_payload, parse_line, render_text, window_start, wire_line

# Lines made up for the test: (line, expected (id, operation, ts_ms) or None when rejected).
LINE_CASES = [
    ("a,create,1000", ("a", "create", 1000)),
    ("a,create,1000,,,", ("a", "create", 1000)),
    (",,5", ("", "", 5)),
    (" a , b ,5", (" a ", " b ", 5)),
    ('"a",b,5', ('"a"', "b", 5)),
    ("a,b,+5", ("a", "b", 5)),
    ("a,b,-5", ("a", "b", -5)),
    ("a,b,007", ("a", "b", 7)),
    ("a,b,+007,,", ("a", "b", 7)),
    ("a,b,9223372036854775807", ("a", "b", 9223372036854775807)),
    ("a,b,-9223372036854775808", ("a", "b", -9223372036854775808)),
    ("﻿a,b,5", ("﻿a", "b", 5)),
    ("a\nb,op,5", ("a\nb", "op", 5)),
    ("a,b,9223372036854775808", None),
    ("a,create,1000,x", None),
    ('"a,x",b,5', None),
    ("a,create", None),
    ("a,create,", None),
    ("a,b, 5", None),
    ("a,b,5 ", None),
    ("a,b,5\n", None),
    ("a,b,5\r", None),
    ("a,b,5.0", None),
    ("id,operation,timeStamp", None),
    ("", None),
    (None, None),
    ("a,b,٥", None),
    ('{"id": "a"}', None),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LINE_CASES)], "i int, value string")
    got = {r.i: r.m for r in df.select("i", parse_line(F.col("value")).alias("m")).collect()}
    for i, (line, want) in enumerate(LINE_CASES):
        assert (tuple(got[i]) if got[i] is not None else None) == want, line


# Byte strings with invalid UTF-8 made up for the test.
BYTE_CASES = [b"ab\xffcd", b"\xed\xa0\x80x", b"\xc0\xafz", b"\xe2\x82", b"\xf0\x9f\x98", b"\x80\x80a",
              b"\xf4\x90\x80\x80", b"\xe0\x80\x80", b"ok,\xe2\x82\xac,5", b"", None, b"a,b,5\r\n"]


def test_decode_replaces_each_maximal_invalid_run(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BYTE_CASES)], "i int, data binary")
    got = {r.i: r.v for r in df.select("i", decode_payload(F.col("data")).alias("v")).collect()}
    for i, b in enumerate(BYTE_CASES):
        assert got[i] == (None if b is None else b.decode("utf-8", errors="replace"))


def test_render_and_wire_line_are_unescaped(spark):
    df = spark.createDataFrame([("a'b", "up,date", -5)], "id string, op string, ts long")
    row = df.select(
        render_text(F.col("id"), F.col("op"), F.col("ts")).alias("t"),
        wire_line(F.col("id"), F.col("op"), F.col("ts")).alias("w"),
    ).first()
    assert row.t == "Mutation{id='a'b', operation='up,date', timeStamp=-5}"
    assert row.w == "a'b,up,date,-5"


field = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6)


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(field, field, st.integers(-(2**63), 2**63 - 1)), min_size=1, max_size=15))
def test_encode_then_parse_round_trips_unless_a_comma(spark, rows):
    df = spark.createDataFrame(rows, "id string, operation string, ts_ms long")
    line = wire_line(F.col("id"), F.col("operation"), F.col("ts_ms"))
    out = df.select("id", "operation", "ts_ms", parse_line(line).alias("p")).collect()
    for r in out:
        if "," in r.id or "," in r.operation:
            continue
        assert tuple(r.p) == (r.id, r.operation, r.ts_ms)


@pytest.mark.parametrize("ts,start", [(4999, 0), (5000, 5000), (-1, -5000), (0, 0), (-5000, -5000)])
def test_window_start(spark, ts, start):
    got = spark.range(1).select(window_start(F.lit(ts).cast("bigint"), 5000).alias("s")).first().s
    assert got == start
