"""Payload decoding, the ``id,operation,ts_ms`` line parser and line formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid line, matched against the whole text (\A ... \z, so no trailing newline
# slips through): id and operation are any characters but commas, the time is an
# optional sign and ASCII digits, and any number of trailing commas may follow.
LINE_PATTERN = r"\A([^,]*),([^,]*),([+-]?[0-9]+),*\z"


def decode_payload(data: Column) -> Column:
    """Bytes to text as UTF-8; each maximal invalid byte run becomes one U+FFFD.

    Null stays null and empty bytes give the empty string; valid text is kept
    exactly (no trimming or normalization).
    """
    return F.make_valid_utf8(data.cast("string"))


def is_valid_payload(data: Column) -> Column:
    """Whether non-null bytes are well-formed UTF-8 (null for null bytes)."""
    return F.is_valid_utf8(data.cast("string"))


def parse_line(value: Column) -> Column:
    """Parse one line into ``struct<id, operation, ts_ms>``, or null if malformed.

    The number must fit a signed 64-bit integer; id and operation are taken as
    written, quotes and spaces included.  One regex test decides the shape and
    a single split yields the fields, so each line is scanned twice at most.
    """
    parts = F.split(value, ",", -1)
    # get() yields null past the end (ANSI mode makes getItem throw there), so
    # the fields are safe to evaluate in any order on any line.
    ts = F.get(parts, 2).try_cast("bigint")
    ok = value.rlike(LINE_PATTERN) & ts.isNotNull()
    return F.when(
        ok,
        F.struct(
            F.get(parts, 0).alias("id"),
            F.get(parts, 1).alias("operation"),
            ts.alias("ts_ms"),
        ),
    )


def wire_line(id_col: Column, operation: Column, ts_ms: Column) -> Column:
    """``id,operation,ts_ms`` in plain decimal, nothing escaped (null if any part is)."""
    return F.concat(id_col, F.lit(","), operation, F.lit(","), ts_ms.cast("string"))


def render_text(id_col: Column, operation: Column, ts_ms: Column) -> Column:
    """The console form ``Mutation{id='..', operation='..', timeStamp=..}``, unescaped."""
    return F.concat(
        F.lit("Mutation{id='"),
        id_col,
        F.lit("', operation='"),
        operation,
        F.lit("', timeStamp="),
        ts_ms.cast("string"),
        F.lit("}"),
    )
