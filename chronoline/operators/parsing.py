"""From text lines to typed mutations, with every reject kept visible.

The line rule: ``id,operation,ts_ms`` where id and operation hold no comma,
the time is an optional sign and ASCII digits fitting 64 bits, and trailing
commas are allowed.  Parsed rows are *valid mutations*; those whose time also
maps to a timestamp are *timed events*, the only input of event-time jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoline.functions import event_time, in_event_time_range, parse_line


def parse_mutations(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Every line with its parse: ``*keep, id, operation, ts_ms, valid``.

    Malformed or null lines get null fields and ``valid = false``.
    """
    keep = ["seq"] if keep is None else keep
    parsed = lines.select(*keep, parse_line(F.col(value)).alias("_m"))
    return parsed.select(
        *keep,
        F.col("_m.id").alias("id"),
        F.col("_m.operation").alias("operation"),
        F.col("_m.ts_ms").alias("ts_ms"),
        F.col("_m").isNotNull().alias("valid"),
    )


def valid_mutations(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Only well-formed lines, as ``id, operation, ts_ms, *keep``; rejects vanish silently."""
    keep = ["seq", "arrival_ms"] if keep is None else keep
    # Exploding a list of zero or one parsed rows drops rejects without a
    # Filter, so later filters on the parsed fields stay above the parse
    # instead of being pushed below it with the whole parse repeated inside.
    # A null list explodes to nothing, so rejects need no lambda either.
    parsed = parse_line(F.col(value))
    one_or_none = F.when(parsed.isNotNull(), F.array(parsed))
    return lines.select(F.inline(one_or_none), *keep)


def malformed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines the parser rejects, null lines included, with all their columns."""
    return lines.where(parse_line(F.col(value)).isNull())


def timed_events(mutations: DataFrame, ts: str = "ts_ms") -> DataFrame:
    """Valid mutations whose time maps to a timestamp, with ``event_time`` added."""
    return mutations.where(in_event_time_range(F.col(ts))).withColumn(
        "event_time", event_time(F.col(ts))
    )


def event_time_rejects(mutations: DataFrame, ts: str = "ts_ms") -> DataFrame:
    """Valid mutations whose time lies outside the timestamp range."""
    return mutations.where(~in_event_time_range(F.col(ts)))
