"""The derived inputs most jobs start from, read from the change-stream table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronoline.operators.parsing import timed_events, valid_mutations
from chronoline.settings import table_path
from chronoline.sources import (
    read_change_rows,
    read_landed_lines,
    read_shard_checkpoints,
    read_stream_records,
    read_window_partials,
    scan_records,
)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stream_records(spark, table_path(tables_dir, "stream_records"))


def stream_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records: ``seq, shard_id, value, arrival_ms``."""
    return scan_records(records(spark, tables_dir))


def mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid mutations: ``id, operation, ts_ms, seq, arrival_ms``, copies kept."""
    return valid_mutations(stream_lines(spark, tables_dir))


def timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed events: valid mutations with an in-range time, plus ``event_time``."""
    return timed_events(mutations(spark, tables_dir))


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed_lines(spark, table_path(tables_dir, "landed_lines"))


def change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_change_rows(spark, table_path(tables_dir, "change_rows"))


def window_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_window_partials(spark, table_path(tables_dir, "window_partials"))


def shard_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shard_checkpoints(spark, table_path(tables_dir, "shard_checkpoints"))


# Check SQL (DuckDB) for the same derived inputs, used by tests to check the
# jobs.  Payload repair works on the hex form of the bytes: each well-formed
# UTF-8 sequence (per the Unicode table of well-formed byte sequences) is kept
# and each maximal ill-formed subpart, or else single byte, becomes U+FFFD.
UTF8_WELL_FORMED_HEX = (
    "[0-7][0-9A-F]"
    "|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
UTF8_TRUNCATED_HEX = (
    "E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]"
    "|.."
)
DECODE_PAYLOAD_SQL = (
    "coalesce(try(decode(data)), decode(unhex(replace(replace(regexp_replace("
    f"regexp_replace(hex(data), '({UTF8_WELL_FORMED_HEX})|(?:{UTF8_TRUNCATED_HEX})', '<\\1>', 'g'),"
    " '<>', 'EFBFBD', 'g'), '<', ''), '>', ''))))"
)
LINE_SQL_PATTERN = "([^,]*),([^,]*),([+-]?[0-9]+),*"

STREAM_LINES_SQL = f"""lines AS (
  SELECT seq, shard_id, {DECODE_PAYLOAD_SQL} AS value,
         epoch_us(arrival_ts) // 1000 AS arrival_ms
  FROM stream_records)"""

PARSED_SQL = f"""parsed AS (
  SELECT *, CASE WHEN regexp_full_match(value, '{LINE_SQL_PATTERN}')
                  AND try_cast(string_split(value, ',')[3] AS BIGINT) IS NOT NULL
             THEN true ELSE false END AS valid
  FROM lines)"""

MUTATIONS_SQL = """mutations AS (
  SELECT string_split(value, ',')[1] AS id, string_split(value, ',')[2] AS operation,
         CAST(string_split(value, ',')[3] AS BIGINT) AS ts_ms, seq, arrival_ms
  FROM parsed WHERE valid)"""

TIMED_SQL = """timed AS (
  SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms
  FROM mutations WHERE ts_ms BETWEEN -62135596800000 AND 253402300799999)"""

# Windows of the event-time job with the 1 s watermark: a window closes at the
# first seq (any id) whose time is at least its end plus the delay.
CLASSIFIED_SQL = """closes AS (
  SELECT w.window_start_ms,
         (SELECT min(seq) FROM timed t WHERE t.ts_ms >= w.window_start_ms + 6000) AS close_seq
  FROM (SELECT DISTINCT window_start_ms FROM timed) w),
classified AS (
  SELECT t.*, CASE WHEN c.close_seq IS NULL THEN 'pending'
                   WHEN t.seq > c.close_seq THEN 'late' ELSE 'emitted' END AS status
  FROM timed t JOIN closes c USING (window_start_ms))"""

WITH_LINES = f"WITH {STREAM_LINES_SQL},\n{PARSED_SQL}"
WITH_MUTATIONS = f"{WITH_LINES},\n{MUTATIONS_SQL}"
WITH_TIMED = f"{WITH_MUTATIONS},\n{TIMED_SQL}"
WITH_CLASSIFIED = f"{WITH_TIMED},\n{CLASSIFIED_SQL}"
