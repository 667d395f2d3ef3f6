"""Jobs over the raw change stream: scan, parse, quarantine, deduplicate, profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.functions import is_valid_payload, parse_line
from chronoline.operators import parsing
from chronoline.operators.latest import latest_per_key
from chronoline.plans import inputs
from chronoline.plans.inputs import DECODE_PAYLOAD_SQL, WITH_LINES, WITH_MUTATIONS, WITH_TIMED
from chronoline.sources.sinks import write_table

# Lag quantiles reported to pick a watermark delay.
LAG_QUANTILES = [0.01, 0.5, 0.9, 0.95, 0.99, 0.999]
# Sketch accuracy: rank error at most n / 100000, well inside 0.001 * n.
LAG_QUANTILE_ACCURACY = 100000


def stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records as text lines ``seq, shard_id, value, arrival_ms``; copies stay."""
    return inputs.stream_lines(spark, tables_dir)


def parse_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload with its parse ``seq, id, operation, ts_ms, valid``."""
    return parsing.parse_mutations(inputs.stream_lines(spark, tables_dir))


def drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid mutations ``id, operation, ts_ms, seq, arrival_ms``, written as a table."""
    return write_table(inputs.mutations(spark, tables_dir), "valid_mutations")


def malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the parser rejects ``seq, shard_id, arrival_ms, value``, written to quarantine."""
    lines = inputs.stream_lines(spark, tables_dir)
    rejects = parsing.malformed_lines(lines).select("seq", "shard_id", "arrival_ms", "value")
    return write_table(rejects, "malformed_records")


def invalid_utf8_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose bytes are not well-formed UTF-8, with the repaired text."""
    recs = inputs.records(spark, tables_dir)
    lines = recs.where(~is_valid_payload(F.col("data")))
    return lines.select(
        "seq",
        "shard_id",
        "data",
        F.make_valid_utf8(F.col("data").cast("string")).alias("value"),
    )


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed events ``seq, id, operation, ts_ms, event_time``."""
    return inputs.timed(spark, tables_dir).select("seq", "id", "operation", "ts_ms", "event_time")


def event_time_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid mutations whose time has no timestamp, written to quarantine."""
    rejects = parsing.event_time_rejects(inputs.mutations(spark, tables_dir))
    return write_table(rejects.select("seq", "id", "operation", "ts_ms"), "event_time_rejects")


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence numbers stored more than once: ``seq, shard_id, copies``.

    A plain aggregate on ``seq``: map-side partial counts collapse a heavily
    repeated record before the shuffle.
    """
    recs = inputs.records(spark, tables_dir)
    return (
        recs.groupBy("seq")
        .agg(F.first("shard_id").alias("shard_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedupe_stream_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored row per ``seq`` (copies are identical), written as a table."""
    recs = inputs.records(spark, tables_dir)
    return write_table(recs.dropDuplicates(["seq"]), "deduped_records")


def arrival_rate_per_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and valid payloads per shard and arrival second."""
    lines = inputs.stream_lines(spark, tables_dir)
    return lines.groupBy(
        "shard_id", (F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(1000))).alias("second_start_ms")
    ).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(parse_line(F.col("value"))).alias("n_valid"),
    )


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of arrival minus event time over distinct records, to size the watermark."""
    events = inputs.timed(spark, tables_dir).dropDuplicates(["seq"])
    lag = (F.col("arrival_ms") - F.col("ts_ms")).alias("lag_ms")
    qs = events.select(lag).agg(
        F.percentile_approx("lag_ms", LAG_QUANTILES, LAG_QUANTILE_ACCURACY).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in LAG_QUANTILES]).alias("q"), F.col("v").alias("lag_ms"))
    return qs.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("lag_ms").cast("bigint"))


def entity_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events and event-time span per exact id."""
    return inputs.mutations(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("ts_ms").alias("min_ts_ms"),
        F.max("ts_ms").alias("max_ts_ms"),
    )


def entity_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that name one entity in several spellings: case, surrounding spaces, Unicode form.

    Jobs match ids exactly, so such variants split one entity's events into
    separate groups.  Ids are grouped by their trimmed value under the
    case-insensitive Unicode collation (canonically equivalent forms compare
    equal); groups with two or more exact spellings are listed with the
    spellings sorted by code point and the events they carry.
    """
    muts = inputs.mutations(spark, tables_dir).select("id")
    key = F.collate(F.trim(F.col("id")), "UNICODE_CI")
    groups = muts.groupBy(key.alias("_key")).agg(
        F.min(F.trim(F.col("id"))).alias("key"),
        F.sort_array(F.collect_set("id")).alias("variants"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return groups.where(F.size("variants") >= 2).select(
        "key", "variants", F.size("variants").cast("bigint").alias("n_variants"), "n_events"
    )


def latest_event_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's latest timed event (greatest time, then seq), written as a keyed table."""
    latest = latest_per_key(inputs.timed(spark, tables_dir))
    return write_table(latest, "latest_event_per_entity")


def _floor_div(value: Column, by: int) -> Column:
    """Whole quotient rounded down, exact for all 64-bit values."""
    quotient = F.call_function("div", value, F.lit(by))
    return quotient - F.when(value % by < 0, 1).otherwise(0)


def repair_event_times(spark: SparkSession, tables_dir: str, tolerance_ms: int = 86_400_000) -> DataFrame:
    """Events stamped in seconds, microseconds or nanoseconds, with their time in milliseconds.

    A time fits if it is at most ``tolerance_ms`` away from the arrival.  Of
    mutations whose time doesn't, those that fit in another unit go to a table of
    valid events; the others have neither unit nor new time and go to quarantine.
    """
    fits = lambda ms: ms.between(F.col("arrival_ms") - tolerance_ms, F.col("arrival_ms") + tolerance_ms)
    ts = F.col("ts_ms")
    units = {
        "seconds": F.try_multiply(ts, F.lit(1000)), "microseconds": _floor_div(ts, 1000), "nanoseconds": _floor_div(ts, 1_000_000)
    }
    fixes = F.coalesce(*[
        F.when(fits(ms), F.struct(F.lit(unit).alias("unit"), ms.alias("fixed_ts_ms"))) for unit, ms in units.items()
    ])
    odd = inputs.mutations(spark, tables_dir).where(~fits(ts)).withColumn("_fix", fixes)
    found = write_table(
        odd.select("seq", "id", "operation", "ts_ms", "_fix.unit", "_fix.fixed_ts_ms", "arrival_ms"), "odd_event_times"
    )
    repaired = found.where(F.col("unit").isNotNull())
    write_table(repaired.select("id", "operation", F.col("fixed_ts_ms").alias("ts_ms"), "seq", "arrival_ms"), "repaired_event_times")
    write_table(found.where(F.col("unit").isNull()).drop("unit", "fixed_ts_ms"), "unrepaired_event_times")
    return found.drop("arrival_ms")


# Check SQL (DuckDB over the same tables), used by tests.
STREAM_SCAN_SQL = WITH_LINES + "\nSELECT seq, shard_id, value, arrival_ms FROM lines"

PARSE_MUTATIONS_SQL = WITH_LINES + """
SELECT seq,
       CASE WHEN valid THEN string_split(value, ',')[1] END AS id,
       CASE WHEN valid THEN string_split(value, ',')[2] END AS operation,
       CASE WHEN valid THEN CAST(string_split(value, ',')[3] AS BIGINT) END AS ts_ms,
       valid
FROM parsed"""

DROP_MALFORMED_SQL = WITH_MUTATIONS + "\nSELECT id, operation, ts_ms, seq, arrival_ms FROM mutations"

MALFORMED_RECORDS_SQL = WITH_LINES + "\nSELECT seq, shard_id, arrival_ms, value FROM parsed WHERE NOT valid"

INVALID_UTF8_RECORDS_SQL = f"""
SELECT seq, shard_id, data, {DECODE_PAYLOAD_SQL} AS value
FROM stream_records WHERE data IS NOT NULL AND try(decode(data)) IS NULL"""

ASSIGN_EVENT_TIME_SQL = WITH_TIMED + "\nSELECT seq, id, operation, ts_ms, epoch_ms(ts_ms) AS event_time FROM timed"

EVENT_TIME_REJECTS_SQL = WITH_MUTATIONS + """
SELECT seq, id, operation, ts_ms FROM mutations
WHERE ts_ms < -62135596800000 OR ts_ms > 253402300799999"""

REDELIVERED_RECORDS_SQL = """
SELECT seq, any_value(shard_id) AS shard_id, count(*) AS copies
FROM stream_records GROUP BY seq HAVING count(*) > 1"""

DEDUPE_STREAM_RECORDS_SQL = (
    "SELECT DISTINCT ON (seq) seq, shard_id, partition_key, arrival_ts, data FROM stream_records"
)

ARRIVAL_RATE_PER_SHARD_SQL = WITH_LINES + """
SELECT shard_id, arrival_ms - ((arrival_ms % 1000) + 1000) % 1000 AS second_start_ms,
       count(*) AS n_records, count(*) FILTER (WHERE valid) AS n_valid
FROM parsed GROUP BY ALL"""

ENTITY_EVENT_COUNTS_SQL = WITH_MUTATIONS + """
SELECT id, count(*) AS n_events, min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
FROM mutations GROUP BY id"""

REPAIR_EVENT_TIMES_SQL = WITH_MUTATIONS + """,
u AS (SELECT *, ts_ms::HUGEINT * 1000 AS s, floor(ts_ms::DECIMAL(38, 6) / 1000)::HUGEINT AS us,
             floor(ts_ms::DECIMAL(38, 6) / 1000000)::HUGEINT AS ns FROM mutations),
f AS (SELECT *, CASE WHEN abs(s - arrival_ms) <= 86400000 THEN 'seconds' WHEN abs(us - arrival_ms) <= 86400000 THEN 'microseconds'
                     WHEN abs(ns - arrival_ms) <= 86400000 THEN 'nanoseconds' END AS unit
      FROM u WHERE abs(ts_ms::HUGEINT - arrival_ms) > 86400000)
SELECT seq, id, operation, ts_ms, unit,
       CAST(CASE unit WHEN 'seconds' THEN s WHEN 'microseconds' THEN us WHEN 'nanoseconds' THEN ns END AS BIGINT) AS fixed_ts_ms
FROM f"""

LATEST_EVENT_PER_ENTITY_SQL = WITH_TIMED + """
SELECT id, ts_ms, seq, operation, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS n_events
  FROM timed) WHERE rn = 1"""
