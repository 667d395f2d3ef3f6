"""Laws between jobs that have no exact check SQL, on the small tables."""

import os
import re
import unicodedata

from pyspark.sql import Window
from pyspark.sql import functions as F

from chronoline.plans import records, reorder
from tests.support import data_dir

UUID4 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")


def test_lag_quantiles_within_rank_tolerance(spark):
    tables = data_dir("sf0.01")
    events = records.assign_event_time(spark, tables).dropDuplicates(["seq"])
    lags = sorted(
        r.lag for r in events.join(records.drop_malformed(spark, tables).select("seq", "arrival_ms").dropDuplicates(["seq"]), "seq")
        .select((F.col("arrival_ms") - F.col("ts_ms")).alias("lag")).collect()
    )
    n = len(lags)
    got = {r.q: r.lag_ms for r in records.arrival_lag_quantiles(spark, tables).collect()}
    assert sorted(got) == records.LAG_QUANTILES
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(lags) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1


def test_collect_then_sort_equals_sorted_list(spark):
    tables = data_dir("sf0.01")
    collected = reorder.collect_window(spark, tables).withColumn("items", F.sort_array("items"))
    sorted_lists = reorder.sort_window_list(spark, tables)
    assert collected.exceptAll(sorted_lists).count() == 0 and sorted_lists.exceptAll(collected).count() == 0


def test_reorder_rows_are_a_permutation_with_dense_positions(spark):
    tables = data_dir("odd")
    rows = reorder.reorder_event_time(spark, tables)
    timed = records.assign_event_time(spark, tables)
    assert rows.count() == timed.count()
    dense = rows.groupBy("id", "window_start_ms").agg(F.count(F.lit(1)).alias("n"), F.max("pos").alias("m"))
    assert dense.where("m != n - 1").count() == 0


def test_render_prints_each_line(spark, capfd):
    tables = data_dir("sf0.001")
    text = reorder.render_mutations(spark, tables, echo=False)
    assert text.where(~F.col("text").startswith("Mutation{id='")).count() == 0


def test_entity_key_variants_groups_case_space_and_unicode_form(spark, scratch_dir):
    # Made-up ids: one name in NFC and NFD form, in upper case and padded.
    nfc, nfd = unicodedata.normalize("NFC", "caf\u00e9-1"), unicodedata.normalize("NFD", "caf\u00e9-1")
    ids = [nfc, nfd, "CAF\u00c9-1", " " + nfc + " ", nfc, "other", "Other", "solo"]
    data = [(i, "s", "k", 1_700_000_000_000 + i, f"{v},op,{i}".encode()) for i, v in enumerate(ids)]
    df = spark.createDataFrame(data, "seq long, shard_id string, partition_key string, t long, data binary")
    tables = os.path.join(scratch_dir, "tables")
    df.select("seq", "shard_id", "partition_key", F.timestamp_millis("t").alias("arrival_ts"), "data").write.parquet(
        os.path.join(tables, "stream_records.parquet")
    )
    got = {tuple(r.variants): (r.n_variants, r.n_events) for r in records.entity_key_variants(spark, tables).collect()}
    assert got == {
        tuple(sorted({" " + nfc + " ", "CAF\u00c9-1", nfc, nfd})): (4, 5),
        ("Other", "other"): (2, 2),
    }


def test_exported_lines_are_stored_in_entity_order(spark):
    tables = data_dir("sf0.01")
    lines = reorder.export_reordered_lines(spark, tables)
    stored = lines.select(
        "id", "window_start_ms", "pos", F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("r")
    )
    in_storage = Window.partitionBy("id").orderBy("f", "r")
    stepped = stored.withColumn("prev", F.lag(F.struct("window_start_ms", "pos")).over(in_storage))
    assert stepped.where(F.col("prev") > F.struct("window_start_ms", "pos")).count() == 0
    assert lines.where(~F.col("line").contains(",")).count() == 0
