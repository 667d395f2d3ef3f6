"""Saved shard positions: latest per shard, resume selection, new saves."""

import datetime as dt

from pyspark.sql import functions as F

from chronoline.plans.checkpoints import (
    DEFAULT_CONSUMER,
    latest_positions,
    resume_and_save,
    resume_records,
    save_positions,
)
from tests.support import data_dir


def test_resume_from_latest_positions(spark):
    t = dt.datetime(2026, 3, 2, 6, 0, tzinfo=dt.timezone.utc)
    # Saved positions and records made up for the test.
    saves = spark.createDataFrame(
        [
            ("c", "s0", t, 5),
            ("c", "s0", t + dt.timedelta(minutes=1), 7),
            ("c", "s1", t, 3),
            ("c", "s1", t + dt.timedelta(minutes=1), None),
        ],
        "consumer string, shard_id string, saved_at timestamp, resume_after_seq long",
    )
    pos = {r.shard_id: r.resume_after_seq for r in latest_positions(saves).collect()}
    assert pos == {"s0": 7, "s1": None}
    records = spark.createDataFrame(
        [(6, "s0"), (7, "s0"), (8, "s0"), (9, "s1"), (10, "s2")], "seq long, shard_id string"
    )
    todo = resume_records(records, latest_positions(saves))
    assert sorted(r.seq for r in todo.collect()) == [8]
    saved = save_positions(todo, "c", t).collect()
    assert [(r.consumer, r.shard_id, r.resume_after_seq) for r in saved] == [("c", "s0", 8)]


def test_resume_and_save_writes_new_positions(spark, scratch_dir):
    tables = data_dir("sf0.01")
    done, saved = resume_and_save(
        spark, tables, records_path=scratch_dir + "/records", positions_path=scratch_dir + "/positions"
    )
    want = {r.shard_id: r.m for r in done.groupBy("shard_id").agg(F.max("seq").alias("m")).collect()}
    got = {r.shard_id: r.resume_after_seq for r in saved.collect()}
    assert got == want and len(got) > 0
    assert {r.consumer for r in saved.collect()} == {DEFAULT_CONSUMER}
    # The next run reads what this one saved, and finds nothing left to do.
    again, _ = resume_and_save(
        spark, tables, records_path=scratch_dir + "/more-records", positions_path=scratch_dir + "/positions"
    )
    assert again.count() == 0


def test_positions_are_saved_range_by_range(spark, scratch_dir):
    tables = data_dir("sf0.001")
    whole, _ = resume_and_save(spark, tables)
    done, saved = resume_and_save(spark, tables, records_path=scratch_dir + "/records", records_per_save=max(1, whole.count() // 3))
    assert sorted(done.collect()) == sorted(whole.collect())
    assert saved.select("saved_at").distinct().count() >= 3
    reached = {r.shard_id: r.resume_after_seq for r in latest_positions(saved).collect()}
    assert reached == {r.shard_id: r.m for r in done.groupBy("shard_id").agg(F.max("seq").alias("m")).collect()}
