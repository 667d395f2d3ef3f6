"""Relaying messages between topics, stored as folders: order, ties across partitions, restarts."""

import datetime as dt
import json
import os
import time
import uuid

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from chronoline.streaming.relay import MESSAGE_SCHEMA, PUBLISHED, relay_reordered


def _messages(*rows):
    """Made-up messages: (text, partition, offset, seconds after noon)."""
    noon = dt.datetime(2026, 3, 2, 12)
    return [("k", text.encode(), part, offset, noon + dt.timedelta(seconds=at)) for text, part, offset, at in rows]


def _published(spark, folder):
    rows = spark.read.schema(PUBLISHED).parquet(folder).orderBy("key", "window_start_ms", "pos").collect()
    return [(r.key, r.pos, bytes(r.value).decode()) for r in rows]


def test_relay_orders_by_time_then_arrival_and_resumes(spark, scratch_dir):
    topic, target, checkpoint = (f"{scratch_dir}/{name}" for name in ("topic", "published", "checkpoint"))

    def land_and_relay(rows):
        spark.createDataFrame(_messages(*rows), MESSAGE_SCHEMA).write.mode("append").parquet(topic)
        relay_reordered(spark, {"path": topic}, {"path": target}, checkpoint, "parquet", "parquet")
        return _published(spark, target)

    first = land_and_relay([
        ("a,late,3000", 0, 0, 1), ("a,early,1000", 0, 1, 2),
        # Equal times: the offset is smaller, but the message came later.
        ("a,tie-second,2000", 1, 0, 9), ("a,tie-first,2000", 0, 7, 3),
        ("not an event", 0, 8, 4), ("b,closes,6000", 0, 9, 5),
    ])
    expected = [("a", 0, "a,early,1000"), ("a", 1, "a,tie-first,2000"), ("a", 2, "a,tie-second,2000"), ("a", 3, "a,late,3000")]
    assert first == expected
    again = land_and_relay([("b,closes,20000", 0, 10, 20)])
    assert again == expected + [("b", 0, "b,closes,6000")]


class TopicWriter(DataSourceWriter):
    """Appends each message to a made-up topic; breaks off once, in the middle of a task."""

    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        for k, row in enumerate(rows):
            if k == 2 and not os.path.exists(f"{self.folder}/broken"):
                open(f"{self.folder}/broken", "w").close()
                raise RuntimeError("the connection to the made-up topic broke")
            with open(f"{self.folder}/{uuid.uuid4().hex}.message", "w") as file:
                json.dump([time.time_ns(), row.key, bytes(row.value).decode()], file)
        return WriterCommitMessage()


class Topic(DataSource):
    @classmethod
    def name(cls):
        return "made_up_topic"

    def writer(self, schema, overwrite):
        return TopicWriter(self.options["folder"])


def test_a_batch_that_broke_off_is_completed_without_repeats(spark, scratch_dir):
    spark.dataSource.register(Topic)
    topic, target, checkpoint = (f"{scratch_dir}/{name}" for name in ("topic", "target", "checkpoint"))
    os.makedirs(target)
    texts = [f"a,op{k},{k}" for k in range(6)] + ["a,op5,5", "b,closes,9000"]
    rows = _messages(*[(text, 0, k, k) for k, text in enumerate(texts)])
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(topic)

    def messages():
        return [json.load(open(f"{target}/{name}")) for name in os.listdir(target) if name.endswith(".message")]

    def read_back(session, options, since_ms):
        return session.createDataFrame([(key, value.encode()) for at, key, value in messages() if at >= since_ms * 10**6], "key string, value binary")

    def relay():
        relay_reordered(spark, {"path": topic}, {"folder": target}, checkpoint, "parquet", "made_up_topic", read_back)

    with pytest.raises(Exception, match="made-up topic broke"):
        relay()
    assert len(messages()) == 2
    relay()
    assert [value for _, _, value in sorted(messages())] == texts[:7]
