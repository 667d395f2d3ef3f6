"""Readers: landed folders as numbered lines, arrival ranks, stream paths."""

import os
import sys
import time

import pandas as pd

from chronoline.sources.landed import arrival_ranks, read_landed_folder
from chronoline.sources.records import stream_source_path
from chronoline.sources.sinks import _print_batches


def test_landed_folder_lines_keep_bom_and_cr(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(os.path.join(folder, "dt=1"))
    # Made-up landed files: a byte-order mark, CRLF endings, a blank line, no final newline.
    with open(os.path.join(folder, "dt=1", "one.csv"), "wb") as f:
        f.write(b"\xef\xbb\xbfid,operation,timeStamp\r\na,create,5\r\n\r\n")
    with open(os.path.join(folder, "dt=1", "two.csv"), "wb") as f:
        f.write(b"b,update,7\nc,x,8")
    os.utime(os.path.join(folder, "dt=1", "two.csv"), (time.time() + 60, time.time() + 60))
    lines = read_landed_folder(spark, folder)
    got = sorted((r.file_path, r.line_no, r.value) for r in lines.collect())
    assert got == [
        ("dt=1/one.csv", 1, "﻿id,operation,timeStamp\r"),
        ("dt=1/one.csv", 2, "a,create,5\r"),
        ("dt=1/one.csv", 3, "\r"),
        ("dt=1/two.csv", 1, "b,update,7"),
        ("dt=1/two.csv", 2, "c,x,8"),
    ]
    ranks = {(r.file_path, r.line_no): r.arrival_rank for r in arrival_ranks(lines).collect()}
    assert ranks == {("dt=1/one.csv", 1): 1, ("dt=1/one.csv", 2): 2, ("dt=1/one.csv", 3): 3,
                     ("dt=1/two.csv", 1): 4, ("dt=1/two.csv", 2): 5}


def test_stream_source_path_globs_a_single_file(spark, scratch_dir):
    spark.range(3).write.parquet(os.path.join(scratch_dir, "t"))
    folder = os.path.join(scratch_dir, "t")
    assert stream_source_path(spark, folder) == folder
    part = [p for p in os.listdir(folder) if p.endswith(".parquet")][0]
    single = os.path.join(folder, part)
    assert stream_source_path(spark, single) == single[:-1] + "[" + single[-1] + "]"


def test_printing_hands_over_many_whole_lines_at_once(monkeypatch):
    class Pipe:
        pieces, waiting = [], ""

        def write(self, text):
            self.waiting += text

        def flush(self):
            self.pieces.append(self.waiting)
            self.waiting = ""

    lines = [f"line {k} é" for k in range(1000)] + ["x" * 10_000, "last"]
    pipe = Pipe()
    monkeypatch.setattr(sys, "stdout", pipe)
    counts = [int(frame["n"].sum()) for frame in _print_batches(iter([pd.DataFrame({"text": lines})]))]
    monkeypatch.undo()
    assert counts == [1002] and "".join(pipe.pieces) == "\n".join(lines) + "\n"
    assert len(pipe.pieces) < 10
    assert all(p.endswith("\n") and (len(p.encode()) <= 4096 or p.count("\n") == 1) for p in pipe.pieces)
