"""How disordered groups of events arrived.

An *inversion* is a pair of events of one group where one arrived earlier
(smaller ``seq``) yet carries a greater event time.  Identical copies share
``seq`` and time and never form a pair.  Pairs are counted, never listed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from chronoline.shipping import ship_by_value

ship_by_value(__name__)


def grouped_inversions(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Inversions of ``values`` within each run of equal ``group_ids``.

    ``group_ids`` must be non-decreasing (0, 0, 1, 1, 1, 2, ...).  A bottom-up
    merge count: at each level every element of a right half counts the
    greater elements of its left half with one ``searchsorted`` over all
    blocks of all groups; O(n log^2 n), no Python loop over rows or groups.
    """
    n = len(values)
    n_groups = int(group_ids[-1]) + 1 if n else 0
    totals = np.zeros(n_groups, dtype=np.int64)
    if n < 2:
        return totals
    cur = np.unique(values, return_inverse=True)[1].astype(np.int64).ravel()
    k = int(cur.max()) + 1
    starts = np.flatnonzero(np.r_[True, group_ids[1:] != group_ids[:-1]])
    sizes = np.diff(np.r_[starts, n])
    pos = np.arange(n, dtype=np.int64) - np.repeat(starts, sizes)
    gid = group_ids.astype(np.int64)
    width = 1
    largest = int(sizes.max())
    while width < largest:
        blocks_per_group = largest // (2 * width) + 1
        bkey = gid * blocks_per_group + pos // (2 * width)
        right = (pos % (2 * width)) >= width
        keys = bkey * k + cur
        left_keys = keys[~right]
        rb, rv = bkey[right], cur[right]
        not_greater = np.searchsorted(left_keys, rb * k + rv, side="right")
        block_end = np.searchsorted(left_keys, (rb + 1) * k, side="left")
        totals += np.bincount(gid[right], weights=block_end - not_greater, minlength=n_groups).astype(np.int64)
        cur = np.sort(keys) - bkey * k
        width *= 2
    return totals


def count_inversions(values: np.ndarray) -> int:
    """Pairs ``i < j`` with ``values[i] > values[j]``."""
    if len(values) < 2:
        return 0
    return int(grouped_inversions(np.zeros(len(values), dtype=np.int64), np.asarray(values))[0])


def _stats_of_batches(groups: list[str], ts: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # pieces of one group that may go on, joined once it ends
        for batch in batches:
            if batch.empty:
                continue
            gid = _group_numbers(batch[groups])
            if held and not _group_numbers(pd.concat([held[-1][groups].tail(1), batch[groups].head(1)]))[-1]:
                own = gid == 0
                held.append(batch[own])
                batch, gid = batch[~own], gid[~own]
                if batch.empty:
                    continue
            if held:
                yield _summarise_whole(held, groups, ts)
            last = gid == gid[-1]
            if not last.all():
                yield _summarise(batch[~last], gid[~last], groups, ts)
            held = [batch[last]]
        if held:
            yield _summarise_whole(held, groups, ts)

    return run


def _group_numbers(keys: pd.DataFrame) -> np.ndarray:
    """Runs of equal keys, numbered from 0."""
    return np.cumsum((keys != keys.shift()).any(axis=1).to_numpy()) - 1


def _summarise_whole(pieces: list[pd.DataFrame], groups: list[str], ts: str) -> pd.DataFrame:
    whole = pd.concat(pieces, ignore_index=True)
    return _summarise(whole, np.zeros(len(whole), np.int64), groups, ts)


def _summarise(pdf: pd.DataFrame, gid: np.ndarray, groups: list[str], ts: str) -> pd.DataFrame:
    gid = gid - gid[0]
    inv = grouped_inversions(gid, pdf[ts].to_numpy())
    first = np.flatnonzero(np.r_[True, gid[1:] != gid[:-1]])
    out = pdf.iloc[first][groups].reset_index(drop=True)
    out["n_events"] = np.bincount(gid).astype(np.int64)
    out["n_inversions"] = inv
    out["out_of_order"] = inv > 0
    return out


def inversion_stats(
    events: DataFrame, groups: Sequence[str], seq: str = "seq", ts: str = "ts_ms"
) -> DataFrame:
    """Per group: ``*groups, n_events, n_inversions, out_of_order``.

    Rows are hash-partitioned by group and sorted by ``(group, seq, ts)``, so
    each group is one contiguous run; Arrow batches then go through the
    vectorised counter, many groups per call.
    """
    groups = list(groups)
    schema = StructType(
        list(events.select(*groups).schema.fields)
        + [
            StructField("n_events", LongType()),
            StructField("n_inversions", LongType()),
            StructField("out_of_order", BooleanType()),
        ]
    )
    ordered = (
        events.select(*groups, seq, ts)
        .repartition(*groups)
        .sortWithinPartitions(*groups, seq, ts)
    )
    return ordered.mapInPandas(_stats_of_batches(groups, ts), schema)


def boundary_descents(rows: DataFrame, key: str = "id", window: str = "window_start_ms", ts: str = "ts_ms") -> DataFrame:
    """Per key: rows and the descents of ``ts`` read in (window, pos) order.

    Within a window rows are sorted by time, so time can only fall where one
    occupied window ends and the next begins: the last row of a window holds
    its greatest time and the first row of the next its least.  Each window
    is reduced to ``min``/``max`` first, so the per-key scan sees one row per
    window, not per event.
    """
    spans = rows.groupBy(key, window).agg(
        F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_min"), F.max(ts).alias("_max")
    )
    prev_max = F.lag("_max").over(Window.partitionBy(key).orderBy(window))
    stepped = spans.withColumn("_desc", F.when(prev_max > F.col("_min"), 1).otherwise(0))
    return stepped.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("n_events"), F.sum("_desc").cast("bigint").alias("n_descents")
    ).withColumn("residual", F.col("n_descents") > 0)
