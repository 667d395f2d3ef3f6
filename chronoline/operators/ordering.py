"""Ordering events within groups: as rows with a position, or as sorted lists.

``positions`` numbers rows from 0 within each group by an order key.  It does
not send a whole group to one task: rows are spread over tasks by group *and*
the leading order column (the event time), each task counts its buckets, a
running total over the per-bucket counts (one row per distinct time, so
bounded by the window length in ms for event-time windows) gives each
bucket's first position, and only rows sharing the exact same time are
numbered together.  A hot entity therefore spreads over as many tasks as it
has distinct timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column

PART_ITEMS = 100_000  # events in one row of a long list


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positions(
    df: DataFrame,
    groups: Sequence[str],
    bucket: ColumnLike,
    tiebreak: Sequence[str],
    pos: str = "pos",
    spans: Sequence[int] = (),
) -> DataFrame:
    """Add ``pos``: 0-based rank within ``groups`` by ``(bucket, *tiebreak)``.

    ``tiebreak`` names columns compared ascending, nulls first.

    A group with very many buckets, such as an entity's whole history, takes
    ``spans``: rising lengths of blocks of (whole-number) buckets, each a multiple
    of the one before.  Its counts are then added up block by block, see
    ``rows_before``.

    ``groups`` columns and ``bucket`` must be non-null; rows where one is null
    are not ranked (callers map a null time to a sentinel bucket and keep the
    null in ``tiebreak``).  Rows equal in every key take adjacent positions
    in an arbitrary order among themselves.
    """
    groups = list(groups)
    tiebreak = list(tiebreak)
    rest = [c for c in df.columns if c not in groups and c not in tiebreak]
    # Tiebreak columns lead the packed row, so ordering by the whole struct
    # orders by them (later fields only break ties among otherwise equal
    # rows).  Both branches below read the whole struct (one sorts by it, one
    # counts it), so their plans match and the shuffle of the full rows runs
    # once and is reused; the counting branch aggregates without sorting.
    row = F.struct(*tiebreak, *rest)
    packed = df.select(
        *groups,
        _col(bucket).alias("_bucket"),
        # Nullable in form (never null in fact), so counting rows must read it.
        F.when(_col(bucket).isNotNull(), row).alias("_row"),
    )
    keys = [*groups, "_bucket"]
    # Stating the keys' non-null requirement here puts the same filter in both
    # branches; otherwise the join's inferred filters reach them differently
    # and the shuffle could not be shared.
    non_null = F.col("_bucket").isNotNull()
    for g in groups:
        non_null = non_null & F.col(g).isNotNull()
    packed = packed.where(non_null)
    spread = packed.repartition(*keys)
    ranked = spread.withColumn(
        "_in", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_row").asc_nulls_first()))
    )
    counts = spread.groupBy(*keys).agg(F.count("_row").alias("_n"))
    first_pos = rows_before(counts, groups, spans)
    out = ranked.join(first_pos, keys).select(
        *groups, "_row.*", (F.col("_first") + F.col("_in") - 1).cast("bigint").alias(pos)
    )
    return out.select(*df.columns, pos)


def rows_before(counts: DataFrame, groups: Sequence[str], spans: Sequence[int] = ()) -> DataFrame:
    """``*groups, _bucket, _first``: rows of the group in earlier buckets, from ``_n`` rows in each.

    Without ``spans`` one task adds up all buckets of a group.  With them, a
    task adds up only the buckets of one block, then the blocks of one larger
    block, and so on; a bucket's number is the sum over the blocks it lies in.
    """
    def running(partition: Sequence[str], order: str) -> Column:
        earlier = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(earlier), F.lit(0))

    if not spans:
        return counts.select(*groups, "_bucket", running(groups, "_bucket").alias("_first"))
    span, *larger = spans
    blocked = counts.withColumn("_block", F.col("_bucket") - F.pmod("_bucket", F.lit(span)))
    within = blocked.select(*groups, "_bucket", "_block", running([*groups, "_block"], "_bucket").alias("_within"))
    blocks = blocked.groupBy(*groups, F.col("_block")).agg(F.sum("_n").alias("_n")).withColumnRenamed("_block", "_bucket")
    before = rows_before(blocks, groups, larger).select(*groups, F.col("_bucket").alias("_block"), F.col("_first").alias("_before"))
    return within.join(before, [*groups, "_block"]).select(
        *groups, "_bucket", (F.col("_within") + F.col("_before")).alias("_first")
    )


def positions_single_pass(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnLike],
    pos: str = "pos",
) -> DataFrame:
    """Add ``pos`` with one window over each whole group (one shuffle).

    Cheaper when no group is large; a group is sorted by a single task, which
    spills to disk but does not split.
    """
    w = Window.partitionBy(*groups).orderBy(*[_col(c) for c in order])
    return df.withColumn(pos, (F.row_number().over(w) - 1).cast("bigint"))


def item_struct(ts: str = "ts_ms", seq: str = "seq", operation: str = "operation") -> Column:
    """One event as ``struct<ts_ms, seq, operation>``; struct order sorts by time, then seq."""
    return F.struct(
        F.col(ts).alias("ts_ms"), F.col(seq).alias("seq"), F.col(operation).alias("operation")
    )


def collect_items(df: DataFrame, groups: Sequence[str], seq: str = "seq") -> DataFrame:
    """Per group: ``n_items`` and ``items`` in arrival (``seq``) order, copies kept.

    This is the list an append-only accumulator builds, before any sorting
    by event time.
    """
    arrived = F.sort_array(F.collect_list(F.struct(F.col(seq).alias("_k"), item_struct(seq=seq).alias("_v"))))
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_items"), F.transform(arrived, lambda x: x["_v"]).alias("items")
    )


def sort_items(items: ColumnLike) -> Column:
    """A list of event structs sorted ascending by time, then seq, then operation."""
    return F.sort_array(_col(items))


def sorted_parts(df: DataFrame, groups: Sequence[str], part_items: int = PART_ITEMS) -> DataFrame:
    """Each group's events in time order, as lists of at most ``part_items``: ``*groups, part, n_items, items``.

    For groups whose list would not fit one row or one task.  Parts count from
    0; all but a group's last are full, so an event's place follows from its part.
    """
    placed = positions(df, groups, F.col("ts_ms"), ["seq", "operation"], "_pos")
    part = F.floor(F.col("_pos") / part_items).cast("bigint").alias("part")
    return placed.groupBy(*groups, part).agg(
        F.count(F.lit(1)).alias("n_items"), sort_items(F.collect_list(item_struct())).alias("items")
    )


def unpack_parts(df: DataFrame, keep: Sequence[str], part_items: int = PART_ITEMS) -> DataFrame:
    """One row per event of ``sorted_parts``: ``*keep, idx, <item fields>``, ``idx`` being its place in the whole group."""
    items = df.select(*keep, "part", F.posexplode("items").alias("_at", "_item"))
    return items.select(*keep, (F.col("part") * part_items + F.col("_at")).alias("idx"), "_item.*")


def merge_lists(
    df: DataFrame,
    groups: Sequence[str],
    items: str = "items",
    order: str = "partial_id",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Concatenate stored lists per group in ``order``: ``n_partials, n_items, items``, and aggregates in ``also``."""
    parts = F.sort_array(F.collect_list(F.struct(F.col(order).alias("_k"), F.col(items).alias("_v"))))
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_partials"),
        F.sum(F.size(items)).cast("bigint").alias("n_items"),
        F.flatten(F.transform(parts, lambda x: x["_v"])).alias("items"),
        *also,
    )


def unpack_items(df: DataFrame, keep: Sequence[str], items: str = "items", idx: str = "idx") -> DataFrame:
    """One row per list element in list order: ``*keep, idx, <item fields>``; empty lists give none."""
    exploded = df.select(*keep, F.posexplode(items).alias(idx, "_item"))
    return exploded.select(*keep, F.col(idx).cast("bigint").alias(idx), "_item.*")
