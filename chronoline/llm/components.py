"""Connected components of a stored edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoline.llm.staging import attach_groups, staged


def _contract(edges: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them.

    The large star moves each node's larger neighbours, the small star its
    smaller ones and the node itself.  ``edges`` has ``node > root``.
    """
    if large:
        pairs = edges.select("node", "root").union(edges.select(F.col("root"), F.col("node")).toDF("node", "root"))
    else:
        pairs = edges
    pairs = staged(pairs, "component-pairs") if large else pairs
    least = staged(
        pairs.groupBy("node").agg(F.min("root").alias("least"), F.count(F.lit(1)).alias("degree")), "component-stars"
    )
    joined = attach_groups(pairs, least, ["node"], "degree")
    low = F.least("node", "least")
    if large:
        moved = joined.filter(F.col("root") > F.col("node")).select(F.col("root").alias("node"), low.alias("root"))
    else:
        moved = (
            joined.filter(F.col("root") > F.col("least"))
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(least.select("node", F.col("least").alias("root")))
        )
    return staged(moved.filter("node > root").distinct(), "component-edges")


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: each node that has an edge, with the least node it is connected to.

    ``edges`` has two long columns, ``node`` and ``root``, in any direction;
    loops and repeats are ignored.  Roots themselves have no row.  Work per
    step grows with the edges, a node with many edges is not gathered in one
    task, and the number of steps with the logarithm of the longest path.
    """
    edges = edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    edges = staged(edges.filter("node > root").distinct(), "component-edges")
    seen = None
    while True:
        edges = _contract(_contract(edges, large=True), large=False)
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == seen or mark[0] == 0:
            return edges
        seen = mark
