"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.sources.staging import staged


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with its component's smallest node.

    Returns ``node`` and ``root``. Each round hangs every node's larger neighbours, then
    its smaller ones, below the smallest node next to it. Long chains shrink by half or
    more a round, so the number of rounds grows with the logarithm of the longest path.
    Minima are pre-aggregated before the shuffle, so a node with very many edges costs
    no more than its rows. Every round is written to shared storage.

    Edges with a null end and loops are ignored; without edges the result is empty.
    """
    pairs = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    pairs = staged(pairs, "edges")
    state = _state(pairs)
    for _ in range(max_rounds):
        if not state[0]:
            break
        pairs = staged(_hang_smaller(_hang_larger(pairs)), "edges")
        now = _state(pairs)
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    # Settled: every node but the root has one edge, which leads to the root.
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(pairs.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct())


def _state(pairs: DataFrame) -> tuple:
    """Number of edges and an order-free digest of them: equal when a round changed nothing."""
    digest = F.xxhash64("a", "b")
    row = pairs.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(F.shiftright(digest, 24))).first()
    return tuple(row)


def _hang_larger(pairs: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest node among itself and its neighbours."""
    # A node's smaller neighbours stand in b, its larger ones in a.
    least = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return (pairs.join(least, F.col("b") == F.col("node"), "left")
            .select("a", F.coalesce("least", "b").alias("b")).distinct())


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    """Join each node, and its smaller neighbours, to the smallest of them."""
    least = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = (pairs.join(least, F.col("a") == F.col("node"))
             .where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b")))
    return moved.union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct()
