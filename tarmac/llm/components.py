"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import drop_stored, stored


def _point_to_least(edges: DataFrame) -> DataFrame:
    """Link the neighbours of every node, and the node, to the least of them.

    ``edges`` go from ``a`` to ``b``. The least neighbour is found by a partial aggregate and
    joined back, so a node with very many neighbours is spread over tasks.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge; the component is its least node.

    Alternates two steps until nothing changes: larger neighbours move to a node's least neighbour,
    then smaller ones do. Each round is written to the shared folder, which keeps plans short. The
    number of rounds grows with the logarithm of the longest chain. Loops and repeated edges are
    allowed; a null end drops the edge.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _point_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        small = _point_to_least(large)
        small = small.select("b", "low").union(small.select("a", "low")).toDF("a", "b").where("a <> b").distinct()
        following = stored(small, "edges")
        drop_stored(edges)
        edges = following
