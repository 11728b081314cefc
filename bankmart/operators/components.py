"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.session import materialize

#: Parts that the neighbours of one node are spread over.
PARTS = 32


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other")))


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Reconnect every node's larger (or smaller) neighbours to its smallest one."""
    near = _both_ways(edges).withColumn("part", F.pmod(F.xxhash64("other"), F.lit(PARTS)))
    if not large:
        near = near.where(F.col("other") < F.col("node"))
    # The smallest neighbour goes to every part of a node, so that a hub's neighbours need not meet in one task.
    least = (near.groupBy("node", "part").agg(F.min("other").alias("least"))
             .groupBy("node").agg(F.min("least").alias("least"), F.collect_list("part").alias("parts"))
             .select("node", F.least("node", "least").alias("least"), F.explode("parts").alias("part")))
    linked = near.join(least, ["node", "part"])
    if large:
        moved = linked.where(F.col("other") > F.col("node")).select(
            F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node it reaches.

    Returns ``node``, ``component``. Large-star and small-star steps alternate until
    an iteration changes no edge, which takes a number of rounds logarithmic in the
    longest path. All steps are grouped minimums and joins. A node with very many
    neighbours is pre-aggregated before its rows move, and joined in ``PARTS`` parts. Edges with a NULL end and
    self-loops link nothing. Each round is written to the work folder.
    """
    edges = materialize(edges.select("a", "b").where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "components")
    state = None
    while True:
        edges = materialize(_star(_star(edges, large=True), large=False), "components")
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
