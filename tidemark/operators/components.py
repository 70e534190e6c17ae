"""Connected components of an edge list of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``edges`` (``u``, ``v``) with the smallest node it reaches.

    Alternates two steps until nothing changes. Each hangs neighbours under the
    smallest node among them: first a node's larger neighbours, then the node
    itself and its smaller ones. Rounds grow with the logarithm of the longest
    chain, and both steps are a grouped ``min`` and a join on the node, so no
    neighbour list is ever collected and a node with very many edges is split
    like any skewed join key.

    Nodes may be of any orderable type. Edges with a NULL end are ignored, a
    node whose only edge is to itself gets its own label. Returns (node, label).
    """
    known = edges.where(F.col("u").isNotNull() & F.col("v").isNotNull())
    nodes = known.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    pairs = scratch.store(_downhill(known), "edges")
    signature = _signature(pairs)
    while True:
        raised = _hang_larger(pairs)
        pairs = scratch.store(_hang_smaller(raised), "edges")
        previous, signature = signature, _signature(pairs)
        if signature == previous:
            break
    roots = pairs.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )


def _downhill(pairs: DataFrame) -> DataFrame:
    """Each undirected edge once, from its larger to its smaller end."""
    return (
        pairs.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _hang_larger(pairs: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its smallest neighbour."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    # An edge runs from its larger end u to v, so u is what hangs below v's minimum.
    return _downhill(
        pairs.join(smallest.withColumnRenamed("u", "v"), "v").select("u", F.col("low").alias("v"))
    )


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    moved = pairs.join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _downhill(moved.unionByName(smallest.select("u", F.col("low").alias("v"))))


def _signature(pairs: DataFrame) -> tuple:
    """Number of edges and an order-free hash of them: equal when no edge moved."""
    row = pairs.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.hash("u", "v"))
    ).first()
    return tuple(row)
