"""General path expansion over the graph tables: typed hops, direction, optional hops and
predicates on edges and nodes.

A pattern such as ``(p:Patient)-[:HAD_ADMISSION]->(a)-[:HAS_DIAGNOSIS]->(d)`` is a list of hops
from a seed set of nodes. Each hop is one equi-join of the current end node with the edge table
(on ``src`` going forward, ``dst`` going backward, both for undirected), with the edge predicate
applied before the join and the node predicate as a semi-join on the filtered node table. An
optional hop is a left join, so paths without a match keep nulls, as in OPTIONAL MATCH. The
result has one row per path (bag semantics) with columns ``n0, e1, n1, e2, n2, ...``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.plans.graph import Graph


@dataclass(frozen=True)
class Hop:
    edge_type: str
    direction: str = "out"  # "out", "in" or "both"
    optional: bool = False
    edge_filter: Column | None = None  # over the edge table's columns
    node_label: str | None = None  # label of the node reached, for node_filter
    node_filter: Column | None = None  # over that node table's columns


def _oriented(edges: DataFrame, direction: str) -> DataFrame:
    fwd = edges.select(F.col("edge_id").alias("_e"), F.col("src").alias("_from"), F.col("dst").alias("_to"))
    back = edges.select(F.col("edge_id").alias("_e"), F.col("dst").alias("_from"), F.col("src").alias("_to"))
    if direction == "out":
        return fwd
    if direction == "in":
        return back
    return fwd.unionByName(back)


def traverse(g: Graph, seeds: DataFrame, hops: Sequence[Hop]) -> DataFrame:
    """Expand ``seeds`` (a frame with an ``id`` column) along ``hops``; one row per path."""
    paths = seeds.select(F.col("id").alias("n0"))
    for i, hop in enumerate(hops, start=1):
        edges = g.edges[hop.edge_type]
        if hop.edge_filter is not None:
            edges = edges.filter(hop.edge_filter)
        step = _oriented(edges, hop.direction)
        if hop.node_filter is not None:
            allowed = g.nodes[hop.node_label].filter(hop.node_filter).select(F.col("id").alias("_to"))
            step = step.join(allowed, "_to", "left_semi")
        step = step.select(F.col("_from").alias(f"n{i - 1}"), F.col("_e").alias(f"e{i}"), F.col("_to").alias(f"n{i}"))
        paths = paths.join(step, f"n{i - 1}", "left" if hop.optional else "inner")
    order = ["n0"] + [c for i in range(1, len(hops) + 1) for c in (f"e{i}", f"n{i}")]
    return paths.select(*order)


def patient_pattern(g: Graph, subject_id: int) -> DataFrame:
    """Paths Patient -> stay -> diagnosis -> category (category hop optional) of one patient."""
    seeds = g.nodes["Patient"].filter(F.col("subjectId") == F.lit(subject_id)).select("id")
    return traverse(g, seeds, [
        Hop("HAD_ADMISSION"),
        Hop("HAS_DIAGNOSIS"),
        Hop("BELONGS_TO_CATEGORY", optional=True),
    ])
