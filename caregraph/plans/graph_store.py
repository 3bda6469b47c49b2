"""Storing and loading the graph, and the reports a load produces.

The graph store is a folder of Parquet tables, one per node label and edge type. Loading
applies what a graph database would do to the offered rows: ids are unique per label, node rows
are upserts (last row wins, nulls included), collapsing edge types keep one edge per node pair
(last row wins) and the other two append, and edges with a missing end are dropped and reported.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.functions.text import prefixed_id
from caregraph.operators.rows import keep_last
from caregraph.plans.graph import EDGE_TYPES, NODE_LABELS, Graph, edge_candidates, rejected_endpoints


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write one node or edge table to a new folder and read it back.

    Rows are sorted by id (nodes) or start node (edges) within each output file, so the Parquet
    min/max statistics let lookups of one patient or stay skip most row groups; the sort is local
    to each task, with no extra shuffle.
    """
    df.sortWithinPartitions("src" if "src" in df.columns else "id").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_in_parts(df: DataFrame, path: str) -> DataFrame:
    """As ``write_table``, with a folder for each value of ``part``; large parts are spread over several tasks."""
    df.hint("rebalance", "part").sortWithinPartitions("part", "src").write.partitionBy("part").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_folder(folder: str, name: str) -> str:
    return os.path.join(folder, "node" if name in NODE_LABELS else "edge", name)


def write_graph(g: Graph, folder: str) -> DataFrame:
    """Write every node and edge table below a new folder and report ``name, kind, rows``."""
    for name, df in [*g.nodes.items(), *g.edges.items()]:
        write_table(df, table_folder(folder, name))
    return table_sizes(read_graph(df.sparkSession, folder))


def table_sizes(g: Graph) -> DataFrame:
    """``name, kind, rows`` of every table of a stored graph; counting reads only the files' footers."""
    rows = [(name, kind, df.count()) for kind, tables in (("node", g.nodes), ("edge", g.edges)) for name, df in tables.items()]
    return g.nodes["Patient"].sparkSession.createDataFrame(rows, "name string, kind string, rows bigint")


def with_unique_ids(g: Graph) -> tuple[Graph, DataFrame]:
    """The graph with one node per label and id, and the ``label, id, rows`` that were offered more than once.

    Of several nodes with one id the largest by their properties, compared in column order, stays.
    """
    out, repeated = Graph(edges=dict(g.edges)), None
    for label, df in g.nodes.items():
        props = F.struct(*[c for c in df.columns if c != "id"])
        merged = df.groupBy("id").agg(F.max(props).alias("_props"), F.count(F.lit(1)).alias("rows"))
        out.nodes[label] = merged.select("id", "_props.*")
        part = merged.filter("rows > 1").select(F.lit(label).alias("label"), "id", "rows")
        repeated = part if repeated is None else repeated.unionByName(part)
    return out, repeated


def read_graph(spark, folder: str) -> Graph:
    g = Graph()
    for label in NODE_LABELS:
        g.nodes[label] = spark.read.parquet(os.path.join(folder, "node", label))
    for etype in EDGE_TYPES:
        g.edges[etype] = spark.read.parquet(os.path.join(folder, "edge", etype))
    return g


def without_elements(g: Graph) -> Graph:
    """An empty graph with the tables of ``g``."""
    return Graph({n: df.limit(0) for n, df in g.nodes.items()}, {n: df.limit(0) for n, df in g.edges.items()})


def node_counts(g: Graph) -> DataFrame:
    """Nodes per label (largest first) and, with label null, the total."""
    u = None
    for label, df in g.nodes.items():
        part = df.select(F.lit(label).alias("label"))
        u = part if u is None else u.unionByName(part)
    out = u.rollup("label").agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.col("label").isNull(), F.col("count").desc(), F.col("label"))


def edge_counts(g: Graph) -> DataFrame:
    """Edges per type (parallel edges each) and, with type null, the total."""
    u = None
    for etype, df in g.edges.items():
        part = df.select(F.lit(etype).alias("type"))
        u = part if u is None else u.unionByName(part)
    out = u.rollup("type").agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.col("type").isNull(), F.col("count").desc(), F.col("type"))


def graph_load_counts(g: Graph) -> DataFrame:
    """``kind, name, count``: the node counts followed by the edge counts."""
    n = node_counts(g).select(F.lit("node").alias("kind"), F.col("label").alias("name"), "count")
    e = edge_counts(g).select(F.lit("edge").alias("kind"), F.col("type").alias("name"), "count")
    return n.unionByName(e)


def graph_schema_sample(g: Graph) -> DataFrame:
    """Non-null properties, as text, of the element with the smallest id per label and type."""
    out = None
    for kind, tables, key in (("node", g.nodes, "id"), ("edge", g.edges, "edge_id")):
        for name, df in tables.items():
            skip = {"id", "edge_id", "src", "dst"}
            props = [c for c in df.columns if c not in skip]
            first = df.orderBy(F.col(key)).limit(1)
            if props:
                entries = F.array(*[F.struct(F.lit(c).alias("property"), F.col(c).cast("string").alias("value"))
                                    for c in props])
            else:
                entries = F.array().cast("array<struct<property:string,value:string>>")
            part = first.select(F.lit(name).alias("name"), F.col(key).alias("element_id"), F.inline(entries))
            part = part.filter(F.col("value").isNotNull())
            out = part if out is None else out.unionByName(part)
    return out


def resolve_endpoints_report(cleaned: dict[str, DataFrame], g: Graph) -> DataFrame:
    """Every candidate edge dropped for a missing start or end node."""
    out = None
    for etype, (cands, src_nodes, dst_nodes) in edge_candidates(cleaned, g).items():
        part = rejected_endpoints(cands, src_nodes, dst_nodes, etype)
        out = part if out is None else out.unionByName(part)
    return out


def merge_edges_report(cleaned: dict[str, DataFrame], g: Graph) -> DataFrame:
    """Node pairs of the collapsing types with two or more candidates, the surviving row and the
    candidates' distinct ranks."""
    cands = edge_candidates(cleaned, g)
    out = None
    for etype in ("HAD_ADMISSION", "HAS_DIAGNOSIS"):
        c, s, d = cands[etype]
        c = c.join(s.select(F.col("id").alias("src")), "src", "left_semi").join(
            d.select(F.col("id").alias("dst")), "dst", "left_semi")
        seq = F.col("seqNum") if "seqNum" in c.columns else F.lit(None).cast("bigint")
        part = c.groupBy("src", "dst").agg(
            F.count(F.lit(1)).alias("candidates"), F.max("_row").alias("kept_row"),
            F.sort_array(F.collect_set(seq)).alias("seq_nums"))
        part = part.filter(F.col("candidates") >= 2).select(
            F.lit(etype).alias("type"), "src", "dst", "candidates", "kept_row",
            F.col("seq_nums").cast("array<bigint>").alias("seq_nums"))
        out = part if out is None else out.unionByName(part)
    return out


def append_edges(g: Graph) -> DataFrame:
    """The parallel edge types, one row per edge, identical ones kept apart."""
    out = None
    for etype in ("HAS_LAB_RESULT", "HAS_PRESCRIPTION"):
        part = g.edges[etype].select(F.lit(etype).alias("type"), "edge_id", "src", "dst")
        out = part if out is None else out.unionByName(part)
    return out


def upsert_patient_nodes(raw_patients: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Apply raw patient rows as upserts of Patient nodes: the largest ``_row`` wins, nulls included.

    ``existing`` nodes (with a ``_row`` of their own) take part like earlier rows, so applying the
    same rows again changes nothing.
    """
    offered = raw_patients.select(
        prefixed_id("p_", "subject_id").alias("id"), F.col("subject_id").alias("subjectId"), "gender",
        F.col("anchor_age").alias("anchorAge"), F.col("anchor_year").alias("anchorYear"), "_row")
    if existing is not None:
        offered = existing.select(*offered.columns).unionByName(offered)
    return keep_last(offered, ["id"]).drop("_row")


def node_key_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """(label, id) offered more than once among raw patient, stay and lab item rows."""
    offered = (raw["patients"].select(F.lit("Patient").alias("label"), prefixed_id("p_", "subject_id").alias("id"))
               .unionByName(raw["admissions"].select(F.lit("Admission").alias("label"),
                                                     prefixed_id("a_", "hadm_id").alias("id")))
               .unionByName(raw["d_labitems"].select(F.lit("LabTest").alias("label"),
                                                     prefixed_id("lt_", "itemid").alias("id"))))
    return offered.groupBy("label", "id").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
