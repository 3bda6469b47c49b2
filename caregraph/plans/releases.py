"""What differs between two versions of the graph, element by element."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.plans.graph import EDGE_TYPES, Graph


def _elements(g: Graph, name: str) -> DataFrame:
    """``_key, _properties`` of a table's rows. Medication ids are numbered anew in every build, so drugs
    go by their names and orders by their source rows."""
    if name == "Medication":
        return g.nodes[name].select(F.col("drugName").alias("_key"), F.struct("drugName").alias("_properties"))
    df = g.edges[name] if name in EDGE_TYPES else g.nodes[name]
    if name == "HAS_PRESCRIPTION":
        names = g.nodes["Medication"].select(F.col("id").alias("dst"), "drugName")
        df = df.join(names, "dst", "left").drop("dst").withColumn("edge_id", F.substring_index("edge_id", ":", -1))
    key = "edge_id" if name in EDGE_TYPES else "id"
    return df.select(F.col(key).alias("_key"), F.struct(*sorted(df.columns)).alias("_properties"))


def element_changes(old: Graph, new: Graph) -> DataFrame:
    """``kind, name, element, change`` of every node and edge that was added, removed or changed in a property."""
    def changes(kind: str, name: str) -> DataFrame:
        before = _elements(old, name).withColumnRenamed("_properties", "_before")
        after = _elements(new, name).withColumnRenamed("_properties", "_after")
        both = before.join(after, "_key", "full_outer")
        change = (F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed")
                  .when(~F.col("_before").eqNullSafe(F.col("_after")), "changed"))
        return both.select(F.lit(kind).alias("kind"), F.lit(name).alias("name"), F.col("_key").alias("element"), change.alias("change")).filter("change IS NOT NULL")

    return reduce(DataFrame.unionByName, [changes("node", n) for n in new.nodes] + [changes("edge", n) for n in new.edges])


def change_counts(old: Graph, new: Graph, changes: DataFrame) -> DataFrame:
    """``kind, name, added, removed, changed, unchanged`` for every label and type, zeros included."""
    found = {(r.name, r.change): r["count"] for r in changes.groupBy("name", "change").count().collect()}
    rows = []
    for kind, tables in (("node", new.nodes), ("edge", new.edges)):
        for name, df in tables.items():
            added, removed, changed = (found.get((name, c), 0) for c in ("added", "removed", "changed"))
            rows.append((kind, name, added, removed, changed, df.count() - added - changed))
    return changes.sparkSession.createDataFrame(rows, "kind string, name string, added long, removed long, changed long, unchanged long")
