"""Reachability to a fixed point over an edge table, by frontier joins.

Each round joins only the newly reached nodes (the frontier) to the edges and keeps the nodes
not seen before (``left_anti``), so cycles end the search instead of looping. Each round adds its new
nodes to the visited set as a folder of its own below the checkpoint folder and rewrites none of the
earlier ones. That keeps plans short and lets a lost executor's work start from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.sources.storage import run_dir


def shortest_depths(edges: DataFrame, seeds: DataFrame, seeds_visited: bool = True,
                    max_rounds: int | None = None) -> DataFrame:
    """``node, depth``: every node reachable from the seeds along ``src -> dst`` edges, with the
    length of the shortest path from any seed.

    ``seeds`` has ``node`` and ``depth`` (usually 0). With ``seeds_visited`` false the seeds are
    not in the result unless a path leads back to them (a cycle), at the length of that path.
    """
    edges = edges.select("src", "dst").distinct()
    frontier = seeds.select("node", F.col("depth").cast("int").alias("depth"))
    spark, folder, rounds = edges.sparkSession, run_dir(edges.sparkSession, "closure"), 0

    def saved(nodes: DataFrame) -> DataFrame:
        path = f"{folder}/round={rounds}"
        nodes.write.parquet(path)
        return spark.read.schema("node string, depth int").parquet(path)

    frontier = saved(frontier)
    kept = [f"{folder}/round=0"] if seeds_visited else []

    def visited() -> DataFrame:
        return spark.read.schema("node string, depth int").parquet(*kept) if kept else frontier.limit(0)

    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        step = (frontier.join(edges, frontier["node"] == edges["src"])
                .groupBy(F.col("dst").alias("node")).agg(F.min(F.col("depth") + 1).alias("depth")))
        frontier = saved(step.join(visited().select("node"), "node", "left_anti"))
        if frontier.isEmpty():
            break
        kept.append(f"{folder}/round={rounds}")
    return visited()
