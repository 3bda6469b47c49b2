"""Mix documents so that every source reaches a target number of words.

A document may belong to several sources. Documents are summed by membership pattern (the set of
their sources), and a minimum-cost flow routes each pattern's words to the sources' targets. A
pattern can be taken more than once, each further pass at a higher cost, so words are repeated
only where a target can't be met otherwise. The flow fixes how many words each pattern gives;
full passes take all its documents, and the rest goes to documents in a seeded random order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregraph.llm.text_tables import saved

#: The seeded order is a 64-bit hash; documents are first summed by its leading digits.
_DIGIT_BITS = 12


def share_by_weight(sizes: Mapping, weights: Mapping, most: float = 3) -> dict:
    """Split the sum of ``sizes`` by ``weights``; no source gets over ``most`` times its size.

    What a source can't take is shared again among the others by their weights.
    """
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total >= most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route_words(patterns: Mapping[tuple, int], targets: Mapping, most: int = 3) -> dict[tuple, float]:
    """Words that each pattern gives, so that the targets are met as far as possible.

    ``patterns`` maps tuples of sources to their words. Pass ``k`` over a pattern costs ``k`` a
    word; of all flows that reach the most of the targets, this is one of the least cost.
    """
    start, end = ("start",), ("end",)
    arcs: dict[tuple, dict[tuple, list[float]]] = {}

    def arc(a: tuple, b: tuple, room: float, cost: float) -> None:
        arcs.setdefault(a, {})[b] = [room, cost]
        arcs.setdefault(b, {})[a] = [0.0, -cost]

    for p, words in patterns.items():
        for k in range(1, most + 1):
            arc(start, ("pass", p, k), words, k)
            arc(("pass", p, k), ("pattern", p), words, 0)
        for s in p:
            if s in targets:
                arc(("pattern", p), ("source", s), float("inf"), 0)
    for s, target in targets.items():
        arc(("source", s), end, target, 0)
    while path := _cheapest(arcs, start, end):
        flow = min(arcs[a][b][0] for a, b in path)
        for a, b in path:
            arcs[a][b][0] -= flow
            arcs[b][a][0] += flow
    return {p: sum(arcs[("pass", p, k)][start][0] for k in range(1, most + 1)) for p in patterns}


def _cheapest(arcs: dict, start: tuple, end: tuple, least: float = 1e-6) -> list[tuple]:
    """The arcs of a cheapest path with room left, found by label correction; none: empty."""
    cost, before, queue = {start: 0.0}, {}, deque([start])
    while queue:
        a = queue.popleft()
        for b, (room, price) in arcs.get(a, {}).items():
            if room > least and cost[a] + price < cost.get(b, float("inf")) - 1e-9:
                cost[b], before[b] = cost[a] + price, a
                queue.append(b)
    path = []
    while end in before and end != start:
        path.append((before[end], end))
        end = before[end]
    return path[::-1]


def mix_documents(docs: DataFrame, targets: Mapping, most: int = 3, seed: int = 11) -> DataFrame:
    """``docs (doc_id, sources, size)`` with a column ``taken``: the words the mix takes of each.

    ``sources`` is an array of source names, ``size`` the document's words, ``targets`` the words
    wanted of each source. ``taken`` is ``size`` times the passes that include the document, from
    0 to ``most``. A source's taken words miss its target by less than one document, unless too
    few words carry its name. The patterns of sources that occur go to the driver, one sum each:
    their number follows the list of sources, not the documents. Sources without a target give
    nothing; rows that repeat id and size are ordered among themselves at random.
    """
    pattern = F.array_sort(F.array_distinct("sources"))
    rows = saved(docs.select("doc_id", "sources", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                             F.to_json(pattern).alias("_key"), F.xxhash64(F.lit(seed), "doc_id", "size").alias("_place")),
                 "mix_rows")
    sums = rows.groupBy("_key").agg(F.first(pattern).alias("sources"), F.sum("size").alias("words")).collect()
    words = {r._key: r.words for r in sums}
    given = route_words({tuple(r.sources): r.words for r in sums}, targets, most)
    given = {r._key: min(given[tuple(r.sources)], most * r.words) for r in sums}
    passes = {k: int((given[k] + 0.5) // words[k]) if words[k] else 0 for k in words}
    rest = {k: max(0.0, given[k] - passes[k] * words[k]) for k in words}

    # Find, digit by digit of the seeded order, where each pattern's rest runs out.
    cut = dict.fromkeys(words, 0)
    for level in (1, 2):
        digit = F.shiftrightunsigned("_place", 64 - _DIGIT_BITS * level)
        table = _by_key(rows, {k: (cut[k], rest[k]) for k in words}, "_cut long, _rest double")
        inside = table.filter((digit.bitwiseAND(-1 << _DIGIT_BITS)) == F.shiftleft("_cut", _DIGIT_BITS))
        bins = inside.groupBy("_key", "_rest", digit.alias("_bin")).agg(F.sum("size").alias("_size"))
        upto = F.sum("_size").over(Window.partitionBy("_key").orderBy("_bin")) - F.col("_size")
        found = (bins.withColumn("_before", upto).filter(F.col("_before") <= F.col("_rest"))
                 .groupBy("_key").agg(F.max(F.struct("_bin", "_before")).alias("_last")).collect())
        for r in found:
            cut[r._key], rest[r._key] = r._last._bin, rest[r._key] - r._last._before
    last = F.shiftrightunsigned("_place", 64 - 2 * _DIGIT_BITS)
    table = _by_key(rows, {k: (cut[k], rest[k], passes[k]) for k in words}, "_cut long, _rest double, _passes int")
    edge = Window.partitionBy("_key").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    at_edge = (table.filter(last == F.col("_cut"))
               .withColumn("_more", F.sum("size").over(edge) - F.col("size") / 2 <= F.col("_rest")))
    others = table.filter(last != F.col("_cut")).withColumn("_more", last < F.col("_cut"))
    both = others.unionByName(at_edge)
    taken = F.col("size") * F.least(F.lit(most), F.col("_passes") + F.col("_more").cast("int"))
    return both.select("doc_id", "sources", "size", taken.cast("long").alias("taken"))


def _by_key(rows: DataFrame, values: Mapping[str, tuple], schema: str) -> DataFrame:
    """Add a few values of each pattern; there is one small row per pattern, so it is broadcast."""
    table = rows.sparkSession.createDataFrame([(k, *v) for k, v in values.items()], "_key string, " + schema)
    return rows.join(F.broadcast(table), "_key")
