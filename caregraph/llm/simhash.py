"""SimHash near-duplicates: fingerprints of texts, linked where few bits differ.

The distinct fingerprints are searched with vantage-point trees. At a tree's top, distance is
counted on a part of the 64 bits only: with one part more than the bits that may differ, every
linked pair has distance 0 in some part, so each part's tree sends a fingerprint to one branch and
prunes all others. Below, all bits count: those within a radius of a node's point go inside, the
others outside. The radius can part a linked pair only if the outer one lies at most that many
bits beyond it (triangle inequality), so such outer ones visit the inside as well. Small groups are
compared pair by pair. Links leave a group as stars, never as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregraph.llm.components import component_roots
from caregraph.llm.text_tables import LOWER, map_texts, saved, text_key

SEED = 42


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    Words are runs without ASCII white space, with A-Z in lower case. Repeated shingles count each
    time; a text of fewer words is one shingle and a text without words has fingerprint 0. A bit is
    set if it is set in over half the shingles' XXH64 values.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1:].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 4, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``print`` per row of ``docs``; the unsigned 64 bits are kept in a long."""
    def made(texts: list[bytes]) -> dict:
        return {"print": pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))}

    return map_texts(docs, made, "print long", keep)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits."""
    return np.bitwise_count(a ^ b)


def _split(prints: np.ndarray, bits: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The point and radius that leave the largest side smallest, of a few points tried."""
    best, least = None, 0.9 * len(prints)
    for point in rng.choice(prints, min(8, len(prints)), replace=False):
        upto = np.cumsum(np.bincount(distance(prints, point), minlength=65 + bits))
        inside, outside = upto[bits:65 + bits], len(prints) - upto[:65]
        sides = np.maximum(inside, outside) + 0.5 * (inside + outside - len(prints))
        radius = int(sides.argmin())
        if sides[radius] < least:
            best, least = (point, radius), sides[radius]
    return best


def leaves(prints: np.ndarray, group: int, bits: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """The groups that a tree over the fingerprints ends in, visitors from beyond a radius included."""
    cut = _split(prints, bits, rng) if len(prints) > group else None
    if cut is None:
        yield prints
    else:
        point, radius = cut
        far = distance(prints, point)
        yield from leaves(prints[far <= radius + bits], group, bits, rng)
        yield from leaves(prints[far > radius], group, bits, rng)


def link_all(prints: np.ndarray, bits: int, block: int = 1024) -> np.ndarray:
    """For each fingerprint of a group, the place of the first one it is connected to by links.

    Compares all pairs in blocks of rows; memory follows the group's size, not its square.
    """
    label = np.arange(len(prints))
    while True:
        before = label.copy()
        for a in range(0, len(prints), block):
            near = distance(prints[a:a + block, None], prints[None, :]) <= bits
            if near.sum() > len(near):
                label[a:a + block] = np.where(near, label[None, :], len(prints)).min(1)
        label = label[label]
        if (label == before).all():
            return label


def link_shard(prints: np.ndarray, bits: int, rng: np.random.Generator, group: int = 4096) -> Iterator[np.ndarray]:
    """Rows ``a, b`` that connect distinct fingerprints as their links do."""
    for some in leaves(prints, group, bits, rng):
        label = link_all(some, bits)
        linked = label != np.arange(len(some))
        if linked.any():
            yield np.stack([some[linked], some[label[linked]]], 1)


def link_cells(cells: np.ndarray, prints: np.ndarray, bits: int, rng: np.random.Generator) -> np.ndarray:
    """Links among the fingerprints of each cell, as rows ``a, b``."""
    order = np.argsort(cells, kind="stable")
    cells, prints = cells[order], prints[order]
    edge = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
    found = [np.empty((0, 2), np.uint64)]
    for a, b in zip(edge, edge[1:], strict=False):
        if b - a > 1:
            found += link_shard(prints[a:b], bits, rng)
    return np.concatenate(found)


def linked_prints(rows: DataFrame, first: Column, bits: int = 4, shard_size: int = 50_000, seed: int = 5) -> DataFrame:
    """``print, first, root`` per distinct fingerprint of ``rows``; those that links connect share a root.

    ``first`` is an aggregate over the rows of a fingerprint. A task handles about ``shard_size``
    fingerprints at a time.
    """
    distinct = saved(rows.groupBy("print").agg(first.alias("first")), "distinct_fingerprints")
    shards = 1 + distinct.count() // shard_size
    cuts = [64 * k // (bits + 1) for k in range(bits + 2)]
    cells = [F.struct(F.lit(k).alias("part"), F.shiftrightunsigned("print", a).bitwiseAND((1 << b - a) - 1 if b - a < 64 else -1).alias("cell"))
             for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]

    def linked(table: pa.Table) -> pa.Table:
        prints = table["print"].to_numpy().view(np.uint64)
        pairs = link_cells(table["cell"].to_numpy(), prints, bits, np.random.default_rng(seed)).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    spread = distinct.select("print", F.inline(F.array(*cells)))
    links = spread.groupBy("part", F.pmod("cell", F.lit(shards)).alias("shard")).applyInArrow(linked, "a long, b long")
    roots = component_roots(links)
    return distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, bits: int = 4, shard_size: int = 50_000, seed: int = 5) -> DataFrame:
    """``doc_id, print, component_id`` per row of ``docs (doc_id, text)``.

    Fingerprints link if they differ in at most ``bits`` bits, and ``component_id`` is the smallest
    id that links lead to, the row's own included. Null texts are empty ones, and all texts without
    words link to each other; a null id is never the smallest unless the whole group has no other.
    """
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    grouped = linked_prints(rows, F.min("doc_id"), bits, shard_size, seed)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("print", "component_id")
    return rows.join(named, "print").select("doc_id", "print", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """The row of each near-duplicate group with the smallest ``doc_id``, in all columns of ``docs``.

    Ids may be missing or repeat: every group keeps one row. A row without an id stays only if its group
    has no other.
    """
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), text_key().alias("text_key"))
    rows = saved(fingerprints(docs.select(name.alias("_name"), "text"), shingle, ["_name"]), "fingerprints")
    firsts = linked_prints(rows, F.min("_name"), bits).groupBy("root").agg(F.min("first").alias("_name")).select("_name")
    # The join and the numbering deal out rows by the same column, so texts are shuffled once.
    place = F.row_number().over(Window.partitionBy("_name").orderBy("_name"))
    kept = docs.withColumn("_name", name).join(firsts, "_name", "left_semi")
    return kept.withColumn("_place", place).filter("_place = 1").select(*docs.columns)
