"""Find benchmark passages in training documents with suffix arrays.

Each batch of documents is one shard. Its words become numbers, and the places where a benchmark
passage could start are sorted by the words that follow them: a suffix array. Every suffix of
every benchmark item is then narrowed down in it by binary search, word by word, which gives the
occurrences of its first window. Each is extended where it stands to its longest verbatim match. A run of words outside the benchmark's vocabulary
can't match, so only longer runs inside it enter the array.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.text_tables import alnum_words, filter_texts, map_texts

#: Benchmarks beyond this many characters are searched in several parts, to bound a task's memory.
PART_CHARS = 32_000_000


class Probe:
    """The word suffixes of benchmark items, ready to be looked up in shards.

    A window is ``window`` consecutive words of an item; an item with fewer words is one window.
    """

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        self.ids = [i for i, _ in items]
        self.number: dict[bytes, int] = {}
        coded = [[self.number.setdefault(w, len(self.number) + 1) for w in alnum_words(t)] for _, t in items]
        lengths = np.array([len(c) for c in coded], np.int64)
        self.words = np.array([x for c in coded for x in [*c, 0]] or [0], np.int32)
        first = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
        self.item = np.repeat(np.arange(len(items)), lengths)
        self.start = np.concatenate([f + np.arange(n) for f, n in zip(first, lengths, strict=True)] or [[]]).astype(np.int64)
        left = np.concatenate([np.arange(n, 0, -1) for n in lengths] or [[]]).astype(np.int64)
        size = np.minimum(window, lengths)[self.item]
        #: Length of the window that starts at a suffix; 0 if too few words are left for one.
        self.need = np.where(left >= size, size, 0)
        self.least = int(size.min()) if len(size) else 0
        self.depth = int(size.max()) if len(size) else 0


def sorted_suffixes(words: np.ndarray, depth: int) -> np.ndarray:
    """Start places of the non-zero words in order of what follows, compared over ``depth`` words.

    The order is found by doubling: places sorted by k words are sorted by 2k with one more sort.
    """
    rank, k = words.astype(np.int64), 1
    while k < depth:
        ahead = np.zeros_like(rank)
        ahead[:-k] = rank[k:]
        both = rank * (rank.max() + 1) + ahead
        distinct, rank = np.unique(both, return_inverse=True)
        if len(distinct) == len(both):
            break
        rank += 1
        rank[words == 0] = 0
        k *= 2
    order = np.argsort(rank, kind="stable")
    return order[words[order] != 0]


def _bound(shard: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray,
           side: str) -> np.ndarray:
    """Binary search, for all suffixes at once, on the word at ``depth`` between two places."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = shard[order[np.minimum(middle, len(order) - 1)] + depth]
        right = open_ & (at < word if side == "left" else at <= word)
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find_suffixes(shard: np.ndarray, order: np.ndarray, probe: Probe) -> tuple[np.ndarray, np.ndarray]:
    """Per suffix of the probe: its window's range in ``order``."""
    n = len(probe.start)
    found_low, found_high = np.zeros(n, np.int64), np.zeros(n, np.int64)
    live = np.flatnonzero(probe.need)
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(order), np.int64)
    depth = 0
    while len(live):
        word = probe.words[probe.start[live] + depth]
        low, high = (_bound(shard, order, low, high, depth, word, side) for side in ("left", "right"))
        depth += 1
        whole = (low < high) & (probe.need[live] == depth)
        found_low[live[whole]], found_high[live[whole]] = low[whole], high[whole]
        on = (low < high) & ~whole
        live, low, high = live[on], low[on], high[on]
    return found_low, found_high


def match_lengths(coded: np.ndarray, at: np.ndarray, suffix: np.ndarray, probe: Probe) -> np.ndarray:
    """Words that match from each place ``at`` on, where the window of ``suffix`` is known to stand."""
    length, live = probe.need[suffix], np.arange(len(at))
    while len(live):
        word = coded[at[live] + length[live]]
        live = live[(word != 0) & (word == probe.words[probe.start[suffix[live]] + length[live]])]
        length[live] += 1
    return length


def search_shard(texts: list[bytes], probe: Probe) -> dict[str, list]:
    """Per text: its number of words, places of hit words, items found, and the longest match."""
    words = [alnum_words(t) for t in texts]
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    coded = np.zeros(starts[-1] + 1, np.int32)
    for at, w in zip(starts, words, strict=False):
        coded[at:at + len(w)] = np.fromiter(map(probe.number.get, w, repeat(0)), np.int32, len(w))
    out: dict[str, list] = {"n_words": [len(w) for w in words], "hits": [[] for _ in texts], "items": [[] for _ in texts],
                            "longest": [0] * len(texts)}
    # Keep the runs of known words that are long enough for a window, each followed by a zero.
    edge = np.flatnonzero(np.diff(np.concatenate([[0], coded != 0, [0]]).astype(np.int8)))
    run_start, run_end = edge[::2], edge[1::2]
    long = run_end - run_start >= max(probe.least, 1)
    run_start, run_end = run_start[long], run_end[long]
    if not len(run_start) or not len(probe.start):
        return out
    size = run_end - run_start + 1
    place = np.repeat(run_start - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
    shard = np.concatenate([coded[place], np.zeros(probe.depth + 1, np.int32)])
    order = sorted_suffixes(shard, probe.depth)
    low, high = find_suffixes(shard, order, probe)

    found = np.flatnonzero(high > low)
    count = (high - low)[found]
    suffix = np.repeat(found, count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = place[order[low[suffix] + nth]]
    cover = np.zeros(len(coded) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + probe.need[suffix], -1)
    hit = np.flatnonzero(np.cumsum(cover) > 0)
    text_of_hit = np.searchsorted(starts, hit, "right") - 1
    text_of_match = np.searchsorted(starts, at, "right") - 1
    for t in np.unique(text_of_hit):
        out["hits"][t] = (hit[text_of_hit == t] - starts[t]).tolist()
    for t, i in np.unique(np.stack([text_of_match, probe.item[suffix]], 1), axis=0):
        out["items"][t].append(probe.ids[i])
    # A match that goes on to the left is part of a longer one.
    before = coded[at - 1]
    left = np.flatnonzero((before == 0) | (before != probe.words[probe.start[suffix] - 1]))
    np.maximum.at(best := np.zeros(len(texts), np.int64), text_of_match[left], match_lengths(coded, at[left], suffix[left], probe))
    out["longest"] = best.tolist()
    return out


def _parts(benchmark: DataFrame, window: int, part_chars: int) -> list[Probe]:
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + chars // part_chars
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [Probe([(r.item_id, bytes(r.text)) for r in items.filter(part == k).collect()], window) for k in range(n)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_chars: int = PART_CHARS) -> DataFrame:
    """Where benchmark passages stand in ``docs (doc_id, text)``.

    Per row: ``doc_id``, ``n_words``, ``hits`` (numbers of the words inside any occurrence of a
    window, from 0), ``items`` (sorted ids of the items found, as text) and ``longest`` (words of the
    longest verbatim match that holds a window). ``benchmark`` has ``item_id`` and ``text``. Null texts
    have no words; an item without an id counts in ``hits`` but is not listed.
    """
    probes = _parts(benchmark, window, part_chars)
    made, columns = [], ("n_words", "hits", "items", "longest")
    for k, probe in enumerate(probes):
        shared = docs.sparkSession.sparkContext.broadcast(probe)
        schema = f"_n_words{k} long, _hits{k} array<int>, _items{k} array<string>, _longest{k} int"

        def search(texts: list[bytes], shared=shared, k=k) -> dict:
            types = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.int32())
            found = search_shard(texts, shared.value)
            return {f"_{c}{k}": pa.array(found[c], t) for c, t in zip(columns, types, strict=True)}

        more = ["text"] if k + 1 < len(probes) else []
        docs = map_texts(docs, search, schema, keep=["doc_id", *more, *made])
        made += [f"_{c}{k}" for c in columns]
    every = {c: F.array(*[f"_{c}{k}" for k in range(len(probes))]) for c in columns}
    items = F.filter(F.array_distinct(F.flatten(every["items"])), lambda x: x.isNotNull())
    return docs.select("doc_id", F.col("_n_words0").alias("n_words"),
                       F.array_sort(F.array_distinct(F.flatten(every["hits"]))).alias("hits"),
                       F.array_sort(items).alias("items"), F.array_max(every["longest"]).alias("longest"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_chars: int = PART_CHARS) -> DataFrame:
    """The rows of ``docs``, in all their columns, that hold no window of any benchmark item."""
    for probe in _parts(benchmark, window, part_chars):
        shared = docs.sparkSession.sparkContext.broadcast(probe)
        docs = filter_texts(docs, lambda texts, shared=shared: pa.array([not h for h in search_shard(texts, shared.value)["hits"]]))
    return docs
