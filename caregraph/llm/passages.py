"""Remove passages that repeat word for word, found by super-k-mers.

A window is a fixed number of consecutive words. Its minimiser is the smallest hash among the
short word groups inside it; equal windows have equal minimisers, and neighbouring windows mostly
share theirs. So each stretch of windows with one minimiser travels as one packed string to that
minimiser's bucket, where its windows are sorted and compared with those of earlier documents.
Stretches whose minimiser occurs in one document only can't repeat and don't travel; a bitmap of
fixed size tells most of them, and what it lets through by chance is compared like the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.text_tables import map_texts, saved, text_key

#: Words in the groups whose hashes are minimised.
GROUP = 8

#: The bitmap has 2 to this power bits, 16 MB.
BITMAP_BITS = 27

#: Texts are hashed together up to about this many bytes at a time.
CHUNK_BYTES = 4_000_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a fixed, invertible function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """A hash of the sequence ``values[start:end]`` for each span, from one running sum.

    The sum of ``value * base**place`` between two places, divided by ``base**start``, depends on the
    sequence alone; an odd base can be divided by, modulo 2**64.
    """
    steps = np.full(len(values) + 1, base, np.uint64)
    steps[0] = 1
    inverse = np.full(len(values) + 1, pow(int(base), -1, 2**64), np.uint64)
    inverse[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(steps)[:-1], dtype=np.uint64)])
    return mixed((total[ends] - total[starts]) * np.cumprod(inverse)[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of some texts: hashes, byte places in the joined texts, and each text's first word."""

    def __init__(self, texts: list[bytes], two: bool = False):
        self.joined = b" ".join([*texts, b""])
        data = np.frombuffer(self.joined, np.uint8)
        space = np.concatenate([[True], _SPACE[data], [True]])
        edge = np.flatnonzero(space[1:] != space[:-1])
        self.start, self.end = edge[::2], edge[1::2]
        self.text_start = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(self.start, self.text_start)
        self.hashes = [span_hashes(data.astype(np.uint64) + np.uint64(1), self.start, self.end, b) for b in _ODD[:1 + two]]

    def groups(self, size: int, which: int = 0) -> np.ndarray:
        """Hashes of every ``size`` consecutive words, across texts; empty if there are fewer."""
        at = np.arange(max(len(self.start) - size + 1, 0))
        return span_hashes(self.hashes[which], at, at + size, _ODD[which])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def stretches(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one minimiser: text, first window, end, minimiser.

    Windows are numbered by their first word, over all texts.
    """
    group = min(GROUP, window)
    least = sliding_min(words.groups(group), window - group + 1)
    text = np.searchsorted(words.first, np.arange(len(least)), "right") - 1
    whole = np.arange(len(least)) + window <= words.first[text + 1] if len(least) else np.zeros(0, bool)
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    edge = np.flatnonzero(new) if len(least) else np.zeros(1, np.int64)
    begin, end = edge[:-1], edge[1:]
    keep = whole[begin]
    return text[begin][keep], begin[keep], end[keep], least[begin][keep].view(np.int64)


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t) + 1
        if size >= CHUNK_BYTES or i + 1 == len(texts):
            yield first, texts[first:i + 1]
            first, size = i + 1, 0


def _shared_minimisers(docs: DataFrame, window: int) -> np.ndarray:
    """The bitmap of minimisers that occur in more than one document."""
    def found(texts: list[bytes]) -> dict:
        out: list[np.ndarray] = []
        for _, chunk in _chunks(texts):
            text, _, _, least = stretches(Words(chunk), window)
            out += np.split(least, np.searchsorted(text, np.arange(1, len(chunk))))
        return {"least": pa.array([np.unique(x) for x in out], pa.list_(pa.int64()))}

    rows = map_texts(docs, found, "least array<long>", keep=("doc",)).select("doc", F.explode("least").alias("least"))
    shared = rows.groupBy("least").agg(F.min("doc").alias("_a"), F.max("doc").alias("_b")).filter("_a < _b")
    bit = F.col("least").bitwiseAND((1 << BITMAP_BITS) - 1)
    words = shared.groupBy(F.shiftright(bit, 6).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(least & 63 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[words["place"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _in_bitmap(bitmap: np.ndarray, least: np.ndarray) -> np.ndarray:
    bit = least & ((1 << BITMAP_BITS) - 1)
    return (bitmap[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1


class _Bucket:
    """Compares the windows of one bucket's strings, which come in order of their documents.

    Between batches it keeps the first document of each distinct window of the minimiser at hand:
    copies add nothing to it, so its size follows the distinct text around one word group.
    """

    def __init__(self, window: int):
        self.window, self.least = window, None
        self.known, self.first = np.zeros((0, 2), np.uint64), np.zeros(0, np.int64)

    def repeated(self, least: np.ndarray, doc: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The string and the place in it of each window that an earlier document also has."""
        words = Words(strings, two=True)
        string = np.repeat(np.arange(len(strings)), np.diff(words.first) - self.window + 1)
        place = np.arange(len(string)) - np.repeat(np.cumsum(n := np.bincount(string, minlength=len(strings))) - n, n)
        at = words.first[string] + place
        keys = np.stack([words.groups(self.window, k)[at] for k in (0, 1)], 1)
        old = self.known if self.least is not None and self.least == least[0] else self.known[:0]
        held = self.first[:len(old)]
        both, docs = np.concatenate([old, keys]), np.concatenate([held, doc[string]])
        order = np.lexsort((docs, both[:, 1], both[:, 0]))
        new = np.ones(len(order), bool)
        new[1:] = (both[order][1:] != both[order][:-1]).any(1)
        head = order[new]
        first = np.empty(len(order), np.int64)
        first[order] = np.repeat(docs[head], np.diff(np.append(np.flatnonzero(new), len(order))))
        self.least = least[-1]
        last = np.concatenate([np.full(len(old), least[0]), least[string]]) == self.least
        kept = head[last[head]]
        self.known, self.first = both[kept], docs[kept]
        late = np.flatnonzero(first[len(old):] < doc[string])
        return string[late], place[late]


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc, text_key, spans`` for rows of ``docs (doc, text_key, text)`` with repeated windows.

    ``spans`` holds ``start`` and ``end`` in words, for windows that also start in a row with a
    smaller ``doc``. Windows are equal if two 64-bit hashes of their words are.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(_shared_minimisers(docs, window))

    def packed(texts: list[bytes]) -> dict:
        strings: list[list[dict]] = [[] for _ in texts]
        for first, chunk in _chunks(texts):
            words = Words(chunk)
            text, begin, end, least = stretches(words, window)
            some = _in_bitmap(bitmap.value, least)
            places = zip(text[some].tolist(), least[some].tolist(), (begin - words.first[text])[some].tolist(),
                         words.start[begin[some]].tolist(), words.end[end[some] + window - 2].tolist(), strict=True)
            for t, low, at, a, b in places:
                strings[first + t].append({"least": low, "at": at, "words": words.joined[a:b]})
        return {"packed": pa.array(strings, pa.list_(pa.struct({"least": pa.int64(), "at": pa.int32(), "words": pa.binary()})))}

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = _Bucket(window)
        for batch in batches:
            least, doc, key, at = (batch.column(i).to_numpy() for i in range(4))
            string, place = bucket.repeated(least, doc, batch.column(4).to_pylist())
            begin = at[string] + place
            new = np.ones(len(string) + 1, bool)
            new[1:-1] = (string[1:] != string[:-1]) | (begin[1:] != begin[:-1] + 1)
            edge = np.flatnonzero(new) if len(string) else np.zeros(1, np.int64)
            a, b = edge[:-1], edge[1:] - 1
            yield pa.RecordBatch.from_arrays([pa.array(doc[string[a]]), pa.array(key[string[a]]), pa.array(begin[a], pa.int32()),
                                              pa.array(begin[b] + window, pa.int32())], names=["doc", "text_key", "start", "end"])

    travelling = (map_texts(docs, packed, "packed array<struct<least: long, at: int, words: binary>>", keep=("doc", "text_key"))
                  .select("doc", "text_key", F.inline("packed")))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = (travelling.select("least", "doc", "text_key", "at", "words").repartition(n, "least")
               .sortWithinPartitions("least", "doc"))
    spans = buckets.mapInArrow(compared, "doc long, text_key long, start int, end int")
    return spans.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def kept_words(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Words of a text, words inside the spans, and the others joined by one space."""
    words = text.split()
    gone = np.zeros(len(words), bool)
    for s in spans:
        gone[s["start"]:s["end"]] = True
    return len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone, strict=True) if not g] if spans else words)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` per row of ``docs (doc_id, text)``.

    A word is removed if it lies in a window of ``window`` words that also starts in a row with a
    smaller ``doc_id``; all windows are judged on the texts as given. ``kept`` has the other words,
    joined by one space. Null texts are empty; a row without an id counts as coming after all others.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    rows = docs.select("doc_id", order.alias("doc"), text_key().alias("text_key"), "text")
    spans = saved(repeated_spans(rows, window), "repeated_spans")
    both = rows.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            made = [kept_words(t or b"", s or []) for t, s in zip(texts, batch.column(2).to_pylist(), strict=True)]
            total, gone, kept = zip(*made, strict=True) if made else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return both.mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept string")
