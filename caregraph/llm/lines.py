"""Remove lines that an earlier document has too.

A long line goes wherever it stands in a later document, however many documents have it. A short
line is too common to go by itself: it goes as part of a block, a run of lines that an earlier
document has in the same order and that holds a long line.

Blocks are found by patience diff. Each document is aligned with the few earlier ones that were the
first to have most of its rarer lines, so the work grows with the number of documents, not of pairs.

Then the lines that no alignment reached are looked up by keys: lines that very many documents have,
lines in another order, and those of further documents. A block always includes the lines from a short
one to the nearest long one, so the key is the hash of a long line, or of those lines for a short one.
A line is lost if any earlier document has its key.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from caregraph.llm.text_tables import map_texts, saved, text_key
from caregraph.operators.rows import top_per_group

#: Shorter lines go only as part of a block with a line of this many words or more.
LINE_WORDS = 5

#: Lines that stand in more places than this don't choose the documents to align.
COMMON = 100

#: Earlier documents that a document is aligned with, at most.
PARTNERS = 4

#: Gaps of two documents get an ordinary diff up to this product of their lengths.
DIFF_SIZE = 100_000

#: Stands for all lines of a text, blank ones included.
WHOLE = -1


def line_keys(text: bytes) -> list[tuple[int, int]]:
    """Line numbers with their keys; white space at a line's ends and blank lines don't count.

    A short line has a key towards the long line before it and one towards the long line after it.
    The text as a whole has a key too, unless it is blank.
    """
    lines = [(i, x) for i, x in enumerate(map(bytes.strip, text.split(b"\n"))) if x]
    out = [(WHOLE, xxhash.xxh64_intdigest(text, 2))] if lines else []
    for seed, way in enumerate((lines, lines[::-1])):
        key = None
        for i, x in way:
            if len(x.split()) >= LINE_WORDS:
                key = xxhash.xxh64_intdigest(x, seed)
                if not seed:
                    out.append((i, key))
            elif key is not None:
                key = xxhash.xxh64_intdigest(x, key)
                out.append((i, key))
    return out


def line_hashes(text: bytes) -> list[int]:
    """A number for each line: 0 for a blank one, odd for a long one, even for a short one."""
    out = []
    for x in map(bytes.strip, text.split(b"\n")):
        out.append((xxhash.xxh64_intdigest(x) >> 2 << 1) + (len(x.split()) >= LINE_WORDS) if x else 0)
    return out


def patience_matches(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Places of equal items that align ``a`` with ``b``, in ascending order in both.

    Items that occur once on either side and keep their order are matched first; equal items next
    to a match join it, and the gaps between are aligned in the same way. Gaps in which all common
    items are repeated get an ordinary diff, unless they are very long.
    """
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        count_a, count_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: i for i, x in enumerate(a[a0:a1], a0) if count_a[x] == 1}
        once = [(place[x], j) for j, x in enumerate(b[b0:b1], b0) if count_b[x] == 1 and x in place]
        chain = _longest_rising(once)
        if chain:
            edges = [(a0 - 1, b0 - 1), *chain, (a1, b1)]
            out += chain
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
        elif count_a.keys() & count_b.keys() and (a1 - a0) * (b1 - b0) <= DIFF_SIZE:
            for i, j, n in SequenceMatcher(None, a[a0:a1], b[b0:b1], autojunk=False).get_matching_blocks():
                out += [(a0 + i + k, b0 + j + k) for k in range(n)]
    return sorted(out)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of the pairs, given by rising second places, whose first places rise too."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for n, (i, _) in enumerate(pairs):
        k = bisect_left(tops, i)
        before.append(at[k - 1] if k else -1)
        tops[k:k + 1], at[k:k + 1] = [i], [n]
    n, out = at[-1] if at else -1, []
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def shared_blocks(earlier: Sequence[int], later: Sequence[int], long: Sequence[bool]) -> list[int]:
    """Lines of the later document in aligned blocks that hold a long line; blank lines don't part a block."""
    a = [(i, x) for i, x in enumerate(earlier) if x]
    b = [(j, x) for j, x in enumerate(later) if x]
    out, block, last = [], [], (-2, -2)
    for i, j in [*patience_matches([x for _, x in a], [x for _, x in b]), (-5, -5)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if any(long[n] for n in block):
                out += block
            block = []
        block.append(b[j][0] if j >= 0 else j)
        last = (i, j)
    return out


def aligned_lines(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """``name, line`` of the lines in blocks that a document shares with the earlier ones it is aligned with.

    ``rows (name, hashes)`` are the documents, ``shared (name, line, first, places)`` their lines that
    an earlier document has, with the first such document and the number of places with that line.
    """
    pairs = shared.filter((F.col("places") <= COMMON) & (F.col("line") != WHOLE)).groupBy("name", "first").agg(F.count("*").alias("n"))
    pairs = top_per_group(pairs, ["name"], [F.desc("n"), "first"], PARTNERS).select("name", "first")
    both = (pairs.join(rows.select(F.col("name").alias("first"), F.col("hashes").alias("earlier")), "first")
            .join(rows.select("name", F.col("hashes").alias("later")), "name").select("name", "earlier", "later"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for earlier, later in zip(batch.column("earlier"), batch.column("later"), strict=True):
                numbers = later.as_py()
                found.append(shared_blocks(earlier.as_py(), numbers, [x % 2 == 1 for x in numbers]))
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(found, pa.list_(pa.int32()))], names=["name", "lines"])

    schema = StructType([both.schema["name"], StructField("lines", ArrayType(IntegerType()))])
    return both.mapInArrow(align, schema).select("name", F.explode("lines").alias("line"))


def shared_lines(docs: DataFrame) -> DataFrame:
    """``doc, text_key, lines, aligned`` for rows of ``docs (doc, text_key, text)`` that lose lines.

    ``lines`` are numbers from 0; a text that equals an earlier one has ``WHOLE`` among them.
    ``aligned`` are those found by alignment; the others were looked up by their keys.
    """
    def keyed(texts: list[bytes]) -> dict:
        found = [line_keys(t) for t in texts]
        lines = pa.array([i for x in found for i, _ in x], pa.int32())
        keys = pa.array([k - 2**63 for x in found for _, k in x], pa.int64())
        ends = pa.array(list(accumulate(map(len, found), initial=0)), pa.int32())
        return {"found": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([lines, keys], ["line", "key"])),
                "hashes": pa.array(map(line_hashes, texts), pa.list_(pa.int64()))}

    rows = saved(map_texts(docs, keyed, "found array<struct<line: int, key: long>>, hashes array<long>", keep=("doc", "text_key")), "line_keys")
    rows = rows.select(F.struct("doc", "text_key").alias("name"), "found", "hashes")
    each = rows.select("name", F.inline("found"))
    firsts = (each.groupBy("key").agg(F.min("name").alias("first"), F.max("name").alias("last"), F.count("*").alias("places"))
              .filter("first < last").drop("last"))
    shared = saved(each.join(firsts, "key").filter("name > first").drop("key"), "shared_places")
    aligned = aligned_lines(rows, shared).withColumn("aligned", F.col("line"))
    rest = shared.select("name", "line", F.lit(None).cast("int").alias("aligned"))
    lost = aligned.unionByName(rest).groupBy("name").agg(F.collect_set("line").alias("lines"), F.collect_set("aligned").alias("aligned"))
    return lost.select("name.doc", "name.text_key", "lines", "aligned")


def remove_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that an earlier document has too, and with two counts.

    Adds ``lines_before`` and ``lines_removed``; all other columns stay. The later of two rows is the
    one with the larger ``doc_id``, or for a repeated id the larger hash of its text; rows without an
    id come last, and rows that repeat both id and text are one document. A text without removed lines
    stays as it is, byte for byte.
    """
    doc, key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), text_key()
    lost = saved(shared_lines(docs.select(doc.alias("doc"), key.alias("text_key"), "text")), "shared_lines").select(
        F.col("doc").alias("_lost_doc"), F.col("text_key").alias("_lost_key"), F.col("lines").alias("_lost_lines"))
    # Hashing the narrow side spares sorting the texts.
    both = docs.join(lost.hint("shuffle_hash"), (doc == F.col("_lost_doc")) & (key == F.col("_lost_key")), "left")
    lines, whole = F.split("text", "\n", -1), F.array_contains("_lost_lines", WHOLE)
    kept = F.filter(F.transform(lines, lambda x, i: F.when(~F.array_contains("_lost_lines", i), x)), lambda x: x.isNotNull())
    text = F.when(F.col("_lost_lines").isNull(), F.col("text")).when(whole, "").otherwise(F.array_join(kept, "\n"))
    others = [c for c in docs.columns if c not in ("lines_before", "lines_removed")]
    return both.select(*[text.alias(c) if c == "text" else docs[c] for c in others],
                       F.when(F.length("text") > 0, F.size(lines)).otherwise(0).alias("lines_before"),
                       F.when(whole, F.size(lines)).otherwise(F.coalesce(F.size("_lost_lines"), F.lit(0))).alias("lines_removed"))
