"""Group the spelling variants of a corpus's words around their most common forms.

Words are arranged in a trie by how often they hold each group of letters, one group a level. One
inserted, deleted or replaced letter raises one count by one at most and lowers one by one at most,
so a search takes a surplus and a deficit of one each down the trie, and checks the words it ends at.
The trie's top levels spread it over tasks: each top branch is a shard, and a word is also looked
up in the branches that its surplus and deficit reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.llm.text_tables import LOWER, saved

RUN = re.compile("[A-Za-zÀ-ÿ]+")

#: Letters counted together, by level of the trie. Letters in no group make the last level.
GROUPS = ("e", "nt", "ai", "or", "hs", "cglu")


def count_words(docs: DataFrame, least_length: int = 5, least: int = 3) -> DataFrame:
    """``word, n`` of ``docs (text)``: runs of Latin letters, A-Z lower-cased, of ``least_length`` code points
    or more that occur ``least`` times or more. A null text has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                found.update(w for w in RUN.findall((text or b"").translate(LOWER).decode("utf-8", "replace")) if len(w) >= least_length)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    i, size = 0, len(a)
    while i < size and a[i] == b[i]:
        i += 1
    if size == len(b):
        return i < size and a[i + 1:] == b[i + 1:]
    return a[i:] == b[i + 1:]


_LEVEL = {ord(x): chr(i) for i, letters in enumerate(GROUPS) for x in letters}
_LEVELS = [chr(i) for i in range(len(GROUPS))]


def letter_counts(word: str) -> list[int]:
    """The word's count on each level of the trie."""
    counts = list(map(word.translate(_LEVEL).count, _LEVELS))
    return [*counts, len(word) - sum(counts)]


class Leaf:
    """Words with like counts, found by either half: one edit leaves the other half of a word as it is."""

    def __init__(self, words: Iterable[tuple[str, int]]):
        self.starts, self.ends = {}, {}
        for w in words:
            size, half = len(w[0]), len(w[0]) // 2
            self.starts.setdefault((size, w[0][:half]), []).append(w)
            self.ends.setdefault((size, w[0][half:]), []).append(w)

    def near(self, word: str, surplus: int, deficit: int) -> Iterator[tuple[str, int]]:
        """Words one edit apart; one letter more or less is out of question once the other side's budget is spent."""
        for more in range(-surplus, deficit + 1):
            size = len(word) + more
            start = word[:size // 2]
            for x in self.starts.get((size, start), ()):
                if one_edit_apart(word, x[0]):
                    yield x
            for x in self.ends.get((size, word[size // 2 - more:]), ()):
                if not x[0].startswith(start) and one_edit_apart(word, x[0]):
                    yield x


class CountTrie:
    """Words with the same counts above ``level``, arranged by their counts from there on.

    Up to ``few`` words together aren't divided further.
    """

    def __init__(self, words: Iterable[tuple[str, int]], level: int, few: int = 1000):
        self.level, self.few = level, few
        self.top = self._arranged([(letter_counts(w), w, n) for w, n in words], level)

    def _arranged(self, words: list[tuple], level: int) -> dict | Leaf:
        if len(words) <= self.few or level > len(GROUPS):
            return Leaf(w[1:] for w in words)
        below: dict[int, list] = {}
        for w in words:
            below.setdefault(w[0][level], []).append(w)
        return {count: self._arranged(some, level + 1) for count, some in below.items()}

    def near(self, word: str, surplus: int, deficit: int) -> Iterator[tuple[str, int]]:
        """Words one edit apart, with their numbers, for what the levels above left of the budget."""
        counts = letter_counts(word)
        nodes = [(self.top, self.level, surplus, deficit)]
        while nodes:
            node, level, more, less = nodes.pop()
            if type(node) is Leaf:
                yield from node.near(word, more, less)
                continue
            count = counts[level]
            if below := node.get(count):
                nodes.append((below, level + 1, more, less))
            if more and (below := node.get(count + 1)):
                nodes.append((below, level + 1, 0, less))
            if less and (below := node.get(count - 1)):
                nodes.append((below, level + 1, more, 0))


def _count_of(letters: str) -> Column:
    return F.length("word") - F.length(F.translate("word", letters, ""))


def _reach(level: int) -> list[tuple]:
    """Steps from a branch to itself and to later ones within the budget, with what is left of it."""
    levels = [None, *range(level)]
    steps = [[(i == up) - (i == down) for i in range(level)] for up in levels for down in levels if up is None or up != down]
    return [(s, 1 - s.count(1), 1 - s.count(-1)) for s in steps if next((x for x in s if x), 1) > 0]


def near_words(words: DataFrame, most: int = 50_000) -> DataFrame:
    """``word, near, near_n`` for all ordered pairs of words one edit apart in ``words (word, n)``, words being distinct.

    A branch of the trie has ``most`` words at most: large ones are divided by a further level and,
    where all counts are equal, by a hash. A word is looked up in all parts that it may reach.
    """
    counts = [_count_of(letters) for letters in GROUPS]
    for level in range(1, len(GROUPS) + 1):
        largest = words.groupBy(*counts[:level]).count().agg(F.max("count")).first()[0] or 0
        if largest <= most:
            break
    parts = -(-largest // most) or 1
    own = words.select("word", "n", F.array(*counts[:level]).alias("branch"))
    steps = F.array(*[F.struct(F.array(*map(F.lit, s)).alias("step"), F.lit(more).alias("more"), F.lit(less).alias("less"))
                      for s, more, less in _reach(level)])
    asked = own.select("word", "n", "branch", F.explode(steps).alias("s")).select(
        F.zip_with("branch", "s.step", lambda a, b: a + b).alias("branch"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.lit(True).alias("asks"), "word", "n", "s.more", "s.less", F.exists("s.step", lambda x: x != 0).alias("away"))
    held = own.select("branch", F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asks"), "word", "n",
                      F.lit(0).alias("more"), F.lit(0).alias("less"), F.lit(False).alias("away"))
    rows = (held.unionByName(asked.filter(~F.exists("branch", lambda x: x < 0)))
            .select(F.concat_ws(" ", F.col("branch").cast("array<string>"), F.col("part").cast("string")).alias("shard"),
                    "asks", "word", "n", "more", "less", "away")
            .repartition("shard").sortWithinPartitions("shard", "asks"))

    def pairs_in(shard: Iterator[tuple]) -> Iterator[tuple]:
        trie = None
        for asks, some in groupby(shard, lambda r: r[1]):
            if not asks:
                trie = CountTrie([r[2:4] for r in some], level)
            elif trie:
                for _, _, word, n, more, less, away in some:
                    for near, near_n in trie.near(word, more, less):
                        yield word, near, near_n
                        if away:
                            yield near, word, n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        found = (pair for _, shard in groupby(read, lambda r: r[0]) for pair in pairs_in(shard))
        while some := list(islice(found, 10_000)):
            columns = zip(zip(*some, strict=True), (pa.string(), pa.string(), pa.int64()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in columns], ["word", "near", "near_n"])

    return rows.mapInArrow(run, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms (word, form)``: the last word reached from form to form. There must be no cycle.

    Each round doubles the distance covered, so a chain of a thousand forms takes ten.
    """
    now = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = now.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        after = saved(now.join(on, F.col("root") == F.col("_word"), "left")
                      .select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "forms")
        if after.filter("moved").isEmpty():
            return after.select("word", "root")
        now = after.select("word", "root")


def group_variants(docs: DataFrame, least_length: int = 5, least: int = 3, ratio: float = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that ``count_words`` finds in ``docs (text)``.

    ``form`` is the most common word one edit away (of equal ones the first by code point), if it is
    ``ratio`` times as common as the word or more; ``root`` is the last word reached from form to
    form, the word itself if it has none. ``n_near`` counts the words one edit away. Texts that repeat
    count each; other columns are not read; an empty table has no words.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms could lead in a circle")
    words = saved(count_words(docs, least_length, least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy(F.col("word").alias("_near")).agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    known = saved(words.join(near, F.col("word") == F.col("_near"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(known.filter("form IS NOT NULL")).withColumnRenamed("word", "_root_of")
    return (known.join(roots, F.col("word") == F.col("_root_of"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
