"""Document fingerprints by SpotSigs, in DataFrame functions only.

Common words stand in running text, but seldom in menus or lists. Each word that follows a common
word starts a chain of content words; the common word and its chain are one signature, and a
document's fingerprint is the set of its signatures. Sets are compared by Jaccard likeness; those
of too different a size can't be alike, so they are told apart by size alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.llm.text_tables import saved

#: Common words of English, German, French and Spanish.
COMMON_WORDS = ("a an and are as at be by for from in is it of on or that the this to was with "
                "als auf aus das dem den der des die ein eine ist im in mit nicht sich und von zu für "
                "au avec dans de des du elle en est et la le les par pas pour que qui sur un une "
                "al con de del el en es la las lo los no para por que se su un una y").split()

#: Content words in a chain.
CHAIN = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even where ``body`` uses it for each element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted distinct signatures of a text, as 32-bit hashes.

    Words are runs of letters and digits in lower case. A text without signatures gets one of all its
    words, so that it still equals its copies only; a null text is an empty one.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def found(w: Column) -> Column:
        content = F.filter(F.transform(w, lambda x, i: F.when(~x.isin(COMMON_WORDS), i)), lambda i: i.isNotNull())
        return _let(content, lambda c: F.filter(F.transform(c, lambda i, k: F.when(
            (i > 0) & ((k == 0) | (F.get(c, k - 1) < i - 1)),
            F.hash(F.get(w, i - 1), *[F.get(w, F.get(c, k + n)) for n in range(chain)]))), lambda x: x.isNotNull()))

    return _let(words, lambda w: _let(found(w), lambda s: F.when(F.size(s) == 0, F.array(F.hash(F.array_join(w, " "))))
                                      .otherwise(F.array_sort(F.array_distinct(s)))))


def as_text(signature_set: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits per signature."""
    return F.array_join(F.transform(signature_set, lambda s: F.right(F.concat(F.lit("0000000"), F.lower(F.hex(s))), F.lit(8))), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets, or 0 where their sizes show that it is under ``least``."""
    smaller, larger = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(smaller < least * larger, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def fingerprint_documents(docs: DataFrame, chain: int = CHAIN) -> DataFrame:
    """``docs`` with the column ``signatures``, made from ``text``; a column of that name is replaced."""
    return docs.withColumn("signatures", signatures(F.col("text"), chain))


def similar_documents(docs: DataFrame, least: float = 0.8, chain: int = CHAIN) -> tuple[DataFrame, DataFrame]:
    """All documents whose fingerprints are ``least`` (over 0, up to 1) alike, as two tables.

    ``members (doc_id, class_id)`` has one row per document; documents with equal fingerprints form
    one class. ``pairs (class_a, class_b, likeness)`` has every two classes that are alike, once.

    Two sets that are alike share one of their rarest signatures, and their sizes differ little. So
    only the rarest ones of each set are looked up, among sets of its own range of sizes and the next.
    """
    prints = saved(fingerprint_documents(docs, chain).select("doc_id", F.xxhash64("signatures").alias("class_id"), "signatures"),
                   "spot_signatures")
    sets = saved(prints.groupBy("class_id").agg(F.first("signatures").alias("signatures")), "spot_classes")

    each = sets.select("class_id", F.explode("signatures").alias("signature"))
    held = each.groupBy("signature").agg(F.count("*").alias("held")).filter("held > 1")
    shared = each.join(held, "signature").groupBy("class_id").agg(F.sort_array(F.collect_list(F.struct("held", "signature"))).alias("shared"))
    size = F.size("signatures")
    looked_up = size - F.ceil(F.lit(least) * size - 1e-9) + 1 - (size - F.size("shared"))
    rare = (sets.join(shared, "class_id").filter(looked_up > 0)
            .select("class_id", size.alias("size"), F.explode(F.slice("shared", F.lit(1), looked_up.cast("int"))).alias("rare"))
            .select("class_id", "size", "rare.signature", F.floor(F.log("size") / (1e-9 - math.log(least))).alias("range")))
    small = rare.select(F.col("class_id").alias("class_a"), F.col("size").alias("size_a"), "signature",
                        F.explode(F.array(F.col("range"), F.col("range") + 1)).alias("range"))
    large = rare.withColumnsRenamed({"class_id": "class_b", "size": "size_b"})
    in_order = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("class_a") < F.col("class_b")))
    found = (small.join(large, ["signature", "range"]).filter(in_order & (F.col("size_a") >= F.lit(least) * F.col("size_b") - 1e-9))
             .select("class_a", "class_b").distinct())

    a, b = (sets.select(F.col("class_id").alias(f"class_{x}"), F.col("signatures").alias(x)) for x in "ab")
    pairs = (found.join(a, "class_a").join(b, "class_b")
             .select("class_a", "class_b", likeness(F.col("a"), F.col("b"), least).alias("likeness")).filter(F.col("likeness") >= least))
    return prints.select("doc_id", "class_id"), pairs
