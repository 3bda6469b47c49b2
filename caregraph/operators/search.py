"""Substring search of a table of terms against a table of titles, as an equi-join.

A title contains a term only if it contains the term's first three characters, so terms of three
or more characters join titles on that trigram (titles are indexed by every trigram they hold)
and the candidates are then checked with ``contains``. Shorter terms join titles on the whole term, as
titles are also indexed by every single character, pair of characters and the empty text they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 3


def contains_join(terms: DataFrame, term_col: str, titles: DataFrame, title_col: str,
                  ignore_case: bool = True) -> DataFrame:
    """All (term row, title row) pairs where the title contains the term.

    Returns the columns of both inputs plus ``_t`` and ``_s``: the compared (possibly lower-cased)
    term and title. A null term or title matches nothing.
    """
    norm = F.lower if ignore_case else (lambda c: c)
    t = terms.withColumn("_t", norm(F.col(term_col))).filter(F.col("_t").isNotNull())
    s = titles.withColumn("_s", norm(F.col(title_col))).filter(F.col("_s").isNotNull())

    long_terms = t.filter(F.length("_t") >= GRAM).withColumn("_g", F.substring("_t", 1, GRAM))
    # Each title's distinct trigrams, built per row: no shuffle is needed to deduplicate them.
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("_s") - (GRAM - 1)),
                                         lambda i: F.substring(F.col("_s"), i, F.lit(GRAM))))
    indexed = s.filter(F.length("_s") >= GRAM).select("*", F.explode(grams).alias("_g"))
    by_gram = long_terms.join(indexed, "_g").filter(F.col("_s").contains(F.col("_t"))).drop("_g")

    def runs_of(size: int) -> F.Column:
        return F.transform(F.sequence(F.lit(1), F.length("_s")), lambda i: F.substring(F.col("_s"), i, F.lit(size)))

    pieces = F.when(F.length("_s") > 0, F.concat(F.array(F.lit("")), *map(runs_of, range(1, GRAM)))).otherwise(F.array(F.lit("")))
    postings = s.select("*", F.explode(F.array_distinct(pieces)).alias("_g"))
    short = t.filter(F.length("_t") < GRAM).join(postings, F.col("_t") == F.col("_g")).drop("_g")
    return by_gram.unionByName(short)
