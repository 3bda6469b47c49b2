"""Multiset comparison of two frames with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between ``a`` and ``b``, with the difference ``_diff``.

    One shuffle: both sides are tagged +1 and -1, unioned and summed per distinct row (nulls and
    NaN group as equal values), with partial sums on every task.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_side")).unionByName(b.select(*cols, F.lit(-1).alias("_side")))
    return tagged.groupBy(*cols).agg(F.sum("_side").alias("_diff")).filter(F.col("_diff") != 0)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows the same number of times."""
    return multiset_differences(a, b).isEmpty()
