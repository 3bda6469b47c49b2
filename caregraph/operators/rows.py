"""Row selection by an explicit order column: keep the first or last row per key, number rows.

``dropDuplicates`` keeps an arbitrary row, so every choice of "first" or "last" here is made by
an explicit order column (``_row``, the source position). Selection is an aggregation, not a
window: Spark combines rows map-side before the shuffle, so a key holding a third of all rows
is reduced inside each task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregraph.sources.storage import cut_lineage, run_dir


def _pick(df: DataFrame, keys: Sequence[str], place: Column, agg) -> DataFrame:
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(agg(F.struct(*[F.col(c) for c in others]), place).alias("_kept"))
    out = picked.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in others])
    return out.select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "_row") -> DataFrame:
    """One row per key: the row with the smallest ``order``. Null keys count as equal.

    A row whose ``order`` is null is kept only if its key has no other.
    """
    return _pick(df, keys, F.struct(F.col(order).isNull(), F.col(order)), F.min_by)


def drop_rare_repeats(df: DataFrame, key: str, order: str = "_row") -> DataFrame:
    """The same rows as ``keep_first(df, [key], order)``, for a wide table in which few keys repeat.

    Repeated keys are found from the key column alone, and only their rows are aggregated. The others
    pass a join, through which Spark still drops the columns that a query doesn't use. The repeated keys are
    written first: Spark then knows that they are few and broadcasts them, instead of shuffling the whole table.
    """
    found = df.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).filter("_n > 1").select("_key")
    path = run_dir(df.sparkSession, "repeated_keys")
    found.write.parquet(path)
    repeated = df.sparkSession.read.schema(found.schema).parquet(path)
    same = F.col(key).eqNullSafe(F.col("_key"))
    return df.join(repeated, same, "left_anti").unionByName(keep_first(df.join(repeated, same, "left_semi"), [key], order))


def keep_last(df: DataFrame, keys: Sequence[str], order: str = "_row") -> DataFrame:
    """One row per key: the row with the largest ``order`` (its nulls included).

    A row whose ``order`` is null is kept only if its key has no other.
    """
    return _pick(df, keys, F.struct(F.col(order).isNotNull(), F.col(order)), F.max_by)


def number_in_order(df: DataFrame, order_col: str, out_col: str = "index") -> DataFrame:
    """Number the rows 0..n-1 by ascending ``order_col`` without gathering them in one task.

    Rows are range-partitioned and sorted, then materialized in the checkpoint folder so the
    partition layout is fixed. Each partition's start offset comes from a table with one row per
    partition (bounded by the partition count, so it is safe to broadcast).
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col))
    tagged = ranged.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    parts = tagged.groupBy("_pid").agg(F.count("*").alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    out = tagged.join(F.broadcast(parts), "_pid")
    return out.withColumn(out_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")).drop(
        "_pid", "_mid", "_cnt", "_first", "_offset")


def number_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], out_col: str) -> DataFrame:
    """Number the rows of each group from 1 in ``order``, which must tell all its rows apart.

    All rows are numbered at once and each group's first number is taken off, so a group with a large
    share of the rows is sorted by many tasks instead of one.
    """
    groups = list(groups)
    placed = df.withColumn("_place", F.struct(*groups, *[c.alias(f"_{i}") for i, c in enumerate(order)]))
    numbered = number_in_order(placed, "_place", "_index").drop("_place")
    firsts = numbered.groupBy(*[F.col(g).alias(f"_of_{g}") for g in groups]).agg(F.min("_index").alias("_first_index"))
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups]
    out = numbered.join(firsts, same).withColumn(out_col, F.col("_index") - F.col("_first_index") + 1)
    return out.drop("_index", *firsts.columns)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """At most ``k`` rows per group in a total order, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a hot
    group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
