"""Profiles of the raw tables: column profiles, value distributions, numeric summaries, key
cardinality, code hierarchy previews and the one-pass lab and prescription profiles.

Every profile covers the whole table (no prefix sample) and is one aggregation per table, so
Spark combines partial counts on every task before a single small shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from caregraph.functions.text import is_blank, nan_to_null
from caregraph.operators.rows import top_per_group
from caregraph.sources.storage import cut_lineage


def _null(df: DataFrame, c: str):
    x = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def profile_columns(name: str, df: DataFrame) -> DataFrame:
    """One row per column: type, nulls (NaN counts), null share, blanks (text only), issue marker."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(_null(df, f.name)).alias(f"_n{i}"))
        blank = F.count_if(is_blank(f.name)) if isinstance(f.dataType, StringType) else F.lit(0)
        aggs.append(blank.cast("bigint").alias(f"_b{i}"))
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_n{i}").cast("bigint").alias("nulls"), F.col(f"_b{i}").alias("blanks"))
               for i, f in enumerate(df.schema.fields)]
    out = counts.select(F.col("_rows").cast("bigint").alias("rows"), F.inline(F.array(*entries)))
    return out.select(
        F.lit(name).alias("table"), "column", "data_type", "rows", "nulls",
        F.try_divide(F.col("nulls") * 100.0, F.col("rows")).alias("null_pct"), "blanks",
        ((F.col("nulls") > 0) | (F.col("blanks") > 0)).alias("has_issue"))


# Categorical columns profiled per raw table, and how many top values each keeps.
DISTRIBUTIONS = {
    "patients": [("gender", 5)],
    "admissions": [("admission_type", 5), ("insurance", 5), ("marital_status", 5), ("race", 8)],
    "diagnoses_icd": [("icd_version", 5)],
    "d_icd_diagnoses": [("icd_version", 5)],
    "d_labitems": [("category", 5), ("fluid", 5)],
}


def value_distribution(name: str, df: DataFrame, columns: Sequence[tuple[str, int]]) -> DataFrame:
    """Top values of each column (null is a value), counts and share of all rows.

    The columns are unpivoted into (column, value) pairs and counted in one aggregation; ties go
    to the smaller value as text, null first.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c, _ in columns])).alias("p"))
    counts = pairs.groupBy("p.column", "p.value").agg(F.count(F.lit(1)).alias("count"))
    # Every column's groups, the null group included, add up to all rows of the table.
    counts = counts.withColumn("_all", F.sum("count").over(Window.partitionBy("column")))
    keep = F.create_map(*[x for c, n in columns for x in (F.lit(c), F.lit(n))])
    ranked = top_per_group(counts, ["column"], [F.col("count").desc(), F.col("value").asc_nulls_first()],
                           max(n for _, n in columns), "rank")
    ranked = ranked.filter(F.col("rank") <= keep[F.col("column")])
    return ranked.select(F.lit(name).alias("table"), "column", F.col("rank").cast("int"), "value", "count",
                      (F.col("count") * 100.0 / F.col("_all")).alias("pct"))


def numeric_summary(column: str, values: DataFrame) -> DataFrame:
    """n, min, quartiles (linear interpolation), median, max and mean of one numeric column,
    nulls and NaN dropped.

    Values are counted, and the counts are added up over ranges of values. A quartile lies at a known
    position, so only the two neighbours of each position are looked up; no task holds all values.
    """
    v = nan_to_null(F.col(column).cast("double"))
    counts = values.select(v.alias("v")).filter(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts.repartitionByRange("v").select("*", F.spark_partition_id().alias("_part")))
    # One row per partition: how many values lie in the ranges before it.
    ranges = counts.groupBy("_part").agg(F.sum("n").alias("_in"))
    before = F.sum("_in").over(Window.orderBy("_part")) - F.col("_in")
    upto = F.sum("n").over(Window.partitionBy("_part").orderBy("v"))
    placed = counts.join(F.broadcast(ranges.select("_part", before.alias("_before"))), "_part").withColumn("_upto", F.col("_before") + upto)
    total = counts.agg(F.sum("n")).first()[0] or 0
    quartiles = {}
    for name, share in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
        place = share * (total - 1)
        low, high = (F.min(F.when(F.col("_upto") > int(k), F.col("v"))) for k in (place, math.ceil(place)))
        quartiles[name] = low + (high - low) * F.lit(place - int(place))
    out = placed.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.min("v").alias("min"), *[q.alias(k) for k, q in quartiles.items()],
        F.max("v").alias("max"), F.try_divide(F.sum(F.col("v") * F.col("n")), F.sum("n")).alias("mean"))
    return out.select(F.lit(column).alias("column"), F.col("n").cast("bigint"), "min", "q25", "median", "q75",
                      "max", "mean")


def key_cardinality(raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct keys, key pairs and surplus duplicates, values as stored."""
    dx, dic, lab = raw["diagnoses_icd"], raw["d_icd_diagnoses"], raw["d_labitems"]
    def one(df, table, measure, expr):
        return df.agg(expr.cast("bigint").alias("value")).select(
            F.lit(table).alias("table"), F.lit(measure).alias("measure"), "value")
    rank_key = F.struct("subject_id", "hadm_id", "seq_num")
    parts = [
        one(dx, "diagnoses_icd", "distinct_icd_code", F.count_distinct("icd_code")),
        one(dx, "diagnoses_icd", "distinct_stays", F.count_distinct(F.struct("subject_id", "hadm_id"))),
        one(dx, "diagnoses_icd", "duplicate_rank_rows", F.count(F.lit(1)) - F.count_distinct(rank_key)),
        one(dic, "d_icd_diagnoses", "distinct_icd_code", F.count_distinct("icd_code")),
        one(dic, "d_icd_diagnoses", "null_long_title", F.count_if(F.col("long_title").isNull())),
        one(lab, "d_labitems", "distinct_itemid", F.count_distinct("itemid")),
        one(lab, "d_labitems", "null_label", F.count_if(F.col("label").isNull())),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def hierarchy_preview(d_icd: DataFrame, firsts: dict[int, int] | None = None) -> DataFrame:
    """First rows (smallest ``_row``) of each version with their 3-character parent and a title
    cut to 60 characters."""
    firsts = firsts or {10: 10, 9: 5}
    limit = F.create_map(*[x for v, n in firsts.items() for x in (F.lit(v), F.lit(n))])
    picked = top_per_group(d_icd.filter(F.col("icd_version").isin(list(firsts))), ["icd_version"],
                           [F.col("_row")], max(firsts.values()), "rank")
    picked = picked.filter(F.col("rank") <= limit[F.col("icd_version")])
    parent = F.when(F.length("icd_code") > 3, F.substring("icd_code", 1, 3)).otherwise(F.col("icd_code"))
    return picked.select("icd_version", F.col("rank").cast("int"), "icd_code", parent.alias("parent"),
                         F.substring("long_title", 1, 60).alias("title"))


def _measures(df: DataFrame, pairs: list[tuple[str, object]]) -> DataFrame:
    """Evaluate named aggregate expressions in one pass; one (measure, value) row each."""
    row = df.agg(*[expr.cast("double").alias(f"_m{i}") for i, (_, expr) in enumerate(pairs)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"_m{i}").alias("value")) for i, (name, _) in enumerate(pairs)])))


def profile_labevents(lab: DataFrame) -> DataFrame:
    """Nulls, blanks, range coverage, abnormal share and value statistics of the whole lab table."""
    v = nan_to_null("valuenum")
    rows = F.count(F.lit(1))
    both = F.count_if(F.col("ref_range_lower").isNotNull() & F.col("ref_range_upper").isNotNull())
    abnormal = F.count_if(F.coalesce(F.col("flag") == "abnormal", F.lit(False)))

    def pct(x):
        return F.try_divide(x * 100.0, rows)

    pairs = [
        ("rows", rows),
        ("null_hadm_id", F.count_if(F.col("hadm_id").isNull())),
        ("null_valuenum", F.count_if(v.isNull())),
        ("null_ref_range_lower", F.count_if(F.col("ref_range_lower").isNull())),
        ("null_ref_range_upper", F.count_if(F.col("ref_range_upper").isNull())),
        ("null_value", F.count_if(F.col("value").isNull())),
        ("null_valueuom", F.count_if(F.col("valueuom").isNull())),
        ("blank_value", F.count_if(is_blank("value"))),
        ("blank_valueuom", F.count_if(is_blank("valueuom"))),
        ("both_bounds", both),
        ("both_bounds_pct", pct(both)),
        ("abnormal", abnormal),
        ("abnormal_pct", pct(abnormal)),
        ("valuenum_count", F.count(v)),
        ("valuenum_min", F.min(v)),
        ("valuenum_max", F.max(v)),
        ("valuenum_mean", F.avg(v)),
    ]
    return _measures(lab, pairs)


def profile_prescriptions(rx: DataFrame, top: int = 10) -> DataFrame:
    """Nulls and blanks of five columns, drug type shares and the ``top`` most ordered drugs."""
    cols = ["hadm_id", "drug", "dose_val_rx", "dose_unit_rx", "route"]
    def entry(measure, item, count):
        return F.struct(F.lit(measure).alias("measure"), F.lit(item).cast("string").alias("item"),
                        count.cast("bigint").alias("count"))
    simple = [entry("rows", None, F.count(F.lit(1)))]
    for c in cols:
        simple.append(entry("null", c, F.count_if(F.col(c).isNull())))
        simple.append(entry("blank", c, F.count_if(is_blank(c)) if c != "hadm_id" else F.lit(0)))
    counts = rx.agg(F.array(*simple).alias("a")).select(F.inline("a"))
    types = rx.groupBy(F.col("drug_type").alias("item")).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("drug_type").alias("measure"), "item", "count")
    drugs = (rx.filter(F.col("drug").isNotNull()).groupBy(F.col("drug").alias("item"))
             .agg(F.count(F.lit(1)).alias("count"))
             .orderBy(F.col("count").desc(), F.col("item")).limit(top)
             .select(F.lit("top_drug").alias("measure"), "item", "count"))
    out = counts.unionByName(types).unionByName(drugs)
    # The report has a few dozen rows; the table's row count is spread to each of them.
    out = out.withColumn("_all", F.max(F.when(F.col("measure") == "rows", F.col("count"))).over(Window.partitionBy()))
    return out.select("measure", "item", F.col("count").cast("bigint"),
                      F.try_divide(F.col("count") * 100.0, F.col("_all")).alias("pct"))


def head_sample(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``_row``: a deterministic preview, not a random sample."""
    return df.orderBy("_row").limit(n)


def approx_key_cardinality(raw: dict[str, DataFrame], rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts (relative standard deviation ``rsd``) of the main keys."""
    keys = {"labevents": ["labevent_id", "subject_id", "hadm_id", "itemid"],
            "prescriptions": ["drug", "hadm_id"],
            "diagnoses_icd": ["icd_code", "hadm_id"]}
    parts = []
    for t, cols in keys.items():
        row = raw[t].agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
        parts.append(row.select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("table"), F.lit(c).alias("column"), F.col(c).cast("bigint").alias("approx_distinct"))
            for c in cols]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_top_drugs(rx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most ordered drug names with their counts, in bounded memory per task.

    Spark's hash aggregation combines counts inside every task and spills to disk when a task's
    map outgrows memory, so the distributed count is exact at any table size; the top ``k`` are
    then taken with a per-task top-k before the final merge. The counts returned are exact, which
    is within any error allowance of an approximate answer.
    """
    counts = (rx.filter(F.col("drug").isNotNull()).groupBy("drug")
              .agg(F.count(F.lit(1)).alias("approx_count")))
    top = counts.orderBy(F.col("approx_count").desc(), F.col("drug")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("approx_count").desc(), F.col("drug"))))
    return ranked.select(F.col("rank").cast("int"), "drug", F.col("approx_count").cast("bigint"))
