"""Scoring of question-answering results against ground truth, for whole tables of cases.

Results are stored long-form, one cell per row (``case_id, side, row_no, column_name, value``),
so every comparison is a join or an aggregation keyed by ``case_id``: no case is scored in a
loop, and no case's cells are gathered into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from caregraph.functions.text import strip

SET_KINDS = ("set", "ordered_list")


def flatten_values(cells: DataFrame) -> DataFrame:
    """Distinct non-null cell texts per case and side; columns and rows ignored."""
    return cells.filter(F.col("value").isNotNull()).select("case_id", "side", "value").distinct()


def _sides(cells: DataFrame) -> DataFrame:
    """Per (case, value): whether it is in the truth set and in the candidate set."""
    flat = flatten_values(cells)
    return flat.groupBy("case_id", "value").agg(
        F.bool_or(F.col("side") == "truth").alias("in_t"), F.bool_or(F.col("side") == "candidate").alias("in_c"))


def set_counts(cells: DataFrame) -> DataFrame:
    """Per case with any cell: |T|, |C|, |T and C|."""
    s = _sides(cells)
    return s.groupBy("case_id").agg(
        F.count_if(F.col("in_t")).alias("t"), F.count_if(F.col("in_c")).alias("c"),
        F.count_if(F.col("in_t") & F.col("in_c")).alias("both"))


def scalar_match(cases: DataFrame, cells: DataFrame) -> DataFrame:
    """Scalar cases: every expected number equals some number in the candidate's first row."""
    scalar = cases.filter(F.col("result_type") == "scalar").select("case_id", "expected_scalars")
    cand = cells.filter(F.col("side") == "candidate")
    first = cand.groupBy("case_id").agg(F.min("row_no").alias("_r0"))
    nums = (cand.join(first, "case_id").filter(F.col("row_no") == F.col("_r0"))
            .select("case_id", F.col("value").try_cast("double").alias("num")).filter(F.col("num").isNotNull())
            .distinct())
    expected = scalar.select("case_id", F.explode("expected_scalars.value").alias("num"))
    unmatched = (expected.join(nums, ["case_id", "num"], "left_anti").groupBy("case_id")
                 .agg(F.count(F.lit(1)).alias("_missing")))
    out = scalar.join(first, "case_id", "left").join(unmatched, "case_id", "left")
    passed = F.col("_r0").isNotNull() & F.col("_missing").isNull()
    return out.select("case_id", passed.alias("passed"))


def set_match(cases: DataFrame, cells: DataFrame) -> DataFrame:
    """Set and list cases: missing = |T - C|, extra = |C - T|; passes when both are 0."""
    sets = cases.filter(F.col("result_type").isin(*SET_KINDS)).select("case_id")
    counts = set_counts(cells)
    out = sets.join(counts, "case_id", "left")
    missing = F.coalesce(F.col("t") - F.col("both"), F.lit(0)).cast("bigint")
    extra = F.coalesce(F.col("c") - F.col("both"), F.lit(0)).cast("bigint")
    return out.select("case_id", missing.alias("missing"), extra.alias("extra"),
                      ((missing == 0) & (extra == 0)).alias("passed"))


def _shares(cases: DataFrame, cells: DataFrame) -> DataFrame:
    scal = scalar_match(cases, cells).withColumnRenamed("passed", "_scalar")
    out = cases.select("case_id", "result_type").join(set_counts(cells), "case_id", "left").join(scal, "case_id", "left")
    scalar_score = F.when(F.col("_scalar"), 1.0).otherwise(0.0)
    t, c, both = (F.coalesce(F.col(x), F.lit(0)) for x in ("t", "c", "both"))
    is_scalar = F.coalesce(F.col("result_type") == "scalar", F.lit(False))
    recall = F.when(is_scalar, scalar_score).when(t == 0, 1.0).otherwise(both / t)
    precision = F.when(is_scalar, scalar_score).when(c == 0, 0.0).otherwise(both / c)
    return out.select("case_id", recall.cast("double").alias("recall"), precision.cast("double").alias("precision"))


def result_recall(cases: DataFrame, cells: DataFrame) -> DataFrame:
    """Share of truth values the candidate recovered (1.0 for an empty truth)."""
    return _shares(cases, cells).select("case_id", "recall")


def result_precision(cases: DataFrame, cells: DataFrame) -> DataFrame:
    """Share of candidate values that are true (0.0 for an empty candidate)."""
    return _shares(cases, cells).select("case_id", "precision")


VERDICT = StructType([StructField("equivalent", BooleanType()), StructField("score", DoubleType())])


def parse_verdict(reply) -> F.Column:
    """A stored judge reply as ``struct<equivalent, score>``: trimmed, an optional surrounding
    code fence removed, read as one JSON object; anything unreadable, also text after the object,
    gives false and 0."""
    text = strip(reply)
    fenced = F.regexp_extract(text, r"(?s)^```(?:json|JSON)?\s*(.*?)\s*```$", 1)
    body = F.when(text.rlike(r"(?s)^```.*```$"), fenced).otherwise(text)
    # As the only item of an array the object must be the whole text; from_json alone ignores what follows it.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    obj = F.when(body.startswith("{") & alone, F.from_json(body, VERDICT, {"mode": "PERMISSIVE"}))
    return F.struct(F.coalesce(obj["equivalent"], F.lit(False)).alias("equivalent"),
                    F.coalesce(obj["score"], F.lit(0.0)).alias("score"))


def validation_scorecard(cases: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per case: row counts, time, exact match, recall or precision, judge verdict."""
    rows = cells.groupBy("case_id").agg(
        F.count_distinct(F.when(F.col("side") == "truth", F.col("row_no"))).alias("truth_rows"),
        F.count_distinct(F.when(F.col("side") == "candidate", F.col("row_no"))).alias("candidate_rows"))
    scal = scalar_match(cases, cells).withColumnRenamed("passed", "_scalar")
    sets = set_match(cases, cells).select("case_id", F.col("passed").alias("_set"))
    shares = _shares(cases, cells)
    out = (cases.join(rows, "case_id", "left").join(scal, "case_id", "left").join(sets, "case_id", "left")
           .join(shares, "case_id", "left"))
    exact = (F.when(F.col("result_type") == "scalar", F.coalesce("_scalar", F.lit(False)))
             .when(F.col("result_type").isin(*SET_KINDS), F.coalesce("_set", F.lit(False))).otherwise(False))
    metric = F.when(~F.col("skip"), F.when(F.col("use_precision"), "precision").otherwise("recall"))
    score = F.when(~F.col("skip"), F.bround(F.when(F.col("use_precision"), F.col("precision"))
                                            .otherwise(F.col("recall")), 4))
    verdict = parse_verdict(F.col("judge_reply"))
    return out.select(
        "case_id", F.coalesce("truth_rows", F.lit(0)).cast("bigint").alias("truth_rows"),
        F.coalesce("candidate_rows", F.lit(0)).cast("bigint").alias("candidate_rows"), "seconds",
        exact.alias("exact_match"), metric.alias("metric"), score.cast("double").alias("score"),
        verdict["equivalent"].alias("judge_equivalent"), verdict["score"].cast("double").alias("judge_score"))


def scenario_summary(cases: DataFrame, cells: DataFrame) -> DataFrame:
    """Runs, runs that returned rows without error, pass rate, and total and mean time."""
    answered = cells.filter(F.col("side") == "candidate").select("case_id").distinct().withColumn("_rows", F.lit(True))
    runs = cases.join(answered, "case_id", "left")
    ok = F.col("_rows").isNotNull() & F.col("error").isNull()
    out = runs.agg(F.count(F.lit(1)).alias("runs"), F.count_if(ok).alias("passed"),
                   F.sum("seconds").alias("total_seconds"), F.avg("seconds").alias("mean_seconds"))
    return out.select(F.col("runs").cast("bigint"), F.col("passed").cast("bigint"),
                      F.try_divide(F.col("passed").cast("double"), F.col("runs")).alias("pass_rate"),
                      "total_seconds", "mean_seconds")
