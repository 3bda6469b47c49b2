"""What cleaning did to the raw tables, cell by cell, and which declared step did it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.plans import cleaning, lineage


def table_changes(before: DataFrame, after: DataFrame, key: str = "_row") -> DataFrame:
    """``row, column, change, before, after`` between two versions of a table whose rows ``key`` tells apart.

    A row that ``after`` lacks is ``dropped`` (one row, without column and values). A value that
    differs is ``changed``; two nulls are equal. Values are given as text. Columns and rows that only
    ``after`` has are left out.
    """
    columns = [c for c in before.columns if c != key and c in after.columns]
    new = after.select(F.col(key).alias("_key"), F.struct(*columns).alias("_new"))
    both = before.join(new, before[key] == new["_key"], "left")
    cells = F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_new")[c]),
                             F.struct(F.lit(c).alias("column"), F.lit("changed").alias("change"), F.col(c).cast("string").alias("before"),
                                      F.col("_new")[c].cast("string").alias("after"))) for c in columns])
    nothing = F.lit(None).cast("string")
    dropped = F.array(F.struct(nothing.alias("column"), F.lit("dropped").alias("change"), nothing.alias("before"), nothing.alias("after")))
    found = F.when(F.col("_key").isNull(), dropped).otherwise(F.filter(cells, lambda c: c.isNotNull()))
    return both.select(F.col(key).alias("row"), F.inline(found))


def responsible_steps() -> dict[tuple[str, str | None], str]:
    """Lineage record of the step that changes each column of each table; None stands for its dropped rows."""
    steps = {(s.table, s.target): f"t_{i:03d}" for i, s in enumerate(lineage.STEPS, start=1)}
    # The diagnosis key's step also trims the code, and the drug name's step drops orders without a name.
    return steps | {("diagnoses_icd", "icd_code"): steps["diagnoses_icd", "diagnosis_id"], ("prescriptions", None): steps["prescriptions", "drug"]}


def cleaning_changes(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every value that cleaning changed and every row it dropped, over all raw tables, with the step's lineage record.

    Changes that no declared step stands for, such as dropped repeats, have no record.
    """
    def changes(table: str, rows: DataFrame) -> DataFrame:
        found = table_changes(rows, cleaning.RECIPES[table](rows))
        step = F.lit(None).cast("string")
        for (name, column), record in responsible_steps().items():
            if name == table:
                step = F.when(F.col("column").eqNullSafe(F.lit(column)), record).otherwise(step)
        return found.select(F.lit(table).alias("table"), "row", "column", "change", "before", "after", step.alias("transformation_id"))

    return reduce(DataFrame.unionByName, [changes(t, df) for t, df in raw.items()])
