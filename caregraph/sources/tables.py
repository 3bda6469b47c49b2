"""Readers for raw tables: Parquet with a declared schema, or headered (gzip) CSV.

Both paths return frames with the declared column types and a ``_row`` column holding each row's
position in its source files, which is what "first" and "last" mean throughout the library.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StructType, TimestampNTZType

from caregraph.sources import schemas

# Cell texts read as null in text sources: the default missing-value markers of pandas' CSV reader,
# matched against the untrimmed cell.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


class TablesOnDemand(Mapping):
    """Tables by name, each made by ``make(name)`` when it is first read."""

    def __init__(self, names: Iterable[str], make: Callable[[str], DataFrame]):
        self._names, self._make, self._made = list(names), make, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._made:
            self._made[name] = self._make(name)
        return self._made[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with its declared schema (columns not declared pass through).

    A table without a ``_row`` column gets each row's position in its files.
    """
    schema = schema or schemas.ALL.get(name)
    reader = spark.read
    df = reader.parquet(table_path(tables_dir, name))
    if schema is None:
        return df
    if "_row" in schema.names and "_row" not in df.columns:
        df = attach_file_position(df)
    present = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*cols, *extra)


def read_tables(spark: SparkSession, tables_dir: str, names=None, register: bool = False) -> dict[str, DataFrame]:
    """Read several tables by file name; optionally expose each as a temporary view of that name."""
    names = list(names or schemas.CLINICAL)
    out = {n: read_table(spark, tables_dir, n) for n in names}
    if register:
        for n, df in out.items():
            df.createOrReplaceTempView(n)
    return out


def _typed(text_col, data_type):
    """Convert cell text to a declared type without failing on bad cells (they become null)."""
    c = F.col(text_col)
    if isinstance(data_type, (LongType, IntegerType)):
        # Nullable integer columns are often written as floats ("123.0"): go through double.
        via_double = c.try_cast(DoubleType())
        whole = F.when(via_double == F.floor(via_double), via_double.try_cast(data_type))
        return F.coalesce(c.try_cast(data_type), whole)
    if isinstance(data_type, DoubleType):
        return c.try_cast(data_type)
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return c.try_cast(data_type)
    return c.try_cast(data_type)


def attach_file_position(df: DataFrame, column: str = "_row") -> DataFrame:
    """Add the row's position in its source files (files in path order, rows in file order).

    Each file split is read contiguously by one task, so a split's rows carry consecutive
    ``monotonically_increasing_id`` values. A small table of per-split counts (one row per split,
    so its size follows the number of files, not rows) turns them into global positions.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = tagged.groupBy("_file", "_start").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    placed = tagged.join(F.broadcast(splits), ["_file", "_start"])
    return placed.withColumn(column, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")).drop(
        "_file", "_start", "_mid", "_n", "_first", "_offset")


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_tokens=NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read headered CSV (plain or gzip) as text, then convert each declared column by name.

    Cells equal to a null token (before trimming) become null. Quoted commas and doubled quotes
    stay inside one field. Columns present in the file but not declared pass through as text.
    A ``_row`` column is attached when the file has none.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
           .option("multiLine", multi_line).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("nullValue", "\u0000null-token\u0000").option("emptyValue", "")
           .csv(path))
    tokens = list(null_tokens)
    cleaned = raw.select(*[F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in raw.columns])
    if "_row" not in cleaned.columns:
        cleaned = attach_file_position(cleaned)
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in cleaned.columns:
            cols.append(_typed(f.name, f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [F.col(c) for c in cleaned.columns if c not in declared]
    return cleaned.select(*cols, *extra)


def read_csv_sources(spark: SparkSession, raw_dir: str) -> Mapping[str, DataFrame]:
    """The seven raw clinical tables from ``{raw_dir}/{name}.csv`` or ``.csv.gz``, each read when first used."""
    return TablesOnDemand(schemas.CLINICAL, lambda name: read_csv_table(
        spark, os.path.join(raw_dir, name + ".{csv,csv.gz}"), schemas.CLINICAL[name]))
