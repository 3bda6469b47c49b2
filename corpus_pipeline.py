"""Prepare a training corpus from the documents table, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps; ``run`` writes
each stage's result to shared storage and starts the next one from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.llm import decontaminate, jobs, lines, quality, simhash
from caregraph.llm.text_tables import saved


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model learnt from the labels scores as poor."""
    return quality.keep_good(docs, quality.fit_quality(docs, jobs.table(spark, tables_dir, "labels")))


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that an earlier document has too; documents with nothing else in them go."""
    cut = lines.remove_shared_lines(docs)
    changed = F.col("lines_removed") > 0
    return (cut.filter(~changed | (F.trim(F.translate("text", "\n\t\r", "   ")) != ""))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return decontaminate.remove_contaminated(docs, jobs.table(spark, tables_dir, "benchmark"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mix, with ``taken``: their words times the passes that include them.

    Documents are told apart by id, source and text, as ids may be missing or repeat.
    """
    name = F.xxhash64("doc_id", "source", F.coalesce("text", F.lit("")))
    taken, _, _ = jobs.mixed_by_source(docs.select(name.alias("doc_id"), "text", "source"))
    taken = taken.filter("taken > 0").groupBy(F.col("doc_id").alias("_name")).agg(F.max("taken").alias("taken"))
    return docs.drop("taken").withColumn("_name", name).join(taken, "_name").drop("_name")


STAGES = [("quality", good_documents), ("line dedup", without_shared_lines), ("near duplicates", without_near_duplicates),
          ("decontamination", without_benchmark_passages), ("mixing", mixed_to_targets)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed corpus made from the whole documents table."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
