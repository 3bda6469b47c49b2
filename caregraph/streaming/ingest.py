"""Incremental ingestion of landing files into the cleaned lab and prescription tables.

Files are read as a Structured Streaming file source (oldest first, a bounded number per batch)
and each micro-batch is cleaned by the batch recipe inside ``foreachBatch``:

* Every batch writes its own partition ``batch_id=N`` of the cleaned table in overwrite mode, so
  replaying a batch after a failure rewrites the same rows instead of appending them twice.
* Lab results are deduplicated globally: a batch keeps the first row per ``labevent_id`` within
  itself and drops ids already kept by earlier batches. Kept ids are also written to a log in parts
  by their hash, and a batch reads the parts of its own ids only. With files
  landing in file order this equals the batch recipe over the whole input. Late rows are taken
  like any other; there is no event-time window to drop them.
* Running totals of rows read, kept and dropped are written per batch beside the table.
* The streaming checkpoint (in the shared checkpoint folder) records which files each batch
  took, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caregraph.plans import cleaning
from caregraph.sources import schemas


def _batch_writer(target: str, clean, key: str | None, key_parts: int = 256):
    totals_dir, keys_dir = target.rstrip("/") + "_totals", target.rstrip("/") + "_keys"
    part = F.pmod(F.xxhash64(key), F.lit(key_parts)).cast("int").alias("key_part") if key else None

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = clean(batch)
        if key is not None:
            log = cleaned.select(key, F.lit(batch_id).cast("long").alias("batch"), part)
            log.limit(0).write.mode("ignore").partitionBy("key_part").parquet(keys_dir)
            parts = [r.key_part for r in log.select("key_part").distinct().collect()]
            earlier = spark.read.schema(log.schema).parquet(keys_dir).filter(F.col("key_part").isin(parts) & (F.col("batch") < batch_id))
            # Ids kept before are few as a rule; once written, their size is known and the whole batch needs no shuffle.
            again = os.path.join(target.rstrip("/") + "_repeats", uuid.uuid4().hex)
            log.select(key).join(earlier, key, "left_semi").write.parquet(again)
            cleaned = cleaned.join(spark.read.schema(log.select(key).schema).parquet(again), key, "left_anti")
        cleaned.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))
        written = spark.read.parquet(os.path.join(target, f"batch_id={batch_id}"))
        kept = written.count()
        if key is not None:
            kept_ids = written.select(key, F.lit(batch_id).cast("long").alias("batch"), part)
            kept_ids.hint("rebalance", "key_part").write.mode("append").partitionBy("key_part").parquet(keys_dir)
        read = batch.count()
        spark.createDataFrame([(batch_id, read, kept, read - kept)],
                              "batch_id long, rows_read long, rows_kept long, rows_dropped long") \
            .write.mode("overwrite").parquet(os.path.join(totals_dir, f"batch={batch_id}"))
    return write


def start_ingest(spark: SparkSession, landing_dir: str, target: str, checkpoint: str, table: str,
                 files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start ingesting ``landing_dir`` (Parquet files of raw ``table`` rows) into ``target``."""
    recipes = {"labevents": (cleaning.clean_labevents, "labevent_id"),
               "prescriptions": (cleaning.clean_prescriptions, None)}
    clean, key = recipes[table]
    stream = (spark.readStream.schema(schemas.CLINICAL[table]).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false").parquet(landing_dir))
    writer = stream.writeStream.foreachBatch(_batch_writer(target, clean, key)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested(spark: SparkSession, target: str) -> DataFrame:
    """The cleaned table built so far (all batches)."""
    return spark.read.parquet(target).drop("batch_id")


def running_totals(spark: SparkSession, target: str) -> DataFrame:
    """Rows read, kept and dropped over all batches so far."""
    t = spark.read.parquet(target.rstrip("/") + "_totals")
    return t.agg(*[F.sum(c).alias(c) for c in ("rows_read", "rows_kept", "rows_dropped")])
