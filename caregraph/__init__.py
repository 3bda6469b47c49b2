"""caregraph: clinical record cleaning, quality checks, lineage and a property graph on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``caregraph.sources``   declared schemas, readers for raw tables (Parquet or CSV) and writers.
* ``caregraph.functions`` column expressions shared by the operators (white-space trimming, ids).
* ``caregraph.operators`` general operators: first-row deduplication, rule checks, profiling,
  distributed numbering, graph merge and endpoint resolution, fixed-point closure, set scoring.
* ``caregraph.plans``     the clinical recipes built from them: cleaning, quality, profiling,
  graph build, cohort queries, evidence retrieval, lineage and result evaluation.
* ``caregraph.streaming`` incremental ingestion of landing files with Structured Streaming.
* ``caregraph.jobs``      one entry point per job, taking ``(spark, tables_dir)``.
"""

__all__ = ["jobs"]
