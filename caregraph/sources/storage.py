"""Where jobs write: a folder under the cluster's shared checkpoint directory.

Jobs that save tables (the cleaning run, the graph build, exports, scorecards) write below the
folder named by ``spark.checkpoint.dir``, which on a cluster is shared storage every executor can
reach. Each run takes a new sub-folder, so reruns never need to delete anything. A finished run is
published as the current one of its job, in one step, and readers ask for that. Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from caregraph.sources.versions import VersionedTables


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a temporary one only for unset local sessions."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None:
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running caregraph jobs")
            root = tempfile.mkdtemp(prefix="caregraph-ckpt-")
        sc.setCheckpointDir(root)
        current = sc.getCheckpointDir()
    return root or current


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name``."""
    root = checkpoint_root(spark)
    return os.path.join(root, "caregraph", name, uuid.uuid4().hex)


def _published(spark: SparkSession, name: str) -> VersionedTables:
    return VersionedTables(spark, os.path.join(checkpoint_root(spark), "caregraph", "current", name))


def publish_run(spark: SparkSession, name: str, folder: str) -> str:
    """Make a finished run's folder the current output of job ``name``, in place of the run before."""
    _published(spark, name).publish({(name, 0): folder})
    return folder


def current_run(spark: SparkSession, name: str) -> str | None:
    """The folder of the last finished run of job ``name``; None if there is none."""
    return _published(spark, name).current()[1].get((name, 0))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a frame in the shared checkpoint folder, so retries and loops restart from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
