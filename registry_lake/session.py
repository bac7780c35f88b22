"""Session helpers: where jobs write, and small derived tables of known size.

Jobs that write tables need a lake root on a filesystem every executor can
reach.  It comes from the session setting ``spark.registry_lake.root`` or,
failing that, from the cluster's checkpoint directory
(``spark.checkpoint.dir``).  Only a local-mode session with neither setting
gets a private temporary folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT_SETTING = "spark.registry_lake.root"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set only for local sessions without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(HDFS, object store) for checkpoints and lake output"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="registry-lake-ckpt-"))
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake zones (raw, stage, rejects, analytic)."""
    root = _conf(spark, ROOT_SETTING)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/registry_lake"


def new_run_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh, never-used folder under the lake root for one job run."""
    return f"{lake_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def measured(df: DataFrame, name: str) -> DataFrame:
    """Write a small derived table and read it back.

    Spark then knows its size in bytes and decides by its own settings whether
    a join sends it to every task or shuffles both sides.
    """
    path = new_run_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
