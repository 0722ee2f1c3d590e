"""Where jobs keep intermediate and output data.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it is read from the session. Without one, a cluster run is refused; in a local run a
fresh temporary folder is made and registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark appends an application folder; the shared root is its parent.
        return os.path.dirname(current.rstrip("/"))
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="starskew-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "jobs", name)``."""
    return "/".join([checkpoint_root(spark), "starskew", *parts])


def run_id() -> str:
    """A fresh identifier for one run's outputs."""
    return uuid.uuid4().hex[:12]


def source_tag(location: str) -> str:
    """A short stable tag for an input location, to keep outputs of inputs apart."""
    return hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    The upstream work runs exactly once (an eager ``checkpoint()`` would run it
    twice: once to count and once to write), later reads and recomputed tasks
    use the written copy, so a lost executor never forces the upstream work to
    run again, and Spark sizes the copy from its files when planning joins.
    """
    spark = df.sparkSession
    path = work_path(spark, "materialized", run_id())
    df.write.parquet(path)
    return spark.read.parquet(path)
