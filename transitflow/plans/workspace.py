"""Where jobs put intermediate tables and checkpoints.

The cluster names a shared folder in ``spark.checkpoint.dir``; everything a job
writes for itself goes in a fresh subfolder there.  Only a local session
without that setting gets a new temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="transitflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to a fresh folder and read back, so that what is built on it does not compute it again.

    Stored by columns it takes a fraction of the space of a checkpoint, which keeps whole rows as they are in memory.
    """
    path = fresh_dir(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
