"""Session-level helpers: the shared work folder and cut lineage."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Written stage tables and checkpoints go below it, so every executor and a
    restarted driver see them. Only a local-mode session without the setting
    gets a fresh folder of its own; a cluster session must name one.
    """
    path = spark.conf.get(_CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_CONF} must name a folder shared by the cluster"
            )
        path = tempfile.mkdtemp(prefix="leadscope-")
        spark.conf.set(_CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession, job: str) -> str:
    """Folder for the tables a job writes, the same for every source snapshot."""
    return f"{shared_dir(spark)}/leadscope/{job}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared checkpoint folder, computed once.

    The rows are persisted first, so writing the checkpoint reads them back
    from the cache instead of recomputing the plan; the cache is then freed.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
