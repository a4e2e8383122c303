"""Output folders whose content changes in one step.

A write fills a new version below the folder: a subfolder that readers do not look at
yet. Creating its marker file, once everything is in it, makes it the version that
readers get. A run that stops earlier leaves the last version in place, and results
read from that stay readable. Versions of earlier runs are not removed here.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

_COMPLETE = "_complete"


def _file(spark: SparkSession, path: str):
    """The path and its file system, as Spark's own readers see them."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version(folder: str) -> str:
    """Where the next version of ``folder`` goes; later ones sort behind earlier ones."""
    return f"{folder}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete(spark: SparkSession, version: str) -> None:
    """Make a finished version the one that readers get."""
    marker, files = _file(spark, f"{version}/{_COMPLETE}")
    files.create(marker).close()


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The last complete version of ``folder``; None if there is none."""
    pattern, files = _file(spark, f"{folder}/v*/{_COMPLETE}")
    found = [m.getPath().getParent().toString() for m in files.globStatus(pattern) or []]
    return max(found, default=None)


def remove_version(spark: SparkSession, version: str) -> None:
    """Delete a version that the caller wrote earlier in the same run."""
    path, files = _file(spark, version)
    files.delete(path, True)
