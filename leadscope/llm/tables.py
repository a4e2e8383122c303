"""Tables written part-way through a job, so that later steps start from them."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import leadscope
from leadscope.session import shared_dir

#: Ids, of eight bytes, that a join sends to every executor at most. Texts then stay in place.
BROADCAST_IDS = 2_000_000
#: Settings while a table is written: shuffle files go with its end, and texts reach Python
#: in batches of some megabytes, however long they are, so that tasks need little memory.
_WHILE_WRITTEN = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    The rows are computed once, survive the loss of any executor, and give the
    planner real sizes. Each call takes a new folder below ``spark.checkpoint.dir``;
    results read from it, so it stays until that folder is emptied. Shuffle files of
    the write are deleted with its end, not at some later garbage collection.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/leadscope-llm/{uuid.uuid4().hex}"
    before = {key: spark.conf.get(key) for key in _WHILE_WRITTEN}
    for key, value in _WHILE_WRITTEN.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``.

    Python workers of a local session are told where this package lies; on a
    cluster it is installed or sent along with ``--py-files``.
    """
    context = spark.sparkContext
    if context.master.startswith("local"):
        home = os.path.dirname(os.path.dirname(os.path.abspath(leadscope.__file__)))
        context.environment.setdefault("PYTHONPATH", home)
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def _for_join(ids: DataFrame) -> DataFrame:
    """``ids``, written and counted: few enough go to every executor, more are shuffled."""
    ids = stored(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without(docs: DataFrame, gone: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not among ``gone``'s, columns unchanged."""
    gone = _for_join(gone.select(id_col))
    return docs.join(gone, docs[id_col] == gone[id_col], "left_anti")


def among(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is among those in the only column of ``ids``, columns unchanged."""
    ids = _for_join(ids.toDF("wanted").distinct())
    return docs.join(ids, docs[id_col] == ids["wanted"], "left_semi")
