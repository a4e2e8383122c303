"""Monthly employment balance kept current as movement records arrive.

Movement files land in a folder over time; late declarations arrive months
after their movement month. The stream joins each micro-batch with the
(small) target geography and folds it into a stateful
aggregation keyed by municipality, section and movement month. There is no
watermark: a late row must still update its month, and the state is bounded
by municipalities x sections x months, not by rows. Each micro-batch replaces
the balance table with the complete aggregate (``complete`` mode through
``foreachBatch``), so a batch replayed after a crash rewrites the same table
and no row counts twice; the checkpoint lets a stopped stream resume from its
last committed progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadscope import schemas
from leadscope.operators.employment import monthly_balance, target_movements
from leadscope.params import DEFAULT_PARAMS, Params
from leadscope.sources.marts import write_table
from leadscope.sources.versions import remove_version

#: Versions of the balance that a running stream leaves in place.
KEPT_VERSIONS = 2


def balance_stream(
    spark: SparkSession,
    landing_dir: str,
    dim: DataFrame,
    output_path: str,
    checkpoint_path: str,
    params: Params = DEFAULT_PARAMS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet movement files landing in ``landing_dir``.

    With ``available_now`` the query processes what has arrived and stops
    (scheduled runs); otherwise it keeps running on new files.
    """
    reader = spark.readStream.schema(schemas.MOVEMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    moves = reader.parquet(landing_dir)
    balance = monthly_balance(target_movements(moves, dim, params))

    written: list[str] = []

    def replace_table(batch: DataFrame, _epoch: int) -> None:
        written.append(write_table(batch, output_path))
        # Readers may still hold the version before; older ones of this run go.
        while len(written) > KEPT_VERSIONS:
            remove_version(batch.sparkSession, written.pop(0))

    writer = (
        balance.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(replace_table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()
