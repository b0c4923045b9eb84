"""Run streaming queries to completion with the `availableNow` trigger."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from fxspark.session import default_settings


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Call `process_batch` on each micro-batch available since the last checkpoint, then stop.

    After a failure, the last batch is replayed with the same batch ID, so `process_batch` must be
    idempotent. A query copies the session config at startup, so `defaults` apply only to this query.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    with default_settings(stream_df.sparkSession, defaults or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
