"""Runner for file-based streaming queries that resume from a checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from catalogflow.workspace import scratch_scope

FILES_PER_BATCH = 1000


def run_stream(
    stream_df: DataFrame,
    output_path: str,
    handle_batch: Callable[[DataFrame, int], None],
    *,
    output_mode: str = "append",
    poll_every: str | None = None,
) -> None:
    """Call `handle_batch` with each micro-batch and its ID, storing progress and state in `<output_path>/checkpoint`.

    Returns once all available files are processed. If `poll_every` sets a trigger interval, such as '5 minutes', the
    query keeps running. An interrupted batch is replayed with the same ID, so handlers key their writes by batch ID
    for exactly-once output.
    """

    def handle_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handle_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_path}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=poll_every)
        if poll_every
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(handle_batch_with_cleanup).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
