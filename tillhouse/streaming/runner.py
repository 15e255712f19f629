"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse import filesystem
from tillhouse.runtime import scratch_scope
from tillhouse.sources.warehouse import Warehouse


def start_stream(
    stream: DataFrame,
    target: str,
    name: str,
    apply_batch: Callable[[Warehouse, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``apply_batch`` on each micro-batch and publishes its writes as one release.

    The release also records the batch id, so a batch that Spark replays after a crash is not applied
    twice. The checkpoint is stored inside the warehouse, under ``name``.

    Args:
        every: The trigger interval, such as "5 minutes". If omitted, the stream processes all
            available data and stops.
    """
    spark = stream.sparkSession
    root = filesystem.qualify_path(spark, target)
    last_batch_key = f"{name}.last_batch"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(spark, root)
        if batch_id <= warehouse.notes.get(last_batch_key, -1):
            # Use a no-op write, because stateful operators only commit state when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            apply_batch(warehouse, batch)
        warehouse.notes[last_batch_key] = batch_id
        warehouse.publish()

    return start_foreach_batch(stream, root, name, publish_batch, every, output_mode)


def start_foreach_batch(
    stream: DataFrame,
    root: str,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that passes each micro-batch and its id to ``on_batch``, with at-least-once semantics."""
    return (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{root}/_streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
