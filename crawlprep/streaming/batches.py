"""A ``foreachBatch`` wrapper that gives each micro-batch a load ID that is stable across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crawlprep.storage import files


def _get_stream_name(spark: SparkSession, checkpoint: str) -> str:
    """Get or create the stream name, stored in the checkpoint so it resets with the batch IDs."""
    path = files.join(checkpoint, "stream-name.json")
    record = files.read_record(spark, path)
    if record is None:
        record = {"name": files.generate_unique_name("stream")}
        files.write_record(spark, path, record)
    return record["name"]


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, load_id)`` for each micro-batch.

    After a restart, Spark replays the unfinished batch with the same rows and ID. With a
    ``trigger_interval`` such as ``"5 minutes"``, the query keeps running; otherwise it stops
    after processing all available data.
    """
    stream_name = _get_stream_name(stream.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, f"{stream_name}-{batch_id:06d}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
