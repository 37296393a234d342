"""Exactly-once micro-batch plumbing shared by the streaming jobs.

A stream reads Parquet files as they land in a folder.  Every micro-batch
writes its output into a folder named after its batch id, replacing whatever
a previous attempt of the same batch left there.  Together with the stream's
checkpoint (which records the files of each batch) this makes a restart
after a stop exact: finished batches are skipped, an interrupted batch is
replayed with the same files and overwrites its own output, and nothing is
counted twice.  Running totals are then plain aggregates over the per-batch
outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching
    ``glob``), ``files_per_batch`` new files per micro-batch."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    return stream.parquet(folder)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def run_to_end(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, every: str | None = None
):
    """Run ``handler`` on every micro-batch of ``stream``.

    By default everything available now is processed and the call returns
    when it is done; a later call with the same checkpoint resumes where it
    ended.  With ``every`` (for example ``"1 minute"``) the stream keeps
    running on that trigger and the running query is returned."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All per-batch outputs under ``root`` as one table (with ``batch_id``)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root)
