"""Running word counts over a stream of documents.

Each micro-batch counts its own words and stores the counts under its batch
id (replaced if the batch is replayed after a stop); the running counts are
the sum over all stored batches, so a document delivered twice counts twice
and a restart never double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import text as tx
from tarmac.streaming.common import read_batches, run_to_end, write_batch


def word_count_stream(stream: DataFrame, out_dir: str, checkpoint: str, mode: str = "words", every: str | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(tx.word_counts(tx.text_tokens(batch, mode)), f"{out_dir}/partials", batch_id)

    return run_to_end(stream, handle, checkpoint, every)


def word_count_result(spark: SparkSession, out_dir: str) -> DataFrame:
    partials = read_batches(spark, f"{out_dir}/partials")
    return partials.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
