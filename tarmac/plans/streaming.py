"""Streaming and incremental jobs over the tables of a data folder.

Each job streams the table's Parquet files from the data folder as they are
found (here the files already present), writes per-batch outputs and a
checkpoint under a fresh job folder, and returns the result after the
stream has caught up.  Restarting a job on the same folders resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import fares
from tarmac.session import read_table, run_dir
from tarmac.streaming import flights as sf
from tarmac.streaming import labels as sl
from tarmac.streaming import text as st
from tarmac.streaming.common import file_stream

# On-time files that an incremental job takes into one load, and the number of
# loads from which on they take more files instead: every load is a pass over the
# table for its files, so passes must not grow with the table.
FILES_PER_LOAD, MOST_LOADS = 64, 8
# Part files that a stream over a folder takes into one micro-batch.
FILES_PER_BATCH = 16
# Batches in which the labels of a table are merged.
LABEL_BATCHES = 3


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table's files as a stream: the parts of a folder, or one file."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    if spark.read.parquet(path).inputFiles()[0].endswith(f"/{table}.parquet"):
        return file_stream(spark, data_dir, f"{table}.parquet")
    return file_stream(spark, path, files_per_batch=FILES_PER_BATCH)


def streaming_flight_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records and quarantine maintained over a stream of on-time lines."""
    out = run_dir(spark, "streaming_flight_validation")
    sf.validate_stream(_stream(spark, data_dir, "flight_lines"), out, f"{out}/_checkpoint")
    return sf.read_valid(spark, out)


def streaming_monthly_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean fares maintained over a stream, late records included."""
    out = run_dir(spark, "streaming_monthly_fares")
    sf.monthly_fares_stream(_stream(spark, data_dir, "flight_lines"), out, f"{out}/_checkpoint")
    return sf.monthly_fares_result(spark, out)


def streaming_missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection counts maintained over a stream, late records included."""
    out = run_dir(spark, "streaming_missed_connections")
    sf.missed_connections_stream(_stream(spark, data_dir, "flight_lines"), out, f"{out}/_checkpoint")
    return sf.missed_connections_result(spark, out)


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over a stream of documents."""
    out = run_dir(spark, "streaming_word_count")
    st.word_count_stream(_stream(spark, data_dir, "documents"), out, f"{out}/_checkpoint")
    return st.word_count_result(spark, out)


def _loads(lines: DataFrame) -> list[list[str]]:
    """The on-time files of the table, newest first, in the loads that offer them."""
    files = [r[0] for r in lines.select("file").distinct().orderBy(F.desc("file")).collect()]
    size = max(FILES_PER_LOAD, -(-len(files) // MOST_LOADS))
    return [files[i : i + size] for i in range(0, len(files), size)]


def incremental_flight_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load every on-time file of the table into the valid-flights table,
    load by load, each exactly once; a rerun (here: a second pass over all
    files) loads nothing again."""
    target = target or run_dir(spark, "incremental_flight_load")
    lines = read_table(spark, data_dir, "flight_lines")
    for load in _loads(lines) * 2:
        sf.load_files(lines, load, target)
    return sf.loaded_valid(spark, target)


def incremental_fare_fits(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The carriers' fare models, kept current from stored statistics while
    on-time files are offered load by load."""
    target = target or run_dir(spark, "incremental_fare_fits")
    lines = read_table(spark, data_dir, "flight_lines")
    for load in _loads(lines):
        sf.count_fares(lines, load, target)
    return fares.model_fits(fares.active_statistics(sf.fare_moments(spark, target)))


def delay_label_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each flight's newest and first delay label, from a stored table into
    which the labels are merged batch by batch."""
    target = target or run_dir(spark, "delay_label_merge")
    labels = read_table(spark, data_dir, "delay_labels")
    for batch in range(LABEL_BATCHES):
        sl.merge_labels(labels.filter(F.pmod("label_seq", F.lit(LABEL_BATCHES)) == batch), target)
    return sl.merged_labels(spark, target)
