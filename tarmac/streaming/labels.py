"""A stored table of delay labels into which batches are merged.

Keys are dealt to buckets, and a merge writes only the buckets that its batch
touches, as a new version of each.  A log then names the versions in force.
Its one new file appears at once or not at all, so readers see a batch whole
or not yet, and a stopped merge is simply run again.  Merges must follow one
another.  Earlier versions stay on disk; nothing reads them any more.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 256
LABEL = "struct<label_seq: bigint, delayed: string>"
SCHEMA = f"flight_key string, newest {LABEL}, first {LABEL}"


def _versions(spark: SparkSession, target: str) -> dict[int, tuple[int, str]]:
    """The number of the last merge of each bucket, and its version."""
    try:
        log = spark.read.schema("bucket int, merge bigint, version string").parquet(f"{target}/log")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    last = log.groupBy("bucket").agg(F.max(F.struct("merge", "version")).alias("last"))
    return {r["bucket"]: tuple(r["last"]) for r in last.collect()}


def _read(spark: SparkSession, target: str, versions: dict[int, tuple[int, str]]) -> DataFrame:
    """The given versions of buckets; others are pruned before reading."""
    if not versions:
        return spark.createDataFrame([], SCHEMA)
    paths = [f"{target}/data/{version}/bucket={bucket}" for bucket, (_, version) in versions.items()]
    return spark.read.schema(SCHEMA).parquet(*paths)


def merge_labels(batch: DataFrame, target: str) -> None:
    """Merge labels (``flight_key``, ``label_seq``, ``delayed``) into the table.

    Of each key the labels with the largest and the smallest ``label_seq``
    are kept, so neither the order of batches nor a repeated one matters."""
    spark = batch.sparkSession
    label = F.struct(F.col("label_seq").cast("bigint").alias("label_seq"), "delayed")
    new = batch.groupBy("flight_key").agg(F.max(label).alias("newest"), F.min(label).alias("first"))
    bucket = F.pmod(F.xxhash64("flight_key"), F.lit(BUCKETS)).cast("int").alias("bucket")
    touched = {r[0] for r in batch.select(bucket).distinct().collect()}
    if not touched:
        return
    versions = _versions(spark, target)
    stored = _read(spark, target, {b: v for b, v in versions.items() if b in touched})
    merged = stored.unionByName(new).groupBy("flight_key").agg(F.max("newest").alias("newest"), F.min("first").alias("first"))
    version = f"merge-{uuid.uuid4().hex}"
    merged.select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{target}/data/{version}")
    number = 1 + max((merge for merge, _ in versions.values()), default=0)
    log = spark.createDataFrame([(b, number, version) for b in sorted(touched)], "bucket int, merge bigint, version string")
    log.coalesce(1).write.mode("append").parquet(f"{target}/log")


def merged_labels(spark: SparkSession, target: str) -> DataFrame:
    """One row per flight key: its newest label, the first one, and whether
    they differ in meaning (only the exact text 'TRUE' means delayed)."""
    is_true = lambda c: F.coalesce(F.col(c) == "TRUE", F.lit(False))
    return _read(spark, target, _versions(spark, target)).select(
        "flight_key",
        "newest.label_seq",
        "newest.delayed",
        is_true("newest.delayed").alias("is_delayed"),
        F.col("first.delayed").alias("first_delayed"),
        (is_true("newest.delayed") != is_true("first.delayed")).alias("revised"),
    )
