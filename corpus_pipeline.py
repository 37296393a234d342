"""From raw documents to token ids, stage by stage.

Each stage is a function of (spark, docs, data_dir) over the documents that
the stage before it kept; its result is written as Parquet and read again.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, decontaminate, exact_dedup, near_dedup, quality
from tarmac.llm.queries import vocabulary_path
from tarmac.session import read_table, run_dir, stored


def _same_row(chosen: DataFrame) -> F.Column:
    return F.col("doc_id").eqNullSafe(chosen["_id"]) & (F.xxhash64("text") == chosen["_hash"])


def _names(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model, docs.columns, "_score").where(F.col("_score") >= quality.KEEP_SCORE).drop("_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    found = stored(exact_dedup.exact_duplicates(docs), "corpus-copies")
    names = _names(found.where("kept"))
    kept = docs.join(names, _same_row(names), "left_semi")
    # Rows that repeat both id and text can't be told apart by name.
    twins = _names(found.groupBy("doc_id", "text_hash").count().where("count > 1"))
    if twins.isEmpty():
        return kept
    return kept.join(twins, _same_row(twins), "left_anti").unionAll(kept.join(twins, _same_row(twins), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each component of near duplicates."""
    names = _names(near_dedup.near_duplicates(docs).where("kept"))
    return docs.join(names, _same_row(names), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.find_passages(spark, docs, read_table(spark, data_dir, "benchmark"), docs.columns)
    return found.where("size(hits) = 0").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document: ``doc_id``, ``token_ids``."""
    return bpe.encode_texts(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
