"""Corpus preparation steps over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, decontaminate, exact_dedup, language, near_dedup, private_data, quality, repeated_text, token_files
from tarmac.session import read_table, run_dir

VOCABULARY_FILE = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded."""
    path = vocabulary_path()
    tokens = bpe.encode_texts(read_table(spark, data_dir, "documents"), path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        "token_ids",
    )
    texts = bpe.decode_ids(tokens, path, keep=("doc_id", "n_tokens", "ids_sha256"))
    return texts.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    found = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontaminate.find_passages(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' token ids written to binary files and read back."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary_path())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _held_out() -> F.Column:
    """A quarter of the documents, by their ids, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels").where(~_held_out()))
    predicted = (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select("doc_id", _held_out().alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_languages(docs.where(~_held_out()))
    return language.predict_languages(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts, and where it stands."""
    found = private_data.find_private_data(read_table(spark, data_dir, "documents"))

    def places(spans: F.Column) -> F.Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda x: x["strict"])
    return found.select("doc_id", *map(count, private_data.BASE), F.sha2(places(strict), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicate texts that each document is in."""
    found = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("kept")).alias("kept"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier."""
    found = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
