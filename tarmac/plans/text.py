"""Text jobs over the ``documents`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import initial_class
from tarmac.operators import text as tx
from tarmac.session import read_table, run_dir
from tarmac.sources.results import read_tsv, write_routed, write_tsv


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def lines(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return tx.document_lines(documents(spark, data_dir), keep)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every distinct word (``words`` mode) and write tab-separated
    word and count files; returns the files read back."""
    counts = tx.word_counts(tx.text_tokens(documents(spark, data_dir), "words"))
    path = write_tsv(counts, run_dir(spark, "word_count"), ["word"])
    return read_tsv(spark, path, "word STRING, n BIGINT")


def shell_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token when lines are split at single spaces."""
    return tx.word_counts(tx.line_tokens(lines(spark, data_dir), "space"))


def word_count_lookup(spark: SparkSession, data_dir: str, word: str = "the") -> DataFrame:
    """One word's count."""
    return tx.lookup_word(shell_word_count(spark, data_dir), word)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line in the three tokenizing modes, with positions."""
    return tx.all_mode_tokens(lines(spark, data_dir))


def vocabulary_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the vocabulary by initial class and write each class's
    distinct words to its own folder."""
    words = tx.line_tokens(lines(spark, data_dir), "regex").select("word").distinct()
    path = write_routed(words, run_dir(spark, "vocabulary_by_initial"), initial_class("word"), "class")
    stored = spark.read.parquet(path)
    return tx.vocabulary_by_initial(stored.select("word"))


def vocabulary_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words per length modulo 10, written one folder per bucket."""
    words = tx.line_tokens(lines(spark, data_dir), "regex").select("word").distinct()
    bucket = (F.length("word") % 10).cast("int")
    path = write_routed(words, run_dir(spark, "vocabulary_by_length"), bucket, "bucket")
    return tx.vocabulary_by_length(spark.read.parquet(path).select("word"))


def routed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts (``regex`` mode) written to one folder per initial class;
    returns the union of the three folders."""
    counts = tx.word_counts(tx.line_tokens(lines(spark, data_dir), "regex"))
    path = write_routed(counts, run_dir(spark, "routed_vocabulary"), initial_class("word"), "class")
    return spark.read.parquet(path).select("class", "word", "n")


def round_robin_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per position bucket (line number modulo 3)."""
    return tx.round_robin_counts(lines(spark, data_dir))


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per source and in total."""
    return tx.line_counts(lines(spark, data_dir, keep=("source",)), "source")


def text_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, tokens and distinct words."""
    return tx.stage_counts(lines(spark, data_dir), "regex")


def first_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of the first document."""
    return tx.first_line(documents(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words."""
    return tx.approx_vocabulary_size(tx.text_tokens(documents(spark, data_dir), "words"))


def word_postings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the (word, document) postings of all documents (``space``
    tokens) sorted by word and document, with per-word totals."""
    from tarmac.sources.results import store_keyed

    postings = tx.word_postings(lines(spark, data_dir), "space")
    path = store_keyed(postings, run_dir(spark, "word_postings"), "word", ["word", "doc_id"])
    return spark.read.parquet(path)


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five words that set each document apart from the others."""
    return tx.document_keywords(documents(spark, data_dir))
