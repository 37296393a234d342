"""Delay-prediction jobs: train per-day models on the on-time history, score
the flights to score, resolve labels and evaluate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import delays as dl
from tarmac.operators import quality
from tarmac.session import read_table, run_dir
from tarmac.sources import flights as src
from tarmac.sources.results import write_tsv

ACTIVE_YEAR = 2015


def _features(spark: SparkSession, data_dir: str, keep_year: bool = False) -> DataFrame:
    records = src.ingest_flight_records(read_table(spark, data_dir, "flight_lines"))
    return dl.delay_features(quality.model_ready_flights(records), keep_year=keep_year)


def model_ready_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records usable for delay models, checked independently of the validation."""
    records = src.ingest_flight_records(read_table(spark, data_dir, "flight_lines"))
    return quality.model_ready_flights(records)


def delay_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delayed arrivals per origin, destination and month."""
    return dl.delay_rate_by_route(model_ready_flights(spark, data_dir))


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven numeric features, day-of-month key and arrival-delay label per model-ready flight."""
    return _features(spark, data_dir)


def train_and_store(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit one forest per day of month on all history and store the models;
    returns the table of stored models."""
    work = run_dir(spark, "delay_models")
    staged = dl.stage_by_key(_features(spark, data_dir), f"{work}/features")
    return dl.train_models(staged, model_dir or f"{work}/models")


def train_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 10-tree random forest per day of month, stored for scoring (key,
    rows, delayed rows, path)."""
    return train_and_store(spark, data_dir)


def scoring_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight key and day of month of every line of the scoring layout."""
    return dl.scoring_flight_keys(read_table(spark, data_dir, "scoring_lines"))


def score_with(spark: SparkSession, data_dir: str, models: DataFrame) -> DataFrame:
    """Score every flight to score with the stored model of its day; write
    ``flight_key`` and prediction lines (``Error`` for rows not scored)."""
    work = run_dir(spark, "score_delays")
    feats = dl.scoring_features(dl.scoring_records(read_table(spark, data_dir, "scoring_lines")))
    staged = dl.stage_by_key(feats, f"{work}/staged")
    scored = dl.score(staged.filter("scorable"), staged.filter(~F.col("scorable")), models)
    scored.write.parquet(f"{work}/scored")
    result = spark.read.parquet(f"{work}/scored")
    lines = result.select(
        "flight_key",
        F.coalesce(F.col("prediction").cast("string"), F.lit("Error")).alias("prediction"),
    )
    write_tsv(lines, f"{work}/predictions", ["flight_key"])
    return result


def score_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction of each flight to score by its day's model; rows that
    cannot be scored kept as errors."""
    return score_with(spark, data_dir, train_and_store(spark, data_dir))


def latest_delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per flight key, the latest one winning."""
    return dl.latest_labels(read_table(spark, data_dir, "delay_labels"))


def attach_delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored flight with its latest label."""
    scored = score_delays(spark, data_dir)
    return dl.attach_labels(scored, latest_delay_labels(spark, data_dir))


def evaluate_delay_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix, precision, recall and accuracy."""
    return dl.evaluate(attach_delay_labels(spark, data_dir))


def evaluate_delay_predictions_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts under the legacy convention."""
    return dl.evaluate_legacy(attach_delay_labels(spark, data_dir))


def delay_model_holdout_quality(spark: SparkSession, data_dir: str, test_year: int = ACTIVE_YEAR) -> DataFrame:
    """Train on the years before ``test_year``, score ``test_year`` and
    compare each day's model with the training majority label."""
    work = run_dir(spark, "delay_holdout")
    feats = _features(spark, data_dir, keep_year=True)
    split = F.when(F.col("year") < test_year, F.lit("train")).when(F.col("year") == test_year, F.lit("test"))
    feats.withColumn("split", split).filter(F.col("split").isNotNull()).write.partitionBy(
        "split", dl.KEY
    ).parquet(f"{work}/features")
    staged = spark.read.parquet(f"{work}/features")
    train = staged.filter(F.col("split") == "train")
    test = staged.filter(F.col("split") == "test")
    models = dl.train_models(train, f"{work}/models")
    return dl.holdout_quality(train, test, models)
