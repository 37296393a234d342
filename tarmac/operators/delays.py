"""Arrival-delay prediction: features, one forest per day of month, scoring
and evaluation.

Models are keyed by day of month.  Before fitting or scoring, the feature
rows are written once as a table partitioned by that key, so the fit or the
scoring pass of one key reads only its own partition (partition pruning);
the raw records are parsed a single time however many keys there are.  Each
key's model is an MLlib pipeline (vector assembler and random forest) fitted
as a distributed job and saved under the shared job folder, where a separate
scoring job loads it by key.  Fits of different keys run concurrently as
separate Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import IllegalArgumentException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import java_string_hash, strict_int
from tarmac.sources.flights import ON_TIME_POSITIONS, split_records

FEATURES = [
    "month",
    "day_of_week",
    "carrier_code",
    "origin_airport_id",
    "dest_airport_id",
    "dep_hour",
    "distance_group",
]
KEY = "day_of_month"
TREES = 10
SEED = 20160101
# The scoring layout is the on-time layout shifted right by one field (a row
# number comes first); these on-time fields are read from it.
SCORING_OFFSET = 1
SCORING_FIELDS = [
    "month",
    "day_of_month",
    "day_of_week",
    "fl_date",
    "carrier",
    "fl_num",
    "origin_airport_id",
    "dest_airport_id",
    "crs_dep_time",
    "distance_group",
]
# A scoring line must reach the last field read (distance group).
SCORING_MIN_WIDTH = ON_TIME_POSITIONS["distance_group"] + SCORING_OFFSET + 1


def dep_hour(crs_dep_time) -> Column:
    """Hour of a scheduled departure: the first two characters of the time
    left-padded with '0' to four characters ('905' gives 9, '2400' 24)."""
    c = F.col(crs_dep_time) if isinstance(crs_dep_time, str) else crs_dep_time
    padded = F.when(F.length(c) >= 4, c).otherwise(F.lpad(c, 4, "0"))
    return strict_int(F.substring(padded, 1, 2))


def delay_features(model_ready: DataFrame, keep_year: bool = False) -> DataFrame:
    """The seven numeric features, the key and the label (arrival delay > 0)
    of each model-ready flight; rows whose hour does not parse are dropped."""
    c = F.col("carrier")
    carrier_code = F.ascii(F.substring(c, 1, 1)) * 31 + F.ascii(F.substring(c, 2, 1))
    out = model_ready.select(
        KEY,
        "month",
        "day_of_week",
        carrier_code.cast("int").alias("carrier_code"),
        "origin_airport_id",
        "dest_airport_id",
        dep_hour("crs_dep_time").alias("dep_hour"),
        "distance_group",
        "file",
        "line_no",
        F.when(F.col("arr_delay") > 0, 1).otherwise(0).alias("label"),
        *(["year"] if keep_year else []),
    )
    return out.filter(F.col("dep_hour").isNotNull())


def binary_label(c: str) -> Column:
    """The label as a double column declared as a two-valued class, so the
    learner needs no pass over the data to count classes and always models
    both classes."""
    return F.col(c).cast("double").alias(c + "_d", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})


def delay_rate_by_route(model_ready: DataFrame) -> DataFrame:
    """Share of delayed arrivals per origin, destination and month: the
    baseline a delay model has to beat on each route (one partially
    aggregated ``groupBy``)."""
    delayed = F.col("arr_delay") > 0
    return (
        model_ready.groupBy("origin_airport_id", "dest_airport_id", "month")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(delayed).alias("delayed"))
        .withColumn("delayed_share", F.col("delayed") / F.col("flights"))
    )


def _pipeline(trees: int, max_depth: int, max_bins: int, seed: int) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, maxBins=max_bins, seed=seed, labelCol="label_d"
    )
    return Pipeline(stages=[assembler, forest])


def stage_by_key(features: DataFrame, path: str) -> DataFrame:
    """Write feature rows partitioned by the model key and read them back."""
    # Rebalanced by key, so that tasks don't each write a small file per key.
    features.hint("rebalance", F.col(KEY)).write.partitionBy(KEY).parquet(path)
    return features.sparkSession.read.parquet(path)


def model_path(model_dir: str, key: int) -> str:
    return f"{model_dir.rstrip('/')}/{KEY}={key}"


def train_models(
    staged: DataFrame,
    model_dir: str,
    trees: int = TREES,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = SEED,
    parallelism: int = 8,
) -> DataFrame:
    """Fit and save one forest per key of a key-partitioned feature table.

    Returns one row per stored model: key, ``n_train``, ``n_delayed`` and
    ``model_path``.  A key whose rows a forest can't be fitted to gets no row;
    any other failure, such as one of the storage, ends the job.  The key list is the
    only thing collected (at most 31 values)."""
    spark = staged.sparkSession
    keys = [r[0] for r in staged.select(KEY).distinct().collect() if r[0] is not None]

    def fit(key: int):
        rows = staged.filter(F.col(KEY) == key).withColumn("label_d", binary_label("label"))
        try:
            model = _pipeline(trees, max_depth, max_bins, seed).fit(rows)
            path = model_path(model_dir, key)
            model.write().overwrite().save(path)
            return key, path
        except IllegalArgumentException:
            return None

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        stored = [r for r in pool.map(fit, sorted(keys)) if r is not None]
    paths = spark.createDataFrame(stored, f"{KEY} int, model_path string")
    counts = staged.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_train"), F.sum("label").cast("bigint").alias("n_delayed")
    )
    return counts.join(paths, KEY).select(KEY, "n_train", "n_delayed", "model_path")


def scoring_records(scoring_lines: DataFrame) -> DataFrame:
    """Split the shifted scoring layout once: the fields the scorer uses,
    the flight key and the field count; no width check, nothing dropped."""
    parsed = split_records(scoring_lines, ["file", "line_no"], offset=SCORING_OFFSET, names=SCORING_FIELDS)
    date = F.col("fl_date")
    dashed = F.when(F.size(F.split(date, "/", -1)) == 3, F.translate(date, "/", "-")).otherwise(date)
    key = F.concat(F.col("fl_num"), F.lit("_"), dashed, F.lit("_"), F.col("crs_dep_time"))
    cols = ["file", "line_no", "width"] + list(SCORING_FIELDS)
    return parsed.select(*cols).withColumn("flight_key", key)


def scoring_flight_keys(scoring_lines: DataFrame) -> DataFrame:
    return scoring_records(scoring_lines).select(
        "file", "line_no", "flight_key", F.col("day_of_month").alias("day_of_month")
    )


def scoring_features(records: DataFrame) -> DataFrame:
    """Features of each scoring row and whether all of them parse."""
    feats = records.select(
        "file",
        "line_no",
        "flight_key",
        "width",
        strict_int("day_of_month").alias(KEY),
        strict_int("month").alias("month"),
        strict_int("day_of_week").alias("day_of_week"),
        java_string_hash("carrier").alias("carrier_code"),
        strict_int("origin_airport_id").alias("origin_airport_id"),
        strict_int("dest_airport_id").alias("dest_airport_id"),
        dep_hour("crs_dep_time").alias("dep_hour"),
        strict_int("distance_group").alias("distance_group"),
    )
    ok = (F.col("width") >= SCORING_MIN_WIDTH) & F.col(KEY).isNotNull()
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull()
    return feats.withColumn("scorable", F.coalesce(ok, F.lit(False)))


def score(staged: DataFrame, unscorable: DataFrame, models: DataFrame) -> DataFrame:
    """Predictions for every row: each key's model scores its own partition
    of the staged rows; rows that cannot be scored or have no model are kept
    with status ``'error'`` and a NULL prediction."""
    spark = staged.sparkSession
    stored = sorted((r[KEY], r["model_path"]) for r in models.select(KEY, "model_path").collect())
    loaded = load_models(stored)
    out_cols = ["file", "line_no", "flight_key", "prediction", "status"]
    parts = []
    for key, _ in stored:
        model = loaded[key]
        rows = staged.filter(F.col(KEY) == key)
        parts.append(
            model.transform(rows).select(
                "file", "line_no", "flight_key", F.col("prediction").cast("double"), F.lit("ok").alias("status")
            )
        )
    keys = spark.createDataFrame([(k,) for k, _ in stored], f"{KEY} int")
    no_model = staged.join(keys, KEY, "left_anti").select(
        "file", "line_no", "flight_key", F.lit(None).cast("double").alias("prediction"), F.lit("error").alias("status")
    )
    errors = unscorable.select(
        "file", "line_no", "flight_key", F.lit(None).cast("double").alias("prediction"), F.lit("error").alias("status")
    )
    result = errors.unionByName(no_model)
    for p in parts:
        result = result.unionByName(p)
    return result.select(*out_cols)


def load_models(stored: list[tuple[int, str]], parallelism: int = 8) -> dict[int, PipelineModel]:
    """Load stored models by key, several at a time."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        models = list(pool.map(lambda kp: PipelineModel.load(kp[1]), stored))
    return {key: model for (key, _), model in zip(stored, models)}


def latest_labels(labels: DataFrame) -> DataFrame:
    """One label per flight key: the ``delayed`` text of the largest
    ``label_seq``; only the exact text 'TRUE' means delayed."""
    return (
        labels.groupBy("flight_key")
        .agg(F.max_by("delayed", "label_seq").alias("delayed"))
        .withColumn("is_delayed", F.coalesce(F.col("delayed") == "TRUE", F.lit(False)))
    )


def attach_labels(scored: DataFrame, latest: DataFrame) -> DataFrame:
    """Each scored row with the latest label of its key (NULL when none)."""
    columns = ["file", "line_no", "flight_key", "prediction", "status", "is_delayed"]
    # Rows without a key match nothing; in the join they would all meet in one task.
    keyed = scored.filter(F.col("flight_key").isNotNull())
    keyless = scored.filter(F.col("flight_key").isNull()).withColumn("is_delayed", F.lit(None).cast("boolean"))
    found = keyed.join(latest.select("flight_key", "is_delayed"), "flight_key", "left")
    return found.select(columns).unionByName(keyless.select(columns))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def evaluate(labelled: DataFrame) -> DataFrame:
    """Confusion matrix and metrics with standard definitions; error rows
    and unlabelled rows are counted apart."""
    ok = F.col("status") == "ok"
    lab = ok & F.col("is_delayed").isNotNull()
    pos, pred1, pred0 = F.col("is_delayed"), F.col("prediction") == 1, F.col("prediction") == 0
    c = labelled.agg(
        F.count_if(lab & pos & pred1).alias("tp"),
        F.count_if(lab & ~pos & pred1).alias("fp"),
        F.count_if(lab & pos & pred0).alias("fn"),
        F.count_if(lab & ~pos & pred0).alias("tn"),
        F.count_if(ok & F.col("is_delayed").isNull()).alias("unlabelled"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count(F.lit(1)).alias("total"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        "tp", "fp", "fn", "tn", "unlabelled", "errors", "total",
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    )


def evaluate_legacy(labelled: DataFrame) -> DataFrame:
    """Legacy confusion counts: a delayed flight predicted on time
    counts as a false positive and anything else as a true positive; an
    on-time flight predicted delayed is a false negative and anything else a
    true negative; unlabelled rows are true negatives."""
    lab = F.col("is_delayed").isNotNull()
    pos = F.coalesce(F.col("is_delayed"), F.lit(False))
    pred1 = F.coalesce(F.col("prediction") == 1, F.lit(False))
    pred0 = F.coalesce(F.col("prediction") == 0, F.lit(False))
    c = labelled.agg(
        F.count_if(lab & pos & ~pred0).alias("tp"),
        F.count_if(lab & pos & pred0).alias("fp"),
        F.count_if(lab & ~pos & pred1).alias("fn"),
        F.count_if((lab & ~pos & ~pred1) | ~lab).alias("tn"),
        F.count(F.lit(1)).alias("total"),
    )
    tp, fp, fn, tn, total = (F.col(x) for x in ("tp", "fp", "fn", "tn", "total"))
    return c.select(
        "tp", "fp", "fn", "tn", "total",
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(tp + tn, total).alias("accuracy"),
    )


def holdout_quality(staged_train: DataFrame, staged_test: DataFrame, models: DataFrame) -> DataFrame:
    """Per key with test rows and a model: test rows, accuracy of the
    training majority label (ties 0) and accuracy of the model."""
    majority = staged_train.groupBy(KEY).agg(
        F.when(F.sum("label") * 2 > F.count(F.lit(1)), 1).otherwise(0).alias("majority")
    )
    stored = sorted((r[KEY], r["model_path"]) for r in models.select(KEY, "model_path").collect())
    loaded = load_models(stored)
    parts = None
    for key, _ in stored:
        rows = staged_test.filter(F.col(KEY) == key)
        scored = loaded[key].transform(rows).select(KEY, "label", "prediction")
        parts = scored if parts is None else parts.unionByName(scored)
    if parts is None:
        return staged_test.sparkSession.createDataFrame(
            [], f"{KEY} int, n_test bigint, majority_accuracy double, accuracy double"
        )
    return (
        parts.join(majority, KEY)
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col("label") == F.col("majority")).cast("double")).alias("majority_accuracy"),
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        )
    )

