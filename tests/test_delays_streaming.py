"""Delay models, label resolution and evaluation; streaming restarts and the
exactly-once file load."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tarmac.operators import delays as dl
from tarmac.operators import quality
from tarmac.plans import delays as plans
from tarmac.plans import flights as fplans
from tarmac.sources import flights as src
from tarmac.streaming import flights as sf
from tarmac.streaming import text as st
from tarmac.streaming.common import file_stream

from tables import SMALL, assert_same_rows

LABELLED = "file string, line_no bigint, flight_key string, prediction double, status string, is_delayed boolean"


def test_legacy_and_standard_evaluation(spark):
    preds = [1.0, 1.0, 1.0, 0.0, 0.0, None]
    rows = [("f", i, f"k{i}", p, "ok" if p is not None else "error", True) for i, p in enumerate(preds)]
    rows += [("f", 10 + i, f"n{i}", p, "ok", False) for i, p in enumerate([1.0, 0.0, 0.0, 0.0, 0.0])]
    rows += [("f", 20, "u", 1.0, "ok", None)]
    df = spark.createDataFrame(rows, LABELLED)
    legacy = dl.evaluate_legacy(df).first()
    assert (legacy["tp"], legacy["fp"], legacy["fn"], legacy["tn"], legacy["total"]) == (4, 2, 1, 5, 12)
    std = dl.evaluate(df).first()
    assert (std["tp"], std["fp"], std["fn"], std["tn"], std["unlabelled"], std["errors"]) == (3, 1, 2, 4, 1, 1)
    assert std["precision"] == 3 / 4 and std["accuracy"] == 7 / 10


def test_latest_labels(spark):
    labels = spark.createDataFrame(
        [(1, "k", "TRUE"), (5, "k", "FALSE"), (2, "j", "FALSE"), (3, "j", "TRUE"), (4, "t", "true"), (6, "s", "TRUE ")],
        "label_seq bigint, flight_key string, delayed string",
    )
    got = {r[0]: (r[1], r[2]) for r in dl.latest_labels(labels).collect()}
    assert got == {"k": ("FALSE", False), "j": ("TRUE", True), "t": ("true", False), "s": ("TRUE ", False)}


def test_models_reload_and_predict_the_same(spark, tmp_path):
    records = src.ingest_flight_records(spark.read.parquet(f"{SMALL}/flight_lines.parquet"))
    feats = dl.delay_features(quality.model_ready_flights(records)).filter(F.col("day_of_month") <= 3)
    staged = dl.stage_by_key(feats, str(tmp_path / "features"))
    models = dl.train_models(staged, str(tmp_path / "models"), trees=3)
    stored = {r["day_of_month"]: r["model_path"] for r in models.collect()}
    assert set(stored) == {1, 2, 3}
    rows = staged.filter(F.col("day_of_month") == 1)
    first = PipelineModel.load(stored[1]).transform(rows).select("file", "line_no", "prediction")
    again = PipelineModel.load(stored[1]).transform(rows).select("file", "line_no", "prediction")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert {r[0] for r in first.select("prediction").distinct().collect()} <= {0.0, 1.0}


def test_score_keeps_every_row(spark):
    scored = plans.score_delays(spark, SMALL)
    n_lines = spark.read.parquet(f"{SMALL}/scoring_lines.parquet").count()
    assert scored.count() == n_lines
    bad = scored.filter((F.col("status") == "error") != F.col("prediction").isNull()).count()
    assert bad == 0


def _split_table(table_path, out_dir, parts, which=None):
    """Write a table's rows as ``parts`` Parquet files (only the parts in
    ``which``, default all), as if they arrived one by one."""
    t = pq.read_table(table_path)
    step = (t.num_rows + parts - 1) // parts
    out_dir.mkdir(exist_ok=True)
    for i in which if which is not None else range(parts):
        pq.write_table(t.slice(i * step, step), out_dir / f"part-{i}.parquet")


def test_word_count_stream_resumes_without_double_counting(spark, tmp_path):
    landing = tmp_path / "landing"
    _split_table(f"{SMALL}/documents.parquet", landing, 3, which=[0])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    st.word_count_stream(file_stream(spark, str(landing)), out, ckpt)
    _split_table(f"{SMALL}/documents.parquet", landing, 3, which=[1, 2])
    st.word_count_stream(file_stream(spark, str(landing)), out, ckpt)  # restart on the same checkpoint
    st.word_count_stream(file_stream(spark, str(landing)), out, ckpt)  # nothing new: no change
    expected = plans_word_counts(spark)
    assert_same_rows(st.word_count_result(spark, out), expected)


def plans_word_counts(spark):
    from tarmac.operators import text as tx

    docs = spark.read.parquet(f"{SMALL}/documents.parquet")
    return tx.word_counts(tx.text_tokens(docs, "words")).collect()


def test_validation_stream_and_file_load_equal_batch(spark, tmp_path):
    _split_table(f"{SMALL}/flight_lines.parquet", tmp_path / "lines", 4)
    out, ckpt = str(tmp_path / "v"), str(tmp_path / "vck")
    sf.validate_stream(file_stream(spark, str(tmp_path / "lines"), files_per_batch=2), out, ckpt)
    batch = fplans.valid(spark, SMALL).collect()
    assert_same_rows(sf.read_valid(spark, out), batch)
    quarantine = sf.read_quarantine(spark, out).count()
    assert quarantine + len(batch) == spark.read.parquet(f"{SMALL}/flight_lines.parquet").count()

    lines = spark.read.parquet(f"{SMALL}/flight_lines.parquet")
    files = sorted(r[0] for r in lines.select("file").distinct().collect())
    target = str(tmp_path / "load")
    sf.load_files(lines, files[: len(files) // 2], target)  # a run that stopped half way
    sf.load_files(lines, files[::-1], target)  # rerun offering everything, in another order
    assert sf.load_files(lines, files, target) == []  # offering again changes nothing
    assert_same_rows(sf.loaded_valid(spark, target), batch)


def test_holdout_accuracy_not_below_majority(spark):
    import os

    from tables import DATA_ROOT

    q = plans.delay_model_holdout_quality(spark, os.path.join(DATA_ROOT, "sf0.01"))
    r = q.agg(
        F.sum(F.col("accuracy") * F.col("n_test")).alias("correct"),
        F.sum(F.col("majority_accuracy") * F.col("n_test")).alias("majority"),
    ).first()
    assert r["correct"] >= r["majority"]


def _shuffled_parts(table_path, out_dir, parts, seed=5):
    """Write a table's rows in shuffled order as ``parts`` files, so that
    records arrive late relative to later flights."""
    import numpy as np

    t = pq.read_table(table_path)
    order = np.random.default_rng(seed).permutation(t.num_rows)
    t = t.take(order)
    step = (t.num_rows + parts - 1) // parts
    out_dir.mkdir()
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), out_dir / f"part-{i}.parquet")


def test_connection_and_fare_streams_equal_batch(spark, tmp_path):
    import os

    from tables import DATA_ROOT
    from tarmac.operators import connections as conn

    # The smallest tables hold no connection; the next size holds a few dozen.
    data_dir = os.path.join(DATA_ROOT, "sf0.01")
    _shuffled_parts(f"{data_dir}/flight_lines.parquet", tmp_path / "lines", 4)
    out, ckpt = str(tmp_path / "c"), str(tmp_path / "cck")
    sf.missed_connections_stream(file_stream(spark, str(tmp_path / "lines")), out, ckpt)
    expected = conn.missed_by_carrier(fplans.movements(spark, data_dir)).collect()
    assert sum(r["connections"] for r in expected) > 0
    assert_same_rows(sf.missed_connections_result(spark, out), expected)

    out, ckpt = str(tmp_path / "f"), str(tmp_path / "fck")
    sf.monthly_fares_stream(file_stream(spark, str(tmp_path / "lines")), out, ckpt)
    assert_same_rows(sf.monthly_fares_result(spark, out), fplans.monthly_mean_fares(spark, data_dir).collect())


def _made_up_line(number, origin, dest, leaves, lands):
    """An on-time record of a flight made up for this test."""
    fields = [""] * 110
    named = {"year": 2014, "month": 5, "day_of_month": 6, "day_of_week": 2, "fl_date": "2014-05-06", "carrier": "AA", "fl_num": number,
             "crs_dep_time": f"{leaves:04}", "dep_time": f"{leaves:04}", "crs_arr_time": f"{lands:04}", "arr_time": f"{lands:04}", "dep_delay": 0, "arr_delay": 0,
             "arr_delay_minutes": 0, "arr_del15": 0, "cancelled": 0, "crs_elapsed_time": 60, "actual_elapsed_time": 60, "distance": 300, "distance_group": 2, "avg_ticket_price": 90}
    for end, airport in (("origin", origin), ("dest", dest)):
        named |= {f"{end}_{c}": airport for c in ("airport_id", "airport_seq_id", "city_market_id", "state_fips", "wac")}
        named |= {end: "XYZ", f"{end}_city_name": "Town", f"{end}_state_abr": "ST", f"{end}_state_name": "State"}
    for name, value in named.items():
        fields[src.ON_TIME_POSITIONS[name]] = str(value)
    return ",".join(fields)


def test_connection_stream_reads_stored_movements_by_block(spark, tmp_path, monkeypatch):
    searched, count = [], sf.conn.connection_counts
    monkeypatch.setattr(sf, "BLOCK", 2, raising=False)
    monkeypatch.setattr(sf.conn, "connection_counts", lambda moves, *a, **k: searched.append(moves.count()) or count(moves, *a, **k))
    landing, out, ckpt = tmp_path / "lines", str(tmp_path / "out"), str(tmp_path / "ckpt")
    landing.mkdir()
    for done, parts in ((3, range(3)), (4, range(3, 4))):  # the second run resumes the first
        for k in parts:
            lines = [_made_up_line(k, 1, 2, 800, 900), _made_up_line(k, 2, 3, 1000, 1100)]
            pq.write_table(pa.table({"file": ["f"] * 2, "line_no": [2 * k, 2 * k + 1], "line": lines}), landing / f"part-{k}.parquet")
        sf.missed_connections_stream(file_stream(spark, str(landing)), out, ckpt)
        assert [tuple(r) for r in sf.missed_connections_result(spark, out).collect()] == [("AA", 2014, 0, done * done)]
    # Four movements a batch; the fourth search is that of the first result.
    assert [n // 4 for n in searched] == [1, 2, 1, 3, 4]


def test_word_count_stream_keeps_running(spark, tmp_path):
    landing = tmp_path / "landing"
    _split_table(f"{SMALL}/documents.parquet", landing, 2, which=[0])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    query = st.word_count_stream(file_stream(spark, str(landing)), out, ckpt, every="1 second")
    try:
        query.processAllAvailable()
        _split_table(f"{SMALL}/documents.parquet", landing, 2, which=[1])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(st.word_count_result(spark, out), plans_word_counts(spark))
