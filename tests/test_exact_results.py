"""Results that must not depend on how tables are stored or files written."""

import shutil
from types import SimpleNamespace

import numpy as np
import pytest

from tables import SMALL
from test_fares_connections import MOVES
from tarmac import session
from tarmac.operators import connections as conn
from tarmac.operators import delays as dl
from tarmac.operators import fares
from tarmac.plans import streaming, text
from tarmac.sources.results import read_tsv, write_tsv


def test_monthly_jobs_agree_on_a_carrier_active_without_a_price(spark):
    rows = [("AA", 2014, 3, 10.0), ("AA", 2014, 3, 20.0), ("AA", 2015, 3, None), ("BB", 2014, 3, 10.0)]
    valid = spark.createDataFrame(rows, "carrier string, year int, month int, avg_ticket_price double")
    jobs = (fares.monthly_mean_fares, fares.monthly_median_fares, fares.monthly_upper_median_fares, fares.approx_monthly_median_fares)
    found = [[tuple(r) for r in job(valid).collect()] for job in jobs]
    assert found == [[("AA", 3, 15.0, 2)], [("AA", 3, 15.0, 2)], [("AA", 3, 20.0, 2)], [("AA", 3, 10.0, 2)]]


def test_route_shares_add_up(spark):
    rows = [("AA", 2014, 1, 2), ("AA", 2014, 1, 2), ("BB", 2014, 1, 2), ("BB", 2014, 2, 1), ("BB", None, 1, 2)]
    valid = spark.createDataFrame(rows, "carrier string, year int, origin_airport_id int, dest_airport_id int")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in fares.carrier_route_share(valid).collect()}
    assert found == {
        (2014, 1, 2, "AA"): (2, 3, 2 / 3), (2014, 1, 2, "BB"): (1, 3, 1 / 3), (2014, 2, 1, "BB"): (1, 1, 1.0), (None, 1, 2, "BB"): (1, 1, 1.0),
    }


def test_result_files_keep_texts_exactly(spark, tmp_path):
    texts = ["AA ", " x", "\x0bfoo", "\x01", "", None, 'a "b" c', '"', "\\N", "tab\there", "é", "\\", "null"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    path = write_tsv(rows, str(tmp_path / "files"), ["k"])
    assert [r.t for r in read_tsv(spark, path, "k int, t string").orderBy("k").collect()] == texts


def test_counting_minutes_equals_counting_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for k in range(600):  # many flights share a minute
        s = int(rng.integers(0, 30)) * 20
        rows.append(("f", k, str(rng.choice(["arr", "dep"])), "AA", int(rng.choice([2014, 2015])), 1, "C", s, s + 10 * int(rng.integers(-2, 6))))
    moves = spark.createDataFrame(rows, MOVES)
    for reverse in (False, True):
        first, second = ("dep", "arr") if reverse else ("arr", "dep")
        expected = {2014: [0, 0], 2015: [0, 0]}
        for a in rows:
            for d in rows:
                if (a[2], d[2], a[4]) == (first, second, d[4]) and 30 <= d[7] - a[7] <= 360:
                    expected[a[4]][0] += d[8] - a[8] < 30
                    expected[a[4]][1] += 1
        assert {r.year: [r.missed, r.connections] for r in conn.missed_by_carrier(moves, reverse=reverse).collect()} == expected


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    spark.read.parquet(f"{SMALL}/documents.parquet").repartition(20).write.parquet(str(tmp_path / "documents.parquet"))
    streamed = {tuple(r) for r in streaming.streaming_word_count(spark, str(tmp_path)).select("word", "n").collect()}
    assert streamed == {tuple(r) for r in text.word_count(spark, str(tmp_path)).collect()}
    shutil.copy(f"{SMALL}/documents.parquet", tmp_path / "one.parquet")
    assert {tuple(r) for r in streaming.streaming_word_count(spark, SMALL).select("word", "n").collect()} == streamed


def test_a_storage_error_ends_the_training(spark, tmp_path):
    columns = ", ".join(f"{name} int" for name in dict.fromkeys([dl.KEY, "label", *dl.FEATURES]))
    count = columns.count(" int")
    staged = spark.createDataFrame([(1, k % 2, *[k] * (count - 2)) for k in range(20)], columns)
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Exception, match="file|create|mkdir|Mkdirs"):
        dl.train_models(staged, str(tmp_path / "file"), trees=1).collect()


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getConf=lambda: {}, getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(ValueError, match="share"):
        session.shared_dir(SimpleNamespace(sparkContext=context, conf={}))
