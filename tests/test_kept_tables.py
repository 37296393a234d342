"""Joint and incremental fare fits, merged labels, and searches and lookups
for many keys at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tarmac.operators import baseball as bb
from tarmac.operators import fares
from tarmac.operators import graph as g
from tarmac.plans import baseball, flights, streaming
from tarmac.session import read_table
from tarmac.streaming import flights as sf
from tarmac.streaming import labels as sl

from tables import ODD, SMALL, assert_same_rows

FLIGHTS = "carrier string, year int, avg_ticket_price double, actual_elapsed_time int, distance double"


def _joint(spark, points):
    rows = [("AA", 2014, float(p), e, float(d)) for d, e, p in points] + [("AA", 2015, 1.0, 1, 1.0)]
    return fares.joint_fare_fits(fares.carrier_moments(spark.createDataFrame(rows, FLIGHTS))).collect()


def test_joint_fit_of_three_points_and_against_least_squares(spark):
    assert tuple(_joint(spark, [(100, 60, 80), (200, 60, 100), (100, 120, 110)])[0]) == pytest.approx(("AA", 3, 30.0, 0.2, 0.5, 1.0))
    rng = np.random.default_rng(1)
    d = rng.integers(100, 3000, 200)
    e = d // 8 + rng.integers(20, 60, 200)
    p = 40 + 0.1 * d + 0.3 * e + rng.normal(0, 9, 200)
    x = np.column_stack([np.ones(200), d, e])
    best, rss = np.linalg.lstsq(x, p, rcond=None)[:2]
    r2 = 1 - rss[0] / ((p - p.mean()) ** 2).sum()
    assert tuple(_joint(spark, zip(d.tolist(), e.tolist(), p.tolist()))[0])[2:] == pytest.approx((*best, r2))


@pytest.mark.parametrize("points", [
    [(100, 60, 80), (200, 70, 90)],
    [(100, 60, 80), (100, 70, 90), (100, 90, 99)],
    [(100, 60, 80), (200, 60, 90), (300, 60, 99)],
    [(100, 60, 80), (200, 70, 90), (400, 90, 99), (700, 120, 5)],
], ids=["two rows", "constant distance", "constant elapsed time", "one line"])
def test_joint_fit_is_null_without_a_single_solution(spark, points):
    assert tuple(_joint(spark, points)[0]) == ("AA", len(points), None, None, None, None)


def test_joint_fit_of_a_constant_price_has_no_r2(spark):
    row = _joint(spark, [(100, 60, 80.1), (200, 60, 80.1), (100, 120, 80.1)])[0]
    assert row["r2"] is None and row["intercept"] == pytest.approx(80.1)


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_fits_from_stored_statistics_equal_a_full_fit(spark, data_dir, tmp_path):
    lines = read_table(spark, data_dir, "flight_lines")
    files = sorted(r[0] for r in lines.select("file").distinct().collect())
    # The first attempt stops before its log is written.
    valid = flights.valid(spark, data_dir).filter(F.col("file") == files[0])
    fares.carrier_moments(valid, by=("file", "carrier")).write.parquet(f"{tmp_path}/moments")
    half = len(files) // 2
    assert sf.count_fares(lines, files[half:], str(tmp_path)) == files[half:]
    assert sf.count_fares(lines, files, str(tmp_path)) == files[:half]
    assert sf.count_fares(lines, files, str(tmp_path)) == []
    fits = fares.model_fits(fares.active_statistics(sf.fare_moments(spark, str(tmp_path))))
    assert_same_rows(fits, [tuple(r) for r in flights.fare_model_fits(spark, data_dir).collect()])


def test_many_files_are_offered_in_few_loads(spark, tmp_path, monkeypatch):
    # Made-up lines: each file holds one that is too short to be a record.
    lines = spark.range(1500).selectExpr("concat('f', id) AS file", "1L AS line_no", "'short' AS line")
    lines.write.parquet(f"{tmp_path}/flight_lines.parquet")
    for name, job in ("count_fares", streaming.incremental_fare_fits), ("load_files", streaming.incremental_flight_load):
        offered = []
        monkeypatch.setattr(sf, name, lambda lines, files, target: offered.append(files))
        with pytest.raises(AnalysisException):  # nothing was stored
            job(spark, str(tmp_path)).collect()
        assert len({tuple(files) for files in offered}) <= 8
        assert {f for files in offered for f in files} == {f"f{k}" for k in range(1500)}


def test_merged_moments_keep_constant_prices_constant(spark):
    rows = [("f%d" % (k % 7), "AA", 2014, 99.99, 10 + k, 0.1) for k in range(40)] + [("f0", "AA", 2015, 1.0, 1, 1.0)]
    valid = spark.createDataFrame(rows, f"file string, {FLIGHTS}")
    row = fares.merge_moments(fares.carrier_moments(valid, by=("file", "carrier"))).first()
    assert row["syy"] == 0 and row["distance_sxx"] == 0 and row["elapsed_sxx"] == pytest.approx(40 * np.var(range(40)))


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 1, 0)])
def test_merged_labels_do_not_depend_on_the_order_of_batches(spark, tmp_path, order):
    batches = [
        [("a", 1, "TRUE"), ("b", 5, "FALSE"), ("é", 2, None)],
        [("a", 9, "FALSE"), ("b", 4, "true")],
        [("a", 3, "TRUE"), ("c", 7, "TRUE")],
    ]
    target = str(tmp_path / "labels")
    schema = "flight_key string, label_seq bigint, delayed string"
    for k in order:
        sl.merge_labels(spark.createDataFrame(batches[k], schema), target)
    sl.merge_labels(spark.createDataFrame([], schema), target)
    assert_same_rows(sl.merged_labels(spark, target), [
        ("a", 9, "FALSE", False, "TRUE", True),
        ("b", 5, "FALSE", False, "true", False),
        ("c", 7, "TRUE", True, "TRUE", False),
        ("é", 2, None, False, None, False),
    ])


def test_label_table_holds_the_latest_labels(spark):
    from tarmac.plans import delays

    merged = streaming.delay_label_merge(spark, ODD).select("flight_key", "delayed", "is_delayed")
    assert_same_rows(merged, [tuple(r) for r in delays.latest_delay_labels(spark, ODD).collect()])


def test_one_search_from_many_sources_equals_single_searches(spark):
    lines = ["a b c", "b d", "d a", "c c e", "x a", "e"]
    edges = g.parse_edges(spark.createDataFrame([(line,) for line in lines], "line string"))
    sources = ["a", "x", "e", "nowhere"]
    single = [(s, r["node"], r["dist"]) for s in sources for r in g.hop_distances(edges, s).collect()]
    assert_same_rows(g.many_hop_distances(edges, sources), single)


def test_ballot_players_are_looked_up_once_each(spark):
    path = baseball.store_player_index(spark, ODD)
    index = spark.read.parquet(path)
    ballots = {r[0] for r in read_table(spark, ODD, "hall_of_fame").select("playerID").collect()} - {"playerID"}
    expected = [tuple(r) for r in index.collect() if r["player_id"] in ballots]
    assert expected
    assert_same_rows(baseball.lookup_ballot_players(spark, ODD, path), expected)
    assert bb.lookup_players(index, spark.createDataFrame([("no such player",)], "player_id string")).isEmpty()
