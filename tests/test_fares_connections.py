"""Fare statistics, fare models and connections on hand-built flights."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tarmac.functions.stats import t_quantile
from tarmac.operators import connections as conn
from tarmac.operators import fares

VALID = (
    "carrier string, year int, month int, avg_ticket_price double, file string, line_no bigint, "
    "actual_elapsed_time int, distance double"
)


def _valid(spark, rows):
    return spark.createDataFrame(rows, VALID)


def test_monthly_mean_and_medians(spark):
    rows = [
        ("AA", 2014, 1, 100.0, "f", 1, 60, 100.0),
        ("AA", 2014, 1, 200.0, "f", 2, 60, 100.0),
        ("AA", 2015, 1, 300.0, "f", 3, 60, 100.0),
        ("AA", 2015, 1, 1000.0, "f", 4, 60, 100.0),
        ("AA", 2015, 2, 100.0, "f", 5, 60, 100.0),
        ("AA", 2015, 2, 200.0, "f", 6, 60, 100.0),
        ("AA", 2015, 2, 300.0, "f", 7, 60, 100.0),
        ("AA", 2015, 13, 5.0, "f", 8, 60, 100.0),  # month out of range: not a fare row
        ("AA", 2015, 3, -1.0, "f", 9, 60, 100.0),  # negative price: not a fare row
        ("BB", 2014, 1, 50.0, "f", 10, 60, 100.0),  # not active in 2015
        ("CC", 2015, 1, None, "f", 11, 60, 100.0),  # active, but no fare rows
    ]
    v = _valid(spark, rows)
    mean = {(r[0], r[1]): (r[2], r[3]) for r in fares.monthly_mean_fares(v).collect()}
    assert mean == {("AA", 1): (400.0, 7), ("AA", 2): (200.0, 7)}
    med = {(r[0], r[1]): r[2] for r in fares.monthly_median_fares(v).collect()}
    assert med == {("AA", 1): 250.0, ("AA", 2): 200.0}
    upper = {(r[0], r[1]): r[2] for r in fares.monthly_upper_median_fares(v).collect()}
    assert upper == {("AA", 1): 300.0, ("AA", 2): 200.0}
    approx = {(r[0], r[1]): r[2] for r in fares.approx_monthly_median_fares(v).collect()}
    assert approx[("AA", 2)] == 200.0 and approx[("AA", 1)] in (200.0, 300.0)


def test_fit_example_and_cheapest(spark):
    rows = [("AA", 2014, 1, p, "f", i, e, d) for i, (d, p, e) in enumerate([(100.0, 70.0, 10), (200.0, 90.0, 20), (300.0, 110.0, 40)])]
    rows.append(("AA", 2015, 1, 1.0, "f", 9, 1, 1.0))
    history = fares.fare_history(_valid(spark, rows))
    fits = {r["predictor"]: r for r in fares.fare_model_fits(history).collect()}
    assert fits["distance"]["slope"] == pytest.approx(0.2)
    assert fits["distance"]["intercept"] == pytest.approx(50.0)
    assert fits["distance"]["r2"] == pytest.approx(1.0)
    best = fares.cheapest_carrier(fares.fare_model_fits(history), "distance").collect()
    assert best[0]["carrier"] == "AA" and best[0]["score"] == pytest.approx(470.0)


def test_prediction_interval_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(100, 2000, 40)
    y = 50 + 0.3 * x + rng.normal(0, 20, 40)
    rows = [("AA", 2014, 1, float(b), "f", i, 60, float(a)) for i, (a, b) in enumerate(zip(x, y))]
    rows.append(("AA", 2015, 1, 1.0, "f", 99, 1, None))
    history = fares.fare_history(_valid(spark, rows))
    got = {r["x"]: r for r in fares.fare_predictions(history).collect()}
    n = len(x)
    slope, intercept = np.polyfit(x, y, 1)
    s2 = np.sum((y - (intercept + slope * x)) ** 2) / (n - 2)
    sxx = np.sum((x - x.mean()) ** 2)
    t = t_quantile(0.975, n - 2)
    for p in (100.0, 500.0, 1000.0):
        fit = intercept + slope * p
        half = t * np.sqrt(s2 * (1 + 1 / n + (p - x.mean()) ** 2 / sxx))
        assert got[p]["fit"] == pytest.approx(fit, rel=1e-9)
        assert got[p]["lower"] == pytest.approx(fit - half, rel=1e-9)
        assert got[p]["upper"] == pytest.approx(fit + half, rel=1e-9)


MOVES = "file string, line_no bigint, kind string, carrier string, year int, airport int, airport_code string, scheduled bigint, actual bigint"


def _minutes(h, m, day=0):
    return (dt.date(2015, 3, 1) - dt.date(1970, 1, 1)).days * 1440 + day * 1440 + h * 60 + m


def test_connection_example(spark):
    arr = ("a", 1, "arr", "AA", 2015, 10, "XYZ", _minutes(10, 0), _minutes(10, 20))
    deps = [
        ("d", 1, (10, 29), (10, 29)),  # too soon: no connection
        ("d", 2, (10, 30), (10, 49)),  # connects, missed (29 minutes)
        ("d", 3, (10, 30), (10, 50)),  # connects, made (30 minutes)
        ("d", 4, (16, 0), (16, 0)),  # 360 minutes: connects
        ("d", 5, (16, 1), (16, 1)),  # 361 minutes: no connection
        ("d", 6, (9, 0), (9, 0)),  # earlier: no connection
    ]
    rows = [arr] + [(f, n, "dep", "AA", 2015, 10, "XYZ", _minutes(*s), _minutes(*a)) for f, n, s, a in deps]
    rows.append(("d", 7, "dep", "BB", 2015, 10, "XYZ", _minutes(10, 40), _minutes(10, 40)))  # other carrier
    rows.append(("d", 8, "dep", "AA", 2015, 11, "XYZ", _minutes(10, 40), _minutes(10, 40)))  # other airport
    moves = spark.createDataFrame(rows, MOVES)
    got = sorted((r["dep_line_no"], r["missed"]) for r in conn.flight_connections(moves).collect())
    assert got == [(2, True), (3, False), (4, False)]
    by_carrier = {(r[0], r[1]): (r[2], r[3]) for r in conn.missed_by_carrier(moves).collect()}
    assert by_carrier == {("AA", 2015): (1, 3), ("BB", 2015): (0, 0)}


def test_bucketed_join_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        s = int(rng.integers(0, 3000))
        rows.append(("f", i, str(rng.choice(["arr", "dep"])), str(rng.choice(["AA", "BB"])), int(rng.choice([2014, 2015])),
                     int(rng.integers(1, 3)), "C", s, s + int(rng.integers(-20, 60))))
    moves = spark.createDataFrame(rows, MOVES)
    expected = set()
    for a in rows:
        for d in rows:
            if a[2] == "arr" and d[2] == "dep" and a[3] == d[3] and a[5] == d[5] and a[4] == d[4] and 30 <= d[7] - a[7] <= 360:
                expected.add((a[1], d[1], d[8] - a[8] < 30))
    for width in (360, 45, 1000):
        got = {(r["first_line_no"], r["second_line_no"], r["missed"])
               for r in conn.connection_pairs(moves, bucket_minutes=width).collect()}
        assert got == expected


def test_airport_movement_log_is_sorted_and_complete(spark):
    from pyspark.sql import functions as F

    from tables import ODD
    from tarmac.plans import flights

    log = flights.airport_movement_log(spark, ODD)
    tagged = log.select(
        F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i"),
        "carrier", "year", "airport", "kind", "scheduled", "actual",
    ).collect()
    assert len(tagged) == flights.flight_movements(spark, ODD).count()
    by_file = {}
    for r in tagged:
        by_file.setdefault(r["f"], []).append(r)
    for rows in by_file.values():
        rows.sort(key=lambda r: r["i"])
        keys = [(r["carrier"], -1 if r["year"] is None else r["year"], r["airport"], r["kind"],
                 r["scheduled"], -(2**62) if r["actual"] is None else r["actual"]) for r in rows]
        assert keys == sorted(keys)


def test_approx_median_rank_error(spark):
    import math

    from tables import ODD, SMALL
    from tarmac.plans import flights

    for data_dir in (SMALL, ODD):
        approx = {(r[0], r[1]): r[2] for r in flights.approx_monthly_median_fares(spark, data_dir).collect()}
        fare = flights.valid(spark, data_dir).filter(
            "avg_ticket_price >= 0 AND month BETWEEN 1 AND 12"
        ).select("carrier", "month", "avg_ticket_price").collect()
        groups = {}
        for c, m, p in fare:
            groups.setdefault((c, m), []).append(p)
        for key, v in approx.items():
            prices = groups[key]
            n = len(prices)
            assert v in prices
            r = sum(1 for p in prices if p <= v)
            assert abs(r - math.ceil(n / 2)) <= 0.01 * n or any(
                abs(k - math.ceil(n / 2)) <= 0.01 * n for k in range(sum(1 for p in prices if p < v) + 1, r + 1)
            )


def test_active_carrier_flights_keeps_all_years(spark):
    rows = [("AA", 2013, 1, 1.0, "f", 1, 1, 1.0), ("AA", 2015, 1, None, "f", 2, 1, 1.0),
            ("BB", 2014, 1, 1.0, "f", 3, 1, 1.0), ("CC", None, 1, 1.0, "f", 4, 1, 1.0)]
    got = sorted(r["line_no"] for r in fares.active_carrier_flights(_valid(spark, rows)).collect())
    assert got == [1, 2]


def test_exact_medians_with_a_hot_group_across_slices(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    rows, i = [], 0
    groups = [("AA", 1, 3000), ("AA", 2, 500), ("BB", 1, 700), ("CC", 5, 1)]  # AA-1 holds most rows
    for carrier, month, n in groups:
        for p in rng.integers(0, 400, n):  # many repeated prices
            rows.append((carrier, 2015, month, float(p) / 4, "f", i, 60, 100.0))
            i += 1
    v = _valid(spark, rows)
    # Many small range partitions, not merged, so the big group spans slices.
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, val in settings.items():
        spark.conf.set(k, val)
    try:
        med = {(r[0], r[1]): r[2] for r in fares.monthly_median_fares(v).collect()}
        upper = {(r[0], r[1]): r[2] for r in fares.monthly_upper_median_fares(v).collect()}
    finally:
        for k, val in before.items():
            spark.conf.set(k, val)
    for carrier, month, _ in groups:
        prices = sorted(r[3] for r in rows if r[0] == carrier and r[2] == month)
        n = len(prices)
        assert med[(carrier, month)] == (prices[(n - 1) // 2] + prices[n // 2]) / 2
        assert upper[(carrier, month)] == prices[n // 2]
