"""Field profiles, parts of the graph, periods of service and late fares."""

from __future__ import annotations

import csv
import datetime as dt
import random

import pytest

from tarmac.operators import fares
from tarmac.operators import graph as g
from tarmac.plans import flights
from tarmac.session import read_table
from tarmac.sources import flights as src

from tables import ODD, SMALL, assert_same_rows


def _parts(lines):
    """Parts by merging sets, one edge at a time."""
    part = {}
    for names in (line.replace("\t", " ").split(" ") for line in lines):
        names = [n for n in names if n]
        for n in names:
            part.setdefault(n, {n})
        for n in names[1:]:
            if part[n] is not part[names[0]]:
                part[names[0]] |= part[n]
                for m in part[n]:
                    part[m] = part[names[0]]
    return [(n, min(p), len(p)) for n, p in part.items()]


def test_parts_of_chains_hubs_and_lone_nodes(spark):
    chain = [f"c{k:03d}" for k in range(300)]
    order = chain[:]
    random.Random(4).shuffle(order)
    lines = [f"{a} {b}" for a, b in zip(order, order[1:])] + ["alone", "self self", "", "hub " + " ".join(f"s{k}" for k in range(50)), "z\ts3", "z s3"]
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    assert_same_rows(g.connected_parts(table), _parts(lines))


def test_parts_of_a_graph_without_edges(spark):
    assert g.connected_parts(spark.createDataFrame([], "line string")).collect() == []
    assert_same_rows(g.connected_parts(spark.createDataFrame([("b",), ("a a",)], "line string")), [("a", "a", 1), ("b", "b", 1)])


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_parts_of_the_tables(spark, data_dir):
    table = read_table(spark, data_dir, "adjacency_lines")
    assert_same_rows(g.connected_parts(table), _parts([r["line"] for r in table.collect()]))


def test_field_profile_of_a_few_lines(spark):
    lines = [("b", 1, "Year,wrong,names"), ("a", 2, 'Year,"Flight, name",n'), ("a", 3, '2014,"say ""hi""",-2.5'), ("a", 4, "2015,,1e5"), ("a", 5, "2015,é,+7"), ("a", 6, "short,line")]
    got = src.field_profile(spark.createDataFrame(lines, "file string, line_no long, line string"), 3)
    assert_same_rows(got, [
        (0, "Year", 3, 3, 2014.0, 2015.0, 4, 2),
        (1, "Flight, name", 2, 0, None, None, 8, 2),
        (2, "n", 3, 2, -2.5, 7.0, 4, 3),
    ])


def test_field_profile_without_lines_names_every_position(spark):
    empty = spark.createDataFrame([], "file string, line_no long, line string")
    assert_same_rows(src.field_profile(empty, 2), [(k, None, 0, 0, None, None, 0, 0) for k in range(2)])


def test_field_profile_of_the_table(spark):
    rows = [r["line"] for r in read_table(spark, SMALL, "flight_lines").collect()]
    records = [f for f in (next(csv.reader([x]), []) for x in rows) if len(f) == 110 and f[0] != "Year"]
    for r in flights.flight_field_profile(spark, SMALL).collect():
        filled = [f[r["position"]] for f in records if f[r["position"]]]
        assert (r["filled"], r["longest"]) == (len(filled), max(map(len, filled), default=0))
        assert r["distinct_values"] == pytest.approx(len(set(filled)), rel=0.05)


def test_service_is_interrupted_by_a_month_without_flights(spark):
    days = [(2014, 11, 30), (2014, 12, 1), (2015, 1, 31), (2015, 1, 31), (2015, 3, 1)]
    rows = [("AA", 1, 2, dt.date(*d), None) for d in days] + [("AA", 1, 2, dt.date(2015, 2, 1), 1), ("AA", 2, 1, None, 0)]
    table = spark.createDataFrame(rows, "carrier string, origin_airport_id int, dest_airport_id int, fl_date date, cancelled int")
    assert_same_rows(fares.route_service_periods(table), [
        ("AA", 1, 2, dt.date(2014, 11, 1), dt.date(2015, 1, 1), 3, 4),
        ("AA", 1, 2, dt.date(2015, 3, 1), dt.date(2015, 3, 1), 1, 1),
    ])


def test_late_records_restate_a_month(spark):
    rows = [("ontime/2015/02/x", "AA", 2015, 2, 100.0), ("ontime/2015/03/x", "AA", 2015, 2, 200.0), ("ontime/2015/03/x", "AA", 2015, 3, 50.0),
            ("ontime/2015/03/x", "BB", 2014, 3, 70.0), ("ontime/2015/03/x", "BB", 2014, 3, None), ("other", "BB", None, 3, 70.0)]
    table = spark.createDataFrame(rows, "file string, carrier string, year int, month int, avg_ticket_price double")
    assert_same_rows(fares.fare_restatements(table), [("AA", 2015, 2, 1, 100.0, 2, 150.0), ("BB", 2014, 3, 0, None, 1, 70.0)])
