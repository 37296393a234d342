"""Jobs that must read, split or sort their input only once."""

from __future__ import annotations

import re
from pathlib import Path

from tarmac.operators import graph, quality
from tarmac.plans import flights
from tarmac.sources import flights as src
from tarmac.streaming.flights import load_files

from tables import SMALL


def plan(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_field_profile_does_not_sort_to_aggregate(spark, capsys):
    assert "SortAggregate(key=[position" not in plan(src.field_profile(flights.flight_lines(spark, SMALL)), capsys)


def test_search_rounds_broadcast_nothing(spark, capsys):
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    nodes = spark.createDataFrame([("a", None)], "node string, prev string")
    step = graph.relax_distances(nodes, edges, nodes)
    assert [tuple(r) for r in step.collect()] == [("b", "a")]
    assert "Broadcast" not in plan(step, capsys)


def test_movements_are_written_before_they_are_sorted(spark, monkeypatch):
    seen, log = [], flights.conn.airport_movement_log
    monkeypatch.setattr(flights.conn, "airport_movement_log", lambda moves: seen.extend(moves.inputFiles()) or log(moves))
    flights.airport_movement_log(spark, SMALL)
    assert seen and not [f for f in seen if "flight_lines" in f]


def test_load_writes_one_part_per_file(spark, tmp_path):
    rows = [(f"f{k % 3}", k, "too,short") for k in range(60)]
    lines = spark.createDataFrame(rows, "file string, line_no long, line string").repartition(6)
    load_files(lines, ["f0", "f1", "f2"], str(tmp_path))
    parts = list(Path(tmp_path, "records").glob("status=*/file=*/*.parquet"))
    assert len(parts) == 3


def test_carryover_does_not_parse_the_flights_again(spark):
    assert not [f for f in flights.aircraft_delay_carryover(spark, SMALL).inputFiles() if "flight_lines" in f]


def test_itineraries_do_not_parse_the_flights_again(spark):
    assert not [f for f in flights.planned_itineraries(spark, SMALL).inputFiles() if "flight_lines" in f]


def test_current_flights_do_not_sort_to_aggregate(spark, capsys):
    assert "SortAggregate" not in plan(quality.current_flights(flights.valid(spark, SMALL)), capsys)


def test_validation_is_small_enough_to_be_compiled(spark, capsys):
    # The JVM only interprets methods of more than 8000 bytes.
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(flights.valid(spark, SMALL), capsys, "codegen"))
    assert sizes and max(map(int, sizes)) < 8000
