"""Delays that aircraft carry on from one flight to the next."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tarmac.operators import connections as conn
from tarmac.plans import flights

from tables import ODD, SMALL, assert_same_rows

TIMELINE = (
    "carrier string, year int, tail_num string, origin_airport_id int, dest_airport_id int,"
    " sched_dep long, actual_dep long, sched_arr long, actual_arr long"
)


def _by_search(rows):
    """Every flight compared with all others that bring its aircraft."""
    rows = [r for r in rows if r["tail_num"]]
    counts, brought = {}, defaultdict(list)
    for m, a in enumerate(rows):
        brought[a["tail_num"], a["dest_airport_id"]].append((m, a))
    late = lambda planned, actual: None not in (planned, actual) and actual > planned
    for k, d in enumerate(rows):
        c = counts.setdefault((d["carrier"], d["year"]), Counter())
        c["flights"] += 1
        fed = [
            (a["sched_arr"], a["actual_arr"] is not None, a["actual_arr"] or 0, late(a["sched_arr"], a["actual_arr"]))
            for m, a in brought[d["tail_num"], d["origin_airport_id"]]
            if m != k and a["sched_arr"] is not None and 0 <= d["sched_dep"] - a["sched_arr"] <= 1440
        ]
        if fed:
            late_in, late_out = max(fed)[3], late(d["sched_dep"], d["actual_dep"])
            c["turned"] += 1
            c["in"] += late_in
            c["both"] += late_in and late_out
            c["out"] += late_out and not late_in
    return [(*key, *(c[x] for x in ("flights", "turned", "in", "both", "out"))) for key, c in counts.items()]


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_carryover_matches_a_search_of_all_flights(spark, data_dir):
    rows = flights.aircraft_timeline(spark, data_dir).collect()
    assert_same_rows(flights.aircraft_delay_carryover(spark, data_dir), _by_search(rows))


def test_feeders_at_the_limits(spark):
    rows = [
        ("AA", 2014, "N1", 1, 2, 0, 0, 100, 130),  # lands late
        ("BB", 2014, "N1", 3, 2, 0, 0, 100, 90),  # due at the same minute, landed earlier
        ("AA", 2015, "N1", 2, 3, 100, 101, 200, 200),  # due to leave at that minute
        ("AA", 2015, "N1", 2, 3, 1540, 1541, 1600, 1600),  # a day later, still fed
        ("AA", 2015, "N1", 2, 4, 1541, 1550, 1600, 1600),  # a minute too late
        ("CC", None, "N2", 5, 5, 500, 510, 500, 520),  # back at once: not its own feeder
        ("DD", None, "N3", 5, 5, 500, 510, 500, 520),  # two records feed each other
        ("DD", None, "N3", 5, 5, 500, 510, 500, 520),
        ("DD", None, "N3", 5, 6, 700, 700, 800, None),
        ("DD", None, "N3", 6, 5, 900, 950, 990, 990),  # its feeder has no landing time
        ("EE", 2014, "", 2, 3, 100, 101, 200, 200),
        ("EE", 2014, None, 2, 3, 100, 101, 200, 200),
    ]
    table = spark.createDataFrame(rows, TIMELINE)
    expected = [("AA", 2014, 1, 0, 0, 0, 0), ("BB", 2014, 1, 0, 0, 0, 0), ("AA", 2015, 3, 2, 2, 2, 0), ("CC", None, 1, 0, 0, 0, 0), ("DD", None, 4, 4, 3, 2, 1)]
    assert_same_rows(conn.aircraft_delay_carryover(table), expected)
    assert_same_rows(conn.aircraft_delay_carryover(table), _by_search(table.collect()))
