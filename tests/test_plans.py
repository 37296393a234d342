"""Plan shape and partitioning invariance of the core jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from tarmac.plans import baseball, flights, text

from tables import SMALL, assert_same_rows

JOBS = {
    "validate": lambda s: flights.valid(s, SMALL),
    "monthly_median_fares": lambda s: flights.monthly_median_fares(s, SMALL),
    "missed_connections_by_carrier": lambda s: flights.missed_connections_by_carrier(s, SMALL),
    "flight_connections": lambda s: flights.flight_connections(s, SMALL),
    "fare_model_fits": lambda s: flights.fare_model_fits(s, SMALL),
    "salary_pairs": lambda s: baseball.player_season_pairs(s, SMALL),
    "shell_word_count": lambda s: text.shell_word_count(s, SMALL),
    "route_fare_trend": lambda s: flights.route_fare_trend(s, SMALL),
    "carrier_on_time_ranking": lambda s: flights.carrier_on_time_ranking(s, SMALL),
    "hub_connection_counts": lambda s: flights.hub_connection_counts(s, SMALL),
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_nested_loop_nodes(spark, name):
    plan = _plan(JOBS[name](spark))
    assert not [node for node in FORBIDDEN if node in plan]


def test_connections_are_an_equi_join(spark):
    plan = _plan(flights.flight_connections(spark, SMALL))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


@pytest.mark.parametrize("name", ["monthly_median_fares", "missed_connections_by_carrier", "shell_word_count"])
def test_results_do_not_depend_on_partition_count(spark, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = JOBS[name](spark).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = JOBS[name](spark)
        assert_same_rows(many, few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
