"""Flight, delay and streaming flight jobs against the reference SQL on the
small and the odd tables."""

from __future__ import annotations

import pytest

from tarmac.plans import delays, flights, streaming
from tarmac.plans.delays_sql import DELAY_REFERENCE_SQL
from tarmac.plans.flights_sql import FLIGHT_REFERENCE_SQL

from tables import ODD, SMALL, assert_same_rows, duck


def _job(name):
    for module in (flights, delays, streaming):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name", sorted({**FLIGHT_REFERENCE_SQL, **DELAY_REFERENCE_SQL}))
def test_matches_reference_sql(spark, name, data_dir):
    df = _job(name)(spark, data_dir)
    expected = duck({**FLIGHT_REFERENCE_SQL, **DELAY_REFERENCE_SQL}[name], data_dir)
    assert_same_rows(df, expected)
