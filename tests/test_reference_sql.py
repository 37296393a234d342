"""Baseball and text jobs against independent reference SQL."""

from __future__ import annotations

import pytest

from tarmac.plans import baseball, graph, streaming, text
from tarmac.plans.baseball_sql import BASEBALL_REFERENCE_SQL
from tarmac.plans.graph_sql import GRAPH_REFERENCE_SQL
from tarmac.plans.text_sql import TEXT_REFERENCE_SQL

from tables import ODD, SMALL, assert_same_rows, duck

JOBS = {**{k: (baseball, v) for k, v in BASEBALL_REFERENCE_SQL.items()},
        **{k: (text, v) for k, v in TEXT_REFERENCE_SQL.items()},
        **{k: (graph, v) for k, v in GRAPH_REFERENCE_SQL.items()}}


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, data_dir):
    module, sql = JOBS[name]
    job = getattr(module, name, None) or getattr(streaming, name)
    assert_same_rows(job(spark, data_dir), duck(sql, data_dir))
