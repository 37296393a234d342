"""Baseball joins and rankings, and graph search, on hand-built tables."""

from __future__ import annotations

import pytest

from tarmac.operators import baseball as bb
from tarmac.operators import graph as g


def test_matching_keys_example(spark):
    left = spark.createDataFrame([(k,) for k in "1223"], "playerID string")
    right = spark.createDataFrame([(k,) for k in ["playerID", "2", "2", "3", "3"]], "playerID string")
    got = sorted(r[0] for r in bb.matching_player_keys(left, right).collect())
    assert got == ["2", "2", "2", "2", "3", "3"]


BATTING = "playerID string, yearID string, stint string, HR string, AB string, H string"
SALARIES = "yearID string, teamID string, playerID string, salary string"


def test_salary_per_home_run(spark):
    batting = spark.createDataFrame(
        [
            ("playerID", "yearID", "stint", "HR", "AB", "H"),  # stray header row
            ("mc01", "1987", "1", "49", "500", "150"),
            ("xx01", "1990", "1", "10", "100", "30"),
            ("xx01", "1990", "2", "5", "100", "30"),  # highest stint wins
            ("zz01", "1991", "1", "0", "10", "1"),  # zero home runs: dropped
        ],
        BATTING,
    )
    salaries = spark.createDataFrame(
        [("1987", "OAK", "mc01", "72500"), ("1990", "AAA", "xx01", "1000"), ("1990", "BBB", "xx01", "500"),
         ("1991", "CCC", "zz01", "100")],
        SALARIES,
    )
    got = {(r[0], r[1]): r[2] for r in bb.salary_per_home_run(batting, salaries).collect()}
    assert got == {("mc01", 1987): pytest.approx(1479.591836734694), ("xx01", 1990): 100.0}


def test_top_batting_average_ties_and_names(spark):
    batting = spark.createDataFrame(
        [("b", "2000", "1", "0", "4", "2"), ("a", "2001", "1", "0", "4", "2"), ("a", "2000", "1", "0", "4", "2"),
         ("c", "2000", "1", "0", "0", "2"), ("d", "2000", "1", "0", "2", "2"), ("e", "2000", "1", "0", "x", "2")],
        BATTING,
    )
    players = spark.createDataFrame([("a", "Ann"), ("b", "Bo"), ("c", "Cy")], "playerID string, nameGiven string")
    got = [tuple(r) for r in bb.top_batting_average(batting, players).collect()]
    assert got == [(1, 0.5, "a", 2000, "Ann"), (2, 0.5, "a", 2001, "Ann"), (3, 0.5, "b", 2000, "Bo")]


def test_player_index_sorted_with_duplicates(spark):
    apps = spark.createDataFrame(
        [("2001", "BOS", "p1"), ("2000", "NYA", "p1"), ("2000", "NYA", "p1"), ("yearID", "teamID", "playerID")],
        "yearID string, teamID string, playerID string",
    )
    idx = bb.build_player_index(apps)
    row = bb.lookup_player(idx, "p1").collect()
    assert [tuple(e) for e in row[0]["entries"]] == [(2000, "NYA"), (2000, "NYA"), (2001, "BOS")]
    assert bb.lookup_player(idx, "P1").count() == 0


def _edges(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    return g.parse_edges(df)


def test_parse_edges_odd_lines(spark):
    lines = ["a b", "", "b\tc  c ", "c", "a d", "d d"]
    got = sorted(tuple(r) for r in _edges(spark, lines).collect())
    assert got == [("a", "b"), ("a", "d"), ("b", "c"), ("d", "d")]


def test_hop_distances_cycle_and_paths(spark):
    edges = _edges(spark, ["a b", "b c", "c a", "c d", "d e", "e d", "x a", "b e"])
    dist = {r["node"]: (r["dist"], r["prev"]) for r in g.hop_distances(edges, "a").collect()}
    assert dist == {"a": (0, None), "b": (1, "a"), "c": (2, "b"), "e": (2, "b"), "d": (3, "c")}
    d = g.hop_distances(edges, "a")
    assert sorted(tuple(r) for r in g.shortest_path(d, "a", "d").collect()) == [(0, "a"), (1, "b"), (2, "c"), (3, "d")]
    assert g.shortest_path(d, "a", "x").count() == 0
    assert [tuple(r) for r in g.shortest_path(d, "a", "a").collect()] == [(0, "a")]


def _python_bfs(lines, source):
    adj = {}
    for line in lines:
        names = line.replace("\t", " ").split()
        if len(names) > 1:
            adj.setdefault(names[0], set()).update(names[1:])
    dist, prev, frontier = {source: 0}, {source: None}, [source]
    while frontier:
        offers = {}
        for u in frontier:
            for v in adj.get(u, ()):
                if v not in dist and (v not in offers or u < offers[v]):
                    offers[v] = u
        for v, u in offers.items():
            dist[v], prev[v] = dist[u] + 1, u
        frontier = list(offers)
    return adj, {n: (dist[n], prev[n]) for n in dist}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_edges_and_distances_match_python(spark, which):
    import pyarrow.parquet as pq

    from tables import ODD, SMALL
    from tarmac.plans import graph as plans

    data_dir = SMALL if which == "small" else ODD
    lines = pq.read_table(f"{data_dir}/adjacency_lines.parquet").column("line").to_pylist()
    adj, expected = _python_bfs(lines, "hub00")
    edges = {(u, v) for u, vs in adj.items() for v in vs}
    assert {tuple(r) for r in plans.graph_edges(spark, data_dir).collect()} == edges
    got = {r["node"]: (r["dist"], r["prev"]) for r in plans.hop_distances(spark, data_dir).collect()}
    assert got == expected
    path = sorted(tuple(r) for r in plans.shortest_path(spark, data_dir).collect())
    if "hub05" in expected:
        assert path[0] == (0, "hub00") and path[-1] == (expected["hub05"][0], "hub05")
        assert all((a[1], b[1]) in edges for a, b in zip(path, path[1:]))
    else:
        assert path == []


def test_relax_distances_reaches_only_new_nodes(spark):
    edges = _edges(spark, ["a b c", "b d a", "c d", "d a"])
    frontier = spark.createDataFrame([("b",), ("c",)], "node string")
    reached = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    assert [tuple(r) for r in g.relax_distances(frontier, edges, reached).collect()] == [("d", "b")]


def test_search_ends_in_the_round_that_reaches_the_target(spark):
    edges = spark.createDataFrame([(f"n{k}", f"n{k + 1}") for k in range(9)], "src string, dst string")
    found = g.hop_distances(edges, "n0", target="n3")
    assert {r["node"]: r["dist"] for r in found.collect()} == {f"n{k}": k for k in range(4)}


def test_shortest_path_on_the_larger_graph(spark):
    import os

    import pyarrow.parquet as pq

    from tables import DATA_ROOT
    from tarmac.plans import graph as plans

    data_dir = os.path.join(DATA_ROOT, "sf0.1")
    lines = pq.read_table(f"{data_dir}/adjacency_lines.parquet").column("line").to_pylist()
    adj, expected = _python_bfs(lines, "hub00")
    path = sorted(tuple(r) for r in plans.shortest_path(spark, data_dir).collect())
    assert [step for step, _ in path] == list(range(expected["hub05"][0] + 1))
    assert path[0][1] == "hub00" and path[-1][1] == "hub05"
    assert all(b in adj.get(a, ()) for (_, a), (_, b) in zip(path, path[1:]))
    chain, node = [], "hub05"
    while node is not None:
        chain.append(node)
        node = expected[node][1]
    assert [n for _, n in path] == chain[::-1]


def test_search_rounds_end_at_the_target(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "d"), ("d", "e"), ("c", "a")], "src string, dst string")

    def rounds(source, target):
        return [tuple(r) for r in g.search_rounds(g.hop_distances(edges, source, target), target).orderBy("dist").collect()]

    assert rounds("a", "d") == [(0, 1, False), (1, 2, False), (2, 1, True)]
    assert rounds("d", "a") == [(0, 1, False), (1, 1, False)]
    assert rounds("a", "a") == [(0, 1, True)]
    assert rounds("nowhere", "a") == [(0, 1, False)]


def test_node_ranks_equal_plain_power_iteration(spark):
    texts = ["a b c c", "b\tc", "", "c a  c", "d c", "lone", "e f "]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_no long, line string")
    out = {"a": "bc", "b": "c", "c": "ac", "d": "c", "e": "f", "f": "", "lone": ""}
    rank = dict.fromkeys(out, 1 / len(out))
    for _ in range(200):
        idle = sum(rank[v] for v in out if not out[v]) / len(out)
        rank = {v: 0.15 / len(out) + 0.85 * (idle + sum(rank[u] / len(out[u]) for u in out if v in out[u])) for v in out}
    found = {r.node: r["rank"] for r in g.node_ranks(lines).collect()}
    assert found == pytest.approx(rank, rel=1e-3)
    assert sum(found.values()) == pytest.approx(1)
    assert g.node_ranks(lines.limit(0)).count() == 0
