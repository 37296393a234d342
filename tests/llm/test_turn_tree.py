"""The tree of shared beginnings against counting all beginnings."""

import random
from collections import defaultdict

import pytest

from tarmac.llm import digests, turn_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def counted(chats):
    members, saved, leaves, children = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
    for node in members:
        children[node[:-1]] += node != ()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n]) for n, m in members.items())


def check(spark, chats):
    rows = [(c, k, *turn, "clash", 0) for c, turns in chats.items() for k, turn in enumerate(turns)] + [(None, 0, "user", "nobody", "", 0)]
    nodes, ends = turn_tree.build_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    nodes = nodes.collect()
    got = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved) for r in nodes)
    assert got == counted(chats)
    by_end = defaultdict(list)
    for r in sorted(ends.collect(), key=lambda r: r["first"]):
        by_end[bytes(r.node)] += r.conv_ids
    assert sorted(x for ids in by_end.values() for x in ids) == sorted(chats)
    depth = {bytes(r.node): r.depth for r in nodes}
    assert all(depth[node] == len(chats[ids[0]]) for node, ids in by_end.items())
    assert all(ids == sorted(ids) and len({chats[c] for c in ids}) == 1 for ids in by_end.values())


@pytest.mark.parametrize("stretch", [turn_tree.STRETCH_TURNS, 1, 5])
def test_nodes_equal_those_of_all_beginnings(spark, monkeypatch, stretch):
    monkeypatch.setattr(turn_tree, "STRETCH_TURNS", stretch)
    rng = random.Random(6)
    # Made up for the test: few different turns, so that beginnings are shared and repeated.
    turns = [("user", "é"), ("assistant", ""), ("user", "abc"), ("", "abc")]
    chats = {c: tuple(rng.choice(turns) for _ in range(rng.choice((0, 1, 2, 3, 6)))) for c in range(80)}
    chats |= {c: (turns[0],) * 3 for c in range(80, 140)}
    check(spark, chats)


def test_long_conversation(spark):
    check(spark, {1: tuple(("user", str(k)) for k in range(150)), 2: (("user", "0"),)})


def test_only_conversations_without_turns(spark):
    check(spark, {4: (), 3: ()})


def test_empty_table(spark):
    nodes, ends = turn_tree.build_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0


def test_joined_digests(spark):
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, None), (None, 1, "x"), (1, 3, "é" * 10_000)], "key long, at long, text string")
    found = {r.key: r.sha256 for r in digests.joined_digests(rows, "key", "at", "text", ",").collect()}
    assert found == {k: digests.sha256(x.encode()).hexdigest() for k, x in ((1, ",b," + "é" * 10_000), (None, "x"))}
