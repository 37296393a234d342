"""The tree of shared beginnings of conversations.

A node is a sequence of turns with which some conversation starts, and the
root is the empty one.  Text that many conversations share in the beginning
needs to be processed once only; the tree says where and how much that saves.

Conversations are dealt out by range of their turns, so that those with the
same beginning mostly meet.  A task numbers the turns it sees and inserts the
conversations into a ternary search tree, the middle one first, which keeps
it balanced.  One pass from the youngest node to the oldest sums up what lies
below each.  Nodes at the edge of a stretch may go on in the next one; every
stretch knows how far, so nothing is counted twice and the parts of such a
node just add up.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tarmac.session import stored

# A turn is written as 32 digits of a digest and 8 of its size, so the order
# of conversations is that of strings.
DIGEST, TURN = 32, 40
STRETCH_TURNS = 250_000
SALTS = 16
ROOT = bytes(16)

FIELDS = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved long, shared boolean, ends array<long>"
)
KINDS = (pa.binary(), pa.binary(), *(pa.int64(),) * 7, pa.bool_(), pa.list_(pa.int64()))


class TurnTree:
    """A ternary search tree: each node has siblings with a lower and a higher
    number, and the first of its own children.  Node 0 is the root; nodes are
    younger than their parents."""

    def __init__(self) -> None:
        self.number, self.lower, self.higher, self.below, self.parent = [-1], [0], [0], [0], [-1]

    def _add(self, number: int, parent: int) -> int:
        for values, value in ((self.number, number), (self.lower, 0), (self.higher, 0), (self.below, 0), (self.parent, parent)):
            values.append(value)
        return len(self.number) - 1

    def _child(self, parent: int, number: int) -> int:
        """The child with a number, which is added if it is new."""
        links, link = self.below, parent
        while links[link] and self.number[links[link]] != number:
            link = links[link]
            links = self.lower if number < self.number[link] else self.higher
        if not links[link]:
            links[link] = self._add(number, parent)
        return links[link]

    def insert(self, numbers: list[int]) -> int:
        """The node at the end of a sequence of turns."""
        *_, end = self.along(numbers)
        return end

    def along(self, numbers: list[int]) -> Iterator[int]:
        """The nodes from the root to the end of a sequence of turns."""
        yield (node := 0)
        for number in numbers:
            yield (node := self._child(node, number))


def middle_first(size: int) -> Iterator[int]:
    """All positions of a list, the middle of each part before its halves."""
    parts = deque([(0, size)])
    while parts:
        start, end = parts.popleft()
        if start < end:
            middle = (start + end) // 2
            yield middle
            parts += ((start, middle), (middle + 1, end))


def split_turns(path: str) -> list[str]:
    return [path[k : k + TURN] for k in range(0, len(path), TURN)]


def common_turns(a: list[str], b: list[str]) -> int:
    """How many turns two conversations share in the beginning."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def sum_up(stretch: list[tuple[list[str], list[int]]], following: list[str] | None) -> list[tuple]:
    """The nodes of a stretch of different conversations in order, each with
    the ids of those that are equal, as rows of ``FIELDS``.  ``following`` are
    the turns of the next conversation after the stretch."""
    turns = sorted({t for path, _ in stretch for t in path})
    numbers = {t: k for k, t in enumerate(turns)}
    tree, ends = TurnTree(), {}
    for k in middle_first(len(stretch)):
        ends[tree.insert([numbers[t] for t in stretch[k][0]])] = stretch[k][1]

    # Nodes that may stand in the stretch before too, and those that go on in the next.
    size = len(tree.number)
    shared, goes_on = [False] * size, [False] * size
    for node in tree.along([numbers[t] for t in stretch[0][0]]):
        shared[node] = True
    if following is not None:
        last = stretch[-1][0]
        for node in tree.along([numbers[t] for t in last[: common_turns(last, following)]]):
            shared[node] = goes_on[node] = True

    depth, names = [0] * size, [ROOT] * size
    for v in range(1, size):
        depth[v] = depth[tree.parent[v]] + 1
        names[v] = xxh3_128_digest(names[tree.parent[v]] + turns[tree.number[v]].encode())
    members, children, leaves, saved, first = [0] * size, [0] * size, [0] * size, [0] * size, [None] * size
    for v in range(size - 1, -1, -1):
        own = ends.get(v, ())
        members[v] += len(own)
        first[v] = min((x for x in (first[v], *own[:1]) if x is not None), default=None)
        # What counts once for a node counts where it is seen last.
        leaves[v] += not tree.below[v] and not goes_on[v]
        if v:
            saved[v] += int(turns[tree.number[v]][DIGEST:], 16) * (members[v] - (not goes_on[v]))
            up = tree.parent[v]
            members[up] += members[v]
            children[up] += not goes_on[v]
            leaves[up] += leaves[v]
            saved[up] += saved[v]
            first[up] = first[v] if first[up] is None else min(first[up], first[v])
    rows = []
    for v in range(size):
        up = tree.parent[v]
        parent_first = first[up] if v and not shared[up] else None
        rows.append((names[v], names[up] if v else None, depth[v], first[v], parent_first, members[v], children[v], leaves[v], saved[v], shared[v], ends.get(v, [])))
    return rows


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns as one string: ``conv_id``, ``path``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(DIGEST))
    word = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), TURN - DIGEST, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), word.alias("word")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    in_order = F.transform(F.sort_array(F.collect_list("at")), lambda x: x["word"])
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_join(in_order, "").alias("path"))


def build_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and
    of ``conversations`` (``conv_id``), which may have no turns.

    Nodes: ``node``, ``conv_id`` (the smallest that starts with it), ``depth``
    in turns, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children from here on) and ``saved``, the bytes of text from
    here on that conversations share with an earlier one.  Ends: for each
    conversation, the ``node`` at its end, in stretches of ids (``node``,
    ``first``, ``conv_ids``).

    Turns are ordered by ``turn``, null first; equal ones by role, then in a
    fixed order.  Null roles and texts count as empty.  Rows without
    ``conv_id`` belong to no conversation; without any there is no node."""
    job = "turn-tree"
    paths = conversation_paths(turns, conversations).repartitionByRange("path", "conv_id")
    dealt = stored(paths.withColumn("shard", F.spark_partition_id()), job)
    # One row per shard: the conversation with which the next one begins.
    starts = dealt.groupBy("shard").agg(F.min("path").alias("path"))
    ahead = starts.select(F.lag("shard").over(Window.orderBy("shard")).alias("shard"), "path", F.lit(None).cast("long").alias("conv_id")).where("shard IS NOT NULL")
    ordered = dealt.unionByName(ahead).repartition("shard").sortWithinPartitions("shard", "path", F.col("conv_id").asc_nulls_last())
    found = stored(ordered.select("shard", "path", "conv_id").mapInArrow(_grow, FIELDS), job)

    whole = found.where("NOT shared").select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    merged = found.where("shared").groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), *sums)
    merged = stored(merged, job)
    # Very many nodes may have one parent, so parents come in several copies.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_first"), salts)
    nodes = whole.unionByName(merged).withColumn("salt", F.when(F.col("parent_conv_id").isNull(), F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int")))
    nodes = nodes.join(parents, ["parent", "salt"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_first"))
    ends = found.where("size(ends) > 0").select("node", F.col("ends")[0].alias("first"), F.col("ends").alias("conv_ids"))
    return nodes.drop("parent", "salt", "_first"), ends


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees over stretches of a bounded number of turns."""
    names = [x.split()[0] for x in FIELDS.split(", ")]
    stretch: list[tuple[list[str], list[int]]] = []
    last, at, weight = None, None, 0

    def rows(following: list[str] | None) -> pa.RecordBatch:
        found = sum_up(stretch, following)
        stretch.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), KINDS)], names=names)

    for batch in batches:
        for shard, path, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if stretch and (shard != at or conv_id is None or weight >= STRETCH_TURNS):
                yield rows(split_turns(path) if shard == at else None)
                last, weight = None, 0
            at = shard
            if conv_id is None:
                continue
            if path != last:
                stretch.append((split_turns(path), []))
                last, weight = path, weight + len(path) // TURN
            stretch[-1][1].append(conv_id)
            weight += 1
    if stretch:
        yield rows(None)
