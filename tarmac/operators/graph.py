"""Directed graphs from adjacency lines, and unweighted shortest paths.

The breadth-first search writes the nodes reached in each round as one part of
a table in the shared folder, so lineage stays short, a lost executor costs
the current round at most, and what is written grows with the nodes reached.
The loop stops when a round reaches no new node, so cycles and unreachable
targets end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import run_dir, stored

# Runs of spaces and tabs separate the node names of an adjacency line.
NAME_PATTERN = r"[^ \t]+"
# Rounds of ranking between two tables written.
ROUNDS_A_TABLE = 8


def parse_edges(adjacency_lines: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst): the first token of a line is the
    node, every further token an out-neighbour.  Repeated lines of a node add
    up, self-loops are kept, blank lines and bare nodes give no edge."""
    names = F.regexp_extract_all(F.col("line"), F.lit(NAME_PATTERN), 0)
    return (
        adjacency_lines.select(names.alias("names"))
        .filter(F.size("names") > 1)
        .select(
            F.col("names")[0].alias("src"),
            F.explode(F.slice("names", 2, F.size("names") - 1)).alias("dst"),
        )
        .distinct()
    )


def relax_distances(frontier: DataFrame, edges: DataFrame, reached: DataFrame) -> DataFrame:
    """One hop of a breadth-first search: the nodes (``node``, ``prev``) that
    an edge leads to from the ``frontier`` and that are not ``reached`` yet,
    each with its smallest predecessor.

    Both joins are merge joins: a broadcast would send the edges or the nodes
    reached through the driver again in every round."""
    offers = edges.join(frontier.select(F.col("node").alias("src")).hint("merge"), "src")
    fresh = offers.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("prev"))
    return fresh.join(reached.select("node").hint("merge"), "node", "left_anti")


def hop_distances(edges: DataFrame, source: str, target: str | None = None) -> DataFrame:
    """Fewest hops from ``source`` to every reachable node, with the smallest
    predecessor among the nodes one hop closer; the source has distance 0
    and no predecessor.  With a ``target`` the search ends in the round that
    reaches it.

    Each round writes only the nodes that it reached, as one more part of the
    table of distances, and the next round joins just that part with the
    edges.  Offers are reduced to one (node, smallest predecessor) per task
    before the shuffle, so a node with many in-edges is no hot key."""
    spark = edges.sparkSession
    edges = stored(edges.select("src", "dst"), "hop-distances")
    path, schema = run_dir(spark, "hop-distances"), "node string, prev string"

    def part(dist: int) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{path}/dist={dist}")

    def reached() -> DataFrame:
        return spark.read.schema(f"{schema}, dist int").parquet(path).select("node", "dist", "prev")

    spark.createDataFrame([(source, None)], schema).write.parquet(f"{path}/dist=0")
    dist = 0
    while source != target:
        relax_distances(part(dist), edges, reached()).write.parquet(f"{path}/dist={dist + 1}")
        dist += 1
        found = part(dist)
        if found.isEmpty() or (target is not None and not found.filter(F.col("node") == target).isEmpty()):
            break
    return reached()


def many_hop_distances(edges: DataFrame, sources: list[str]) -> DataFrame:
    """Fewest hops from each of up to 63 ``sources`` to every node that it
    reaches: ``source``, ``node``, ``dist``.

    One search serves all sources: a node carries one bit per source that has
    reached it, and only bits that are new to it travel on.  So a round costs
    one join however many sources there are, and the number of rounds is that
    of the longest single search."""
    if len(set(sources)) != len(sources) or len(sources) > 63:
        raise ValueError("sources must be at most 63 different nodes")
    spark, schema = edges.sparkSession, "node string, bits bigint"
    edges, path = stored(edges.select("src", "dst"), "many-hop-distances"), run_dir(spark, "many-hop-distances")
    spark.createDataFrame([(s, 1 << k) for k, s in enumerate(sources)], schema).write.parquet(f"{path}/dist=0")
    dist = 0
    while not (frontier := spark.read.schema(schema).parquet(f"{path}/dist={dist}")).isEmpty():
        offers = edges.join(frontier.withColumnRenamed("node", "src").hint("merge"), "src").groupBy(F.col("dst").alias("node")).agg(F.bit_or("bits").alias("bits"))
        known = spark.read.schema(schema).parquet(path).groupBy("node").agg(F.bit_or("bits").alias("known"))
        new = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("bigint"))))
        offers.join(known.hint("merge"), "node", "left").select("node", new.alias("bits")).filter("bits <> 0").write.parquet(f"{path}/dist={dist + 1}")
        dist += 1
    reached = spark.read.schema(f"{schema}, dist int").parquet(path)
    names = F.array(*(F.struct(F.lit(s).alias("source"), F.lit(1 << k).cast("bigint").alias("bit")) for k, s in enumerate(sources)))
    return reached.select("node", "bits", "dist", F.inline(names)).filter(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("source", "node", "dist")


def shortest_path(distances: DataFrame, source: str, target: str) -> DataFrame:
    """The hop path from ``source`` to ``target`` as (step, node) rows.

    Predecessors are followed back from the target; each step reads only the
    part of the table with that distance.  The path is as long as the graph
    is wide at most.  An unreachable target gives no rows."""
    spark, path = distances.sparkSession, []
    row = distances.filter(F.col("node") == target).first()
    while row is not None:
        path.append((row["dist"], row["node"]))
        if row["dist"] == 0:
            break
        row = distances.filter((F.col("dist") == row["dist"] - 1) & (F.col("node") == row["prev"])).first()
    return spark.createDataFrame(path if path and path[-1][1] == source else [], "step int, node string")


def search_rounds(distances: DataFrame, target: str) -> DataFrame:
    """How far a search spread: new nodes per round, and whether the
    ``target`` is among them."""
    return distances.groupBy("dist").agg(F.count(F.lit(1)).alias("new_nodes"), F.max(F.col("node") == target).alias("found"))


def connected_parts(adjacency_lines: DataFrame) -> DataFrame:
    """The part of the graph that each node named in the lines belongs to:
    ``node``, ``component`` (the smallest name in the part) and ``size``.
    Edges connect in both directions.

    Each round links the neighbours of every node to the least of them, first
    the larger ones, then the smaller ones, until each node has one link, to
    the smallest name of its part.  A long chain shrinks with every round, and
    the neighbours of a hub are aggregated, never gathered."""
    job = "connected-parts"
    names = F.explode(F.regexp_extract_all(F.col("line"), F.lit(NAME_PATTERN), 0)).alias("node")
    ends = parse_edges(adjacency_lines).select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
    links, before = stored(ends.filter("node > near").distinct(), job), None
    while True:
        both = links.unionAll(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        up = both.join(least, "node").filter("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        up = stored(up.distinct(), job)
        least = up.groupBy("node").agg(F.min("near").alias("least"))
        down = up.join(least, "node").filter("near > least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        links = stored(down.unionAll(least.withColumnRenamed("least", "near")).distinct(), job)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = adjacency_lines.select(names).distinct().join(links, "node", "left")
    parts = nodes.select("node", F.coalesce("near", "node").alias("component"))
    return parts.join(parts.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component").select("node", "component", "size")


def node_ranks(adjacency_lines: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """PageRank of every node named in the lines; the ranks add up to 1.

    What nodes without out-edges pass on reaches all nodes alike, as the
    restarts do, so it only scales the ranks: the rounds leave it out and the
    result is scaled to 1 at the end.  Each round is one join and one
    aggregation; every node also has a link to itself without a share, which
    carries its own score along, so a round reads the last one only once.
    ``ROUNDS_A_TABLE`` rounds at a time are written to the shared folder, and
    they end when no rank grew by more than the share ``tolerance``."""
    edges = parse_edges(adjacency_lines)
    share = edges.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    names = F.explode(F.regexp_extract_all(F.col("line"), F.lit(NAME_PATTERN), 0)).alias("node")
    ranks = stored(adjacency_lines.select(names).distinct().withColumn("score", F.lit(1.0)), "node-ranks")
    itself = ranks.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(None).cast("double").alias("share"))
    links = stored(edges.join(share, "src").select("src", "dst", "share").unionAll(itself), "node-ranks")
    while True:
        for _ in range(ROUNDS_A_TABLE):
            part = F.coalesce(F.col("score") * F.col("share"), F.lit(1.0)).alias("part")
            before = F.when(F.col("share").isNull(), F.col("score")).alias("before")
            sent = links.join(ranks.select(F.col("node").alias("src"), "score"), "src").select(F.col("dst").alias("node"), part, before)
            ranks = sent.groupBy("node").agg(F.sum("part").alias("score"), F.max("before").alias("before"))
        ranks = stored(ranks, "node-ranks")
        change, total = ranks.agg(F.max(F.col("score") / F.col("before") - 1), F.sum("score")).first()
        if change is None or change <= tolerance:
            return ranks.select("node", (F.col("score") / F.lit(total)).alias("rank"))
