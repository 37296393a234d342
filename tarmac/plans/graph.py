"""Graph jobs over the ``adjacency_lines`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import graph as g
from tarmac.session import read_table

DEFAULT_SOURCE = "hub00"
DEFAULT_TARGET = "hub05"
HUBS = [f"hub{k:02d}" for k in range(12)]


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges from the adjacency lines."""
    return g.parse_edges(read_table(spark, data_dir, "adjacency_lines"))


def hop_distances(spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Fewest hops from a source to every reachable node, with a predecessor."""
    return g.hop_distances(graph_edges(spark, data_dir), source)


def hub_distances(spark: SparkSession, data_dir: str, hubs: list[str] = HUBS) -> DataFrame:
    """Fewest hops from each hub to every node that it reaches."""
    return g.many_hop_distances(graph_edges(spark, data_dir), hubs).withColumnRenamed("source", "hub")


def shortest_path(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE, target: str = DEFAULT_TARGET
) -> DataFrame:
    """The hop path between two nodes, ties broken by the smallest predecessor."""
    distances = g.hop_distances(graph_edges(spark, data_dir), source, target)
    return g.shortest_path(distances, source, target)


def target_search_rounds(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE, target: str = DEFAULT_TARGET
) -> DataFrame:
    """New nodes per round of a search that ends when it reaches the target."""
    return g.search_rounds(g.hop_distances(graph_edges(spark, data_dir), source, target), target)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate parts of the graph: each node with its part and the part's size."""
    return g.connected_parts(read_table(spark, data_dir, "adjacency_lines"))


def node_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance of every node by the links that lead to it."""
    return g.node_ranks(read_table(spark, data_dir, "adjacency_lines"))
