"""Connected components of a large graph with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.sources.sinks import staged


def large_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the input, by a sort-merge join.

    Spark judges a stored table by its compressed files, which can be twenty times smaller than its rows.
    It would broadcast such a table, and the driver would have to hold all of it.
    """
    return left.join(right.hint("merge"), on, how)


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour and no others, or larger neighbours only."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where("down > 1 or down = 1 and up = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every node that can reach a smaller one.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, loops
    and nulls don't matter. Returns ``node`` and ``component``; the smallest node of
    a component gets no row, nor does a node without links.

    Each round points every node's larger neighbours, then the node and its
    smaller neighbours, to the smallest neighbour, which halves long chains.
    No node's neighbours are ever gathered in one task: minima are aggregated
    before the shuffle, and Spark can split a hub's rows in the joins.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a is not null and b is not null and a <> b").distinct(), "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = large_join(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = large_join(outer, least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = staged(inner.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
