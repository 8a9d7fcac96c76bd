"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dimstack.llm.common import staged


def connected(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for each node of ``edges`` (columns a, b): node, root.

    Each step links every node's neighbours to its smallest neighbour, first
    the larger ones and then the smaller ones, until all links lead to roots.
    A node with very many links is only ever joined with its minimum, never
    gathered.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = staged(links, "components")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least, between = _least(both)
        if not between:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.repartition("a").distinct()  # one shuffle serves this, the minimum and the join
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = staged(smaller.unionByName(least.withColumnRenamed("m", "b")).distinct(), "components")


def _least(both: DataFrame) -> tuple[DataFrame, int]:
    """The smallest of each node and its neighbours, written once, and how many
    nodes have a smaller neighbour and yet another one: none once all links lead to roots."""
    state = Observation()
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"), F.count("b").alias("n"))
    least = least.observe(state, F.count_if(F.expr("m < a and n > 1")).alias("between")).select("a", "m")
    return staged(least, "components"), state.get["between"]
