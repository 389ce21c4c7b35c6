"""Connected components of a graph given as links, in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundtrip.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked to, through any others.

    ``links`` has two integer columns, in any order and with repeats; null
    ends and links of a node with itself are ignored. Nodes without links are
    not in the result.

    Large and small star steps alternate: each moves links towards the
    smallest neighbour, until every node hangs on its component's root. The
    number of links never grows, and every step is a stored table.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("high"),
                                              F.least(a, b).alias("low")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        edges = _hang(edges, _least(both, "high", "low"), by="low", moved="high")
        edges = _hang(edges, _least(edges, "high", "low"), by="high", moved="low", keep=True)
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _least(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Each node's smallest neighbour, or itself if that is smaller."""
    smallest = edges.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("least"))
    return stored(smallest.select("node", F.least("node", "least").alias("least")), "least")


def _hang(edges: DataFrame, least: DataFrame, by: str, moved: str, keep: bool = False) -> DataFrame:
    """Link ``moved`` ends to the smallest neighbour of the ``by`` ends."""
    hung = edges.join(least, F.col(by) == F.col("node")).select(
        F.col(moved).alias("high"), F.col("least").alias("low"))
    if keep:
        hung = hung.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return stored(hung.where("high != low").distinct(), "links")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
