"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def local_roots(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id in the component of each row and column of a link matrix, given their ids."""
    while True:
        rows = np.minimum(left, [right[line].min() for line in near])
        columns = np.minimum(right, [rows[line].min() for line in near.T])
        if (rows == left).all() and (columns == right).all():
            return rows, columns
        left, right = rows, columns


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest id around it."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).withColumnRenamed("a", "hub")
    smallest = materialize(smallest, "roots")  # a join of two plain shuffles can split a hub's rows over tasks
    linked = edges.join(smallest, F.col("a") == F.col("hub"))
    if larger_only:
        linked = linked.where("b > a")
        return linked.select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = smallest.select(F.col("hub").alias("a"), F.col("root").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(own)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b): the smallest id reachable over links.

    Both steps shuffle rows by node id and never gather a node's neighbours in one row; the number of
    rounds grows with the logarithm of the largest component.  Self links and repeated links are
    allowed, an empty table gives an empty table.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.where("a <> b").distinct()

    edges = materialize(tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tidy(_stars(both, larger_only=True))
        edges = materialize(tidy(_stars(large, larger_only=False)), "links")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
