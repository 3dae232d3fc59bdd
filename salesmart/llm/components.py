"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to through any chain,
    for every node of ``links`` (two columns of node numbers; direction, repeats and
    self-links do not matter) that is not the smallest of its component itself.

    Each round hangs the neighbours of every node below its smallest neighbour, first the
    larger ones, then the smaller ones, until every component is a star. The number of
    rounds grows with the logarithm of the longest chain, the number of links never grows,
    and a node with very many links is only ever aggregated and joined.
    """
    a, b = links.columns
    links = links.dropna().where(F.col(a) != F.col(b))
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    seen = None
    while True:
        links = cut_lineage(_hang_smaller(_hang_larger(links)))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == seen:
            return links.withColumnRenamed("low", "component")
        seen = now


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("lowest"))
    larger = links.select(F.col("low").alias("node"), F.col("node").alias("larger"))
    return larger.join(lowest, "node").select(F.col("larger").alias("node"), F.col("lowest").alias("low")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = links.join(lowest, "node").where("low <> lowest").select(F.col("low").alias("node"), "lowest")
    return moved.union(lowest).distinct().withColumnRenamed("lowest", "low")


def spanning_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links of a matrix of ``rows`` and ``columns``, at most one for each of them that
    hold the same components together: a linked node and the smallest of its component."""
    r, c = linked.any(axis=1), linked.any(axis=0)
    linked, rows, columns = linked[np.ix_(r, c)], rows[r], columns[c]
    none, low_r, low_c = np.iinfo(np.int64).max, rows, columns
    while True:
        new_c = np.minimum(low_c, np.where(linked, low_r[:, None], none).min(axis=0))
        new_r = np.minimum(low_r, np.where(linked, new_c, none).min(axis=1))
        if (new_r == low_r).all() and (new_c == low_c).all():
            return np.concatenate([rows, columns]), np.concatenate([low_r, low_c])
        low_r, low_c = new_r, new_c
