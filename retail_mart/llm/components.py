"""Connected components of a link table, without collecting links or nodes anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_mart.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that links reach.

    `links` holds pairs (a long, b long). Rows out: (node, component), for the
    nodes that are not the smallest of their component. Alternates two star steps
    (neighbours above a node, then those below it, move to its smallest neighbour)
    until the links no longer change; that takes a logarithmic number of rounds.
    A node with very many neighbours is summed map-side and its join can be split.
    """
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct())
    links = cut(links)
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        links = cut(_below(_above(links)))


def _above(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest node next to it (itself included)."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = links.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return larger.join(least, "u").select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()


def _below(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
