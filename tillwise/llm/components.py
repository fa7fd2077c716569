"""Connected components of a table of links, by alternating star operations.

Each round links every node's neighbours to the smallest of them, first the
larger neighbours, then the smaller ones, until only stars remain. The number
of rounds grows with the logarithm of the longest chain. Rounds are written to
shared storage, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.materialize import materialize


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links with the larger end first, without loops."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(links: DataFrame) -> DataFrame:
    """Links of each ``a`` with the smallest ``b`` it has, itself included."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) of every node
    with a link to another. ``links`` has comparable columns ``a`` and ``b``;
    null ends link nothing, repeated links and loops change nothing."""
    links, before = materialize(_oriented(links)), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        large = both.join(_star(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _oriented(large)
        smallest = _star(large)
        small = large.join(smallest, "a").select("b", "m").union(smallest.select("a", "m"))
        links = materialize(_oriented(small.toDF("a", "b")))
