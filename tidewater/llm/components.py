"""Connected components of a distributed list of links, by alternating star contraction.

Each step hangs neighbours on the smallest one that they share, so chains shorten quickly and
every component ends as a star around its smallest id. Links stay in tables on shared
storage; only the answer whether all are stars yet reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans.session import written


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the larger (or, without ``both_ways``, the smaller) neighbours of each id on the lowest."""
    ways = links.select(F.col("a").alias("id"), F.col("b").alias("other"))
    if both_ways:
        ways = ways.unionByName(links.select(F.col("b").alias("id"), F.col("a").alias("other")))
    lowest = ways.groupBy("id").agg(F.min("other").alias("lowest"))
    lowest = written(lowest.select("id", F.least("id", "lowest").alias("lowest")), "lowest")
    hung = ways.join(lowest, "id")
    if both_ways:
        hung = hung.where(F.col("other") > F.col("id")).select(F.col("other").alias("a"), F.col("lowest").alias("b"))
    else:
        own = lowest.select(F.col("id").alias("a"), F.col("lowest").alias("b"))
        hung = hung.select(F.col("other").alias("a"), F.col("lowest").alias("b")).unionByName(own)
    return hung.where(F.col("a") != F.col("b")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether each id ``a`` has one link only, to an id ``b`` that has no lower neighbour."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.lit(1).alias("lower"), F.lit(0).alias("higher")),
        F.struct(F.col("b").alias("id"), F.lit(0).alias("lower"), F.lit(1).alias("higher")),
    )).alias("end")).select("end.*")
    ends = ends.groupBy("id").agg(F.sum("lower").alias("lower"), F.max("higher").alias("higher"))
    return ends.agg(F.max((F.col("lower") > 0) & (F.col("lower") + F.col("higher") > 1))).first()[0] is not True


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id but the smallest.

    ``links`` has the id columns ``a`` and ``b`` in any order, repeats and loops allowed.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = written(ordered.where(F.col("a") != F.col("b")).distinct(), "links")
    while not _are_stars(links):
        links = written(_stars(written(_stars(links, True), "stars"), False), "stars")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
