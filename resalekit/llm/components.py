"""Connected components of links that may be far too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalekit.session import shared_dir


def _stars(edges: DataFrame) -> DataFrame:
    """Per node ``u`` its smallest neighbour ``m``, itself included."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of node ids, in any order and with repeats; links with a
    null end are ignored, and nodes without a link aren't returned.

    Large-star and small-star steps alternate: each node hangs its larger, then its
    smaller neighbours on the smallest one, until every component is a star. Long
    chains shrink by a factor in each step, and a node with very many links only
    contributes its minimum, which is combined before the shuffle. Each round is
    checkpointed.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    )
    edges = edges.distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_stars(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        low = _stars(large)
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        following = small.unionByName(low.withColumnRenamed("m", "v")).where("u <> v").distinct().checkpoint()
        settled = edges.count() == following.count() and following.join(edges, ["u", "v"], "left_anti").isEmpty()
        edges = following
        if settled:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
