"""Row-level profiling of the raw table: exact duplicates and multiset differences.

Rows are compared on all their columns with NULL equal to NULL, which is what
``groupBy`` does; grouping on every column spreads the rows over the cluster by
their whole content, so no key is hot unless identical rows are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalekit.operators.joins import join_lookup


def duplicate_groups(df: DataFrame, columns: Sequence[str], count_name: str = "copies") -> DataFrame:
    """One row per group of identical rows with at least two members, with its size.

    Rows are first counted by their hash, which takes little memory. Only rows whose hash
    occurs again are compared on all their columns, so rows that occur once are neither
    shuffled nor held.
    """
    hashed = df.withColumn("_key", F.xxhash64(*columns))
    repeated = hashed.groupBy("_key").count().where(F.col("count") >= 2).select(F.col("_key").alias("_again"))
    rows = join_lookup(hashed, repeated, ("_key", "_again"), "left_semi", materialize=True)
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) >= 2)


def multiset_excess(
    df: DataFrame, columns: Sequence[str], is_new: F.Column, stamp: F.Column, stamp_name: str
) -> DataFrame:
    """Rows of the new part not present in the old part, counting repeats.

    A tuple occurring k times where ``is_new`` and j times elsewhere is returned
    max(k - j, 0) times, stamped with ``stamp``.
    """
    counts = df.groupBy(*columns).agg(
        F.count_if(is_new).alias("_k"),
        F.count_if(~is_new).alias("_j"),
    )
    excess = counts.where(F.col("_k") > F.col("_j"))
    copies = F.explode(F.sequence(F.lit(1), (F.col("_k") - F.col("_j")).cast("int")))
    return excess.select(*columns, copies.alias("_copy")).select(*columns, stamp.alias(stamp_name))
