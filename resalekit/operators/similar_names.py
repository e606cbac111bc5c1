"""Match names that differ by a few typed characters, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(name: str) -> Column:
    return F.regexp_replace(name, "[^0-9]", "")


def _part_start(length: Column, part: Column, parts: int) -> Column:
    """Where a part begins, from 0, if a name of ``length`` characters is cut into equal ``parts``."""
    return F.floor(length * part / parts).cast("int")


def closest_names(names: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """The closest of the ``known`` names for each of ``names``: ``name``, ``match`` and ``edits``.

    Both tables have one column of distinct names. An edit inserts, removes or replaces one
    character; names with different digits never match. At equal distance the smallest name
    wins, and names without a match within ``max_edits`` aren't returned.

    If a known name is cut into ``max_edits + 1`` parts, one of them is left whole by the
    edits and has moved by ``max_edits`` places at most. So only names that share such a part
    are compared.
    """
    parts = max_edits + 1
    known, names = known.toDF("match"), names.toDF("name")
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    size = F.length("match")
    begin, end = _part_start(F.col("size"), F.col("part"), parts), _part_start(F.col("size"), F.col("part") + 1, parts)
    pieces = (
        known.select("match", _digits("match").alias("digits"), size.alias("size"), part.alias("part"))
        .withColumn("piece", F.substring("match", begin + 1, end - begin))
    )
    around = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    at = begin + F.col("shift")
    windows = (
        names.select("name", _digits("name").alias("digits"), F.explode(F.transform(around, lambda d: F.length("name") + d)).alias("size"))
        .where("size >= 0")
        .select("*", part.alias("part"))
        .select("*", F.explode(around).alias("shift"))
        .where((at >= 0) & (at + end - begin <= F.length("name")))
        .select("name", "digits", "size", "part", F.substring("name", at + 1, end - begin).alias("piece"))
        .distinct()
    )
    pairs = windows.join(pieces, ["digits", "size", "part", "piece"]).select("name", "match").distinct()
    near = pairs.withColumn("edits", F.levenshtein("name", "match", max_edits)).where("edits >= 0")
    best = near.groupBy("name").agg(F.min(F.struct("edits", "match")).alias("best"))
    return best.select("name", "best.match", "best.edits")
