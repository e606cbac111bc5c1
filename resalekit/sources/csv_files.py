"""Read landed CSV files from any Hadoop path as (file_path, line_no, line) rows.

A large file is read in many splits at once. The lines of each split are counted first;
a line's number is its place in its split plus the lines of all splits before it, so no
task reads a whole file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.operators.joins import checked_broadcast


def _number_within_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``split`` rows in file order by their place in it, from 1."""
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, starts = batch["file_path"].dictionary_encode(), batch["split"].to_numpy()
        codes = paths.indices.to_numpy()
        new = np.ones(len(starts), bool)
        new[1:] = (starts[1:] != starts[:-1]) | (codes[1:] != codes[:-1])
        at = np.arange(len(starts))
        place = at - np.maximum.accumulate(np.where(new, at, 0)) + 1
        first = (batch["file_path"][0].as_py(), int(starts[0]))
        if first == last:
            place[: np.append(np.flatnonzero(new)[1:], len(starts))[0]] += seen
        last, seen = (batch["file_path"][len(at) - 1].as_py(), int(starts[-1])), int(place[-1])
        yield batch.append_column("place", pa.array(place, pa.int64()))


def landed_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per physical line of every file under ``path``; line 1 is the header.

    Lines end with a line feed, maybe after a carriage return. An empty file has no lines.
    """
    text = (
        spark.read.option("recursiveFileLookup", str(recursive).lower())
        .option("lineSep", "\n")
        .text(path)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split"), "value")
    )
    counts = text.groupBy("file_path", "split").count()
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file_path", "split", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = text.mapInArrow(_number_within_splits, "file_path string, split long, value string, place long")
    return placed.join(checked_broadcast(starts, materialize=True), ["file_path", "split"]).select(
        "file_path", (F.col("before") + F.col("place")).alias("line_no"), F.regexp_replace("value", "\r$", "").alias("line")
    )
