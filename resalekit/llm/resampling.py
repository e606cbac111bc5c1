"""Draw documents that look like a target collection, by importance resampling.

Words are counted in hash buckets, over all documents and over all target texts. A bucket's
gain says how much more common it is in the target; a document's weight is the mean gain of its
words. Gumbel noise that depends on the document's id turns the highest scores into a weighted
draw without replacement.

The lowest score that is drawn is found by selection, not by a sort of all scores: every
task names the median of its keys, the weighted median of those splits all keys, and the side
without the cutoff is discarded. That is an eighth of the keys at least, and about half as a
rule. Only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.ordering import number_in_order
from resalekit.llm.words import lower_case, releasing, slices, sum_ranges, utf8_buffer, word_spans
from resalekit.session import new_run_dir, shared_dir
from resalekit.sources.tables import read_table

BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = "2024"
# So many keys are sorted at once to end a selection.
LAST_KEYS = 50_000
KEY = ["minus_score", "doc_id", "row"]

# Bytes of words: digits, a-z and all that isn't ASCII.
_INSIDE = np.zeros(256, bool)
_INSIDE[ord("0") : ord("9") + 1] = _INSIDE[ord("a") : ord("z") + 1] = _INSIDE[0x80:] = True


def _crc_table() -> np.ndarray:
    """The checksum of every single byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> np.uint32(1))
    return table


_CRC = _crc_table()


def crc32_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, long: int = 48) -> np.ndarray:
    """The CRC-32 of each byte range; all ranges advance together, but for ``long`` ones."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    at, left = starts[order], np.minimum(sizes[order], long)
    state = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k in range(int(left.max(initial=0))):
        live = np.searchsorted(-left, -k, "left")
        now = state[:live]
        state[:live] = _CRC[(now ^ data[at[:live] + k]) & np.uint32(0xFF)] ^ (now >> np.uint32(8))
    out = np.empty(len(order), np.uint32)
    out[order] = ~state
    for i in order[: np.searchsorted(-sizes[order], -long, "left")]:
        out[i] = zlib.crc32(data[starts[i] : ends[i]])
    return out


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and where each text's words begin; a null text has none."""
    data, offsets = utf8_buffer(texts)
    data = lower_case(data)
    starts, ends = word_spans(_INSIDE[data], offsets)
    return crc32_ranges(data, starts, ends) % np.uint32(buckets), np.searchsorted(starts, offsets)


def count_buckets(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of the column ``text`` are in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for low, high in slices(batch["text"]):
                total += np.bincount(word_buckets(batch["text"][low:high], buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(releasing(count), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's share in the target and the source."""
    n, m = int(source.sum()) + len(source), int(target.sum()) + len(target)
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * n / ((s + 1) * m))) for s, t in pairs], np.int64)


def noise(doc_id: int, seed: str = SEED) -> int:
    """Thousand times a Gumbel variate that ``doc_id`` decides."""
    h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: str = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight`` and ``score`` of every row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                found, bounds = word_buckets(batch["text"][low:high], len(gains))
                n = np.diff(bounds)
                weight = sum_ranges(gains[found], bounds) // np.maximum(n, 1)
                ids = batch["doc_id"][low:high]
                scores = [None if i is None else w + noise(i, seed) for i, w in zip(ids.to_pylist(), weight.tolist())]
                columns = [ids, pa.array(n, pa.int64()), pa.array(weight, pa.int64()), pa.array(scores, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight", "score"])

    kinds = "doc_id long, n_features long, weight long, score long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(score), kinds)


def weighted_median(keys: list[tuple], sizes: list[int]) -> tuple:
    """The first key, in order, up to which half of all ``sizes`` lie."""
    seen, half = 0, sum(sizes) / 2
    for key, size in sorted(zip(keys, sizes)):
        seen += size
        if seen >= half:
            break
    return key


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key per task, the weighted median of its batches' medians, and the task's size."""
    keys, sizes = [], []
    for batch in batches:
        if batch.num_rows:
            columns = [batch[c].to_numpy() for c in KEY]
            middle = np.lexsort(columns[::-1])[(batch.num_rows - 1) // 2]
            keys.append(tuple(int(c[middle]) for c in columns))
            sizes.append(batch.num_rows)
    if keys:
        row = [*weighted_median(keys, sizes), sum(sizes)]
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in row], [*KEY, "size"])


def _up_to(key: tuple) -> Column:
    a, b, c = (F.lit(v) for v in key)
    x, y, z = map(F.col, KEY)
    return (x < a) | ((x == a) & ((y < b) | ((y == b) & (z <= c))))


def cutoff_key(keys: DataFrame, n: int, last_keys: int = LAST_KEYS) -> tuple | None:
    """The ``n``-th smallest of ``keys``, which are different; None if there are fewer.

    ``keys`` has the columns of ``KEY``, without nulls. At most ``last_keys`` of them, and
    one for each task, come to the driver at once.
    """
    shared_dir(keys.sparkSession)
    size = keys.count()
    if not 0 < n <= size:
        return None
    while size > last_keys:
        medians = keys.mapInArrow(_medians, ", ".join(f"{c} long" for c in [*KEY, "size"])).collect()
        middle = weighted_median([tuple(m[:-1]) for m in medians], [m[-1] for m in medians])
        lower = keys.where(_up_to(middle)).count()
        if lower == n:
            return middle
        if lower > n:
            # The median itself stays, so that a side never becomes empty.
            keys, size = keys.where(_up_to(middle)), lower
        else:
            keys, size, n = keys.where(~_up_to(middle)), size - lower, n - lower
        keys = keys.checkpoint()
    return tuple(sorted(keys.collect())[n - 1])


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS, seed: str = SEED
) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` (``doc_id``, ``text``).

    ``target`` has a column ``text``. Of the documents with at least ``min_words`` words,
    ``percent`` in a hundred are drawn, rounded down, and ranked 1, 2, 3, ... by falling score;
    of equal scores the smaller ``doc_id`` comes first. Columns: ``doc_id``, ``n_features`` (words),
    ``weight``, ``score`` and ``rank``, null where a row isn't drawn. A null or empty text has
    no words and weight 0. Rows without a ``doc_id`` have no score and are never drawn; rows
    that repeat one are drawn each. An empty table gives an empty result.
    """
    gains = bucket_gains(count_buckets(docs, buckets), count_buckets(target, buckets))
    path = f"{new_run_dir(docs.sparkSession, 'resampling')}/scores"
    score_documents(docs, gains, seed).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    able = scored.where((F.col("n_features") >= min_words) & F.col("score").isNotNull())
    keys = able.select((-F.col("score")).alias("minus_score"), "doc_id", "row")
    last = cutoff_key(keys, keys.count() * percent // 100)
    winners = keys.where(_up_to(last) if last else F.lit(False))
    ranks = number_in_order(winners, *KEY).select("row", (F.col("number") + 1).alias("rank"))
    return scored.join(ranks, "row", "left").drop("row")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw from the table ``documents`` what looks like the texts of ``benchmark``."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return resample(docs, read_table(spark, tables_dir, "benchmark", ["text"]))
