"""Quality rules for documents, backed by verdicts on the hosts they come from.

Each document is measured once (words, symbols, repeated lines and phrases). Every
host's share of documents that break a rule is shrunk towards the share of all
hosts with a beta prior fitted to the hosts themselves, so that a host with three
documents isn't judged like one with a million. A document of a host with a bad
record then has to meet stricter limits than one of an ordinary host; a document
that breaks no rule stays, whatever its host.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.words import mix64, release_memory, slices, span_hashes, split_words, sum_ranges, utf8_buffer
from resalekit.operators.joins import join_lookup
from resalekit.session import new_run_dir
from resalekit.sources.tables import read_table

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Limits:
    """Most symbols per word and most repeated lines per word a document may have."""

    symbols: float
    dup_lines: float


STRICT = Limits(symbols=0.1, dup_lines=0.05)
LENIENT = Limits(symbols=0.3, dup_lines=0.1)


def _repeat_words(hashes: np.ndarray) -> int:
    """Words of one text that lie in a 3-word window that occurs more than once."""
    if len(hashes) < 4:
        return 0
    windows = mix64(mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(hashes), bool)
    hit = np.flatnonzero(np.isin(windows, twice))
    for k in range(3):
        covered[hit + k] = True
    return int(covered.sum())


def _dup_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Per text: lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    text = np.searchsorted(offsets[1:], starts, "right")
    # A break at the very end of a text opens an empty last line, which has no word.
    keep = text < len(offsets) - 1
    starts, text = starts[keep], text[keep]
    ends = np.minimum(offsets[text + 1], np.append(starts[1:], len(data)))
    ends = np.where((ends > starts) & (data[np.maximum(ends - 1, 0)] == 10), ends - 1, ends) if len(data) else ends
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, text = starts[worded], ends[worded], text[worded]
    lines = pd.DataFrame({"text": text, "line": span_hashes(data, starts, ends)})
    return np.bincount(text[lines.duplicated().to_numpy()], minlength=len(offsets) - 1)


def measure(texts: pa.Array) -> pd.DataFrame:
    """The measures of ``MEASURES`` for every text; a null text counts as empty."""
    data, offsets = utf8_buffer(texts)
    words = split_words(texts)
    # Code points of words: bytes inside words that don't continue a character.
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = leads[words.ends] - leads[words.starts]
    pairs = list(zip(words.bounds[:-1], words.bounds[1:]))
    return pd.DataFrame(
        {
            "n_words": np.diff(words.bounds),
            "word_chars": sum_ranges(chars, words.bounds),
            "n_symbols": sum_ranges(_SYMBOL[data], offsets),
            "n_dup_lines": _dup_lines(data, offsets, words.starts),
            "n_repeat_words": np.array([_repeat_words(words.hashes[a:b]) for a, b in pairs], dtype=np.int64),
        }
    ).astype("int64")


def text_measures(text: Column) -> Column:
    """A struct of ``MEASURES`` for a text column."""

    @F.arrow_udf(MEASURES)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Small slices: a text's bytes need several times their size in arrays.
            parts = [measure(texts[low:high]) for low, high in slices(texts, 1 << 18)]
            measures = pd.concat(parts, ignore_index=True) if parts else measure(texts)
            yield pa.Table.from_pandas(measures, preserve_index=False).to_struct_array().combine_chunks()
        release_memory()

    return run(text)


def base_failed(m: str = "measures") -> Column:
    """Too short to judge, or more than half of the words repeat."""
    return (F.col(f"{m}.n_words") < 50) | (100 * F.col(f"{m}.n_repeat_words") > 50 * F.col(f"{m}.n_words"))


def breaks(limits: Limits, m: str = "measures") -> Column:
    """Whether a measured document breaks one of ``limits``."""
    words = F.col(f"{m}.n_words")
    return (F.col(f"{m}.n_symbols") > limits.symbols * words) | (F.col(f"{m}.n_dup_lines") > limits.dup_lines * words)


def host_rates(measured: DataFrame, host: str = "host") -> DataFrame:
    """One row per host: documents, failures and the shrunk failure rate.

    The prior Beta(a, b) has the mean and the spread of the hosts' own rates, by the
    method of moments; a host's rate is then ``(failures + a) / (documents + a + b)``.
    Documents without a host form one group of their own. If all hosts fail alike,
    the prior carries most weight and every host gets about the common rate.
    """
    failed = (base_failed() | breaks(STRICT)).cast("long")
    hosts = measured.groupBy(host).agg(F.count(F.lit(1)).alias("n_docs"), F.sum(failed).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    mean, var = hosts.agg(F.avg(rate), F.coalesce(F.var_pop(rate), F.lit(0.0))).first() or (None, None)
    mean = min(max(mean if mean is not None else 0.5, 1e-3), 1 - 1e-3)
    weight = min(max(mean * (1 - mean) / max(var or 0.0, 1e-9) - 1, 1.0), 1e4)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.select(host, "n_docs", "n_failed", shrunk.alias("fail_rate"))


def _host_key(host: str) -> Column:
    """A host's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(host)), F.lit(""))


def judge(measured: DataFrame, slim: DataFrame, bad_rate: float = 0.3) -> DataFrame:
    """Add ``base_failed``, ``host_fail_rate`` and ``kept`` to rows with ``host`` and ``measures``.

    ``slim`` has the same two columns of all documents, and tells how hosts do.
    """
    path = f"{new_run_dir(slim.sparkSession, 'quality-rules')}/hosts"
    host_rates(slim.withColumn("host", _host_key("host"))).write.parquet(path)
    hosts = slim.sparkSession.read.parquet(path).select(F.col("host").alias("judged"), F.col("fail_rate").alias("host_fail_rate"))
    joined = join_lookup(measured.withColumn("host", _host_key("host")), hosts, ("host", "judged"))
    strict = F.coalesce(F.col("host_fail_rate") > bad_rate, F.lit(False))
    broken = F.when(strict, breaks(STRICT)).otherwise(breaks(LENIENT))
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~broken)


def write_measures(docs: DataFrame, text: str, *others: str | Column) -> DataFrame:
    """``measures`` of each text and other columns, written once to the shared folder."""
    path = f"{new_run_dir(docs.sparkSession, 'quality-rules')}/measures"
    docs.select(*others, text_measures(F.col(text)).alias("measures")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", bad_rate: float = 0.3) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with its measures and verdict.

    Columns: ``doc`` (all columns of the row, whatever their names), ``measures``,
    ``base_failed``, ``host_fail_rate`` and ``kept``. A document is kept if it passes
    the base rules and meets the lenient limits, or the strict ones where its host's
    shrunk failure rate is over ``bad_rate``. A null or empty text has no words and
    fails; very long texts are measured as a whole. Repeated rows are judged alike and all
    returned; an empty table gives an empty result.
    """
    slim = write_measures(docs, text, F.col(host).alias("host"))
    measured = docs.select(F.struct("*").alias("doc"), F.col(host).alias("host"), text_measures(F.col(text)).alias("measures"))
    return judge(measured, slim, bad_rate).select("doc", "measures", "base_failed", "host_fail_rate", "kept")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document in the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    measured = write_measures(docs, "text", "doc_id", F.col("source").alias("host"))
    return judge(measured, measured).select("doc_id", "measures.*", "base_failed", "kept", "host_fail_rate")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns."""
    return judge_documents(docs).where("kept").select("doc.*")
