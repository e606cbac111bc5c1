"""Remove passages that occur again in the corpus, wherever they begin and end.

Texts are cut into units: sentences, with very short ones joined and long ones divided.
Which cuts are made depends only on the words around them: in each stretch of a few words the
one with the smallest hash opens a unit, and words that open a sentence come before all
others. Two documents that share a passage therefore cut it alike, also in mid-sentence and
without punctuation.

Every run of several consecutive units with ``min_words`` words is hashed, and equal runs of
all documents meet in one shuffle. A run's first occurrence (in the document with the smallest
id, at the first place there) stays; at every other occurrence its words are removed.
Fewer than ``2 * STRETCH`` words of a passage of 50 stay at either end.

Of runs that a task meets again and again only the first one travels, so a passage that very
many documents share needs little room.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.words import releasing, slices, span_hashes, split_words, utf8_buffer
from resalekit.session import new_run_dir
from resalekit.sources.tables import read_table

MIN_WORDS = 20
# A unit begins at least once in so many words.
STRETCH = 10
# So many repeated runs a task remembers at most; others travel once for each batch of rows.
KNOWN = 50_000
RUN = ["run", "doc_id", "copy", "start", "stop"]

_END = np.zeros(256, bool)
_END[list(b".!?")] = True
_WHITE = np.zeros(256, bool)
_WHITE[list(b" \t\n\v\f\r")] = True


class Passages:
    """Words of a batch of texts, and the runs of words to compare.

    A sentence ends with a line, or at ``.``, ``!`` or ``?`` before white space. White space
    before the first word of a text belongs to that word, other white space to the word
    before it.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = utf8_buffer(texts)
        self.words = split_words(texts)
        self.bounds = self.words.bounds
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    @cached_property
    def sentences(self) -> np.ndarray:
        """The first word of each sentence."""
        starts, ends = self.words.starts, self.words.ends
        lines = np.concatenate([[0], np.cumsum(self.data == 10)])
        opens = np.ones(len(starts), bool)
        opens[1:] = _END[self.data[ends[:-1] - 1]] | (lines[starts[1:]] != lines[starts[:-1]])
        firsts = self.bounds[:-1]
        opens[firsts[firsts < len(starts)]] = True
        return np.flatnonzero(opens)

    @cached_property
    def units(self) -> np.ndarray:
        """The first word of each unit: of a text, and the chosen one of each stretch."""
        firsts = self.bounds[:-1]
        firsts = firsts[firsts < len(self.text)]
        if len(self.text) < STRETCH:
            return np.unique(firsts)
        later = np.ones(len(self.text), np.uint64) << np.uint64(62)
        later[self.sentences] = 0
        rank = self.words.hashes >> np.uint64(2) | later
        lowest = np.lib.stride_tricks.sliding_window_view(rank, STRETCH).argmin(axis=1)
        inside = self.text[STRETCH - 1 :] == self.text[: len(lowest)]
        return np.unique(np.concatenate([firsts, (np.arange(len(lowest)) + lowest)[inside]]))

    def runs(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the end of each run, which lies in one text.

        From every unit on, and up to every unit, goes one run; it has as few units as
        hold ``min_words`` words.
        """
        cuts = np.append(self.units, len(self.text))
        onward = np.minimum(np.searchsorted(cuts, cuts + min_words), len(cuts) - 1)
        back = np.searchsorted(cuts, cuts - min_words, "right") - 1
        start = np.concatenate([cuts, cuts[np.maximum(back, 0)]])
        stop = np.concatenate([cuts[onward], cuts])
        long = np.flatnonzero(stop - start >= min_words)
        long = long[self.text[start[long]] == self.text[stop[long] - 1]]
        both = np.unique(start[long] * (len(self.text) + 1) + stop[long])
        return both // (len(self.text) + 1), both % (len(self.text) + 1)

    def run_hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """A hash of the words of each run, whatever white space is between them."""
        width = self.words.hashes.itemsize
        return span_hashes(self.words.hashes.view(np.uint8), start * width, stop * width)


def later_runs(runs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``runs`` come first, and which occur again.

    A run that shares words with the first one is neither.
    """
    new = (runs["run"] != runs["run"].shift()).to_numpy(bool)
    head = runs.iloc[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(runs) else runs
    same = (runs["doc_id"].to_numpy() == head["doc_id"].to_numpy()) & (runs["copy"].to_numpy() == head["copy"].to_numpy())
    return new, ~new & ~(same & (runs["start"].to_numpy() < head["stop"].to_numpy()))


def _hash_runs(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pd.Series(dtype="int64")
        for batch in batches:
            for low, high in slices(batch["text"]):
                found = Passages(batch["text"][low:high])
                start, stop = found.runs(min_words)
                text = found.text[start]
                first = found.bounds[text]
                runs = pd.DataFrame(
                    {
                        "run": found.run_hashes(start, stop).view(np.int64),
                        "doc_id": batch["doc_id"][low:high].to_numpy()[text],
                        "copy": batch["copy"][low:high].to_numpy()[text],
                        "start": (start - first).astype(np.int32),
                        "stop": (stop - first).astype(np.int32),
                    }
                ).sort_values(RUN, ignore_index=True)
                new, again = later_runs(runs)
                # Documents with smaller ids were seen to hold these runs.
                again |= (runs["run"].map(known) < runs["doc_id"]).to_numpy(bool)
                repeated = runs[new & runs["run"].isin(runs["run"][again]).to_numpy()].set_index("run")["doc_id"]
                known = pd.concat([known, repeated]).groupby(level=0).min() if len(known) < KNOWN else repeated
                # What is known to occur again needs no comparison; its place in the shuffle is open.
                runs["again"] = again
                runs.loc[again, "run"] = runs.loc[again, "doc_id"]
                yield pa.RecordBatch.from_pandas(runs, preserve_index=False)

    return rows


def _again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of runs that occurred before, from a stream sorted by ``RUN``."""
    head = None
    for batch in batches:
        runs = batch.to_pandas()
        marked = runs["again"].to_numpy(bool)
        compared = pd.concat([head, runs[~marked]], ignore_index=True)
        new, again = later_runs(compared)
        if len(compared):
            head = compared.iloc[[np.flatnonzero(new)[-1]]]
        out = pd.concat([runs[marked], compared[again]])[["doc_id", "copy", "start", "stop"]]
        yield pa.RecordBatch.from_pandas(out, preserve_index=False)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs to remove: ``doc_id``, ``copy`` (a hash of the text), first word and end.

    ``docs`` has ``doc_id``, ``text`` and ``copy``.
    """
    place = "doc_id long, copy int, start int, stop int"
    return (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), "text", "copy")
        .mapInArrow(releasing(_hash_runs(min_words)), f"run long, {place}, again boolean")
        .repartition("run")
        .sortWithinPartitions(*RUN)
        .mapInArrow(releasing(_again), place)
    )


def _cut(texts: pa.Array, starts: pd.Series, stops: pd.Series) -> tuple[list[str | None], list[int]]:
    """The texts without the words of the given runs, and how many words that are."""
    found = Passages(texts)
    out, removed = [], []
    for t, (text, start, stop) in enumerate(zip(texts.to_pylist(), starts, stops)):
        if start is None or text is None:
            out.append(text)
            removed.append(0)
            continue
        low, high = found.bounds[t], found.bounds[t + 1]
        gone = np.zeros(high - low + 1, np.int64)
        np.add.at(gone, np.asarray(start), 1)
        np.add.at(gone, np.asarray(stop), -1)
        gone = np.cumsum(gone)[:-1] > 0
        edges = np.concatenate([found.offsets[t : t + 1], found.words.starts[low + 1 : high], found.offsets[t + 1 : t + 2]])
        # Words are kept from every second change on, up to the next one.
        changes = edges[np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))]
        out.append(b"".join(bytes(found.data[a:b]) for a, b in zip(changes[::2], changes[1::2])).decode())
        removed.append(int(gone.sum()))
    return out, removed


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with its ``clean_text`` and ``n_removed`` words.

    Texts without a repeated run come back unchanged, a null text as null. A text may
    become empty. Texts of any length are compared as a whole. Rows without a ``doc_id`` aren't
    compared and stay as they are, and rows that repeat both ``doc_id`` and text count as one
    document. An empty table gives an empty result.
    """
    copy = F.hash("text")
    runs = repeated_runs(docs.select("doc_id", "text", copy.alias("copy")), min_words)
    cuts = runs.groupBy(F.col("doc_id").alias("id"), F.col("copy").alias("id_copy")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")
    )

    @F.pandas_udf("clean_text string, n_removed int")
    @releasing
    def clean(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, starts, stops in batches:
            texts = pa.array(text, pa.large_string(), from_pandas=True)
            for low, high in slices(texts):
                whole, removed = _cut(texts[low:high], starts[low:high], stops[low:high])
                yield pd.DataFrame({"clean_text": pd.Series(whole, dtype=object), "n_removed": pd.Series(removed, dtype="int32")})

    # Otherwise Spark moves a filter on the result below it and cleans every text twice.
    clean = clean.asNondeterministic()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("of"), copy.alias("of_copy"))
    joined = rows.join(cuts, (F.col("of") == F.col("id")) & (F.col("of_copy") == F.col("id_copy")), "left")
    return joined.select("doc", clean("doc.text", "starts", "stops").alias("cleaned")).select("doc", "cleaned.*")


def deduplicated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the table ``documents`` without the passages that occur before."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return remove_repeated_spans(docs).select("doc.doc_id", F.col("clean_text").alias("text"), "n_removed")


def strip_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with cleaned texts; documents of which nothing is left are dropped."""
    cleaned = remove_repeated_spans(docs).where("n_removed = 0 or trim(clean_text) <> ''")
    return cleaned.select(*[F.col("clean_text" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns])
