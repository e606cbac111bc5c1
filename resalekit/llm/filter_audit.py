"""How quality filters interact: what each one removes in every order of application.

Five filters judge whole texts, case-sensitively, with words between ASCII white space:

- A: fewer than 200 words
- B: fewer than half of the words are distinct
- C: more than 2% of the characters are A-Z
- D: the text holds one of ``#$%&*|``
- E: a document with a smaller id has the same text

A document's failures are one bit mask, so the counts of the 32 masks in a part of the
corpus tell what any order of the filters removes at any step.

Equal texts meet in tries. Texts are dealt to tasks by ranges of their first characters, and
where too much text begins alike, by more characters. Each task inserts whole texts into
compressed tries whose ends hold the smallest id, and reads off which documents are copies.
Of the copies in one batch of rows only the first travels, so a text that a third of all rows
share costs little.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.llm.text_trie import TextTrie
from resalekit.llm.words import mix64, releasing, slices, split_words, sum_ranges, utf8_buffer
from resalekit.session import new_run_dir
from resalekit.sources.tables import read_table

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
# A task starts a new trie when one holds so many bytes.
MAX_TRIE_BYTES = 64 << 20
# Texts that begin alike are told apart by more characters if they hold more than a task's
# share of all bytes, and more than this.
LEAST_SHARE = 256 << 10
FIRST_DEPTH = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True


def failures(texts: pa.Array) -> np.ndarray:
    """The failures of every text as a bit mask, without those that other texts decide."""
    data, offsets = utf8_buffer(texts)
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    of = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    repeated = pd.Series(mix64(words.hashes ^ mix64(of + np.uint64(1)))).duplicated().to_numpy()
    distinct = sum_ranges(~repeated, words.bounds)
    chars = sum_ranges((data & 0xC0) != 0x80, offsets)
    capitals = sum_ranges((data >= ord("A")) & (data <= ord("Z")), offsets)
    failed = [n_words < 200, 100 * distinct < 50 * n_words, 100 * capitals > 2 * chars, sum_ranges(_SYMBOL[data], offsets) > 0]
    return sum(bits.astype(np.int32) << k for k, bits in enumerate(failed))


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge rows, and settle copies within a batch.

    Only a row that may be the first of its text keeps the text.
    """
    for batch in batches:
        for low, high in slices(batch["text"]):
            texts = batch["text"][low:high].fill_null("")
            rows = pd.DataFrame(
                {
                    "code": texts.dictionary_encode().indices.to_numpy(),
                    "doc_id": pd.array(batch["doc_id"][low:high].to_pylist(), "Int64"),
                    "part": batch["part"][low:high].to_pylist(),
                    "mask": failures(texts),
                    "at": np.arange(len(texts)),
                }
            )
            least = rows.groupby("code")["doc_id"].transform("min")
            copy = (rows["doc_id"] > least).fillna(False).astype(bool)
            rows["mask"] += copy * COPY
            first = ~copy & rows["doc_id"].notna()
            rows["open"] = first
            # Repeated rows become one with a count.
            kept = rows.groupby(["code", "doc_id", "part", "mask", "open"], dropna=False, sort=False)["at"].agg(["min", "size"]).reset_index()
            body = texts.take(pa.array(kept["min"].to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(kept["doc_id"], pa.int64()),
                    pa.array(kept["part"], pa.string()),
                    pa.array(kept["mask"].to_numpy(np.int32)),
                    pa.array(kept["size"].to_numpy(np.int64)),
                    pc.if_else(pa.array(kept["open"].to_numpy(bool)), body, pa.scalar(None, body.type)).cast(pa.string()),
                ],
                ["doc_id", "part", "mask", "n", "text"],
            )


def with_prefix(rows: DataFrame, max_bytes: int = MAX_TRIE_BYTES, least: int = LEAST_SHARE) -> DataFrame:
    """``rows`` with ``prefix``, the beginning of ``text`` that decides where it goes.

    Prefixes have eight characters at first. Those under which different texts hold more than
    a task's share of all bytes, or more than ``max_bytes``, become four times as long, until
    none is too full. Copies count once. So there are never many more full prefixes than
    tasks, and only their hashes are broadcast.
    """
    depth = FIRST_DEPTH
    rows = rows.withColumn("depth", F.lit(depth))
    size = F.octet_length("text")
    total = rows.agg(F.sum(size)).first()[0] or 0
    share = total // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = min(max(share, least), max_bytes)
    while True:
        start = F.xxhash64(F.substring("text", 1, depth))
        texts = rows.where((F.col("depth") == depth) & (F.char_length("text") > depth)).groupBy(
            start.alias("start"), F.xxhash64("text").alias("whole")
        )
        held = texts.agg(F.max(size).alias("size")).groupBy("start").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        full = held.where((F.col("size") > limit) & (F.col("n") > 1)).select("start").checkpoint()
        if full.isEmpty():
            return rows.withColumn("prefix", F.expr("substring(text, 1, depth)")).drop("depth")
        deeper = F.when(F.col("start").isNotNull(), depth * 4).otherwise(F.col("depth"))
        rows = rows.join(F.broadcast(full), (F.col("depth") == depth) & (start == F.col("start")), "left")
        rows = rows.withColumn("depth", deeper).drop("start")
        depth *= 4


def _mark_copies(max_bytes: int):
    """Insert a stream of rows, sorted by prefix, into tries and mark copies."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = TextTrie(), None
        held: list[tuple[pa.RecordBatch, np.ndarray]] = []

        def settled() -> Iterator[pa.RecordBatch]:
            smallest = np.array([-1 if i is None else i for i in trie.smallest], np.int64)
            for rows, ends in held:
                copy = rows["doc_id"].to_numpy() > smallest[ends]
                mask = rows["mask"].to_numpy() + copy.astype(np.int32) * COPY
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["part"], pa.array(mask, pa.int32()), rows["n"]], ["doc_id", "part", "mask", "n"]
                )

        for batch in batches:
            ends = np.zeros(batch.num_rows, np.int64)
            slim = batch.select(["doc_id", "part", "mask", "n"])
            done = 0
            ids = batch["doc_id"].to_pylist()
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for at, (start, text) in enumerate(zip(batch["prefix"].to_pylist(), texts)):
                if start != last and trie.n_bytes > max_bytes:
                    held.append((slim.slice(done, at - done), ends[done:at]))
                    yield from settled()
                    trie, held, done = TextTrie(), [], at
                last = start
                ends[at] = trie.insert(text, ids[at])
            held.append((slim.slice(done), ends[done:]))
        yield from settled()

    return mark


def failure_masks(docs: DataFrame, max_bytes: int = MAX_TRIE_BYTES) -> DataFrame:
    """The failures of the rows of ``docs``: ``doc_id``, ``part``, ``mask`` and ``n`` such rows.

    ``docs`` has ``doc_id``, ``part`` and ``text``. A null text counts as empty and equals an
    empty one. A row without a ``doc_id`` is no copy and has none. Rows that repeat an id and
    text aren't copies of each other. An empty table gives an empty result.
    """
    kinds = "doc_id long, part string, mask int, n long"
    path = f"{new_run_dir(docs.sparkSession, 'filter-audit')}/screened"
    judged = docs.select(F.col("doc_id").cast("long"), F.coalesce("part", F.lit("")).alias("part"), "text")
    judged.mapInArrow(releasing(_screen), f"{kinds}, text string").write.parquet(path)
    screened = docs.sparkSession.read.parquet(path)
    ordered = with_prefix(screened.where("text is not null"), max_bytes).repartitionByRange("prefix").sortWithinPartitions("prefix")
    marked = ordered.mapInArrow(releasing(_mark_copies(max_bytes)), kinds)
    return screened.where("text is null").drop("text").unionByName(marked)


def count_masks(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` and ``mask``: ``n``, and how many are ``good`` and ``toxic``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; one label of 1 is enough where an
    id has several.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    docs = masks.groupBy("doc_id", "part", "mask").agg(F.sum("n").alias("n"))
    return (
        docs.join(marks, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
        )
    )


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per part.

    What a step removes depends only on its filter and on which filters came before, so the
    80 such cases are counted and then read off for all 120 orders.
    """
    bits = range(len(FILTERS))
    cases = [(before, 1 << k) for k in bits for before in range(1 << len(FILTERS)) if not before >> k & 1]
    case = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter")) for b, f in cases]))
    fails = F.col("mask").bitwiseAND(F.col("filter")) != 0
    gone = F.col("mask").bitwiseAND(F.col("before")) != 0

    def total(condition, of: str = "n"):
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    cased = counts.withColumn("case", case).select("*", "case.*")
    sums = cased.groupBy("part", "before", "filter").agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(F.col("mask") == F.col("filter")).alias("unique_fails"),
        total(~gone & fails, "good").alias("good_lost"),
        total(~gone & fails, "toxic").alias("toxic_lost"),
    )
    # In so many orders exactly these filters come before.
    earlier = F.bit_count("before")
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(len(FILTERS) - 1 - k)) for k in bits]), earlier + 1)
    shapley = F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "filter"))
    steps = [
        ("".join(FILTERS[k] for k in order), step + 1, sum(1 << k for k in order[:step]), 1 << order[step])
        for order in permutations(bits)
        for step in bits
    ]
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    return (
        sums.withColumn("shapley", shapley)
        .join(F.broadcast(steps), ["before", "filter"])
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the filters on the table ``documents``, by source."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]).withColumnRenamed("source", "part")
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality", "toxic"])
    return audit_orders(count_masks(failure_masks(docs), labels))
