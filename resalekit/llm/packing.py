"""Pack documents into training sequences of several permitted lengths.

Best fit: each document goes to the open sequence that it leaves with the least room,
longest documents first. If it fits nowhere, a new sequence is opened, of the length that
costs least for the tokens it is likely to hold; at the end every sequence shrinks to the
shortest permitted length that holds its contents. Nothing is cut off: a document longer
than the longest sequence is divided into pieces.

Documents are dealt evenly to tasks, and each task packs a bounded number of pieces at a
time, so neither memory nor the quality of the packing depends on the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.token_ids import count_tokens, tokenizer_json
from resalekit.llm.words import releasing
from resalekit.sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096, 8192)
# Pieces that are packed together; each batch leaves a few sequences part empty.
WINDOW = 50_000


def sequence_cost(length: int) -> float:
    """Cost of a sequence in tokens: a fixed part, each token, and attention's square."""
    return 32 + length + length * length / 32768


def pack(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence, its offset there, and the length of that sequence.

    ``sizes`` are positive and at most the longest permitted length.
    """
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    # Tokens in all pieces of at most so many tokens: what may still fill a rest.
    tokens_to = np.cumsum(np.bincount(sizes, minlength=lengths[-1] + 1) * np.arange(lengths[-1] + 1))
    unplaced = int(sizes.sum())
    rooms: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set if a sequence has room for r more tokens
    free = 0
    used: list[int] = []
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    capacity: list[int] = []
    for piece in order.tolist():
        size = int(sizes[piece])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
            free -= room
        else:
            at = len(used)
            used.append(0)

            def cost_per_token(length: int, size: int = size) -> float:
                small = min(int(tokens_to[length - size]), unplaced - size)
                return sequence_cost(length) / (size + min(length - size, max(0, small - free)))

            room = min((n for n in lengths if n >= size), key=cost_per_token)
            capacity.append(room)
        bins[piece], offsets[piece] = at, used[at]
        used[at] += size
        unplaced -= size
        room -= size
        if room:
            rooms.setdefault(room, []).append(at)
            open_rooms |= 1 << room
            free += room
    fitted = np.asarray(lengths)[np.searchsorted(lengths, used)]
    return bins, offsets, fitted[bins] if len(bins) else bins


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence.

    ``docs`` has ``doc_id`` and ``n_tokens``; a document without tokens, or with a null
    count, has no piece. Columns: ``doc_id``, ``piece``, ``start`` and ``n_tokens`` of the
    piece in its document, ``sequence``, ``position`` in it and its ``sequence_length``.
    Repeated rows are packed each.
    """
    longest = max(lengths)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0

        def packed(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal done
            table = pa.Table.from_batches(rows).combine_chunks()
            bins, offsets, fitted = pack(table["n_tokens"].to_numpy(), lengths)
            names = table["task"].to_numpy() * (1 << 40) + bins + done
            done += int(bins.max()) + 1
            table = table.drop_columns(["task", "deal"])
            for name, values in (("sequence", names), ("position", offsets), ("sequence_length", fitted)):
                table = table.append_column(name, pa.array(values, pa.int64()))
            return table.to_batches()[0]

        rows, n = [], 0
        for batch in batches:
            while batch.num_rows:
                rows.append(batch.slice(0, window - n))
                n += rows[-1].num_rows
                batch = batch.slice(rows[-1].num_rows)
                if n == window:
                    yield packed(rows)
                    rows, n = [], 0
        if n:
            yield packed(rows)

    pieces = (
        docs.where("n_tokens > 0")
        .select("doc_id", F.col("n_tokens").cast("long").alias("total"))
        .select("doc_id", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / longest))).alias("piece"))
        .select("doc_id", "piece", (F.col("piece") * longest).alias("start"), "total")
        .select("doc_id", "piece", "start", F.least(F.lit(longest), F.col("total") - F.col("start")).alias("n_tokens"))
    )
    dealt = pieces.withColumn("deal", F.xxhash64("doc_id", "piece", "n_tokens")).repartition("deal")
    ordered = dealt.sortWithinPartitions("deal", "doc_id", "piece").withColumn("task", F.spark_partition_id().cast("long"))
    return ordered.mapInArrow(
        releasing(assign),
        "doc_id long, piece long, start long, n_tokens long, sequence long, position long, sequence_length long",
    )


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents' tokens, each with one end token; a null text has just that."""
    counted = count_tokens(docs, tokenizer_json(tokenizer_dir))
    return pack_documents(counted.select("doc_id", (F.col("n_tokens") + 1).alias("n_tokens")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences for the table ``documents``."""
    return pack_texts(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
