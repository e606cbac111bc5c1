"""Encode documents to token ids and keep the ids in compressed byte or bit planes.

The id table is a folder of Parquet files, written by Spark's own committer, so a task
that is lost and run again leaves no partial file. One row is a *segment*: whole
documents, in order of their ids, with about ``SEGMENT`` token ids together. Its ids are
cut into blocks of a fixed size; each block is transposed into planes (the first byte or
bit of all ids, then the second and so on) and each plane is compressed on its own with
zstandard. High planes are almost constant and shrink to a few bytes. ``ends`` is the
index of the planes: where each ends in ``payload``, so one block can be read alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from resalekit.llm.words import releasing, slices, take_runs
from resalekit.session import new_run_dir
from resalekit.sources.tables import read_table

BLOCK = 1 << 14
SEGMENT = 1 << 17
WORD_PIECES = "byte_bpe_50k.json"
END_ID = 2

SEGMENT_COLUMNS = (
    "shard int, segment int, shard_start long, n_ids long, doc_ids array<long>, n_tokens array<long>, "
    "planes int, ends array<int>, payload binary"
)


class WordCache:
    """Encode texts with a byte-level tokenizer, each different word once.

    Such a tokenizer never joins characters across the start of a space-led word, so a
    text may be cut before its spaces and each part encoded alone. Only within a run of
    white space would a cut change the result; a text with a space inside a longer run
    is encoded as a whole.
    """

    _WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
    _UNSAFE = rf"{_WHITE} (?:{_WHITE}|\z)"

    def __init__(self, tokenizer_json: str, max_words: int = 500_000):
        # Spark runs a task on every core already; more threads only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.max_words = max_words
        # A byte-level piece has one character for each of its bytes.
        pieces = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(pieces.values(), default=0) + 1, np.int64)
        self.widths[list(pieces.values())] = [len(p) for p in pieces]
        self._reset()

    def _reset(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Add new words; those that a space leads are encoded together."""
        led = [w for w in words if w[:1] == " " and w[1:] and not w[1].isspace()]
        alone = list(set(words).difference(led))
        groups = [led[low : low + 50] for low in range(0, len(led), 50)] + [[w] for w in alone]
        encoded = self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
        order = led + alone
        ends = np.cumsum(pc.binary_length(pa.array(order, pa.large_string())).to_numpy())
        # No piece crosses the end of a word, so the bytes that pieces stand for tell where it is.
        cuts = np.searchsorted(np.cumsum(self.widths[ids]), ends, "right")
        used = self.starts[-1]
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], ids, np.zeros(used + len(ids), np.uint32)])
        self.ids[used : used + len(ids)] = ids
        self.starts = np.concatenate([self.starts, used + cuts])
        self.codes.update(zip(order, range(len(self.codes), len(self.codes) + len(order))))

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts in a row, as places in the cache, and where each text's words end."""
        whole = texts.cast(pa.large_string()).fill_null("")
        # A character that no text has marks the cuts.
        mark = next(c for c in map(chr, range(0xD800)) if not pc.any(pc.match_substring(whole, c)).as_py())
        marked = pc.replace_substring(whole, " ", f"{mark} ")
        unsafe = pc.match_substring_regex(whole, self._UNSAFE)
        parts = pc.split_pattern(pc.if_else(unsafe, whole, marked), mark)
        words = parts.flatten().dictionary_encode()
        known = words.dictionary.to_pylist()
        if len(self.codes) > self.max_words:
            self._reset()
        new = [w for w in known if w not in self.codes]
        if new:
            self._learn(new)
        codes = np.fromiter(map(self.codes.__getitem__, known), np.int64, len(known))[words.indices.to_numpy()]
        return codes, parts.offsets.to_numpy()[1:]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        codes, ends = self._split(texts)
        starts, sizes = self.starts[codes], self.starts[codes + 1] - self.starts[codes]
        return take_runs(self.ids, starts, sizes), np.append(0, np.cumsum(sizes))[ends]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        codes, ends = self._split(texts)
        return np.diff(np.append(0, np.cumsum(np.diff(self.starts)[codes]))[ends], prepend=0)


def to_planes(ids: np.ndarray, bits: bool = False, level: int = 3) -> tuple[bytes, list[int]]:
    """Compress ``ids`` block by block; returns the bytes and where each plane ends."""
    pack = zstandard.ZstdCompressor(level=level).compress
    payload, ends, size = [], [], 0
    for low in range(0, len(ids), BLOCK):
        planes = np.ascontiguousarray(ids[low : low + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4).T)
        if bits:
            planes = np.unpackbits(planes[:, :, None], axis=2, bitorder="little").transpose(0, 2, 1).reshape(32, -1)
            planes = np.packbits(planes, axis=1)
        for plane in planes:
            payload.append(pack(plane.tobytes()))
            size += len(payload[-1])
            ends.append(size)
    return b"".join(payload), ends


def from_planes(payload: bytes, ends: list[int], planes: int, n_ids: int, block: int | None = None) -> np.ndarray:
    """The ids of a segment, or those of one of its blocks."""
    unpack = zstandard.ZstdDecompressor().decompress
    out = []
    for b in range(len(ends) // planes) if block is None else [block]:
        n = min(BLOCK, n_ids - b * BLOCK)
        cuts = [ends[b * planes - 1] if b else 0, *ends[b * planes : (b + 1) * planes]]
        rows = np.stack([np.frombuffer(unpack(payload[x:y]), np.uint8) for x, y in zip(cuts, cuts[1:])])
        if planes == 32:
            rows = np.unpackbits(rows, axis=1, count=n).reshape(4, 8, n).transpose(0, 2, 1)
            rows = np.packbits(rows, axis=2, bitorder="little")[:, :, 0]
        out.append(np.ascontiguousarray(rows.T).view("<u4").ravel())
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def write_token_ids(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID, bits: bool = False, segment: int = SEGMENT
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the id table to ``path``.

    Documents go to the files in ascending order of ``doc_id``, null ids first, and rows
    that repeat an id one after the other. A null text is empty and has its end id only. The
    text of a special token gives that token's id. An empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(shared.value)
        doc_ids: list[int | None] = []
        sizes: list[int] = []
        ids: list[np.ndarray] = []
        state = {"shard": None, "segment": 0, "start": 0}
        held = 0

        def flush() -> pa.RecordBatch:
            joined = np.concatenate(ids)
            payload, ends = to_planes(joined, bits)
            row = {
                "shard": state["shard"],
                "segment": state["segment"],
                "shard_start": state["start"],
                "n_ids": len(joined),
                "doc_ids": list(doc_ids),
                "n_tokens": list(sizes),
                "planes": 32 if bits else 4,
                "ends": ends,
                "payload": payload,
            }
            state["segment"] += 1
            state["start"] += len(joined)
            doc_ids.clear(), sizes.clear(), ids.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            if batch.num_rows:
                state["shard"] = batch["shard"][0].as_py()
            for first, after in slices(batch["text"], 1 << 22):
                found, ends = cache.encode(batch["text"][first:after])
                found = np.insert(found, ends, np.uint32(end_id))
                ends = ends + np.arange(1, len(ends) + 1)
                names, done = batch["doc_id"][first:after].to_pylist(), 0
                while done < len(ends):
                    # Whole documents, up to the one that fills the segment.
                    start = ends[done - 1] if done else 0
                    last = min(int(np.searchsorted(ends, start + segment - held)) + 1, len(ends))
                    ids.append(found[start : ends[last - 1]])
                    doc_ids += names[done:last]
                    sizes += np.diff(ends[done:last], prepend=start).tolist()
                    held += len(ids[-1])
                    done = last
                    if held >= segment:
                        yield flush()
                        held = 0
        if ids:
            yield flush()

    schema = pa.schema(
        [
            ("shard", pa.int32()), ("segment", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("planes", pa.int32()),
            ("ends", pa.list_(pa.int32())), ("payload", pa.binary()),
        ]
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(releasing(encode), SEGMENT_COLUMNS).write.option(
        "compression", "none"
    ).parquet(path)


def read_token_ids(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of an id table: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, ``ids``.

    ``start`` counts the ids of all documents before it. Without ``with_ids`` the files are
    read all the same, but ``ids`` is null.
    """
    segments = spark.read.parquet(path)
    # One row per file's task, however long the documents are.
    totals = segments.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("shard", F.coalesce(before, F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["payload"], row["ends"], row["planes"], row["n_ids"])
                sizes = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(sizes)
                crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(sizes), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["shard_start"] + ends - sizes),
                        pa.array(sizes),
                        pa.array(crcs, pa.int64()),
                        pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(ids.view(np.int32)))
                        if with_ids
                        else pa.nulls(len(sizes), pa.list_(pa.int32())),
                    ],
                    ["shard", "doc_id", "at", "n_tokens", "ids_crc32", "ids"],
                )

    kinds = "shard int, doc_id long, at long, n_tokens long, ids_crc32 long, ids array<int>"
    read = segments.mapInArrow(releasing(decode), kinds)
    return read.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("at") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )


def tokenizer_json(folder: str | None = None, name: str = WORD_PIECES) -> str:
    """A tokenizer file's text; its folder defaults to the variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the number of ids of its ``text`` without an end id."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(shared.value)
        for batch in batches:
            for low, high in slices(batch["text"], 1 << 22):
                sizes = cache.count(batch["text"][low:high])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][low:high], pa.array(sizes)], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(count), "doc_id long, n_tokens long")


def token_id_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of the table ``documents`` and return what the files hold of each."""
    path = f"{new_run_dir(spark, 'token-ids')}/segments"
    write_token_ids(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), path, tokenizer_json(tokenizer_dir))
    return read_token_ids(spark, path, with_ids=False).drop("ids")
