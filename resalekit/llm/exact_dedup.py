"""Exact deduplication of documents with an extendible-hash index on shared files.

Texts are equal when they are identical after all ASCII white space is deleted. The
index maps the hash of such a normalised text to a chain of the distinct texts with
that hash:

1. Every document's key (a 64-bit hash), digest and length are written to the shared
   folder; the texts themselves are not.
2. The directory starts with as many slots as full buckets would need, one for each value
   of the hash's first bits. It doubles, by taking in one more bit, until no slot holds more
   keys than a bucket may. Neighbouring slots whose keys fit one bucket share it.
3. Each task owns a run of buckets, and thus a range of keys. Texts go to the owner of their
   bucket, which compares their bytes within each key's chain: two texts with one hash form
   two entries.
4. Busy keys, whose copies have more than a task's even share of all bytes, don't go to an
   owner as they are. Their copies are combined where they are read, so they cost one row a task.
5. A document finds its group by its bucket, key and digest.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.session import new_run_dir
from resalekit.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"
# Distinct keys in a bucket. Buckets are larger where there would be more than 2 ** 17 full
# ones, which bounds what is broadcast.
CAPACITY = 4_000
MAX_FULL_BUCKETS = 1 << 17


@dataclass(frozen=True)
class Directory:
    """The bucket of every key.

    ``slots`` has ``slot`` (the first ``depth`` bits of a key), ``bucket`` and ``owner``, the
    number of the task that owns the bucket. ``busy`` has the ``key`` of texts with very many
    copies, at most one for each task.
    """

    depth: int
    slots: DataFrame
    busy: DataFrame
    tasks: int


def normalised(text: Column) -> Column:
    """The text without ASCII white space; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _slot(depth: int) -> Column:
    # Two steps, as a shift by all 64 bits would shift by none.
    return F.shiftrightunsigned(F.shiftrightunsigned("key", 1), 63 - depth)


def split_buckets(counts: dict[int, int], capacity: int, depth: int) -> list[tuple[int, int, int]]:
    """Buckets as ``(first slot, slots, keys)`` with at most ``capacity`` keys each.

    ``counts`` has the keys of each of the ``2 ** depth`` slots. A bucket is halved until its
    keys fit or it is a single slot.
    """
    sums = [0]
    for slot in range(1 << depth):
        sums.append(sums[-1] + counts.get(slot, 0))
    done, todo = [], [(0, 1 << depth)]
    while todo:
        first, width = todo.pop()
        keys = sums[first + width] - sums[first]
        if width > 1 and keys > capacity:
            todo += [(first + width // 2, width // 2), (first, width // 2)]
        else:
            done.append((first, width, keys))
    return done


def build_directory(entries: DataFrame, capacity: int = CAPACITY) -> Directory:
    """The directory for the keys in ``entries``, as written by ``write_entries``."""
    spark = entries.sparkSession
    path = f"{new_run_dir(spark, 'text-index')}/keys"
    entries.groupBy("key").agg(F.sum("size").alias("size")).write.parquet(path)
    keys = spark.read.parquet(path)
    n, size = keys.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    capacity = max(capacity, n // MAX_FULL_BUCKETS)
    depth = (n // capacity).bit_length()
    while True:
        counts = {r["slot"]: r["count"] for r in keys.groupBy(_slot(depth).alias("slot")).count().collect()}
        if max(counts.values(), default=0) <= capacity:
            break
        depth += 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, before = [], 0
    for first, width, held in split_buckets(counts, capacity, depth):
        rows.append((first, width, min(tasks - 1, before * tasks // max(n, 1))))
        before += held
    slots = spark.createDataFrame(rows, "bucket long, width long, owner int").select(
        F.explode(F.sequence("bucket", F.col("bucket") + F.col("width") - 1)).alias("slot"), "bucket", "owner"
    )
    return Directory(depth, slots, keys.where(F.col("size") > size / tasks).select("key"), tasks)


def with_bucket(rows: DataFrame, directory: Directory) -> DataFrame:
    """``rows`` with the ``bucket`` of their ``key`` and its ``owner``."""
    return rows.join(F.broadcast(directory.slots), _slot(directory.depth) == F.col("slot")).drop("slot")


def build_index(docs: DataFrame, directory: Directory) -> DataFrame:
    """One row per distinct text: ``bucket``, ``key``, ``digest``, ``group_size``, ``keep_id``.

    ``docs`` has ``doc_id`` and ``text``, and ``directory`` was built for their keys.
    """
    keyed = (
        docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"), normalised(F.col("text")).alias("text"))
        .withColumn("key", F.xxhash64("text"))
    )
    keyed = with_bucket(keyed, directory)
    busy = F.broadcast(directory.busy)

    def chains(rows: DataFrame) -> DataFrame:
        first = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id")))
        return (
            rows.groupBy("owner", "bucket", "key", "text")
            .agg(F.count(F.lit(1)).alias("group_size"), first.alias("keep"))
            .select("bucket", "key", F.sha2("text", 256).alias("digest"), "group_size", F.col("keep.doc_id").alias("keep_id"))
        )

    # Rows that lie with their bucket's owner are grouped there, without another shuffle.
    owned = keyed.join(busy, "key", "left_anti").repartitionById(directory.tasks, F.col("owner"))
    path = f"{new_run_dir(docs.sparkSession, 'text-index')}/chains"
    chains(owned).write.parquet(path)
    if not directory.busy.isEmpty():
        chains(keyed.join(busy, "key", "left_semi")).write.mode("append").parquet(path)
    return docs.sparkSession.read.parquet(path)


def write_entries(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key``, ``digest`` and ``size`` of every row, written to the shared folder."""
    path = f"{new_run_dir(docs.sparkSession, 'text-index')}/entries"
    (
        docs.select("doc_id", normalised(F.col("text")).alias("text"))
        .select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("digest"), (F.octet_length("text") + 1).alias("size"))
        .write.parquet(path)
    )
    return docs.sparkSession.read.parquet(path)


def group_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its group and whether it stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Of equal
    texts the row with the most characters stays, then the smallest ``doc_id``; a null
    ``doc_id`` comes last. Null, empty and blank texts are equal to each other. Rows that
    repeat both ``doc_id`` and text are counted each and marked alike. An empty table gives
    an empty result; long texts are compared as a whole.
    """
    docs = docs.select("doc_id", "text")
    entries = write_entries(docs)
    directory = build_directory(entries, capacity)
    index = build_index(docs, directory)
    rows, place = with_bucket(entries, directory), ["bucket", "key", "digest"]
    busy = F.broadcast(directory.busy)
    # The few chains of busy keys go to their many rows, not the other way round.
    found = rows.join(busy, "key", "left_anti").join(index, place).unionByName(
        rows.join(busy, "key", "left_semi").join(F.broadcast(index.join(busy, "key", "left_semi")), place)
    )
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in the table ``documents``."""
    return group_copies(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, with all its columns."""
    slim = docs.select("doc_id", "text")
    directory = build_directory(write_entries(slim))
    index = build_index(slim, directory).select("bucket", "key", "digest", F.struct("keep_id").alias("keeper"))
    text = normalised(F.col("text"))
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.struct(F.col("doc_id").alias("keep_id")).alias("keeper"),
        F.col("doc_id").alias("id"),
        F.xxhash64(text).alias("key"),
        F.sha2(text, 256).alias("digest"),
    )
    # With the id in the join, no key repeats but for repeated rows.
    return with_bucket(rows, directory).join(index, ["bucket", "key", "digest", "keeper"], "left_semi").dropDuplicates(["id", "digest"]).select("doc.*")
