"""Deal documents to shards of equal size that keep linked documents together.

Balanced label propagation: a document's label is its shard. All documents start in shards
dealt by chance, and documents with the same text are linked. Then linked documents move,
round by round, to the shard that holds most of their neighbours:

1. Each group of linked documents counts its members in every shard, and wishes for the
   shard with most of them among those with room for the whole group.
2. Every shard admits wishes up to its quota, larger groups first. Refused groups wish again
   in the next round. A shard that refused a group has no room for it any more, so there are
   at most as many rounds as shards, and one more.

Groups that hold a good part of a shard come before all others, one after the other, as small
groups would otherwise leave no room for them. There are few of them, whatever the number of
documents. A group larger than a shard is split into as few parts as possible.
Documents without a link, and groups that no shard has room for any more, fill the shards up,
so that their numbers of rows are at most one apart.

Everything runs as DataFrame operations; the driver only sees counts: per shard, per size of a
group, and of the few large groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.session import new_run_dir, shared_dir
from resalekit.sources.tables import read_table

SHARDS = 8
# A group is large if it holds more than this part of a shard.
LARGE_PART = 64


def _by_shard(values: list[int], shard: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), shard)


def _counts(placed: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def number_rows(rows: DataFrame, *parts: str) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each value of ``parts``, in the order of ``node``.

    ``node`` comes from ``monotonically_increasing_id``, whose upper bits name the task
    that read the row. Rows are numbered within such a block, and blocks by their sums, so
    no task sees a whole part.
    """
    blocked = rows.withColumn("block", F.shiftright("node", 33))
    before = Window.partitionBy(*parts).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy(*parts, "block").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(*parts, "block").orderBy("node")) - 1
    numbered = blocked.withColumn("within", within).join(starts.drop("count"), [*parts, "block"])
    return numbered.withColumn("number", F.col("within") + F.col("before")).drop("within", "before", "block")


def count_neighbours(members: DataFrame, shards: int, *group: str) -> DataFrame:
    """One row per ``group``: its ``size``, its first ``node``, and ``near``, its members in each shard."""
    near = F.array(*[F.count_if(F.col("shard") == s) for s in range(shards)])
    return members.groupBy(*group).agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("node"), near.alias("near"))


def settle_large_groups(groups: DataFrame, room: list[int]) -> DataFrame:
    """``link``, ``part`` and ``shard`` of large groups; takes their places from ``room``."""
    settled = []
    for g in sorted(groups.collect(), key=lambda g: (-g["size"], g["node"])):
        fits = [s for s in range(len(room)) if room[s] >= g["size"]]
        if fits:
            shard = max(fits, key=lambda s: (g["near"][s], room[s]))
            room[shard] -= g["size"]
            settled.append((g["link"], g["part"], shard))
    return groups.sparkSession.createDataFrame(settled, "link long, part long, shard int")


def settle_groups(groups: DataFrame, room: list[int]) -> DataFrame:
    """``link`` and ``shard`` of all groups that find a place; takes their places from ``room``.

    ``groups`` has ``link`` and the columns of ``count_neighbours``.
    """
    shared_dir(groups.sparkSession)
    settled = [groups.select("link", F.lit(0).alias("shard")).where("false")]
    while True:
        # Ties are broken by chance, or they would all fall to one shard.
        choices = [
            F.struct(
                F.when(F.col("size") <= free, F.col("near")[s]).otherwise(-1).alias("near"),
                F.xxhash64("link", F.lit(s)).alias("chance"),
                F.lit(s).alias("shard"),
            )
            for s, free in enumerate(room)
        ]
        wishes = groups.select("link", "size", "node", "near", F.array_max(F.array(*choices)).alias("wish")).where("wish.near >= 0")
        wishes = number_rows(wishes.withColumn("shard", F.col("wish.shard")).drop("wish"), "shard", "size").checkpoint()
        admitted, refused = [], 0
        for r in sorted(wishes.groupBy("shard", "size").count().collect(), key=lambda r: -r["size"]):
            fit = min(r["count"], room[r["shard"]] // r["size"])
            room[r["shard"]] -= fit * r["size"]
            refused += r["count"] - fit
            admitted.append((r["shard"], r["size"], fit))
        limits = groups.sparkSession.createDataFrame(admitted, "shard int, size long, fit long")
        answers = wishes.join(F.broadcast(limits), ["shard", "size"])
        settled.append(answers.where("number < fit").select("link", "shard"))
        if not refused:
            return reduce(DataFrame.unionByName, settled)
        groups = answers.where("number >= fit").select("link", "size", "node", "near")


def propagate(rows: DataFrame, quotas: list[int]) -> DataFrame:
    """``node`` and ``shard`` of the linked documents that have a place within the quotas.

    ``rows`` has ``node`` and ``link``; documents with the same ``link`` are neighbours.
    """
    shards, room = len(quotas), list(quotas)
    most = max(1, min(quotas))
    counts = rows.groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    is_large = F.col("n") > max(1, most // LARGE_PART)
    start = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")
    placed = rows.select("node", "link", start.alias("shard"))

    large = number_rows(placed.join(F.broadcast(counts.where(is_large).select("link")), "link"), "link")
    large = large.withColumn("part", F.floor(F.col("number") / most)).checkpoint()
    moved = settle_large_groups(count_neighbours(large, shards, "link", "part"), room)
    large = large.drop("shard").join(F.broadcast(moved), ["link", "part"]).select("node", "shard")

    small = placed.join(counts.where(~is_large).select("link"), "link").checkpoint()
    moved = settle_groups(count_neighbours(small, shards, "link"), room)
    return large.unionByName(small.drop("shard").join(moved, "link").select("node", "shard"))


def shard_nodes(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``node``, ``shard`` and ``slot`` (0, 1, 2, ... in each shard) of every row (``node``, ``link``)."""
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    linked = number_rows(propagate(rows, quotas), "shard").checkpoint()
    settled = linked.select("node", "shard", F.col("number").alias("slot"))
    taken = _counts(linked, shards)
    starts = [sum(q - t for q, t in zip(quotas[:s], taken)) for s in range(shards)]
    # The others take the free slots of all shards, one shard after the other.
    others = rows.select("node").join(settled, "node", "left_anti").withColumn("all", F.lit(0))
    number = F.col("number")
    shard = F.size(F.filter(F.array(*[F.lit(s).cast("long") for s in starts]), lambda s: s <= number)) - 1
    filled = number_rows(others, "all").withColumn("shard", shard)
    slot = number - _by_shard(starts, F.col("shard")) + _by_shard(taken, F.col("shard"))
    return settled.unionByName(filled.select("node", "shard", slot.alias("slot")))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal the rows of ``docs`` (``doc_id``, ``text``) to shards; equal texts are linked.

    Columns: ``doc_id``, ``size`` (bytes of the text, plus 1), ``text_crc32``, ``law``,
    ``shard``, ``slot`` and ``grown_shard`` (always null: under the law ``rows`` one more
    shard means dealing anew). A null text counts as empty. Repeated rows, and rows
    without a ``doc_id``, are dealt like all others. An empty table gives an empty result.
    """
    path = f"{new_run_dir(docs.sparkSession, 'shards')}/rows"
    text = F.coalesce("text", F.lit(""))
    (
        docs.select(
            F.monotonically_increasing_id().alias("node"),
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("link"),
        ).write.parquet(path)
    )
    rows = docs.sparkSession.read.parquet(path)
    return rows.join(shard_nodes(rows.select("node", "link"), shards), "node").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of the table ``documents``."""
    return shard_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
