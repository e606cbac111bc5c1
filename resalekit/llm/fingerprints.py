"""Document fingerprints that can be compared and merged without the texts.

A text's shingles are its runs of five words, lower-cased. Its fingerprint keeps every shingle
hash below a fixed fraction of all hashes, so it grows with the text. Whether a hash is kept
depends on the hash alone; so the fingerprints of a short and a very long text tell how
much of the one is in the other, and those of two parts merge into that of the whole.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.ordering import number_in_order
from resalekit.sources.tables import read_table

# One hash in so many is kept.
SCALE = 4
_ALL = 1 << 30


def add_shingles(rows: DataFrame, text: str, out: str) -> DataFrame:
    """``rows`` with the array ``out``: hashes of the five-word shingles of ``text``.

    A text with fewer words has its whole sequence as one shingle; one without words, and a
    null text, has none.
    """
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\v\f\r", F.lower(F.coalesce(text, F.lit(""))))

    def join(a: str, b: str, step: int) -> Column:
        return F.zip_with(a, F.slice(b, step + 1, _ALL), lambda x, y: F.xxhash64(x, y))

    # Each step needs the one before twice, so each is a column of its own.
    return (
        rows.withColumn("_words", F.array_remove(F.split(spaced, " "), ""))
        .withColumn("_twos", join("_words", "_words", 1))
        .withColumn("_fours", join("_twos", "_twos", 2))
        .withColumn("_fives", join("_fours", "_words", 4))
        .withColumn(out, F.slice("_fives", 1, F.greatest(F.size("_words") - 4, F.lit(1))))
        .drop("_words", "_twos", "_fours", "_fives")
    )


def keep_low(hashes: str | Column, scale: int = SCALE) -> Column:
    """The distinct hashes in the lowest of ``scale`` equal parts, in order.

    If there are none, the smallest hash stays, so that no text with words has an empty
    fingerprint.
    """
    limit = -(1 << 63) + (1 << 64) // scale
    low = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < limit)))
    return F.when((F.size(low) == 0) & (F.size(hashes) > 0), F.array(F.array_min(hashes))).otherwise(low)


def merge(a: str | Column, b: str | Column, scale: int = SCALE) -> Column:
    """The fingerprint of two texts together, but for shingles across their border."""
    return keep_low(F.array_union(a, b), scale)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity of two texts; 1 if neither has words."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: str | Column, b: str | Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def add_fingerprint(rows: DataFrame, text: str, out: str, scale: int = SCALE) -> DataFrame:
    """``rows`` with the fingerprint of ``text``, an array of hashes, as ``out``."""
    return add_shingles(rows, text, "_shingles").withColumn(out, keep_low("_shingles", scale)).drop("_shingles")


def as_text(fingerprint: str | Column) -> Column:
    """A fingerprint as hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, F.hex), " ")


def following_ids(docs: DataFrame) -> DataFrame:
    """``before`` and ``id``: each id and the next smaller one; the largest follows the smallest.

    ``longest`` is the number of characters of the longest text with the id ``before``.
    """
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.char_length("text")).alias("longest"))
    numbered = number_in_order(ids, F.desc("doc_id"))
    total = numbered.count()
    after = numbered.select(F.col("doc_id").alias("id"), F.pmod(F.col("number") - 1, F.lit(max(total, 1))).alias("number"))
    return numbered.withColumnRenamed("doc_id", "before").join(after, "number").drop("number")


def compare_edits(docs: DataFrame, scale: int = SCALE) -> DataFrame:
    """How fingerprints react to an edit: one row per row of ``docs`` (``doc_id``, ``text``).

    The edit replaces the last third of the characters by the beginning of the next document,
    in falling order of ids. Columns: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited text and to the next document) and ``kept_by_edit`` (share of the text's shingles
    that are left). A null text counts as empty. Where rows repeat an id with different
    texts, one of them stands for the id as the next document. A row without an id has no
    next document: its last third is only removed, and ``near_next`` is null. An empty
    table gives an empty result.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = following_ids(rows)
    # Both sides of the join below read this one shuffle.
    dealt = rows.where("doc_id is not null").repartition("doc_id")
    one = dealt.groupBy("doc_id").agg(F.min("text").alias("next"))
    starts = (
        add_fingerprint(one, "next", "next_marks", scale)
        .join(following, F.col("doc_id") == F.col("id"))
        .select("before", F.substring("next", F.lit(1), F.floor(F.col("longest") / 3).cast("int")).alias("start"), "next_marks")
    )
    pairs = dealt.join(starts, F.col("doc_id") == F.col("before")).drop("before")
    alone = rows.where("doc_id is null").select("*", F.lit("").alias("start"), F.lit(None).cast("array<long>").alias("next_marks"))
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("start", F.lit(1), third))
    joined = add_fingerprint(pairs.unionByName(alone), "text", "marks", scale).select(
        "doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "marks", "next_marks"
    )
    return add_fingerprint(joined, "edited", "edited_marks", scale).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("marks").alias("fingerprint"),
        as_text("edited_marks").alias("edited_fingerprint"),
        likeness("marks", "edited_marks").alias("near_edited"),
        likeness("marks", "next_marks").alias("near_next"),
        containment("marks", "edited_marks").alias("kept_by_edit"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the table ``documents``, before and after an edit."""
    return compare_edits(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
