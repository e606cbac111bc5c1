"""Near-duplicate documents: an LSH forest proposes, full shingle sets decide.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. The work grows with the documents, not with their pairs:

1. Each document's shingle set gives a MinHash signature and a key of the whole set.
   Documents with equal sets form one class, and only its smallest id goes on.
2. The forest sorts the classes in several orders, one per tree, each by another part
   of the signature. Neighbours that share a long enough prefix lie in one region, and
   overlapping regions of all trees join into clusters.
3. Sets are compared inside a cluster. A cluster that is too large for one task is first
   searched in part, to link the bulk of large groups at little cost: each tree sorts it by
   long labels, and neighbours with the longest common prefixes are compared. A region that
   is too full is cut where its neighbours are least alike, so its depth adapts to how crowded
   it is. What is too full at the greatest depth is compared in blocks, all of which hold the
   region's first member.
4. The rest of such a cluster follows without loss. Two sets that are alike share one of
   their rarest shingles, so sets that share none part ways, and what still hangs together
   is compared block by block. Only pairs that step 3 has already joined are left out.
5. Linked classes join into components.

Sets are only compared as a whole, so no false link remains. A link is missed only if
no tree brings its two documents together in step 2, whatever the size of their cluster:
at a similarity of 0.85 and the default forest of 16 trees with prefixes of 4, that is a
chance of about 7 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.components import connected_components
from resalekit.llm.grouping import key_runs
from resalekit.llm.words import mix64, releasing, shingles, slices, split_words
from resalekit.session import new_run_dir
from resalekit.sources.tables import read_table

TREES = 16
MIN_DEPTH = 4
SIGNATURE = TREES * MIN_DEPTH
MAX_DEPTH = 16
# Sorted labels that one task holds at a time, about 100 bytes each.
MAX_LABELS = 200_000
# Shingles that one task compares at a time, 8 bytes each; a longer text stands alone.
MAX_SHINGLES = 1_000_000
# Shingles are counted by the first bits of their hashes, to tell rare from common ones.
COUNT_BITS = 20

_FACTORS = mix64(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            sets, bounds = shingles(split_words(batch["text"][low:high], lower=True))
            sizes = np.diff(bounds)
            signature = np.zeros((high - low, SIGNATURE), np.uint32)
            full = np.flatnonzero(sizes)
            if len(full):
                for k, factor in enumerate(_FACTORS):
                    hashed = ((sets * factor) >> np.uint64(32)).astype(np.uint32)
                    signature[full, k] = np.minimum.reduceat(hashed, bounds[:-1][full])
            lists = pa.ListArray.from_arrays(
                np.arange(0, signature.size + 1, SIGNATURE, dtype=np.int32), pa.array(signature.view(np.int32).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"][low:high],
                    pa.array(sizes),
                    pa.array(_sums(mix64(sets), bounds).view(np.int64)),
                    pa.array(_sums(mix64(sets ^ np.uint64(0x5BD1E995)), bounds).view(np.int64)),
                    lists,
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def _region_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each row of a sorted stream to the first row of its region.

    The first and the last region of the stream may go on in other tasks: their heads
    are returned with the region's key instead of a partner.
    """

    def rows(a, b, region):
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(region, pa.int64())], ["a", "b", "region"]
        )

    region, head, first = None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        regions, nodes = batch["region"].to_numpy(), batch["node"].to_numpy()
        new = np.ones(len(nodes), bool)
        new[1:] = regions[1:] != regions[:-1]
        new[0] = regions[0] != region
        at = np.maximum.accumulate(np.where(new, np.arange(len(nodes)), -1))
        heads = np.where(at >= 0, nodes[np.maximum(at, 0)], head if head is not None else 0)
        if first:
            yield rows([nodes[0]], [None], [regions[0]])
            first = False
        yield rows(nodes[~new], heads[~new], np.ma.masked_all(int((~new).sum()), np.int64))
        region, head = regions[-1], heads[-1]
    if not first:
        yield rows([head], [None], [region])


def _loose_links(classes: DataFrame) -> DataFrame:
    """Links between classes that share a region of any tree."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    # The label of a tree is its own part of the signature, then the parts after it.
    label = F.slice(F.concat("signature", "signature"), F.col("tree") * MIN_DEPTH + 1, MIN_DEPTH)
    ordered = (
        classes.select("node", "signature", tree.alias("tree"))
        .select("tree", label.alias("label"), "node")
        .repartitionByRange("tree", "label", "node")
        .sortWithinPartitions("tree", "label", "node")
        .select("node", F.xxhash64("tree", "label").alias("region"))
    )
    path = f"{new_run_dir(classes.sparkSession, 'near-duplicates')}/links"
    ordered.mapInArrow(releasing(_region_links), "a long, b long, region long").write.parquet(path)
    links = classes.sparkSession.read.parquet(path)
    # Two heads per task at most, so these rows are few.
    ends = links.where("region is not null").select("a", "region")
    joined = ends.join(ends.groupBy("region").agg(F.min("a").alias("b")), "region").select("a", "b")
    return links.where("region is null").select("a", "b").unionByName(joined).where("a <> b")


def _clusters(classes: DataFrame) -> DataFrame:
    """``classes`` that share a region with others, with ``cluster`` and its ``weight`` in shingles."""
    clusters = connected_components(_loose_links(classes)).withColumnRenamed("component", "cluster")
    members = classes.join(clusters, "node")
    weights = members.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"))
    return members.join(weights, "cluster")


def adaptive_regions(common: np.ndarray, weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Regions of sorted labels, as ``(first, end)``, each as shallow as its weight allows.

    ``common[i]`` is the length of the longest common prefix of rows ``i - 1`` and ``i``. A
    region heavier than ``limit`` is cut at its least alike neighbours, which leaves regions
    with longer prefixes. Only rows with the same label of full length stay together whatever
    they weigh. Rows without a neighbour at ``MIN_DEPTH`` are in no region.
    """
    total = np.concatenate([[0], np.cumsum(weights)])
    regions, todo = [], [(0, len(weights))]
    while todo:
        first, end = todo.pop()
        if end - first < 2:
            continue
        inner = common[first + 1 : end]
        depth = inner.min()
        if depth >= MIN_DEPTH and (depth == MAX_DEPTH or total[end] - total[first] <= limit):
            regions.append((first, end))
            continue
        cuts = np.concatenate([[first], np.flatnonzero(inner == depth) + first + 1, [end]])
        wide = np.flatnonzero(np.diff(cuts) > 1)
        todo.extend(zip(cuts[wide].tolist(), cuts[wide + 1].tolist()))
    return regions


def _prefix_regions(max_shingles: int):
    """A function that reads the sorted labels of all trees and returns the regions' members."""

    def find(rows: pa.Table) -> pa.RecordBatch:
        node, weights = rows["node"].to_numpy(), rows["n_shingles"].to_numpy()
        labels = np.concatenate([c.flatten().to_numpy() for c in rows["label"].chunks]).reshape(-1, MAX_DEPTH)
        # A column of False ends every comparison, so its place is the prefix's length.
        same = np.zeros((len(node), MAX_DEPTH + 1), bool)
        same[1:, :-1] = labels[1:] == labels[:-1]
        common = np.argmin(same, axis=1)
        for key in ("cluster", "tree"):
            values = rows[key].to_numpy()
            common[1:][values[1:] != values[:-1]] = -1
        tree, found = rows["tree"].to_numpy(), [np.zeros((4, 0), np.int64)]
        for first, end in adaptive_regions(common, weights, max_shingles):
            block = np.cumsum(weights[first:end]) // max_shingles
            # Every block also holds the first row, which joins them.
            extra = np.setdiff1d(block, block[:1])
            within = np.concatenate([node[first:end], np.full(len(extra), node[first])])
            key = [np.full(len(within), tree[first]), np.full(len(within), node[first])]
            found.append(np.stack([within, *key, np.concatenate([block, extra])]))
        columns = [pa.array(c) for c in np.concatenate(found, axis=1)]
        return pa.RecordBatch.from_arrays(columns, ["node", "tree", "head", "block"])

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n >= MAX_LABELS:
                yield find(pa.Table.from_batches(held))
                held, n = [], 0
        if held:
            yield find(pa.Table.from_batches(held))

    return regions


def _regions(members: DataFrame, max_shingles: int) -> DataFrame:
    """``node`` and ``region``: which classes are compared with each other first.

    This is all of a cluster that fits one task, and a part of the pairs of a larger one. There,
    each tree sorts the classes by long labels, and neighbours with the longest common prefixes
    are compared. A region that two tasks share, or two runs of ``MAX_LABELS`` rows, is cut.
    """
    small = members.where(F.col("weight") <= max_shingles).select("node", F.xxhash64("cluster").alias("region"))
    order = ["cluster", "tree", "label", "node"]
    label = F.slice(F.concat("signature", "signature"), F.col("tree") * MIN_DEPTH + 1, MAX_DEPTH)
    deep = (
        members.where(F.col("weight") > max_shingles)
        .select("node", "n_shingles", "cluster", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
        .select(*order[:2], label.alias("label"), "node", "n_shingles")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(releasing(_prefix_regions(max_shingles)), "node long, tree long, head long, block long")
    )
    return small.unionByName(deep.select("node", F.xxhash64("tree", "head", "block").alias("region"))).distinct()


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            sets, bounds = shingles(split_words(batch["text"][low:high], lower=True))
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["node"][low:high], lists], ["node", "shingles"])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def link_sets(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set of its component, where sets are linked at ``percent``.

    Set ``i`` is ``values[bounds[i]:bounds[i + 1]]``, without repeats and not empty. Sets
    that are alike share one of their rarest values, so a set is only compared with those
    that hold such a value among their own rarest and have no component yet. Many unlike
    sets thus cost little more than their values.
    """
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    codes, sizes = codes.astype(np.int32), np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    order = np.lexsort((codes, counts[codes], owner))
    # At least ``percent`` of a set is common, so its first common value has so many after it.
    rare = np.arange(len(codes)) - bounds[owner] <= (sizes - -(-percent * sizes // 100))[owner]
    rarest, holder = codes[order[rare]], owner[rare]
    del order, owner, rare
    first = np.searchsorted(holder, np.arange(len(sizes) + 1))
    holders = holder[np.argsort(rarest, kind="stable")]
    # Sets without a component among the holders of each value.
    free = np.bincount(rarest, minlength=len(counts))
    starts, n_holders = np.cumsum(free) - free, free.copy()

    root = np.full(len(sizes), -1)
    mine = np.zeros(len(counts), bool)
    for seed in range(len(sizes)):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        free[rarest[first[seed] : first[seed + 1]]] -= 1
        found = [seed]
        while found:
            at = found.pop()
            keys = rarest[first[at] : first[at + 1]]
            keys = keys[free[keys] > 0]
            if not len(keys):
                continue
            near = holders[_ranges(starts[keys], n_holders[keys])]
            near = np.unique(near[root[near] < 0])
            own = codes[bounds[at] : bounds[at + 1]]
            mine[own] = True
            ends = np.cumsum(sizes[near])
            shared = np.add.reduceat(mine[codes[_ranges(bounds[near], sizes[near])]], ends - sizes[near], dtype=np.int64)
            mine[own] = False
            linked = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            root[linked] = seed
            np.subtract.at(free, rarest[_ranges(first[linked], first[linked + 1] - first[linked])], 1)
            found.extend(linked.tolist())
    return root


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("node"), "text").join(nodes, "node").dropDuplicates(["node"])


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for low, high in slices(batch["text"]):
            sets, _ = shingles(split_words(batch["text"][low:high], lower=True))
            counts += np.bincount((sets >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
    slot = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[slot])], ["slot", "n"])


def rare_shingles(sets: np.ndarray, bounds: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """The rarest shingles of each set: the set's number, the shingle, and whether it is ``leading``.

    Of two sets that are alike at ``percent``, the smaller one has a leading shingle that is
    among the rarest of the larger one. The proof needs one order of all shingles, not
    exact counts: the first common shingle in that order has all others after it.
    """
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((sets, counts[(sets >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], text))
    place = np.arange(len(sets)) - bounds[text]
    # At least so many shingles are common: 2p / (100 + p) of the smaller set, p / 100 of the larger.
    leading = place <= (sizes - -(-2 * percent * sizes // (100 + percent)))[text]
    rare = place <= (sizes - -(-percent * sizes // 100))[text]
    return text[rare], sets[order][rare], leading[rare]


def _rest_regions(docs: DataFrame, members: DataFrame, percent: int, max_shingles: int) -> DataFrame:
    """``node`` and ``region``: all comparisons that are left in clusters too large for one task.

    ``members`` has ``node``, ``n_shingles``, ``cluster`` and ``joined``, the component so far.
    """
    spark = docs.sparkSession
    texts = _texts(docs, members.select("node", "cluster", "joined"))
    found = texts.select("text").mapInArrow(releasing(_shingle_counts), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                sets, bounds = shingles(split_words(batch["text"][low:high], lower=True))
                text, shingle, leading = rare_shingles(sets, bounds, counts, percent)
                own = [batch[c][low:high].take(pa.array(text)) for c in ("node", "cluster", "joined")]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(shingle.view(np.int64)), pa.array(leading)], ["node", "cluster", "joined", "shingle", "leading"]
                )

    path = f"{new_run_dir(spark, 'near-duplicates')}/rare"
    kinds = "node long, cluster long, joined long, shingle long, leading boolean"
    rare = texts.mapInArrow(releasing(entries), kinds).select("node", "joined", "leading", F.xxhash64("cluster", "shingle").alias("shared"))
    rare.write.parquet(path)
    rare = spark.read.parquet(path)
    heads = (
        rare.groupBy("shared")
        .agg(F.min(F.when(F.col("leading"), F.col("node"))).alias("head"), F.min("joined").alias("low"), F.max("joined").alias("high"))
        .where("head is not null and low < high")
        .select("shared", "head")
    )
    groups = connected_components(rare.join(heads, "shared").select("node", "head")).withColumnRenamed("component", "group")
    parts = members.select("node", "n_shingles", "joined").join(groups, "node")
    # The heaviest component of a group needs no comparison with itself.
    sums = parts.groupBy("group", "joined").agg(F.sum("n_shingles").alias("weight"))
    sums = sums.groupBy("group").agg(F.max(F.struct("weight", "joined")).alias("core"), F.sum("weight").alias("weight"))
    half = max(1, max_shingles // 2)
    parts = parts.join(sums, "group").withColumn("whole", F.col("weight") <= max_shingles).checkpoint()
    whole = parts.where("whole").select("node", F.xxhash64("group").alias("region"))
    blocks = parts.where("not whole").select(
        "node",
        "group",
        (F.col("joined") == F.col("core.joined")).alias("in_core"),
        F.ceil(F.col("core.weight") / half).alias("cores"),
        F.ceil((F.col("weight") - F.col("core.weight")) / half).alias("others"),
    )
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("node"), F.when(F.col("in_core"), F.col("cores")).otherwise(F.col("others"))))
    zero = F.lit(0).cast("long")
    core = blocks.where("in_core and others > 0").select(
        "node", "group", F.col("block").alias("a"), F.explode(F.sequence(zero, F.col("others") - 1)).alias("b"), F.lit(True).alias("with_core")
    )
    other = blocks.where("not in_core")
    to_core = other.select(
        "node", "group", F.explode(F.sequence(zero, F.col("cores") - 1)).alias("a"), F.col("block").alias("b"), F.lit(True).alias("with_core")
    )
    to_others = other.withColumn("other", F.explode(F.sequence(zero, F.col("others") - 1))).select(
        "node", "group", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), F.lit(False).alias("with_core")
    )
    split = core.unionByName(to_core).unionByName(to_others)
    return whole.unionByName(split.select("node", F.xxhash64("group", "a", "b", "with_core").alias("region")))


def near_links(docs: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all classes of a region whose sets are alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, ["region"]):
            if run.num_rows < 2:
                continue
            nodes = run["node"].to_numpy()
            sets = run["shingles"].combine_chunks()
            sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
            bounds = sets.offsets.to_numpy().astype(np.int64)
            root = link_sets(sets.flatten().to_numpy(), bounds - bounds[0], percent)
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])

    sets = _texts(docs, regions.select("node").distinct()).mapInArrow(releasing(_shingle_sets), "node long, shingles array<long>")
    return (
        sets.join(regions, "node")
        .repartition("region")
        .sortWithinPartitions("region", "node")
        .mapInArrow(releasing(compare), "a long, b long")
    )


def near_components(docs: DataFrame, percent: int = 85, max_shingles: int = MAX_SHINGLES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its component of near duplicates.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links can
    reach, itself included) and ``kept`` (whether that is the row's own id). A null, empty
    or blank text has no shingles and no links. Rows without a ``doc_id`` take no part:
    they have no component and are kept. Repeated rows are marked alike.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'near-duplicates')}/signatures"
    kinds = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(_signatures), kinds).write.parquet(path)
    signed = spark.read.parquet(path)
    same_set = ["n_shingles", "set_a", "set_b"]
    able = signed.where("doc_id is not null and n_shingles > 0")
    firsts = able.groupBy(*same_set).agg(F.min("doc_id").alias("node"))
    classes = able.join(firsts.select("node"), F.col("doc_id") == F.col("node"), "left_semi")
    classes = classes.withColumnRenamed("doc_id", "node").dropDuplicates(["node"])
    members = _clusters(classes).checkpoint()
    links = near_links(docs, _regions(members, max_shingles).checkpoint(), percent)
    components = connected_components(links)
    large = members.where(F.col("weight") > max_shingles)
    if not large.isEmpty():
        joined = large.join(components, "node", "left").withColumn("joined", F.coalesce("component", "node"))
        joined = joined.select("node", "n_shingles", "cluster", "joined").checkpoint()
        rest = near_links(docs, _rest_regions(docs, joined, percent, max_shingles).checkpoint(), percent)
        components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))
    return (
        signed.drop("signature")
        .join(firsts.join(components, "node", "left"), same_set, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicate documents in the table ``documents``."""
    return near_components(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, with all its columns."""
    dropped = near_components(docs.select("doc_id", "text"), percent).where("not kept").select(F.col("doc_id").alias("id"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("of"))
    return rows.join(dropped, F.col("of") == F.col("id"), "left_anti").select("doc.*")
