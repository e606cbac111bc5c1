"""Document operators against brute force, on small and odd tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from resalekit.llm import exact_dedup, near_dedup, packing, quality_rules, sentence_pieces, sharding, span_dedup, token_ids, weak_labels
from resalekit.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def test_measures_match_brute_force(odd_docs):
    def brute(text):
        words, lines, again = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                again += line in lines
                lines.add(line)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)]

    got = quality_rules.judge_documents(odd_docs).select("doc.doc_id", "doc.text", "measures.*", "kept").collect()
    assert len(got) == odd_docs.count()
    assert all(list(r)[2:7] == brute(r.text) for r in got)
    kept = {r.doc_id: r.kept for r in got}
    assert kept[0] and not kept[400] and not kept[406]


def test_exact_copies_match_brute_force(odd_docs):
    groups = defaultdict(list)
    for doc_id, text in rows_of(odd_docs):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = Counter((m[3], min(g)[3], len(g)) for g in groups.values() for m in g)
    got = exact_dedup.group_copies(odd_docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == expected
    assert exact_dedup.drop_copies(odd_docs).count() == len(groups)


def test_buckets_split_until_their_keys_fit():
    counts = {0: 90, 1: 20, 5: 10, 9000: 100}
    buckets = exact_dedup.split_buckets(counts, 100, 14)
    assert sum(width for _, width, _ in buckets) == 1 << 14
    sizes = [sum(n for s, n in counts.items() if f <= s < f + w) for f, w, _ in buckets]
    assert sizes == [n for _, _, n in buckets]
    assert max(sizes) <= 100 and sum(sizes) == 220


def test_copies_are_grouped_and_found_by_bucket(odd_docs):
    """A directory without some slots hides their texts, as only its buckets are searched."""
    docs = odd_docs.select("doc_id", "text")
    directory = exact_dedup.build_directory(exact_dedup.write_entries(docs), capacity=5)
    whole = exact_dedup.build_index(docs, directory)
    bucket = whole.first().bucket
    part = exact_dedup.build_index(docs, replace(directory, slots=directory.slots.where(f"bucket = {bucket}")))
    assert whole.select("bucket").distinct().count() > 1
    assert sorted(part.collect()) == sorted(whole.where(f"bucket = {bucket}").collect())


def test_the_directory_grows_with_the_keys_and_tasks_own_ranges(spark):
    """Made-up texts, one of which has a third of all rows."""
    texts = [f"text {i}" for i in range(1000)] + ["busy " * 9] * 500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    entries = exact_dedup.write_entries(docs)
    depths = [exact_dedup.build_directory(entries, capacity).depth for capacity in (2000, 200, 20)]
    assert depths[0] < depths[1] < depths[2]
    directory = exact_dedup.build_directory(entries, 20)
    held = exact_dedup.with_bucket(entries.select("key").distinct(), directory).collect()
    assert max(Counter(r.bucket for r in held).values()) <= 20
    by_key = [r.owner for r in sorted(held, key=lambda r: r.key % (1 << 64))]
    assert by_key == sorted(by_key) and len(set(by_key)) == directory.tasks
    assert directory.busy.count() == 1
    got = exact_dedup.group_copies(docs, 20).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(i, i, 1) if i < 1000 else (i, 1000, 500) for i in range(1500)}


def near_brute(rows, percent):
    sets = {}
    for doc_id, text in rows:
        if doc_id is not None:
            words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("max_shingles", [near_dedup.MAX_SHINGLES, 300])
def test_near_components_match_brute_force(odd_docs, max_shingles):
    expected = near_brute(rows_of(odd_docs), 85)
    got = near_dedup.near_components(odd_docs, 85, max_shingles).collect()
    assert len(got) == odd_docs.count()
    assert all((r.n_shingles, r.component_id) == expected[r.doc_id] for r in got if r.doc_id is not None)
    assert all(r.kept and r.component_id is None for r in got if r.doc_id is None)


def test_near_copies_are_found_in_full_clusters(spark):
    """Made-up pages: pairs on one template, and pairs of texts that are too long for one task."""
    rows = []
    for pair in range(150):
        own = [f"own{pair}x{k}" for k in range(60)]
        page = [f"t{k}" for k in range(140)] + own
        rows += [(2 * pair, " ".join(page)), (2 * pair + 1, " ".join([*page[:-14], *[f"new{pair}x{k}" for k in range(14)]]))]
    for pair in range(40):
        text = [f"long{pair}x{k}" for k in range(2600)]
        rows += [(1000 + 2 * pair, " ".join(text)), (1001 + 2 * pair, " ".join([*text[:-200], *[f"end{pair}x{k}" for k in range(200)]]))]
    got = near_dedup.near_components(spark.createDataFrame(rows, "doc_id long, text string"), 85, 2000).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_repeated_passages_stay_once(spark):
    passage = " ".join(f"p{i}" for i in range(45)) + ". Short end here."
    docs = spark.createDataFrame(
        [(1, f"First one.\n{passage}\nTail one."), (2, f"Second one.\n{passage}\nTail two."), (3, "All clean here."), (4, None), (5, passage)],
        "doc_id long, text string",
    )
    got = {r.doc_id: r.clean_text for r in span_dedup.remove_repeated_spans(docs).select("doc.doc_id", "clean_text").collect()}
    assert got == {1: f"First one.\n{passage}\nTail one.", 2: "Second one.\nTail two.", 3: "All clean here.", 4: None, 5: ""}


def test_passages_are_found_in_mid_sentence(spark):
    """Made-up texts that share 50 words, which neither begin nor end a sentence."""
    rows = []
    for k in range(40):
        passage = " ".join(f"p{k}x{i}" for i in range(50))
        rows += [(2 * k, f"One text {k} begins {passage} and goes on."), (2 * k + 1, f"another{k} {passage} without an end{k}")]
    got = span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).select("doc.*", "clean_text").collect()
    for r in got:
        if r.doc_id % 2 == 0:
            assert r.clean_text == r.text
        else:
            words = r.clean_text.split()
            assert words[0] == r.text.split()[0] and words[-3:] == r.text.split()[-3:]
            assert len(words) <= 4 + 2 * (span_dedup.STRETCH - 1)


def test_token_ids_round_trip(odd_docs, scratch):
    text = token_ids.tokenizer_json()
    tokenizer = Tokenizer.from_str(text)
    assert len(tokenizer.encode("<|endoftext|>", add_special_tokens=False).ids) == 1
    for bits in (False, True):
        path = f"{scratch}/ids-{bits}"
        token_ids.write_token_ids(odd_docs, path, text, bits=bits, segment=3000)
        got = sorted(token_ids.read_token_ids(odd_docs.sparkSession, path).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in got] == sorted((i for i, _ in rows_of(odd_docs)), key=lambda i: (i is not None, i or 0))
        expected = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2) for i, t in rows_of(odd_docs))
        assert Counter((r.doc_id, *r.ids) for r in got) == expected
        start = 0
        for r in got:
            assert r.start == start and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            start += r.n_tokens


def test_pieces_equal_the_library(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sentence_pieces.encode_documents(odd_docs, path).collect()
    assert Counter((r.doc_id, *r.pieces) for r in got) == Counter((i, *library.encode(t or "")) for i, t in rows_of(odd_docs))
    assert all(r.restored for r in got)


def test_shards_are_even_and_keep_copies_together(odd_docs):
    got = sharding.shard_documents(odd_docs, 4).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == odd_docs.count() and max(sizes) - min(sizes) <= 1


def test_packing_is_whole_and_fits():
    sizes = np.random.default_rng(1).integers(1, 8193, 3000)
    bins, offsets, lengths = packing.pack(sizes)
    for b in np.unique(bins):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert offsets[own].tolist() == [0, *np.cumsum(sizes[own])[:-1]] and sizes[own].sum() <= lengths[own[0]]
    first = np.unique(bins, return_index=True)[1]
    only = packing.pack(sizes, [8192])
    single = np.unique(only[0], return_index=True)[1]
    cost = sum(map(packing.sequence_cost, lengths[first].tolist()))
    assert cost < sum(map(packing.sequence_cost, only[2][single].tolist()))


def test_long_documents_are_packed_in_pieces(odd_docs):
    got = packing.pack_texts(odd_docs).toPandas()
    assert len(got.doc_id.drop_duplicates()) == odd_docs.select("doc_id").distinct().count()
    long = got[got.doc_id == 404].sort_values("piece")
    assert len(long) > 1 and long.start.tolist() == [0, *np.cumsum(long.n_tokens)[:-1]]


def test_scores_agree_with_held_out_labels(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    got = weak_labels.score_documents(docs).join(labels, "doc_id").toPandas()
    assert ((got.weak_label > 0.5) == (got.quality == 1)).mean() > 0.97
    assert got[got.quality == 1].kept.mean() > 0.98


def test_empty_tables_give_empty_results(no_docs, scratch):
    for run in (
        quality_rules.judge_documents, quality_rules.keep_good_documents, exact_dedup.group_copies, exact_dedup.drop_copies,
        near_dedup.near_components, near_dedup.drop_near_copies, span_dedup.remove_repeated_spans, span_dedup.strip_repeated_spans,
        sharding.shard_documents, packing.pack_texts, weak_labels.score_documents,
    ):
        assert run(no_docs).count() == 0, run


def test_filters_keep_all_columns(odd_docs):
    for run in (quality_rules.keep_good_documents, exact_dedup.drop_copies, near_dedup.drop_near_copies, span_dedup.strip_repeated_spans):
        got = run(odd_docs)
        assert got.columns == odd_docs.columns
        assert 0 < got.count() <= odd_docs.count()
        assert got.select("shard", "kept", "count").distinct().collect() == [("s", 1, 9)]
    assert weak_labels.score_documents(odd_docs).count() == odd_docs.count()
