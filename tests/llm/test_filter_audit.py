"""The filter audit against a plain recount of every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from resalekit.llm import filter_audit
from resalekit.llm.text_trie import TextTrie


def recount(docs, labels):
    """Apply the filters in every order, document by document."""
    first = {}
    for doc_id, _, text in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}

    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and doc_id > first[text],
        }
        return "".join(f for f, failed in out.items() if failed)

    judged = [(part or "", doc_id, fails(doc_id, text or "")) for doc_id, part, text in docs]
    rows, shapley = {}, Counter()
    for part in {p for p, _, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(d, f) for p, d, f in judged if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [(d, f) for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                shapley[part, name] += len(out)
                rows[part, order, step] = (
                    len(left),
                    len(out),
                    sum(name in f for _, f in gone),
                    sum(f == name for p, _, f in judged if p == part),
                    sum(d in good for d, _ in out),
                    sum(d in toxic for d, _ in out),
                )
                gone += out
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def made_up_documents():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Caps", "é", "中文"]

    def text(n, vocabulary=words):
        return " ".join(rng.choices(vocabulary, k=n))

    common = text(150)
    docs = [(i, f"s{i % 3}", text(rng.choice([20, 250]))) for i in range(60)]
    docs += [(100 + i, "s1", text(250, words[:20]) + rng.choice(["", " 5%", " ABC" * 20])) for i in range(30)]
    docs += [(200 + i, rng.choice(["s0", None, ""]), common + text(60)) for i in range(40)]
    docs += [(300 + i, f"s{i % 4}", docs[rng.randrange(130)][2]) for i in range(60)]
    docs += [(17, "s2", docs[40][2]), (17, "s2", docs[40][2]), (None, "s0", docs[0][2]), (None, None, None)]
    docs += [(400, None, None), (401, "s0", ""), (402, "s1", " \n"), (403, "s1", "é" * 70_000), (404, "s2", "é" * 70_000)]
    rng.shuffle(docs)
    return docs


def test_every_order_agrees_with_a_recount(spark):
    docs = made_up_documents()
    labels = [(i, i % 2, (i // 2) % 2) for i in range(0, 420, 3)] + [(3, 1, None), (6, None, 1), (None, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, part string, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    expected = recount(docs, labels)
    # A small limit makes prefixes grow and tries end early.
    for max_bytes in (filter_audit.MAX_TRIE_BYTES, 2_000):
        masks = filter_audit.failure_masks(table.repartition(5), max_bytes)
        rows = filter_audit.audit_orders(filter_audit.count_masks(masks, marks)).collect()
        assert len(rows) == len(expected)
        assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in rows} == expected


def test_no_documents(spark, no_docs):
    masks = filter_audit.failure_masks(no_docs.withColumnRenamed("source", "part"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.count_masks(masks, labels)).count() == 0


def test_trie_holds_the_smallest_id_of_each_text():
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab", k=rng.randrange(12))).encode() for _ in range(2_000)]
    trie = TextTrie()
    ends = [trie.insert(t, 10_000 - i) for i, t in enumerate(texts)]
    last = {t: 10_000 - i for i, t in enumerate(texts)}
    assert [trie.smallest[e] for e in ends] == [last[t] for t in texts]
    assert len(set(ends)) == len(set(texts))
