"""Words are encoded once, also in a corpus with very many different ones."""

from __future__ import annotations

import pyarrow as pa

from resalekit.llm.token_ids import WordCache, tokenizer_json


def test_words_of_a_diverse_corpus_are_encoded_once(monkeypatch):
    learned = []
    learn = WordCache._learn
    monkeypatch.setattr(WordCache, "_learn", lambda self, words: learned.extend(words) or learn(self, words))
    cache = WordCache(tokenizer_json())
    texts = pa.array(["".join(f" {i:x}" for i in range(low, low + 60_000)) for low in range(0, 240_000, 60_000)])
    counts = [cache.count(texts[i : i + 1])[0] for i in (0, 1, 2, 3, 0, 1, 2, 3)]
    assert counts[:4] == counts[4:]
    assert len(learned) == len(set(learned)) >= 240_000
