"""A quality classifier that is trained without labels.

Several simple labellers vote on every document: good, bad or no vote. They overlap, and
none is always right. Expectation-maximisation finds how reliable each one is from how
often they agree, and from that the chance that a document is good. These chances then
train a linear scorer on hashed words and word endings, which also judges documents on
which the labellers are silent.

All documents count in the expectation-maximisation: it only needs the number of documents
with each combination of votes, of which there are at most ``3 ** 8``. The scorer is fitted
on a sample of about ``max_training`` documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.words import mix64, slices, split_words, utf8_buffer
from resalekit.sources.tables import read_table

LABELLERS = (
    "symbols", "words_with_symbols", "capitals", "variety", "doubled_words", "word_length", "punctuation", "short_words"
)
# Shares of fewer words say little, so shorter texts get no vote on them.
FEW_WORDS = 20
NO_VOTE, BAD, GOOD = 0, 1, 2
BUCKETS = 1 << 16
MAX_TRAINING = 20_000

_SYMBOL, _UPPER, _LETTER, _STOP = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>{}[]\\^~=+_@")] = True
_UPPER[ord("A") : ord("Z") + 1] = True
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
_STOP[list(b".,;:!?")] = True


def _vote(value: np.ndarray, good: tuple[float, float], fair: tuple[float, float]) -> np.ndarray:
    """Good inside ``good``, bad outside ``fair``, no vote between them."""
    inside = (value >= good[0]) & (value <= good[1])
    return np.where(inside, GOOD, np.where((value < fair[0]) | (value > fair[1]), BAD, NO_VOTE))


def read_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Votes of each text (a row per text), hashed features, and where each text's end."""
    data, offsets = utf8_buffer(texts)
    words = split_words(texts)
    n = np.maximum(np.diff(words.bounds), 1)

    def share(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    lengths = words.ends - words.starts
    variety = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])])
    finals = data[words.ends - 1] if len(data) else data
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    marked = symbols[words.ends] > symbols[words.starts]
    doubled = np.zeros(len(lengths), bool)
    doubled[1:] = words.hashes[1:] == words.hashes[:-1]
    votes = np.stack(
        [
            _vote(share(_SYMBOL[data], offsets) / n, (0, 0.02), (0, 0.1)),
            _vote(share(marked, words.bounds) / n, (0, 0.02), (0, 0.1)),
            _vote(share(_UPPER[data], offsets) / np.maximum(share(_LETTER[data], offsets), 1), (0, 0.15), (0, 0.4)),
            _vote(variety / np.sqrt(n), (4, np.inf), (2, np.inf)),
            _vote(share(doubled, words.bounds) / n, (0, 0.05), (0, 0.2)),
            _vote(share(lengths, words.bounds) / n, (3, 9), (2.5, 12)),
            _vote(share(_STOP[finals], words.bounds) / n, (0.02, 0.3), (0.005, 0.6)),
            _vote(share(lengths <= 3, words.bounds) / n, (0.2, 0.6), (0.1, 0.8)),
        ],
        axis=1,
    )
    votes[n < FEW_WORDS, 3:] = NO_VOTE
    votes[np.diff(words.bounds) == 0] = BAD
    # Two features a word: the word itself, and its last two bytes with its length.
    tail = data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) if len(data) else words.hashes
    ending = mix64(tail * np.uint64(1 << 16) + finals * np.uint64(1 << 8) + np.minimum(lengths, 15).astype(np.uint64))
    features = np.stack([words.hashes % np.uint64(BUCKETS), ending % np.uint64(BUCKETS)], axis=1).ravel()
    return votes, features.astype(np.int64), 2 * words.bounds[1:]


def vote_code(votes: np.ndarray) -> np.ndarray:
    return votes @ (3 ** np.arange(len(LABELLERS)))


def fit_labellers(codes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the labellers from how many documents have each combination of votes.

    Returns ``P(vote | label)`` as ``[labeller, label, vote]``, and the chance of a good
    document for every combination. Labellers are taken to err independently, and no vote
    tells nothing. The start
    trusts the majority, which also settles which of the two labels is the good one.
    """
    n = len(LABELLERS)
    votes = codes[:, None] // 3 ** np.arange(n) % 3
    good = np.where((votes == BAD).any(axis=1), 0.05, 0.95)
    every = np.arange(3**n)[:, None] // 3 ** np.arange(n) % 3
    chances, prior = np.ones((n, 2, 3)), 0.5

    def posterior(rows: np.ndarray) -> np.ndarray:
        logs = np.log(chances[np.arange(n), :, rows]).sum(axis=1) + np.log([1 - prior, prior])
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))

    for _ in range(rounds if len(codes) else 0):
        weights = np.stack([counts * (1 - good), counts * good])
        for vote in (BAD, GOOD):
            chances[:, :, vote] = ((votes == vote).T @ weights.T) + 1.0
        chances /= chances[:, :, [BAD, GOOD]].sum(axis=2, keepdims=True)
        chances[:, :, NO_VOTE] = 1.0
        prior = float(np.clip(weights[1].sum() / counts.sum(), 1e-3, 1 - 1e-3))
        before, good = good, posterior(votes)
        if np.abs(good - before).max() < 1e-6:
            break
    return chances, posterior(every)


def _scores(weights: np.ndarray, features: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.diff(np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])[np.append(0, ends)])
    n = np.maximum(np.diff(ends, prepend=0), 1)
    return 1 / (1 + np.exp(-np.clip(sums / n, -50, 50)))


def fit_scorer(features: np.ndarray, ends: np.ndarray, targets: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of a logistic regression on feature shares, by AdaGrad on the whole sample."""
    n = np.maximum(np.diff(ends, prepend=0), 1)
    row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-12)
    for _ in range(steps):
        error = (_scores(weights, features, ends) - targets) / n
        gradient = np.bincount(features, error[row], BUCKETS)
        squares += gradient**2
        weights -= 2.0 * gradient / np.sqrt(squares)
    return weights


def score_documents(docs: DataFrame, max_training: int = MAX_TRAINING, trainers: int = 8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): is it good text?

    Columns: ``doc_id``, ``weak_label`` (the chance by the labellers' votes), ``score`` (that by
    the scorer) and ``kept`` (a score of 0.5 or more). A text without words is bad. Equal texts
    get equal scores; an empty table gives an empty result.

    ``trainers`` tasks fit the scorer on a part of the sample each, and their weights are
    averaged.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            for low, high in slices(batch["text"]):
                total += np.bincount(vote_code(read_texts(batch["text"][low:high])[0]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["code", "n"])

    seen = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    total = int(seen["n"].sum())
    good = fit_labellers(seen["code"].to_numpy(np.int64), seen["n"].to_numpy(np.float64))[1]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [read_texts(b["text"][low:high]) for b in batches for low, high in slices(b["text"])]
        if parts:
            starts = np.cumsum([0, *(len(p[1]) for p in parts)])
            ends = np.concatenate([p[2] + s for p, s in zip(parts, starts)])
            weights = fit_scorer(np.concatenate([p[1] for p in parts]), ends, good[vote_code(np.concatenate([p[0] for p in parts]))])
            yield pa.RecordBatch.from_pylist([{"weights": weights.tolist()}])

    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_training / max(total, 1)))
    sample = docs.where(drawn).select("text").repartition(trainers)
    fitted = [np.array(r["weights"]) for r in sample.mapInArrow(train, "weights array<double>").collect()]
    shared = docs.sparkSession.sparkContext.broadcast((good, np.mean(fitted, axis=0) if fitted else np.zeros(BUCKETS)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, weights = shared.value
        for batch in batches:
            for low, high in slices(batch["text"]):
                votes, features, ends = read_texts(batch["text"][low:high])
                scores = np.where(np.diff(ends, prepend=0) > 0, _scores(weights, features, ends), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][low:high], pa.array(good[vote_code(votes)]), pa.array(scores), pa.array(scores >= 0.5)],
                    ["doc_id", "weak_label", "score", "kept"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, weak_label double, score double, kept boolean")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the table ``documents``."""
    return score_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
