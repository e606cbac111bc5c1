"""Encode texts to SentencePiece ids, and decode them, with a batched numpy Viterbi.

Texts are cut into words, and each different word of a batch is encoded once. Words of
equal length advance together, one character at a time: the hashes of all substrings that
end there are looked up among the sorted keys of the pieces, and for every word the best
piece is stored with a pointer to where it starts.

The model merges pairs of pieces in order of their scores. A sequence of pieces is what
such merging gives exactly if merging leaves each two neighbours apart, so a path of the
Viterbi search may only step to a piece that can follow the last one, and a single path
gets through. It gives the ids that the ``sentencepiece`` library gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.words import mix64, slices, take_runs
from resalekit.sources.tables import read_table

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW = (1 << 20) - 1


def _substring_keys(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each end ``1, 2, ...`` the keys of substrings with ``1, 2, ..., longest`` characters.

    ``codes`` has a row of code points for each word.
    """
    keys = np.zeros((len(codes), 0), np.uint64)
    for end in range(codes.shape[1]):
        # A key grows on its right: the substring that ends one character earlier, times a base.
        longer = keys[:, : longest - 1]
        new = np.concatenate([np.zeros((len(codes), 1), np.uint64), longer], axis=1)
        keys = mix64(new * _BASE + codes[:, end, None].astype(np.uint64) + np.uint64(1))
        yield keys


def _code_points(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def _merge(word: str, rank: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """Merge a word pair by pair; returns its pieces and the last pair merged."""
    parts, last = list(word), None
    while len(parts) > 1:
        best = min(range(len(parts) - 1), key=lambda i: rank.get(parts[i] + parts[i + 1], len(rank)))
        if parts[best] + parts[best + 1] not in rank:
            break
        last = (parts[best], parts[best + 1])
        parts[best : best + 2] = ["".join(last)]
    return parts, last


@dataclass
class Pieces:
    """What encoding and decoding need of a model. Pieces are numbered in merge order.

    Number 0 stands for a character that is no piece; then come single characters.
    """

    ids: np.ndarray  # model id of each number
    maybe: np.ndarray  # whether any piece's key has these low bits
    keys: np.ndarray  # sorted substring keys ...
    numbers: np.ndarray  # ... and the pieces they stand for
    left: np.ndarray  # the two pieces that each piece was merged from,
    right: np.ndarray  # or the piece itself for a single character
    maybe_pair: np.ndarray  # whether any pair has these low bits
    pairs: np.ndarray  # sorted ``left * len(ids) + right`` ...
    merged: np.ndarray  # ... and what they merge to
    longest: int
    byte_ids: np.ndarray  # ids of the 256 byte pieces
    spelled: np.ndarray  # bytes of all model ids, joined
    spelled_at: np.ndarray
    tied: dict[str, float]  # scores of pieces of several spaces, which may be equal

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(SPACE in names[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces that continue after a space aren't supported")
        order = sorted(plain, key=lambda i: (len(names[i]) > 1, -model.get_score(i), i))
        rank = {names[i]: k + 1 for k, i in enumerate(order)}
        left, right, whole = np.arange(len(order) + 1), np.arange(len(order) + 1), [0]
        for name, k in rank.items():
            parts, last = _merge(name, rank)
            if len(parts) == 1:
                whole.append(k)
                if last:
                    left[k], right[k] = rank[last[0]], rank[last[1]]
        found = [(names[order[k - 1]], k) for k in whole[1:]]
        keys = np.zeros(len(found), np.uint64)
        lengths = np.array([len(w) for w, _ in found])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            *_, last_keys = _substring_keys(_code_points([found[r][0] for r in rows]), int(length))
            keys[rows] = last_keys[:, -1]
        by_key = np.argsort(keys)
        maybe = np.zeros(_LOW + 1, bool)
        maybe[keys & np.uint64(_LOW)] = True
        joint = np.array([k for _, k in found if left[k] != k], np.int64)
        pair_keys = left[joint] * len(left) + right[joint]
        by_pair = np.argsort(pair_keys)
        maybe_pair = np.zeros(_LOW + 1, bool)
        maybe_pair[pair_keys & _LOW] = True
        spelled = [bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else names[i].replace(SPACE, " ").encode() for i in range(n)]
        return cls(
            ids=np.array([model.unk_id(), *order], np.int32),
            maybe=maybe,
            keys=keys[by_key],
            numbers=np.array([k for _, k in found])[by_key],
            left=left,
            right=right,
            maybe_pair=maybe_pair,
            pairs=pair_keys[by_pair],
            merged=joint[by_pair],
            longest=int(lengths.max()),
            byte_ids=np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32),
            spelled=np.frombuffer(b"".join(spelled), np.uint8),
            spelled_at=np.concatenate([[0], np.cumsum([len(x) for x in spelled])]),
            tied={names[i]: model.get_score(i) for i in plain if len(names[i]) > 1 and not names[i].strip(SPACE)},
        )

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The number of the piece with each key, or -1."""
        out = np.full(keys.shape, -1)
        likely = np.nonzero(self.maybe[keys & np.uint64(_LOW)])
        probes = keys[likely]
        at = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
        out[likely] = np.where(self.keys[at] == probes, self.numbers[at], -1)
        return out

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the characters of ``a`` then ``b`` ends with these two pieces.

        The merges are undone, latest first. At each stage the two pieces that touch must
        not merge earlier than the merge that was undone last.
        """
        apart = np.ones(len(a), bool)
        live = np.arange(len(a))
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), len(self.left) + 1)
        while len(live):
            pair = a * len(self.left) + b
            joins = self.maybe_pair[pair & _LOW]
            likely = np.flatnonzero(joins)
            at = np.minimum(np.searchsorted(self.pairs, pair[likely]), len(self.pairs) - 1)
            joins[likely] = (self.pairs[at] == pair[likely]) & (self.merged[at] < limit[likely])
            apart[live[joins]] = False
            # Undo the later of the two merges; a tie between equal pieces goes to the right one,
            # as the left one was merged first.
            undo_a = (a > b) & (self.right[a] != a)
            undo_b = ~undo_a & (self.left[b] != b)
            undo_a |= ~undo_b & (self.right[a] != a)
            limit = np.where(undo_a, a, np.where(undo_b, b + 1, limit))
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_b, self.left[b], b)
            go = ~joins & (undo_a | undo_b)
            live, a, b, limit = live[go], a[go], b[go], limit[go]
        return apart

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Model ids of words of equal length, all in a row, and how many each word has."""
        codes = _code_points(words)
        n, length = codes.shape
        # By place: the piece that ends there, or -1 where no path does, and where it starts.
        last = np.zeros((n, length + 1), np.int64)
        back = np.zeros((n, length + 1), np.int64)
        for end, keys in enumerate(_substring_keys(codes, self.longest), 1):
            found = self.lookup(keys)
            found[:, 0] = np.maximum(found[:, 0], 0)
            row, size = np.nonzero(found >= 0)
            start, piece = end - size - 1, found[row, size]
            before = last[row, start]
            allowed = (start == 0) | (before >= 0)
            inner = np.flatnonzero(allowed & (start > 0))
            allowed[inner] = self.stay_apart(before[inner], piece[inner])
            best = np.full((n, keys.shape[1]), -1)
            best[row[allowed], size[allowed]] = piece[allowed]
            pick = best.argmax(axis=1)
            last[:, end], back[:, end] = best[np.arange(n), pick], end - 1 - pick
        # Follow the pointers of all words back together, and mark the places on the path.
        on_path = np.zeros((n, length + 1), bool)
        rows, at = np.arange(n), np.full(n, length)
        while len(rows):
            on_path[rows, at] = True
            at = back[rows, at]
            rows, at = rows[at > 0], at[at > 0]
        row, end = np.nonzero(on_path)
        pieces = last[row, end]
        ids, sizes = self.ids[pieces], np.ones(len(row), np.int64)
        if (pieces == 0).any():
            # A character without a piece is spelled in bytes.
            spelled = [
                self.byte_ids[list(words[r][e - 1].encode("utf-8", "replace"))] if not p else ids[k : k + 1]
                for k, (r, e, p) in enumerate(zip(row.tolist(), end.tolist(), pieces.tolist()))
            ]
            ids, sizes = np.concatenate(spelled), np.array([len(x) for x in spelled])
        return ids, np.bincount(row, sizes, n).astype(np.int64)

    def encode_spaces(self, word: str) -> np.ndarray:
        """Ids of a word after several spaces, whose pieces may have equal scores.

        Among equal scores the leftmost pair merges first, which no fixed order of pieces
        can tell. Only the spaces before the last one are concerned.
        """
        rest = word.lstrip(SPACE)
        tail = self.encode_words([SPACE + rest])[0]
        lone = np.array([self.ids[self.lookup(_first_key(SPACE))[0]]], np.int32)
        spaces = len(word) - len(rest)
        if len(tail) == 0 or not rest or tail[0] == lone[0]:
            tail = tail[1:] if rest else tail[:0]
        else:
            spaces -= 1
        parts = [SPACE] * spaces
        while len(parts) > 1:
            scores = [self.tied.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = int(np.argmax(scores))
            if scores[best] == -np.inf:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        heads = [self.ids[self.lookup(_first_key(p))[0]] for p in parts]
        return np.concatenate([np.array(heads, np.int32), tail])


def _first_key(word: str) -> np.ndarray:
    *_, keys = _substring_keys(_code_points([word]), len(word))
    return keys[0, -1:]


class PieceEncoder:
    """Encodes texts with ``Pieces``, each different word once."""

    def __init__(self, pieces: Pieces, max_words: int = 1_000_000):
        self.pieces, self.max_words = pieces, max_words
        self._reset()

    def _reset(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        by_length: dict[int, list[str]] = {}
        order, found, sizes = [], [], []
        for word in words:
            if word.startswith(SPACE * 2):
                order.append(word)
                found.append(self.pieces.encode_spaces(word))
                sizes.append([len(found[-1])])
            elif word:
                by_length.setdefault(len(word), []).append(word)
            else:
                order.append(word)
                sizes.append([0])
        for length, equal in by_length.items():
            # So many words at a time that the arrays stay in the processor's cache.
            step = max(1, 20_000 // length)
            for low in range(0, len(equal), step):
                order += equal[low : low + step]
                ids, counts = self.pieces.encode_words(equal[low : low + step])
                found.append(ids)
                sizes.append(counts)
        self.ids = np.concatenate([self.ids, *found])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes, dtype=np.int64))])
        self.codes.update(zip(order, range(len(self.codes), len(self.codes) + len(order))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.replace_substring_regex(pc.replace_substring(texts, " ", SPACE), r"\A((?s:.))", f"{SPACE}\\1")
        mark = next(c for c in map(chr, range(0xD800)) if not pc.any(pc.match_substring(whole, c)).as_py())
        parts = pc.split_pattern(pc.replace_substring_regex(whole, f"([^{SPACE}]){SPACE}", f"\\1{mark}{SPACE}"), mark)
        words = parts.flatten().dictionary_encode()
        known = words.dictionary.to_pylist()
        if len(self.codes) > self.max_words:
            self._reset()
        new = [w for w in known if w not in self.codes]
        if new:
            self._learn(new)
        codes = np.fromiter(map(self.codes.__getitem__, known), np.int64, len(known))[words.indices.to_numpy()]
        starts, sizes = self.starts[codes], self.starts[codes + 1] - self.starts[codes]
        return take_runs(self.ids, starts, sizes), np.append(0, np.cumsum(sizes))[parts.offsets.to_numpy()[1:]]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts whose ids end at ``ends``; the space before the first word goes."""
        at = self.pieces.spelled_at
        sizes = at[ids + 1] - at[ids]
        data = take_runs(self.pieces.spelled, at[ids], sizes).tobytes()
        cuts = np.append(0, np.cumsum(sizes))[np.append(0, ends)].tolist()
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(cuts, cuts[1:])]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ids of the SentencePiece model file ``model``.

    Columns: ``doc_id``, ``n_pieces``, ``pieces`` and ``restored``, which says whether decoding
    the ids gives the text again. That fails only where the text itself has the character
    that stands for a space. A null text counts as empty and has no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            # Large slices, so that many new words of a length advance together.
            for low, high in slices(batch["text"], 1 << 23):
                texts = batch["text"][low:high].fill_null("")
                ids, ends = encoder.encode(texts)
                same = pc.equal(texts, pa.array(encoder.decode(ids, ends), texts.type))
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(ids))
                sizes = pa.array(np.diff(ends, prepend=0).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][low:high], sizes, lists, same], ["doc_id", "n_pieces", "pieces", "restored"]
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_pieces long, pieces array<int>, restored boolean")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every text in the table ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), os.path.join(folder, MODEL))
