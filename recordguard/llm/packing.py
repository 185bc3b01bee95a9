"""Packing token sequences under several limits at once, as vector bin packing.

A sequence holds at most ``max_tokens`` tokens, ``max_segments`` pieces and
``max_loss`` loss-bearing tokens. Each task packs the documents it reads, so no
text is shuffled: it keeps a bounded pool of waiting pieces, and of those that fit
the open sequence takes the one whose demands have the largest dot product with
the room that is left. A sequence short of tokens thus gets long pieces, and one
short of segments gets few. When nothing fits, the best piece is cut to fill the
sequence. Only the last sequence of a task can stay partly empty.
"""

from __future__ import annotations

import os
from hashlib import blake2b
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordguard.llm.words import in_pieces, split_words

POOL = 256
_WORDS_KEPT = 1_000_000
_LEARNED = 1 << 14  # new words encoded at once; the tokenizer's results take far more memory than the ids
_vocabularies: dict[str, "Vocabulary"] = {}


class Vocabulary:
    """Token ids of whole texts, with each different word encoded once per worker.

    The tokenizer must drop white space and treat the words between it
    independently. Words are known by a 64-bit hash; the store is emptied when it
    holds ``_WORDS_KEPT`` words, which bounds its memory.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        whole = Tokenizer.from_str(definition)
        plain = Tokenizer(whole.model)  # the same model, which takes most of the memory, without a normaliser
        if whole.pre_tokenizer:
            plain.pre_tokenizer = whole.pre_tokenizer
        plain.add_tokens([token for _, token in sorted(whole.get_added_tokens_decoder().items())])
        self.encode, self.encode_plain = whole.encode_batch_fast, plain.encode_batch_fast
        self.bar = self.encode_plain(["|"], add_special_tokens=False)[0].ids
        self._empty()

    def _empty(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encoded(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word.

        Most words are only put in lower case by the tokenizer's normaliser. They
        are encoded without it, many at once with bars between them.
        """
        plain = [w.isalnum() and "\u03a3" not in w and "\u0130" not in w and is_normalized("NFC", w) for w in words]
        easy = [w.lower() for w, p in zip(words, plain) if p]
        rows = [" | ".join([*easy[i : i + 1000], ""]) for i in range(0, len(easy), 1000)]
        ids = np.array([i for e in self.encode_plain(rows, add_special_tokens=False) for i in e.ids], np.uint32)
        bars = np.flatnonzero(ids == self.bar[0])
        found = iter(np.split(ids, np.stack([bars, bars + 1], 1).ravel())[:-1:2])
        hard = iter(self.encode([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [next(found) if p else np.array(next(hard).ids, np.uint32) for p in plain]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Store the ids of new words; ``hashes`` are sorted."""
        found = self._encoded(texts)
        count = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.known, hashes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate([self.ids, *found])

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and each row's offset in them."""
        words = split_words(texts, marks_apart=True)
        data = words.data
        opened = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        for i in set((np.searchsorted(words.start, opened, "right") - 1).tolist()):  # special tokens heed case
            exact = blake2b(data[words.start[i] : words.end[i]].tobytes(), digest_size=8)
            words.hash[i] = int.from_bytes(exact.digest(), "little")
        different, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) + len(different) > _WORDS_KEPT:
            self._empty()
        at = np.searchsorted(self.known, different)
        new = np.ones(len(different), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != different[inside]
        if new.any():
            unknown, example = different[new], example[new]
            for i in range(0, len(unknown), _LEARNED):
                some = example[i : i + _LEARNED]
                spans = zip(words.start[some].tolist(), words.end[some].tolist())
                self._learn(unknown[i : i + _LEARNED], [data[a:b].tobytes().decode() for a, b in spans])
            at = np.searchsorted(self.known, different)
        if not len(different):
            return np.zeros(0, np.uint32), np.zeros(len(words.first), np.int64)
        count = self.count[at][which]
        ends = np.cumsum(count)
        begin = self.first[at][which] - (ends - count)
        ids = self.ids[np.repeat(begin, count) + np.arange(int(ends[-1]))]
        return ids, np.concatenate([[0], ends])[words.first]


class _Piece(NamedTuple):
    doc: int
    start: int
    ids: np.ndarray
    doc_tokens: int
    loss_from: int

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, min(len(self.ids), max(0, self.start + len(self.ids) - self.loss_from))

    def cut(self, n: int) -> tuple["_Piece", "_Piece"]:
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of its first tokens fit."""
        return min(len(self.ids), tokens, max(0, self.loss_from - self.start) + loss)


class _Packer:
    """Fills one sequence after another from a bounded pool of waiting pieces."""

    def __init__(self, limits: tuple[int, int, int], first: int) -> None:
        self.limits = np.array(limits)
        self.open = first
        self.next = first + 1
        self.pool: list[_Piece] = []
        self.demand = np.zeros((POOL, 3), np.int64)
        self.left = self.limits
        self.used = 0
        self.placed: list[tuple[_Piece, int, int]] = []

    def add(self, piece: _Piece) -> None:
        while len(piece.ids):
            n = piece.fitting(int(self.limits[0]), int(self.limits[2]))
            if n < len(piece.ids) or n == self.limits[0]:  # it fills a sequence of its own
                whole, piece = piece.cut(n)
                self.placed.append((whole, self.next, 0))
                self.next += 1
                continue
            self.demand[len(self.pool)] = piece.demand()
            self.pool.append(piece)
            while len(self.pool) == POOL:
                self._take()
            return

    def _take(self) -> None:
        """Put the waiting piece that suits the open sequence best into it, or the part that fits."""
        demand = self.demand[: len(self.pool)]
        match = demand @ (self.left / self.limits**2)
        fits = (demand <= self.left).all(1)
        i = int(np.argmax(np.where(fits, match, -1.0) if fits.any() else match))
        piece, rest = self.pool[i].cut(self.pool[i].fitting(int(self.left[0]), int(self.left[2])))
        if len(rest.ids):
            self.pool[i], self.demand[i] = rest, rest.demand()
        else:
            self.pool[i], self.demand[i] = self.pool[-1], self.demand[len(self.pool) - 1]
            self.pool.pop()
        if len(piece.ids):
            self.placed.append((piece, self.open, self.used))
            self.left, self.used = self.left - piece.demand(), self.used + len(piece.ids)
        if self.left.min() < 1 or not len(piece.ids):
            self._close()

    def _close(self) -> None:
        if self.used:
            self.open = self.next
            self.next += 1
        self.left, self.used = self.limits, 0

    def finish(self) -> None:
        while self.pool:
            self._take()

    def batch(self, least: int) -> pa.RecordBatch | None:
        """The pieces placed so far, once there are ``least``."""
        if len(self.placed) < max(least, 1):
            return None
        placed, self.placed = self.placed, []
        longs = [(p.doc, p.start, len(p.ids), p.doc_tokens, sequence, offset) for p, sequence, offset in placed]
        columns = [pa.array(c, pa.int64()) for c in zip(*longs)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([p.ids.tobytes() for p, _, _ in placed], pa.binary())], names=_NAMES)


_NAMES = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


def _pack(definition: str, end_id: int, limits: tuple[int, int, int]):
    def run(batches):
        words = _vocabularies.setdefault(definition, None) or Vocabulary(definition)
        _vocabularies[definition] = words
        packer = _Packer(limits, TaskContext.get().partitionId() << 33)
        for batch in in_pieces(batches, "text", 1 << 20):
            prompt, prompts = words.tokens(batch.column("prompt"))
            text, texts = words.tokens(batch.column("text"))
            for r, doc in enumerate(batch.column("id").to_pylist()):
                ids = np.concatenate([prompt[prompts[r] : prompts[r + 1]], text[texts[r] : texts[r + 1]], [end_id]]).astype("<u4")
                packer.add(_Piece(doc, 0, ids, len(ids), int(prompts[r + 1] - prompts[r])))
            if out := packer.batch(500):
                yield out
        packer.finish()
        if out := packer.batch(1):
            yield out

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    end_id: int = 1,
    max_tokens: int = 2048,
    max_segments: int = 512,
    max_loss: int = 2048,
) -> DataFrame:
    """One row per piece: key, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    ``tokenizer`` is the definition (JSON text) of a tokenizer that drops white
    space. A document's tokens are those of ``prompt``, if named, then those of
    ``text``, then ``end_id``; prompt tokens bear no loss. ``start`` is the
    piece's place in its document, ``offset`` its place in its sequence, and
    ``ids`` holds its ids as little-endian unsigned 32-bit numbers. Every token is
    in exactly one piece. A null or empty text gives ``end_id`` alone. Other
    columns are ignored. An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        (F.coalesce(F.col(prompt), F.lit("")) if prompt else F.lit("")).alias("prompt"),
    )
    schema = ", ".join(f"{n} long" for n in _NAMES[:-1]) + ", ids binary"
    packed = rows.mapInArrow(_pack(tokenizer, end_id, (max_tokens, max_segments, max_loss)), schema)
    return packed.withColumnRenamed("id", key)
