"""Vectorised splitting and hashing of words in Arrow string columns.

Words are runs of bytes other than ASCII white space (space, tab to carriage
return), lower-cased for A-Z only. Every function works on a whole Arrow batch
with numpy, in blocks of bounded size, so that a long text costs no more memory
per byte than a short one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 17
_PRIME = (1 << 31) - 1
_BASES = (1_664_525_837, 1_013_904_223)  # one for each half of a word's hash
_STEP = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32
_BYTE_VALUES = [values[_UPPER] for values in np.random.default_rng(11).integers(1, _PRIME, (2, 256), dtype=np.uint64)]
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[[44, 46]] = True


class Words(NamedTuple):
    """The words of a batch: word ``i`` is ``data[start[i]:end[i]]``.

    Row ``r`` of the batch has the words ``first[r]`` to ``first[r + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def _reduced(x: np.ndarray) -> np.ndarray:
    """Values below 2^62 modulo the prime; the prime itself may stand for 0."""
    x = (x & np.uint64(_PRIME)) + (x >> np.uint64(31))
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        take = min(done, n - done)
        out[done : done + take] = _reduced(out[:take] * np.uint64(pow(base, done, _PRIME)))
        done += take
    return out


_UP = [_powers(base, 2 * _BLOCK) for base in _BASES]
_DOWN = [_powers(pow(base, -1, _PRIME), 2 * _BLOCK) for base in _BASES]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offset in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    size = int(offsets[-1] - offsets[0])
    flat = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def split_words(texts: pa.Array, marks_apart: bool = False) -> Words:
    """Split and hash the words of a string column.

    ``marks_apart`` also cuts a single final comma or full stop off a word that
    ends in an ASCII letter, which leaves far fewer different words.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    solid = ~_SPACE[data]
    row_start = np.zeros(n + 1, bool)
    row_start[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | row_start[1:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | row_start[1:-1]
    if marks_apart:
        cut = np.flatnonzero(_MARK[data] & last)
        cut = cut[cut > 0]
        cut = cut[_LETTER[data[cut - 1]] & ~row_start[cut]]
        begins[cut] = True
        last[cut - 1] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(last) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), _hash(data, start, end))


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position-free hashes of the words: two polynomials modulo a prime, from prefix sums over blocks of bytes.

    A power of two as modulus would be faster, but repetitive words of two letters can
    then have the same hash whatever the base.
    """
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        a = start[i]
        j = max(i + 1, int(np.searchsorted(end, a + _BLOCK, "right")))
        size = int(end[j - 1] - a)
        halves = []
        for base, values, up, down in zip(_BASES, _BYTE_VALUES, _UP, _DOWN):
            if size > len(up):  # one word longer than a block
                up = _powers(base, size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_reduced(values[data[a : a + size]] * up[:size]), out=sums[1:])
            half = _reduced(_reduced(sums[end[i:j] - a] - sums[start[i:j] - a]) * down[start[i:j] - a])
            halves.append(half % np.uint64(_PRIME))
        out[i:j] = halves[0] << np.uint64(32) | halves[1]
        i = j
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each row's offset in them.

    A row with fewer words has its whole sequence as one run; one without words has none.
    """
    h, first = words.hash, words.first
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    if not len(h):
        return np.zeros(0, np.uint64), offsets
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    all_runs = np.zeros(len(h), np.uint64)
    for k in range(size):
        all_runs = all_runs * _STEP + padded[k : k + len(h)]
    for r in np.flatnonzero((count < size) & (count > 0)):
        value = np.uint64(0)
        for x in h[first[r] : first[r + 1]]:
            value = np.uint64((int(value) * int(_STEP) + int(x) + int(count[r])) % (1 << 64))
        all_runs[first[r]] = value
    keep = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], runs)
    return mix(all_runs[keep]), offsets


def longer_runs(runs: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Hashes of runs of ``wanted`` words from those of ``size`` words at successive places.

    Values whose run would reach beyond the last place, or into another row, mean nothing.
    """
    runs = runs.copy()
    while size < wanted:
        step = min(size, wanted - size)
        runs[:-step] = mix(runs[:-step] * np.uint64(3) + runs[step:])
        size += step
    return runs


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different values of each row, and the rows' new offsets."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][offsets[:-1] < len(values)]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def lower_ascii(data: pa.Array) -> pa.Array:
    """Binary values with A-Z in lower case; bytes of other characters stay."""
    if isinstance(data, pa.ChunkedArray):
        data = pa.concat_arrays(data.chunks)
    large = pc.fill_null(data.cast(pa.large_binary()), b"")
    _, offsets, values = large.buffers()
    lowered = _UPPER[np.frombuffer(values, np.uint8)] if values is not None else np.zeros(0, np.uint8)
    out = pa.LargeBinaryArray.from_buffers(large.type, len(large), [None, offsets, pa.py_buffer(lowered)], offset=large.offset)
    return out.cast(pa.binary())


def in_pieces(batches, column: str, size: int = 4 << 20, least: int = 0):
    """The record batches again, cut so that ``column`` holds about ``size`` bytes in each.

    A single longer text comes alone. A row counts as at least ``least`` bytes, where rows
    need memory however short they are. This bounds the memory that numpy needs for a batch.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = np.maximum(lengths, least)
        piece = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
