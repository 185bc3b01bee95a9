"""Fingerprints of texts that can be merged and compared at very unequal lengths.

A text's set holds the hashes of its distinct runs of five words. Its fingerprint
keeps every hash below a fixed fraction of the hash range. That is the same
fraction of every set, however long the text, so the share of one fingerprint that
another holds estimates how much of one text the other contains, and the
fingerprint of several texts together is the union of theirs.

A short text has few hashes below the limit. It keeps its ``LEAST`` smallest hashes
instead, so that texts of fewer runs are compared in full. Two fingerprints are compared
on the part of the hash range of which both hold every hash.

A fingerprint is text: its sorted hashes, eight base64 characters each.
"""

from __future__ import annotations

from base64 import b64decode, b64encode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from recordguard.llm.words import distinct, shingles, split_words

WORDS = 5
ONE_IN = 4  # this part of all hashes is kept
LEAST = 8
PIECE_BYTES = 4 << 20
_LIMIT = (1 << 48) // ONE_IN


def _encoded(hashes: np.ndarray) -> str:
    """Sorted 48-bit hashes as text; the order of the texts is that of the hashes."""
    return b64encode(np.ascontiguousarray(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()).decode()


def _decoded(fingerprint: str) -> np.ndarray:
    data = np.frombuffer(b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(data, ((0, 0), (2, 0))).view(">u8").ravel().astype(np.uint64)


def _kept(hashes: np.ndarray) -> np.ndarray:
    """What a fingerprint retains of sorted hashes."""
    return hashes[: max(LEAST, int(np.searchsorted(hashes, _LIMIT)))]


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text column; empty for a text that is null or has no words.

    Words end at ASCII white space, and A-Z count as lower case. A text of fewer than
    five words has its whole sequence as its one run.
    """
    sizes = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(sizes) - sizes) // PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(text)]
    out: list[str] = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        values, offsets = shingles(split_words(text.slice(a, b - a)), WORDS)
        values, offsets = distinct(values >> np.uint64(16), offsets)
        out += [_encoded(_kept(values[i:j])) if j > i else "" for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return pa.array(out, pa.string())


@F.arrow_udf(StringType())
def merged(one: pa.Array, other: pa.Array) -> pa.Array:
    """The fingerprint of both texts' sets together."""
    pairs = zip(pc.fill_null(one, "").to_pylist(), pc.fill_null(other, "").to_pylist())
    return pa.array([_encoded(_kept(np.union1d(_decoded(a), _decoded(b)))) if a or b else "" for a, b in pairs], pa.string())


def _reach(hashes: np.ndarray) -> int:
    """Up to this value, a fingerprint holds every hash of its text."""
    return 1 << 48 if len(hashes) < LEAST else max(_LIMIT - 1, int(hashes[-1]))


def _share(a: str, b: str, whole) -> float:
    if a == b:
        return 1.0
    one, other = _decoded(a), _decoded(b)
    reach = np.uint64(min(_reach(one), _reach(other)))
    one, other = (x[: int(np.searchsorted(x, reach, "right"))] for x in (one, other))
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common / max(1, whole(len(one), len(other), common))


@F.arrow_udf(DoubleType())
def containment(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimated share of the first text's runs that the second contains, 0 to 1.

    Equal fingerprints give 1, also those of texts without words; null counts as such a text.
    """
    pairs = zip(pc.fill_null(one, "").to_pylist(), pc.fill_null(other, "").to_pylist())
    return pa.array([_share(a, b, lambda x, y, common: x) for a, b in pairs], pa.float64())


@F.arrow_udf(DoubleType())
def resemblance(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimated number of common runs over that of all runs of both texts, 0 to 1; equal fingerprints give 1."""
    pairs = zip(pc.fill_null(one, "").to_pylist(), pc.fill_null(other, "").to_pylist())
    return pa.array([_share(a, b, lambda x, y, common: x + y - common) for a, b in pairs], pa.float64())
