"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Rotating a letter's vector by its
place and multiplying the three vectors of a letter run binds the run into one
vector; adding the vectors of all runs of a text bundles them into its profile.
A language's prototype is the sum of its training texts' profiles, each of length
one, and a text has the language whose prototype has the largest cosine with it.

Texts are read whole. Letters are those of any alphabet, in lower case; all else
separates words, and a word boundary counts as a letter.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordguard.llm.tables import bounded_sample
from recordguard.llm.words import in_pieces

DIMENSIONS = 512
LETTERS = 4096
PIECE = 1 << 20  # bytes of text compared at once
COUNTED = 256  # texts whose letter runs are counted at once
LEAST = 1 << 10  # a text counts as no fewer bytes, as its row of letter runs takes memory
UNKNOWN = "und"

_vectors = np.random.default_rng(41).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
_PLACES = [np.roll(_vectors, place, axis=1) for place in range(3)]


def _letter_table() -> np.ndarray:
    """Number of each character's letter vector, 0 for characters that are no letters."""
    table = np.zeros(0x110000, np.uint16)
    for point in range(0x40000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0]) % (LETTERS - 1) + 1
    return table


_tables: list[np.ndarray] = []


def profiles(texts: list[str]) -> np.ndarray:
    """One row per text: its profile, of length one, or zeros without letters."""
    if len(texts) > COUNTED:
        return np.concatenate([profiles(texts[i : i + COUNTED]) for i in range(0, len(texts), COUNTED)])
    if not _tables:
        _tables.append(_letter_table())
    points = np.frombuffer("".join(t + " " for t in texts).encode("utf-32-le", "replace"), np.uint32)
    letters = _tables[0][points]
    text = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    keep = (letters > 0) | np.append(True, letters[:-1] > 0)  # one boundary between words
    letters, text = letters[keep], text[keep]
    found = np.flatnonzero(np.bincount(letters, minlength=LETTERS))
    compact = np.zeros(LETTERS, np.int64)
    compact[found] = np.arange(len(found))
    near = np.concatenate([[0], compact[letters], [0]])  # a text's run may begin in the boundary before it
    runs = (near[:-2] * len(found) + near[1:-1]) * len(found) + near[2:]
    inner = letters > 0
    runs, text = runs[inner], text[inner]
    if len(found) ** 3 <= 1 << 22:
        kinds = np.flatnonzero(np.bincount(runs, minlength=1))
        place = np.zeros(len(found) ** 3, np.int64)
        place[kinds] = np.arange(len(kinds))
        place = place[runs]
    else:
        kinds, place = np.unique(runs, return_inverse=True)
    first, middle, last = (found[x] for x in (kinds // len(found) ** 2, kinds // len(found) % len(found), kinds % len(found)))
    bound = (_PLACES[2][first] * _PLACES[1][middle] * _PLACES[0][last]).astype(np.float32)
    counts = np.bincount(text * len(kinds) + place, minlength=len(texts) * len(kinds)).reshape(len(texts), -1)
    bundles = counts.astype(np.float32) @ bound
    return bundles / np.maximum(np.linalg.norm(bundles, axis=1, keepdims=True), 1e-9)


def _bundle(batches: Iterable[pa.RecordBatch]):
    sums: dict[str, np.ndarray] = {}
    for batch in in_pieces(batches, "text", PIECE, LEAST):
        for one, language in zip(profiles(batch.column("text").to_pylist()), batch.column("language").to_pylist()):
            sums[language] = sums.get(language, 0) + one.astype(np.float64)
    names = sorted(sums)
    flat = [float(x) for n in names for x in sums[n]]
    places = list(range(DIMENSIONS)) * len(names)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.array(names, object), DIMENSIONS), pa.string()), pa.array(places, pa.int32()), pa.array(flat, pa.float64())],
        names=["language", "place", "value"],
    )


def learn_languages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", per_language: int = 5000, seed: int = 3
) -> dict[str, np.ndarray]:
    """Prototypes of the languages named in ``docs``.

    About ``per_language`` rows of each language are used, chosen by a hash of
    ``key``; rows with a null text or language are left out.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(language).alias("language"))
    rows = bounded_sample(rows.where("text is not null and language is not null"), "language", "id", per_language, seed)
    sums = rows.select("text", "language").mapInArrow(_bundle, "language string, place int, value double")
    found = sums.groupBy("language", "place").agg(F.sum("value").alias("value")).orderBy("language", "place").toPandas()
    return {name: own.value.to_numpy() / (np.linalg.norm(own.value) or 1.0) for name, own in found.groupby("language")}


def _identify(prototypes: dict[str, np.ndarray]):
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.array([*prototypes.values(), np.zeros(DIMENSIONS)], np.float32)

    def run(batches):
        for batch in in_pieces(batches, "text", PIECE, LEAST):
            found = profiles([t or "" for t in batch.column("text").to_pylist()])
            cosine = np.zeros((len(found), max(2, len(names))))
            cosine[:, : len(names) - 1] = np.clip(found @ matrix[:-1].T, 0, 1)
            order = np.argsort(-cosine, axis=1, kind="stable")[:, :2]
            score, second = np.take_along_axis(cosine, order, 1).T
            known = found.any(1) & (len(names) > 1)
            best = np.where(known, np.minimum(order[:, 0], len(names) - 1), len(names) - 1)
            columns = [pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(second, pa.float64())]
            carried = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *columns], names=[*carried, "lang_pred", "score", "runner_up"])

    return run


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``carry`` columns, ``lang_pred``, ``score``, ``runner_up``.

    ``score`` is the cosine with the predicted language's prototype and
    ``runner_up`` that of the next best. A null text, or one without letters, has
    language ``und`` and score 0; so has every text if there are no prototypes.
    Nothing but the text enters a prediction; other columns are ignored.
    """
    own = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    rows = docs.select(*own, F.col(text).alias("text"))
    given = [f"carried_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(carry)]
    named = rows.mapInArrow(_identify(prototypes), ", ".join([*given, "lang_pred string, score double, runner_up double"]))
    return named.withColumnsRenamed({f"carried_{i}": c for i, c in enumerate(carry)})
