"""Near copies of texts: MinHash signatures joined by Hamming distance.

A document's set holds its distinct word shingles. ``SYMBOLS`` MinHash values of
the set, cut to 16 bits each, form its signature. Two sets of similarity 0.8
differ in about a fifth of the symbols; signatures that differ in at most
``DISTANCE`` symbols become candidates (for similarity 0.8 exactly, 99.96 % do,
and more above it), and every link is confirmed on the full sets.

All signature pairs within the distance are found by a multi-index: the symbols
fall into ``CHUNKS`` chunks, so by the pigeonhole principle some chunk has at
most ``DISTANCE // CHUNKS`` errors. Enumerating which symbols of a chunk may be
wrong gives keys, and such a pair shares at least one key.

Documents that share a key are not expanded into all pairs. Equal sets are
merged first. Then every key names a leader by chance, each set is compared with
the nearest leader of its keys, and what links is one component; this repeats
with new leaders among the keys that hold several components until few more link. Only pairs that still share a key across two components are then compared,
so no link between components is lost; a pair with several common keys is taken at the smallest one. A finer signature, of one bit each of many
more MinHash values, spares most pairs below the wanted similarity.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordguard.llm.components import components
from recordguard.llm.tables import Scratch
from recordguard.llm.words import distinct, in_pieces, mix, shingles, split_words

SYMBOLS = 40
LANES = 4
CHUNKS = 9
DISTANCE = 17
PIECE = 1 << 20  # bytes of text hashed at once in a task
FEW = 40  # leader rounds end when one adds less than this part of all links
_FACTORS = np.random.default_rng(23).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = [f"s{i}" for i in range(SYMBOLS // LANES)]
FINE_BITS = 1024
FINE_DISTANCE = 135  # 99.95 % of pairs of similarity 0.8 exactly differ in no more
_FINE = [f"f{i}" for i in range(FINE_BITS // 64)]
_FINE_FACTORS = np.random.default_rng(29).integers(1, 1 << 63, FINE_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "id long, n_shingles long, set_a long, set_b long, " + ", ".join(f"{s} long" for s in _SIGNATURE)


def _sketches(size: int):
    def run(batches):
        for batch in in_pieces(batches, "text", PIECE):
            values, offsets = distinct(*shingles(split_words(batch.column("text")), size))
            count = np.diff(offsets)
            full = np.flatnonzero(count)
            columns = np.zeros((2 + SYMBOLS, batch.num_rows), np.uint64)
            if len(full):
                at = offsets[:-1][full]
                columns[0, full] = np.add.reduceat(mix(values), at)
                columns[1, full] = np.add.reduceat(mix(values * _FACTORS[0]), at)
                for k, factor in enumerate(_FACTORS):
                    columns[2 + k, full] = np.minimum.reduceat(values * factor, at) & np.uint64(0xFFFF)
            packed = [np.zeros(batch.num_rows, np.uint64) for _ in _SIGNATURE]
            for k in range(SYMBOLS):
                packed[k // LANES] |= columns[2 + k] << np.uint64(16 * (k % LANES))
            out = [*columns[:2], *packed]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(count, pa.int64()), *(pa.array(x.view(np.int64)) for x in out)],
                names=["id", "n_shingles", "set_a", "set_b", *_SIGNATURE],
            )

    return run


def chunk_keys(symbols: int = SYMBOLS, chunks: int = CHUNKS, distance: int = DISTANCE) -> list[Column]:
    """Keys of a signature, of which any two signatures within ``distance`` share one."""
    keys = []
    for number, chunk in enumerate(np.array_split(np.arange(symbols), chunks)):
        for wrong in combinations(chunk.tolist(), distance // chunks):
            masks: dict[int, int] = {}
            for k in set(chunk.tolist()) - set(wrong):
                masks[k // LANES] = masks.get(k // LANES, 0) | 0xFFFF << 16 * (k % LANES)
            parts = [F.col(f"s{i}").bitwiseAND(F.lit(m - (m >> 63 << 64))) for i, m in sorted(masks.items())]
            keys.append(F.xxhash64(F.lit(number), F.lit(str(wrong)), *parts))
    return keys


def _differing(a: str, b: str) -> Column:
    """Number of 16-bit symbols in which two signatures differ."""
    total = F.lit(0)
    for s in _SIGNATURE:
        x = F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))
        for shift in (8, 4, 2, 1):  # gathers a symbol's bits in its lowest one
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        total += F.bit_count(x.bitwiseAND(F.lit(0x0001000100010001)))
    return total


def _alike(percent: int) -> Column:
    """Whether two sets' sizes allow the wanted similarity."""
    return F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * percent


def _fine_differing(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.{f}").bitwiseXOR(F.col(f"{b}.{f}"))) for f in _FINE), F.lit(0))


def _fine_bits(size: int):
    """One bit of each of ``FINE_BITS`` MinHash values: two sets of similarity s differ in (1 - s) / 2 of them."""
    def run(batches):
        for batch in in_pieces(batches, "text", PIECE):
            values, offsets = distinct(*shingles(split_words(batch.column("text")), size))
            packed = np.zeros((len(_FINE), batch.num_rows), np.uint64)
            for k, factor in enumerate(_FINE_FACTORS):
                bit = np.minimum.reduceat(values * factor, offsets[:-1]) >> np.uint64(7) & np.uint64(1)
                packed[k // 64] |= bit << np.uint64(k % 64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x.view(np.int64)) for x in packed)], names=["id", *_FINE])

    return run


def _confirm(size: int, percent: int):
    def run(batches):
        for batch in in_pieces(in_pieces(batches, "text_a", PIECE), "text_b", PIECE):
            one, ones = distinct(*shingles(split_words(batch.column("text_a")), size))
            two, twos = distinct(*shingles(split_words(batch.column("text_b")), size))
            keep = []
            for r in range(batch.num_rows):
                x, y = one[ones[r] : ones[r + 1]], two[twos[r] : twos[r + 1]]
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 80) -> DataFrame:
    """One row per document: key, ``n_shingles``, ``component_id``, ``kept``.

    Documents link when their shingle sets' intersection is at least ``percent``
    per cent of their union; ``component_id`` is the smallest key reachable over
    links, and that document is kept. A document with fewer than ``size`` words
    has its whole word sequence as its only shingle. One without words (or with
    a null text) has none and links with nothing. ``key`` must be a unique,
    non-null integer. Other columns are ignored. An empty table gives an empty
    result.
    """
    scratch = Scratch(docs, "near-copies")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketch = scratch.save(texts.mapInArrow(_sketches(size), _SKETCH), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    sets = scratch.save(
        sketch.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("id"), *(F.min(s).alias(s) for s in _SIGNATURE)), "sets"
    )

    keys = sets.select("id", F.explode(F.array(*chunk_keys())).alias("key"))
    common = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    shared = scratch.save(keys.join(common, "key"), "shared-keys")
    own_text = scratch.save(texts.join(shared.select("id").distinct(), "id"), "texts")
    signatures = sets.select("id", "n_shingles", *_SIGNATURE)

    def confirmed(pairs: DataFrame) -> DataFrame:
        one = own_text.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        two = own_text.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        return pairs.select("a", "b").join(one, "a").join(two, "b").mapInArrow(_confirm(size, percent), "a long, b long")

    def unsettled(found: DataFrame | None) -> DataFrame:
        """The shared keys whose documents are in more than one component."""
        if found is None:
            return shared.withColumn("component", F.col("id"))
        placed = shared.join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
        mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return scratch.save(placed.join(mixed.select("key"), "key"), "unsettled")

    links, found, turn = None, None, 0
    while True:
        open_keys = unsettled(found)
        leader = F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(turn)))
        leaders = open_keys.groupBy("key").agg(leader.alias("leader"))
        others = open_keys.join(leaders, "key").where("component != leader.component").select("id", F.col("leader.id").alias("leader")).distinct()
        x, y = signatures.alias("x"), signatures.alias("y")
        nearest = (
            others.alias("p").join(x, F.col("p.id") == F.col("x.id")).join(y, F.col("p.leader") == F.col("y.id")).where(_alike(percent) & (_differing("x", "y") <= DISTANCE))
            .groupBy(F.col("p.id").alias("a")).agg(F.min_by("p.leader", F.struct(_differing("x", "y"), "p.leader")).alias("b"))
        )
        new = scratch.save(confirmed(nearest), "links")
        links = new if links is None else links.unionAll(new)
        found, turn = components(links, scratch), turn + 1
        if new.count() * FEW <= links.count():
            break

    # Keys that two components share: their pairs across components are all that can still add a link.
    members = unsettled(found)
    fine = own_text.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(_fine_bits(size), "id long, " + ", ".join(f"{f} long" for f in _FINE))
    members = scratch.save(members.join(fine, "id").join(sets.select("id", "n_shingles", F.array(*chunk_keys()).alias("keys")), "id"), "across")
    x, y = members.alias("x"), members.alias("y")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
    once = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
    across = scratch.save(
        x.join(y, apart & _alike(percent) & (_fine_differing("x", "y") <= FINE_DISTANCE) & once)
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.component").alias("p"), F.col("y.component").alias("q"), _fine_differing("x", "y").alias("d")),
        "across-pairs",
    )
    if not across.isEmpty():
        first = across.groupBy("p", "q").agg(F.min(F.struct("d", "a", "b")).alias("m")).select("m.a", "m.b")
        links = scratch.save(links.unionAll(confirmed(first)), "links")
        found = components(links, scratch)
        one, two = found.select(F.col("id").alias("a"), F.col("component").alias("p")), found.select(F.col("id").alias("b"), F.col("component").alias("q"))
        apart = across.select("a", "b").join(one, "a", "left").join(two, "b", "left").where(F.coalesce("p", "a") != F.coalesce("q", "b"))
        more = scratch.save(confirmed(apart.join(first, ["a", "b"], "left_anti")), "links")
        if not more.isEmpty():
            found = components(links.unionAll(more), scratch)

    named = sets.select(*same_set, "id").join(found, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component"))
    return sketch.join(named, same_set, "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
