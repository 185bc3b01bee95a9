"""Passages that documents share, exact or slightly changed, by collinear chaining.

Every run of ``SEED`` words is a seed. A passage of 50 words of which ten are
replaced still has at least seven unchanged runs of four words, so such a passage
always leaves seeds. Each seed's first occurrence in the corpus is its home, and
every other occurrence is matched with that one, so a passage in n documents
gives n matches and not n squared. Seeds are dealt out by their hash, packed into a
few bytes each, and only those that several documents have leave a match.

The words of a passage may each stand in other, earlier documents too. A seed
therefore also carries a hash of the whole passage length that begins with it, and
is matched with the first occurrence of that as well. So every unchanged passage is
found, however common its parts are.

The matches between a document and a home document are then chained: matches in
order in both texts add up, less a cost for the words between them. Fenwick trees
over bands of home places give each match the best chain that ends near before it.
Chains with enough seeds are aligned word by word on the texts themselves, which
sets the passages' ends and the share of words that agree. The passages found
against different home documents are joined where they touch.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordguard.llm.tables import Scratch
from recordguard.llm.words import in_pieces, longer_runs, shingles, split_words

SEED = 4
GAP_COST = 0.25
BAND = 52  # places in which a chain looks for the match before
MARGIN = 48  # words aligned beyond a chain, where changes may hide further seeds
SHORTEST = 12  # words of a part that may join others to a passage
CUTS = 1000  # stretches of a text that are cut at once
PARTS = 1024  # parts that seeds are dealt to, at least
PART_BYTES = 16 << 20  # text for each part, in larger corpora


def _planes(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of 64-bit values, all first bytes first: bytes that are mostly zero then compress away."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _values(planes: list[bytes], size: int) -> np.ndarray:
    out = [np.zeros((len(p) // size, 8), np.uint8) for p in planes]
    for rows, data in zip(out, planes):
        rows[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return np.concatenate(out).view(np.int64)[:, 0]


def _seeds(parts: int, length: int):
    """The seeds of a piece of the corpus and the runs of ``length`` words they begin, as one packed row for each part.

    Hashes do not compress, but the seeds' documents and places do, and to far less than in a shuffle's fast compression.
    """

    def run(batches):
        for batch in in_pieces(batches, "text"):
            words = split_words(batch.column("text"))
            runs, offsets = shingles(words, SEED)
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            count = np.diff(words.first)[row]
            place = np.arange(len(runs)) - offsets[:-1][row]
            passage = np.where(place + length <= count, longer_runs(runs, SEED, length) | np.uint64(1), np.uint64(0))
            whole = count >= SEED
            ids, runs, place, passage = batch.column("id").to_numpy(zero_copy_only=False)[row[whole]], runs[whole], place[whole], passage[whole]
            if not len(runs):
                continue
            part = ((runs >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            part, runs, ids, place, passage = part[order], runs[order], ids[order], place[order], passage[order]
            begins = np.flatnonzero(np.diff(part, prepend=-1))
            steps = np.diff(ids, prepend=0)
            steps[begins] = ids[begins]
            cuts = list(zip(begins.tolist(), [*begins[1:].tolist(), len(part)]))
            hashes = [pa.array([_planes(x[a:b], size) for a, b in cuts], pa.binary()) for x, size in ((runs, 6), (passage, 4))]
            origins = pa.array([pa.compress(_planes(steps[a:b], 8) + _planes(place[a:b], 4), "zstd", asbytes=True) for a, b in cuts], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(part[begins]), *hashes, origins], names=["part", "seeds", "passages", "origins"])

    return run


_MATCH = "id long, home long, place int, home_place int, passage int"


def _first(*keys: np.ndarray) -> np.ndarray:
    """For each row, the first row that is equal in all keys."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    out = np.empty(len(order), np.int64)
    out[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def _matches(group: pa.Table) -> pa.Table:
    """Each occurrence of a part's seeds in other documents than the seed's home, with its place there.

    ``passage`` is 1 where a whole passage length agrees from there on. Where that has another home, it is a match of its own, with 2.
    """
    packed = group.column("seeds").to_pylist()
    seeds, passage = _values(packed, 6), _values(group.column("passages").to_pylist(), 4)
    counts = [len(p) // 6 for p in packed]
    origins = [pa.decompress(p, 12 * n, "zstd", asbytes=True) for p, n in zip(group.column("origins").to_pylist(), counts)]
    ids = np.concatenate([np.cumsum(_values([p[: 8 * n]], 8)) for p, n in zip(origins, counts)])
    place = _values([p[8 * n :] for p, n in zip(origins, counts)], 4)
    order = np.argsort(seeds)
    same = seeds[order][1:] == seeds[order][:-1]
    order = order[np.append(same, False) | np.insert(same, 0, False)]  # seeds that occur once match nothing
    order = order[np.lexsort((place[order], ids[order], seeds[order]))]
    seeds, ids, place, passage = seeds[order], ids[order], place[order], passage[order]
    home, long_home = _first(seeds), np.arange(len(seeds))
    long = np.flatnonzero(passage)
    long_home[long] = long[_first(passage[long], seeds[long])]
    other, agrees = ids != ids[home], ids != ids[long_home]
    apart = np.flatnonzero(agrees & (home != long_home))
    own = np.concatenate([np.flatnonzero(other), apart])
    there = np.concatenate([home[other], long_home[apart]])
    whole = np.concatenate([(agrees & (home == long_home))[other], np.full(len(apart), 2)]).astype(np.int32)
    return pa.table([ids[own], ids[there], place[own].astype(np.int32), place[there].astype(np.int32), whole], names=["id", "home", "place", "home_place", "passage"])


_NOTHING = (float("-inf"), -1)


class Maxima:
    """A Fenwick tree: the greatest value put at a place or before it."""

    def __init__(self, size: int) -> None:
        self.best = [_NOTHING] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best) and self.best[place] < value:
            self.best[place] = value
            place += place & -place

    def until(self, place: int) -> tuple[float, int]:
        place += 1
        out = _NOTHING
        while place:
            out = max(out, self.best[place])
            place &= place - 1
        return out


def chains(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """``(start, end, home start, home end, seeds)`` of the chains among matches, in words.

    ``runs`` holds ``(place, home place, seeds)`` of matches that follow each other
    word by word in both texts, by place. A chain's score is its number of seeds less
    ``GAP_COST`` for each word between them in either text. A run goes on from the
    best chain that ends before it in both texts: at most ``BAND`` places before in
    the home, and in the same band of its own text or the one before. Best is the one
    with the highest score less the cost of the distance; overlapping words earn nothing.

    Each band has one tree from its beginning and one from its end, so that the places
    looked at are the end of one band and the beginning of the next.
    """
    score, back = [], []
    trees: dict[tuple[int, int], tuple[Maxima, Maxima]] = {}
    by_end = sorted(range(len(runs)), key=lambda i: runs[i][0] + runs[i][2])
    ended = 0
    for i, (p, h, n) in enumerate(runs):
        while runs[by_end[ended]][0] + runs[by_end[ended]][2] <= p:
            j = by_end[ended]
            q, g = runs[j][0] + runs[j][2] - 1, runs[j][1] + runs[j][2] - 1
            value = (score[j] + GAP_COST * (q + g), j)
            band = (q // BAND, g // BAND)
            if band not in trees:
                trees[band] = Maxima(BAND), Maxima(BAND)
            trees[band][0].put(g % BAND, value)
            trees[band][1].put(BAND - 1 - g % BAND, value)
            ended += 1
        best = _NOTHING
        near, last = divmod(h - 1, BAND)
        for own in ((p - 1) // BAND, (p - 1) // BAND - 1):
            if (own, near) in trees:
                best = max(best, trees[own, near][0].until(last))
            if (own, near - 1) in trees and last < BAND - 1:
                best = max(best, trees[own, near - 1][1].until(BAND - 2 - last))
        gain, j = 0.0, best[1]
        if j >= 0:
            q, g = runs[j][0] + runs[j][2] - 1, runs[j][1] + runs[j][2] - 1
            gain = score[j] - GAP_COST * (max(0, p - q - SEED) + max(0, h - g - SEED))
        score.append(n + max(0.0, gain))
        back.append(j if gain > 0 else -1)
    out: list[tuple[int, int, int, int, int]] = []
    used: set[int] = set()
    for last in sorted(range(len(runs)), key=lambda i: -score[i]):
        if last in used:
            continue
        first, seeds = last, runs[last][2]
        used.add(first)
        while back[first] >= 0 and back[first] not in used:
            first = back[first]
            seeds += runs[first][2]
            used.add(first)
        p, h, n = runs[last]
        out.append((runs[first][0], p + n - 1 + SEED, runs[first][1], h + n - 1 + SEED, seeds))
    return out


_CHAIN = "id long, home long, start int, end int, home_start int, home_end int, exact boolean"


def _runs(rows: np.ndarray, seeds: int) -> np.ndarray:
    """Matches of ``seeds`` seeds each, joined where they overlap or follow each other: document, home, both places, seeds."""
    if not len(rows):
        return np.zeros((0, 5), np.int64)
    line = np.ones(len(rows), bool)
    line[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1) | (np.diff(rows[:, 2] - rows[:, 3]) != 0)
    shift = np.cumsum(line) << 32
    end = shift + rows[:, 2] + seeds
    begins = np.flatnonzero(np.append(True, shift[1:] + rows[1:, 2] > end[:-1]))
    last = np.append(begins[1:], len(rows)) - 1
    runs = np.column_stack([rows[begins, :4], end[last] - shift[last] - rows[begins, 2]])
    return runs[np.lexsort(runs.T[3::-1])]


def _chained(least: int, length: int):
    """Chains of at least ``least`` seeds, or of several over ``SHORTEST`` words, and whole passages.

    Matches come sorted by document, home, distance between the two places, and place.
    Whole passages are known to agree, so they need neither chains nor alignment.
    """

    def found(rows: np.ndarray) -> pa.RecordBatch:
        whole, runs = _runs(rows[rows[:, 4] > 0], length - SEED + 1), _runs(rows[rows[:, 4] < 2], 1)
        reach = whole[:, 4:] + SEED - 1
        known = np.column_stack([whole[:, :3], whole[:, 2:3] + reach, whole[:, 3:4], whole[:, 3:4] + reach])
        pair = np.ones(len(runs), bool)
        pair[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
        first = np.flatnonzero(pair)
        count = np.diff(first, append=len(runs))
        alone = runs[first[count == 1]]
        alone = alone[alone[:, 4] >= least]
        reach = alone[:, 4:] + SEED - 1
        out = [np.column_stack([alone[:, :3], alone[:, 2:3] + reach, alone[:, 3:4], alone[:, 3:4] + reach])]
        for a, n in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            own = [c[:4] for c in chains(runs[a : a + n, 2:].tolist()) if c[4] >= least or c[1] - c[0] >= SHORTEST]
            if own:
                out.append(np.column_stack([np.repeat(runs[a : a + 1, :2], len(own), 0), own]))
        known_from = sum(map(len, out))
        ids, home, *places = np.concatenate([*out, known]).T
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(home), *(pa.array(x.astype(np.int32)) for x in places), pa.array(np.arange(len(ids)) >= known_from)],
            names=["id", "home", "start", "end", "home_start", "home_end", "exact"],
        )

    def run(batches):
        rows = np.zeros((0, 5), np.int64)
        for batch in batches:
            rows = np.concatenate([rows, np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])])
            if len(rows):  # the last pair may go on in the next batch
                cut = int(np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1)))[-1])
                if cut:
                    yield found(rows[:cut])
                    rows = rows[cut:]
        if len(rows):
            yield found(rows)

    return run


def _cut(batches):
    """The words of each stretch of a text, with ``MARGIN`` words more on both sides."""
    for batch in in_pieces(batches, "text"):
        words = split_words(batch.column("text"))
        chain, begins, texts = [], [], []
        for r, cuts in enumerate(batch.column("cuts").to_pylist()):
            first, n = words.first[r], words.first[r + 1] - words.first[r]
            for cut in cuts:
                a, b = max(0, cut["start"] - MARGIN), min(n, cut["end"] + MARGIN)
                chain.append(cut["chain"])
                begins.append(a)
                texts.append(words.data[words.start[first + a] : words.end[first + b - 1]].tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(chain, pa.int64()), pa.array(begins, pa.int32()), pa.array(texts, pa.binary())], names=["chain", "begin", "words"]
        )


def _words_of(stretches: DataFrame, texts: DataFrame) -> DataFrame:
    """Cut ``stretches`` (id, chain, start, end) out of their texts. Up to ``CUTS`` stretches share one copy of a text."""
    cuts = stretches.groupBy("id", F.floor(F.col("chain") / CUTS)).agg(F.collect_list(F.struct("chain", "start", "end")).alias("cuts"))
    return texts.join(cuts.select("id", "cuts"), "id").select("text", "cuts").mapInArrow(_cut, "chain long, begin int, words binary")


def agreeing(one: list[bytes], two: list[bytes]) -> np.ndarray:
    """Which words of ``one`` are also in ``two`` in the same order.

    Runs of three words are compared first, which are rarely frequent; those that
    fill over a hundredth of a text count only beside others. That keeps long and
    repetitive texts from taking quadratic time. Single words then count between
    these runs, and before and after them at the same distance.
    """
    hit = np.zeros(len(one), bool)
    runs = [list(zip(words, words[1:], words[2:])) for words in (one, two)]
    blocks = [b for b in SequenceMatcher(None, *runs).get_matching_blocks() if b.size]
    if not blocks:
        return hit
    i, j = blocks[0].a, blocks[0].b
    for k in range(1, min(i, j) + 1):
        hit[i - k] = one[i - k] == two[j - k]
    for a, b, size in blocks:
        if a > i and b > j:
            for m in SequenceMatcher(None, one[i:a], two[j:b]).get_matching_blocks():
                hit[i + m.a : i + m.a + m.size] = True
        i, j = a + size + 2, b + size + 2
        hit[a:i] = True
    for k in range(min(len(one) - i, len(two) - j)):
        hit[i + k] = one[i + k] == two[j + k]
    return hit


def stretches(hit: np.ndarray, agreement: float, least: int, words: int) -> list[tuple[int, int, int]]:
    """``(start, end, agreeing words)`` of the longest stretches with the wanted agreement.

    A stretch is cut back where fewer than half of the words at an end agree, but
    if that leaves under ``words`` words of a longer one, only to its first and last
    agreeing word.
    """
    out, left = [], [(0, len(hit))]
    while left:
        low, high = left.pop()
        if high - low < least:
            continue
        own = hit[low:high]
        total = np.concatenate([[0.0], np.cumsum(own - agreement)])
        start = np.searchsorted(-np.minimum.accumulate(total), -total - 1e-6)
        b = int(np.argmax(np.arange(len(total)) - start))
        a = int(start[b])
        if b - a < least:
            continue
        half = np.concatenate([[0], np.cumsum(np.where(own[a:b], 1, -1))])
        first = int(np.argmin(half[: int(np.argmax(half)) + 1]))
        last = len(half) - 1 - int(np.argmax(half[first:][::-1]))
        agree = np.flatnonzero(own[a:b])
        if last - first < words <= agree[-1] + 1 - agree[0]:
            first, last = int(agree[0]), int(agree[-1]) + 1
        a, b = low + a + first, low + a + last
        if b - a >= least:
            out.append((a, b, int(hit[a:b].sum())))
        left += [(low, a), (b, high)]
    return out


def _aligned(agreement: float, words: int):
    least = min(words, 2 * SHORTEST) // 2

    def run(batches):
        for batch in batches:
            rows = []
            for i, home, begin, own, there in zip(*(c.to_pylist() for c in batch.columns)):
                one, two = own.lower().split(), there.lower().split()
                hit = np.ones(len(one), bool) if one == two else agreeing(one, two)
                rows += [(i, home, begin + a, begin + b, agree) for a, b, agree in stretches(hit, agreement, least, words)]
            ids, homes, *places = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(homes, pa.int64()), *(pa.array(c, pa.int32()) for c in places)], names=["id", "home", "start", "end", "agree"]
            )

    return run


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 50, agreement: float = 0.8) -> DataFrame:
    """One row per shared passage: key, ``start``, ``end`` (in words, end exclusive), ``agreement``, ``home_ids``.

    A passage has at least ``words`` words, of which at least the share
    ``agreement`` are also in the documents ``home_ids`` in the same order. The
    document that has a passage first (smallest key) is its home and has no row of
    its own for it. A repetition within one document does not count. Null, empty
    and shorter texts share nothing. ``key`` must be a unique, non-null integer.
    Other columns are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(docs, "passages")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = texts.mapInArrow(_seeds(max(PARTS, size // PART_BYTES), words), "part int, seeds binary, passages binary, origins binary")
    matches = packed.groupBy("part").applyInArrow(_matches, _MATCH).repartition("id").sortWithinPartitions("id", "home", F.col("place") - F.col("home_place"), "place")
    # Each changed word spoils SEED seeds at most; two more may have their home elsewhere.
    left = words - SEED + 1 - SEED * int(words * (1 - agreement) + 1e-6) - 2
    found = scratch.save(
        matches.mapInArrow(_chained(max(1, min(SEED + 1, left)), words), _CHAIN).withColumn("chain", F.monotonically_increasing_id()), "chains"
    )
    known = found.where("exact").select("id", "home", "start", "end", (F.col("end") - F.col("start")).alias("agree"))
    found = found.where("not exact")
    # The same stretch of a home is cut once, however many documents share it.
    own = _words_of(found, texts)
    stretch = ["home", "home_start", "home_end"]
    places = scratch.save(found.select(*stretch).distinct().withColumn("chain", F.monotonically_increasing_id()), "stretches")
    there = places.select(F.col("home").alias("id"), "chain", F.col("home_start").alias("start"), F.col("home_end").alias("end"))
    there = _words_of(there, texts).select("chain", F.col("words").alias("home_words"))
    pairs = found.join(own, "chain").select("id", *stretch, "begin", "words").join(places.join(there, "chain").drop("chain"), stretch)
    aligned = scratch.save(
        pairs.select("id", "home", "begin", "words", "home_words")
        .mapInArrow(_aligned(agreement, words), "id long, home long, start int, end int, agree int"), "aligned",
    )
    line = Window.partitionBy("id").orderBy("start", "end", "home")
    reach = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    part = F.sum(F.when(F.col("start") <= F.col("reach") + 2, 0).otherwise(1)).over(line)
    joined = (
        aligned.union(known).withColumn("reach", reach).withColumn("part", part).groupBy("id", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.sum("agree") / F.sum(F.col("end") - F.col("start"))).alias("agreement"), F.sort_array(F.collect_set("home")).alias("home_ids"))
    )
    return joined.where(F.col("end") - F.col("start") >= words).select(F.col("id").alias(key), "start", "end", "agreement", "home_ids")
