"""Spelling variants of words, found by pivotal grams.

Two words are near when one inserted, deleted or replaced letter turns one into the
other. Bigrams are ranked from rare to frequent. A word's gram prefix holds its three
rarest bigrams, and its pivots are two of them that don't overlap, chosen for least
frequency by dynamic programming. One change can't touch both pivots, so of two near
words, the one whose prefix ends earlier in the ranking has a pivot that stands in the
other's prefix. Pivots are therefore joined with prefixes instead of words with words.

Position limits keep that join narrow. The change lies on one side of the surviving
pivot, in the near or the far half of that side; all the rest is equal and as far from
the start or the end of the word. It becomes part of the join key, so that words which
merely share a bigram never meet. What does meet is verified.

In a word of thousands of letters the same bigram may stand anywhere, so words of
``LONG`` letters or more meet by halves alone: one of the two is free of the change.

A vocabulary compresses to few bytes and grows many times when its keys are made, so
file sizes tell little of what a join has to hold. All joins here are therefore sorted
merges, which never gather a side on the driver.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from recordguard.llm.tables import Scratch
from recordguard.llm.words import in_pieces

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
PREFIX = 3  # bigrams: one change touches two, so one more must survive
_LOWER = {c: c + 32 for c in range(65, 91)}
LONG = 64
_FLUSH = 200_000


def _word_counts(batches):
    """Words with their uses, added up over many texts before they leave the task."""
    counts: Counter[str] = Counter()

    def flush():
        lowered: Counter[str] = Counter()
        for word, n in counts.items():
            lowered[word.translate(_LOWER)] += n
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(list(lowered), pa.string()), pa.array(list(lowered.values()), pa.int64())], names=["word", "n"])

    for batch in in_pieces(batches, "text"):
        for text in batch.column("text").to_pylist():
            counts.update(LETTERS.findall(text or ""))
            if len(counts) >= _FLUSH:
                yield flush()
    yield flush()


def bigrams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def gram_prefix(word: str, rank: dict[str, int]) -> tuple[list[tuple[int, int]], int]:
    """(place, rank) of the rarest bigrams, and the rank of the last; bigrams equal to the last one are included."""
    grams = [(i, rank[g]) for i, g in enumerate(bigrams(word))]
    last = sorted(r for _, r in grams)[PREFIX - 1]
    return [g for g in grams if g[1] <= last], last


def pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two bigrams of least summed rank that don't overlap.

    Read from left to right, the best pair that ends here is this bigram with the best
    single one that ended before it.
    """
    best, single, waiting = None, None, []
    for place, rank in prefix:
        while waiting and waiting[0][1] <= place - 2:
            single = min(single, waiting.pop(0)) if single else waiting.pop(0)
        if single and (best is None or single[0] + rank < best[0]):
            best = (single[0] + rank, single[1], place)
        waiting.append((rank, place))
    return best[1], best[2]


def _halves(start: int, end: int):
    middle = (start + end) // 2
    return (start, middle), (middle, end)


def _key(word: str, place: int, start: int, rest: int) -> int:
    """Names a pivot's place, where the changed stretch begins, and all of the word outside of it."""
    return xxh3_64_intdigest(f"{place} {start} {rest} {word[:start]} {word[len(word) - rest:]}") >> 1


def pivot_keys(word: str, place: int) -> set[int]:
    """One key for each stretch beside the pivot at ``place`` that may hold the change."""
    n = len(word)
    return {_key(word, place, a, n - b) for a, b in (*_halves(0, place), *_halves(place + 2, n))}


def prefix_keys(word: str, place: int) -> set[int]:
    """The keys that a near word with its pivot on this word's bigram at ``place`` may have."""
    keys = set()
    for longer in (-1, 0, 1):  # letters that the near word has more than this one
        n = len(word) + longer
        # A change before the bigram moves it; one after it does not.
        stretches = [(place + longer, a, n - b) for a, b in _halves(0, place + longer)] + [(place, a, n - b) for a, b in _halves(place + 2, n)]
        keys |= {_key(word, there, a, rest) for there, a, rest in stretches if there >= 0 and rest >= 0 and a + rest <= len(word)}
    return keys


def half_keys(word: str, change: tuple[int, ...] = (0,)) -> set[int]:
    """One key for each half of the word that may hold the change; the near word has ``change`` letters more."""
    n = len(word)
    return {_key(word, -1, a, n + more - b) for more in change for a, b in _halves(0, n + more)}


def _index(rank: dict[str, int], pivotal: bool):
    def keys(word: str):
        if len(word) >= LONG:
            yield from ((word, k, -1) for k in half_keys(word, (0,) if pivotal else (-1, 0, 1)))
        if len(word) <= LONG:
            prefix, last = gram_prefix(word, rank)
            found = [pivot_keys(word, p) for p in pivots(prefix)] if pivotal else [prefix_keys(word, p) for p, _ in prefix]
            yield from ((word, k, last) for k in set().union(*found))

    def run(batches):
        for batch in batches:
            rows = [row for word in batch.column("word").to_pylist() for row in keys(word)]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32()))], names=["word", "key", "last"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near``: all pairs of different words one change apart, in both directions.

    ``words`` has distinct words of at least five letters from ``A`` to ``ÿ`` in column ``word``. The ranking
    of bigrams is sent to all tasks; with that alphabet it has at most some 8,000 entries.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    ranked = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    rank = {r.gram: i for i, r in enumerate(ranked)}
    # Few bytes take long to index, so they are dealt over all tasks.
    words = words.select("word").repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    schema = "word string, key long, last int"
    one = words.mapInArrow(_index(rank, True), schema).alias("p")
    other = words.mapInArrow(_index(rank, False), schema).alias("g")
    met = one.join(other.hint("merge"), (F.col("p.key") == F.col("g.key")) & (F.col("p.last") <= F.col("g.last")) & (F.col("p.word") != F.col("g.word")))
    near = met.where(F.levenshtein("p.word", "g.word", 1) == 1).select(
        F.least("p.word", "g.word").alias("a"), F.greatest("p.word", "g.word").alias("b")
    ).distinct()
    return near.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))))


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 5, least_uses: int = 3, times: int = 2) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are the longest runs of letters from ``A`` to ``ÿ`` with A-Z in lower case,
    of at least ``least_length`` (5 or more) letters and ``least_uses`` uses ``n`` in
    all texts. ``n_near`` counts the words one change apart. ``form`` is the most used
    of them (of equals, the first by code point) if it is used at least ``times`` as
    often (2 or more), else null; ``form_n`` are its uses. ``root`` is where the forms
    lead, the word itself if it has none. Null texts have no words; other columns are
    ignored. An empty table gives an empty result.
    """
    if least_length < 5 or times < 2:
        raise ValueError("words need at least 5 letters, and forms at least twice the uses")
    scratch = Scratch(docs, "spelling")
    counts = docs.select(F.col(text).alias("text")).mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = scratch.save(counts.where((F.col("n") >= least_uses) & (F.char_length("word") >= least_length)), "words")
    uses = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(words).join(uses.hint("merge"), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    better = -F.col("best.less") >= times * F.col("n")
    rows = scratch.save(
        words.join(near.hint("merge"), "word", "left").select(
            "word", F.when(better, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(better, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles how far a root lies ahead; uses double with every form, so the way is short
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = scratch.save(roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("next is not null").isEmpty():
            break
    return rows.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
