"""Spelling variants on invented words, against comparing every word with every other."""

import random
import re
from collections import Counter

import pytest

from recordguard.llm.spelling import near_words, pivots, spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    uses = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in uses.items() if n >= 3 and len(w) >= 5}
    near_to = {w: [o for o in words if near(w, o)] for w in words}
    form = {}
    for w, others in near_to.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best and words[best] >= 2 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near_to[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    """Invented words of few letters, so that many are near; also accents, capitals, repeats, and one very long word."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abÉée") for _ in range(rng.randrange(4, 9))) for _ in range(700)]
    words += ["".join(rng.choice("stone") for _ in range(12)) for _ in range(40)]
    words += [w[:i] + w[i + 1:] for w in words[-40:] for i in (0, 5, 11)] + [w + "s" for w in words[-30:]]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "q" * 5000, "q" * 4999, *("ab" * 32 + "b" * i for i in range(3)), "ab" * 31 + "a", "ac" + "ab" * 31]
    uses = [w for w in words for _ in range(rng.choice([1, 3, 4, 9, 30]))]
    rng.shuffle(uses)
    return [None, "", "12 ... 5", *(" ".join(uses[i : i + 200]).replace("sto", "STO") for i in range(0, len(uses), 200)), "q" * 5000 + " " + "q" * 4999]


def test_variants_equal_plain_version(spark, texts):
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    assert {r.word: tuple(r[1:]) for r in spelling_variants(docs).collect()} == plain(texts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b c",)], "text string")).count() == 0


def test_keys_are_not_gathered_on_the_driver(spark, tmp_path):
    """A stored vocabulary has a small file, from which many more keys are made."""
    spark.createDataFrame([("stone",), ("stones",), ("store",)], "word string").write.parquet(f"{tmp_path}/words")
    near = near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert near.count() == 4
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_pivots_are_the_least_frequent_pair_apart():
    rng = random.Random(1)
    for _ in range(300):
        prefix = [(p, rng.randrange(50)) for p in sorted(rng.sample(range(12), rng.randrange(3, 7)))]
        sums = {(a[0], b[0]): a[1] + b[1] for a in prefix for b in prefix if b[0] - a[0] >= 2}
        assert sums[pivots(prefix)] == min(sums.values())
