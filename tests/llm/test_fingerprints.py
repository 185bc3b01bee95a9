"""Fingerprints against the full sets of word runs, on invented texts."""

import random

import pytest
from pyspark.sql import functions as F

from recordguard.llm.fingerprints import containment, fingerprint, merged, resemblance


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def measured(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    prints = rows.select("i", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    return prints.select("i", "a", "b", containment("a", "b").alias("inside"), resemblance("a", "b").alias("alike")).orderBy("i").collect()


def test_estimates_follow_the_shared_part(spark):
    long = prose(1, 20_000)
    part = " ".join(long.split()[3000:5000])
    half = " ".join(prose(2, 4000).split()[:2000] + prose(3, 2000).split())
    rows = measured(spark, [(part, long), (long, part), (prose(2, 4000), half), (prose(4, 3000), prose(5, 3000))])
    assert rows[0].inside == 1.0
    assert rows[1].inside == pytest.approx(0.1, abs=0.02)
    assert rows[2].inside == pytest.approx(0.5, abs=0.06)
    assert rows[2].alike == pytest.approx(1 / 3, abs=0.06)
    assert rows[3].inside < 0.01


def test_odd_texts(spark):
    rows = measured(spark, [(None, ""), ("", " \t"), ("One", "oNE"), ("one", None), ("É a b c d e", "é a b c d e"), ("x" * 90_000, "x" * 90_001)])
    assert [r.a == r.b for r in rows] == [True, True, True, False, False, False]
    assert [r.alike for r in rows[:4]] == [1.0, 1.0, 1.0, 0.0]
    assert rows[0].a == "" and len(rows[2].a) == 8 and rows[4].a


def test_short_texts_are_compared_in_full(spark):
    rows = measured(spark, [("É a b c d e", "é a b c d e"), ("a b c d e f g", "a b c d e f g h i")])
    assert [(r.inside, r.alike) for r in rows] == [(pytest.approx(1 / 2), pytest.approx(1 / 3)), (1.0, pytest.approx(3 / 5))]


def test_merged_fingerprint_is_that_of_both_texts(spark):
    # The joined text has no run of its own: both parts meet in words that the second one repeats.
    first = prose(6, 600)
    seam = " ".join(first.split()[-4:])
    second = seam + " " + prose(7, 700)
    whole = first + " " + " ".join(second.split()[4:])
    rows = spark.createDataFrame([(first, second, whole), ("one two", None, "one two")], "a string, b string, whole string")
    prints = rows.select(*[fingerprint(c).alias(c) for c in rows.columns])
    got = prints.select(merged("a", "b").alias("both"), "whole").collect()
    assert got[0].both == got[0].whole and got[1].both == got[1].whole


def test_no_rows(spark):
    assert spark.range(0).select(fingerprint(F.lit("a"))).count() == 0
