"""The conversation trie on invented chat turns, against a plain version."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from recordguard.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string, path string"
# Invented turns: conversations that share beginnings, copies, nulls, repeated rows, a long one with a copy of its own.
CONVERSATIONS = {
    1: ["hello", "hi there", "more please"],
    2: ["hello", "hi there", "more please"],
    3: ["hello", "hi there", "something else", "fine"],
    4: ["hello"],
    5: ["good day to you"],
    6: [None, "", "a b  c"],
    7: ["", None],
    8: [f"step {i}" for i in range(60)],
    9: [f"step {i}" for i in range(60)] + ["one more"],
    10: ["x " * 40_000, "long"],
}


def plain(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv)
        ends[turns].append(conv)
    out = {n: [min(m), len(n), min(members[n[:-1]]) if n else None, len(m), 0, 0, 0] for n, m in members.items()}
    for n in members:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        leaf = not any(len(o) == len(n) + 1 and o[:-1] == n for o in members)
        for depth in range(len(n) + 1):
            out[n[:depth]][5] += leaf
            out[n[:depth]][6] += (len(members[n]) - 1) * words
        if n:
            out[n[:-1]][4] += 1
    digest = {n: sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest() for n in members}
    return sorted((*map(str, values), digest[n]) for n, values in out.items())


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, i, "user", t, "clash", "clash", None) for c, ts in CONVERSATIONS.items() for i, t in enumerate(ts)]
    return spark.createDataFrame([*rows, (None, 0, "user", "nobody's", None, None, None)], SCHEMA)


def test_trie_equals_plain_version(spark, turns):
    everyone = spark.createDataFrame([(c,) for c in [*CONVERSATIONS, 11, 11, None]], "conv_id long")
    expected = plain({**{c: tuple(("user", t or "") for t in ts) for c, ts in CONVERSATIONS.items()}, 11: ()})
    assert sorted(tuple(map(str, r)) for r in conversation_trie(turns, everyone).collect()) == expected


def test_null_and_equal_places_have_an_order(spark):
    # Invented turns; the one without a place comes first, and the two at place 1 keep the same order in both conversations.
    rows = [(1, None, "user", "first"), (1, 1, "user", "a"), (1, 1, None, "b"), (2, 1, None, "b"), (2, 1, "user", "a"), (2, None, "user", "first")]
    nodes = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in nodes) == [(0, 2, 3), (1, 2, 3), (2, 2, 2), (3, 2, 1)]


def test_no_conversations(spark, turns):
    assert conversation_trie(turns.where("false")).count() == 0
