"""The corpus operators on small invented texts, against plain Python."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import without_near_copies
from recordguard.llm import neighbours
from recordguard.llm.exact_copies import exact_copies
from recordguard.llm.language import identify_languages, learn_languages, profiles
from recordguard.llm.licences import find_licences, learn_licences
from recordguard.llm.mixing import mix_sources
from recordguard.llm.near_copies import near_copies
from recordguard.llm.neighbours import nearest_neighbours
from recordguard.llm.packing import pack_documents
from recordguard.llm.passages import BAND, GAP_COST, SEED, _seeds, chains, shared_passages
from recordguard.llm.personal_data import find_personal_data, find_spans
from recordguard.llm.queries import tokenizer_definition
from recordguard.llm.toxicity import OUTPUTS, Matcher, learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, start string"


def prose(rng, n):
    return " ".join(rng.choice(["Wind", "rain", "harbour", "stone", "quiet", "ledger"]) + str(rng.randrange(900)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, nulls, odd characters and one very long text."""
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(12)]
    texts = [None, None, "", "", " \t", "One", "one", "ONE two three", "É x", "é x", "á b", prose(rng, 30_000), "x" * 70_000]
    texts += [*base, base[0].upper(), base[0].lower(), "É" + base[1], "é" + base[1]]
    for text in base[:6]:
        words = text.split()
        words[40] = "changed"
        texts += [" ".join(words), prose(rng, 40) + " " + " ".join(text.split()[20:90])]
    sources = [None, "b", "a", "ä", ""]
    return [(i * 7, t, ["en", None][i % 2], sources[i % 5], None, "clash", None, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return (text or "").encode().lower()


def test_exact_copies(docs, nothing, rows):
    groups = {}
    for row in rows:
        groups.setdefault(fold(row[1]), []).append(row[0])
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies(docs).collect()} == want
    assert exact_copies(nothing).count() == 0


def test_near_copies(docs, nothing, rows):
    sets, label = {}, {}
    for row in rows:
        words = fold(row[1]).split()
        sets[row[0]] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        label[row[0]] = row[0]
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert near_copies(nothing).count() == 0


def test_near_copies_of_the_corpus_share_five_words(spark):
    words = prose(random.Random(4), 42).split()
    changed = [*words[:20], "new", *words[21:]]  # 35 of 43 runs of four words agree, 33 of 43 of five
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert near_copies(table).where("kept").count() == 1
    assert without_near_copies(spark, table, "").count() == 2


def test_mix_reaches_targets(spark, nothing):
    rows = [(i, " ".join(["w"] * (i % 40)), ["a", "b", None][i % 3]) for i in range(3000)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in mix:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 2 * r["size"]
    total = 1.5 * sum(sizes.values())
    # Weights 3, 1, 2 for a, b and null; a and null would pass twice their size or not as computed here.
    first = min(2 * sizes["a"], total / 2)
    assert target["a"] == pytest.approx(first)
    assert target["b"] == pytest.approx((total - first) / 3)
    assert all(abs(taken[s] - target[s]) < 0.02 * target[s] for s in target)
    assert mix_sources(nothing).count() == 0


def test_packing_is_a_round_trip(docs, nothing, rows):
    definition = tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    pieces = pack_documents(docs, definition, max_segments=8).collect()
    texts, room = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(texts.setdefault(p.doc_id, [])) and p.length == len(ids)
        texts[p.doc_id] += ids
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        used, n = room.get(p.sequence_id, (0, 0))
        assert p.offset == used
        room[p.sequence_id] = used + p.length, n + 1
    assert max(u for u, _ in room.values()) <= 2048 and max(n for _, n in room.values()) <= 8
    assert texts == {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows}
    assert pack_documents(nothing, definition).count() == 0


def test_prompt_tokens_bear_no_loss(spark):
    rows = [(i, "word " * 30, "ask " * 70) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, prompt string").coalesce(1)
    pieces = pack_documents(table, tokenizer_definition(), prompt="prompt", max_loss=310).collect()
    loss = Counter()
    for p in pieces:
        loss[p.sequence_id] += max(0, p.start + p.length - max(p.start, 70))
    assert max(loss.values()) <= 310 and sum(loss.values()) == 40 * 31


def test_personal_data(docs, nothing):
    # Invented addresses and numbers; the card and account numbers are the usual published examples.
    text = "é a@b@c.de, x.y@z 300.1.1.1 1.2.3.4.5 +1 (202) 555-0147. card 4111 1111 1111 1111, 4111 1111 1111 1112 IBAN DE89 3704 0044 0532 0130 00 IN"
    found = [(k, text[a:b]) for k, a, b, _ in find_spans(text)]
    assert found == [
        ("email", "b@c.de"), ("ip", "1.2.3.4"), ("phone", "+1 (202) 555-0147"), ("card", "4111 1111 1111 1111"), ("iban", "DE89 3704 0044 0532 0130 00"),
    ]
    # Published examples again, one right after the other and after a made-up code.
    text = "AB12 DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32"
    assert [text[a:b] for k, a, b, _ in find_spans(text) if k == "iban"] == ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"]
    assert find_personal_data(docs).count() == docs.count()
    assert find_personal_data(nothing).count() == 0


def test_passages(spark, nothing):
    rng = random.Random(8)
    shared = prose(rng, 60).split()
    changed = [*shared[:20], "new", *shared[21:]]
    texts = [" ".join([prose(rng, 90), *shared]), " ".join([*shared, prose(rng, 40)]), " ".join([prose(rng, 9), *changed]), prose(rng, 300), None, "", "a b"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.start, r.end, tuple(r.home_ids)) for r in shared_passages(table).collect()} == {(1, 0, 60, (0,)), (2, 9, 69, (0,))}
    assert shared_passages(nothing).count() == 0


def test_passages_around_a_paragraph_left_out(spark):
    rng = random.Random(3)
    one, left_out, two = prose(rng, 200), prose(rng, 100), prose(rng, 80)
    table = spark.createDataFrame([(1, f"{one} {left_out} {two}"), (2, f"{one} {two}")], "doc_id long, text string")
    assert [(r.doc_id, r.start, r.end) for r in shared_passages(table).collect()] == [(2, 0, 280)]


@pytest.mark.parametrize("every", [20, 10, 5])
def test_passages_with_scattered_changes(spark, every):
    rng = random.Random(every)
    rows, want = [], set()
    for i in range(40):
        shared = prose(rng, 64).split()
        changed = [f"new{i}" if k % every == every - 1 else w for k, w in enumerate(shared)]
        mixed = list(shared)
        for k in rng.sample(range(3, 61), 64 // every):
            mixed[k] = f"other{i}"
        rows += [(i, " ".join([prose(rng, 70), *shared, prose(rng, 30)]))]
        rows += [(100 + i, " ".join([prose(rng, 80), *changed, prose(rng, 60)])), (200 + i, " ".join([prose(rng, 20), *mixed]))]
        want |= {(100 + i, i), (200 + i, i)}
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, h) for r in found for h in r.home_ids if h < 100} == want
    assert all(r.agreement >= 0.8 for r in found)


def test_passages_whose_parts_are_common(spark):
    """Two documents share 60 words whose four-word runs all stand in earlier, otherwise different documents."""
    rng = random.Random(4)
    shared = prose(rng, 60).split()
    rows = [(i, " ".join([prose(rng, 30), *shared[i : i + 4], prose(rng, 30)])) for i in range(57)]
    rows += [(100, " ".join([prose(rng, 40), *shared])), (101, " ".join([*shared, prose(rng, 40)]))]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.start, r.end, 100 in r.home_ids) for r in found] == [(101, 0, 60, True)]


def test_unchanged_passages_equal_brute_force(spark):
    """Every run of 12 words that an earlier document has lies in a passage, in texts made of few phrases."""
    rng = random.Random(12)
    phrases = [prose(rng, rng.randrange(3, 9)) for _ in range(60)]
    texts = [" ".join(rng.choice(phrases) for _ in range(rng.randrange(1, 14))).split() for _ in range(150)]
    found = shared_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), words=12).collect()
    spans = {}
    for r in found:
        spans.setdefault(r.doc_id, []).append((r.start, r.end))
    seen, repeated = {}, 0
    for i, text in enumerate(texts):
        for k in range(len(text) - 11):
            if seen.setdefault(tuple(w.lower() for w in text[k : k + 12]), i) != i:
                repeated += 1
                assert any(a <= k and k + 12 <= b for a, b in spans.get(i, [])), (i, k)
    assert repeated > 50


def test_seeds_take_few_bytes():
    rng = random.Random(3)
    texts = [prose(rng, 300) for _ in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000), pa.int64()), pa.array(texts)], names=["id", "text"])
    packed = list(_seeds(512, 50)([batch]))
    assert sum(len(x.as_py()) for b in packed for c in b.columns[1:] for x in c) < 14 * 297 * 1000


def test_chains_equal_all_pairs_of_matches():
    rng = random.Random(6)
    for _ in range(300):
        runs = sorted({(rng.randrange(150), rng.randrange(150)) for _ in range(rng.randrange(1, 25))})
        runs = [(p, h, rng.randrange(1, 6)) for p, h in runs]
        score = []
        for p, h, n in runs:
            ends = [(q + m - 1, g + m - 1, s) for (q, g, m), s in zip(runs, score)]
            near = [(s + GAP_COST * (q + g), j) for j, (q, g, s) in enumerate(ends) if q < p and (p - 1) // BAND - q // BAND <= 1 and 0 < h - g <= BAND]
            q, g, s = ends[max(near)[1]] if near else (p, h, 0.0)
            score.append(n + max(0.0, s - GAP_COST * (max(0, p - q - SEED) + max(0, h - g - SEED))))
        best = max(range(len(runs)), key=lambda i: score[i])
        p, h, n = runs[best]
        assert chains(runs)[0][1::2] == (p + n - 1 + SEED, h + n - 1 + SEED)


def test_neighbours_are_exact_on_one_part(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(200)] + [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [])]
    rows += [(300, rows[0][1]), (299, rows[0][1])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    x = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if v and np.isfinite(v).all() and any(v)}
    for q in [i for i in x if i % 50 == 0]:
        want = sorted((-round(float(x[q] @ x[i]), 12), i) for i in x if i != q)[:5]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == [i for _, i in want]


def test_neighbours_in_spite_of_a_short_first_vector(spark):
    rows = [(0, [1.0]), *((i, [1.0, float(i)]) for i in range(1, 9))]  # the first is cut short on purpose
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 4", k=9)
    assert {r.vec_id for r in found.collect()} == {1, 2, 3, 5, 6, 7, 8}


def test_neighbours_compare_blocks_of_bounded_size(spark, monkeypatch):
    rng = np.random.default_rng(6)
    table = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(300)], "vec_id long, embedding array<double>")
    want = sorted(nearest_neighbours(table, "true").collect())
    nearest = neighbours._nearest

    def bounded(k):
        def run(key, queries, rows):
            assert max(len(queries), len(rows)) < 150
            return nearest(k)(key, queries, rows)

        return run

    monkeypatch.setattr(neighbours, "BLOCK", 75)
    monkeypatch.setattr(neighbours, "_nearest", bounded)
    assert sorted(nearest_neighbours(table, "true").collect()) == want


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_language_on_held_out_texts(sample, docs, nothing):
    held = F.pmod("doc_id", F.lit(3)) == 0
    prototypes = learn_languages(sample.where(~held))
    found = identify_languages(sample.where(held & F.col("lang").isNotNull() & F.col("text").isNotNull()), prototypes, carry=("doc_id", "lang"))
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    assert {r.lang_pred for r in identify_languages(docs.where("text is null or trim(text) = ''"), prototypes).collect()} == {"und"}
    assert identify_languages(nothing, learn_languages(nothing)).count() == 0


def test_memory_of_many_short_texts():
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200)) for _ in range(1000)]
    profiles(texts[:1])
    tracemalloc.start()
    profiles(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 << 20


def test_toxicity_on_held_out_texts(spark, data_root, sample, nothing):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "toxic")
    held = F.pmod("doc_id", F.lit(3)) == 0
    model = learn_toxicity(sample.join(labels, "doc_id").where(~held))
    scored = score_toxicity(sample.where(held), model).join(labels, "doc_id")
    assert scored.where((F.col("score") >= 0.5).cast("int") == F.col("toxic")).count() >= 0.9 * scored.count()
    # Invented sentences: context weakens or strengthens the same word.
    rows = [(1, "You are an idiot."), (2, "He is not an idiot."), (3, "She said he is an idiot."), (4, "The sea is calm."), (5, None)]
    matches = {r.doc_id: r.matches for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [np.flatnonzero(matches[i]).tolist() for i in range(1, 6)] == [[1], [2], [3], [], []]
    assert score_toxicity(nothing, model).count() == 0


def test_licences(spark, sample, nothing):
    model = learn_licences(sample)
    rows = [(1, "Harbour news\nReleased under the MIT License.\nMore"), (2, "A plain story of rain."), (3, None), (4, "")]
    found = {r.doc_id: [n.family for n in r.notices if n.confirmed] for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert found == {1: ["mit"], 2: [], 3: [], 4: []}
    assert find_licences(nothing, learn_licences(nothing)).count() == 0


def test_every_licence_line_is_confirmed(sample):
    line = r"(?i)licen[sc]ed under|under the \S+ licen[sc]e|all rights reserved|spdx-license|public domain"
    texts = sample.where(F.col("text").rlike(line))
    found = find_licences(texts, learn_licences(sample)).where(F.exists("notices", lambda n: n.confirmed))
    assert found.count() == texts.count() > 0


def test_licences_broken_over_lines(spark, sample):
    gpl = [
        "This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
        "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version.",
    ]
    bsd = [
        "Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that the following conditions are",
        "met:",
    ]
    texts = ["\n".join(gpl), "\n".join(f"# {x}" for x in gpl), "/*\n * " + "\n * ".join(bsd) + "\n */\nint x;", "Rain.\n\n" + "\n".join(bsd), "\n\n".join(bsd)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [n.family for n in r.notices if n.confirmed] for r in find_licences(table, learn_licences(sample)).collect()}
    assert found == {0: ["gpl"], 1: ["gpl"], 2: ["bsd"], 3: ["bsd"], 4: []}


def test_repetitive_words_are_told_apart(spark):
    """Two words of 2,048 letters that hashes modulo a power of two confuse: no near copies, and each has its own ids."""
    word = "a"
    while len(word) < 2048:
        word += word.translate({97: 98, 98: 97})
    other = word.translate({97: 98, 98: 97})
    rows = spark.createDataFrame([(1, f"{word} x y z"), (2, f"{other} x y z")], "doc_id long, text string").coalesce(1)
    assert {r.component_id for r in near_copies(rows).collect()} == {1, 2}
    definition = tokenizer_definition()
    whole = {}
    for piece in pack_documents(rows, definition).orderBy("doc_id", "start").collect():
        whole[piece.doc_id] = whole.get(piece.doc_id, b"") + bytes(piece.ids)
    encode = Tokenizer.from_str(definition).encode
    for i, text in ((1, word), (2, other)):
        ids = [*encode(f"{text} x y z", add_special_tokens=False).ids, 1]
        assert np.frombuffer(whole[i], np.uint32).tolist() == ids


def test_targets_before_and_after_a_threat():
    # Invented threats.
    matcher = Matcher([])
    found = [[o for o, n in zip(OUTPUTS, matcher.features(t)) if n] for t in ("I will kill you.", "You I will kill.", "Burn the toast.", "I won't kill you.")]
    assert ["directed threat" in f for f in found] == [True, True, False, False]
